"""Benchmark passages inside documents, found by searching for many word strings at once.

Wu and Manber's search over words: for every pair of neighbouring words in the
benchmark a table says how far the scan may jump before a passage could end.
Where it may not jump, the last words are looked up among the passages and
compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from bondlens.llm.tables import unused, without

# ASCII letters in lower case, digits and every byte of a non-ASCII character are
# kept; other bytes separate words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
    for b in range(256))

FOUND = StructType([StructField("n_words", LongType()), StructField("n_hit", LongType()),
                    StructField("items", ArrayType(StringType()))])


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case (ASCII letters only), as UTF-8 bytes; a null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


class PassageIndex:
    """Jump tables and passages of a set of benchmark items, one pair for each passage length."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int):
        self.tables: dict[int, tuple[dict, dict]] = {}
        for item, words in items:
            size = min(window, len(words))
            if not size:
                continue
            jumps, passages = self.tables.setdefault(size, ({}, {}))
            for end in range(len(words)):
                jump = max(0, size - 1 - end)
                block = (words[end - 1] if end else b"", words[end])
                if end or size == 1:
                    jumps[block] = min(jump, jumps.get(block, size))
                if not jump:
                    passages.setdefault(b" ".join(words[end - size + 1:end + 1]), set()).add(item)

    def search(self, words: list[bytes], covered: bytearray, items: set[str]) -> None:
        """Set ``covered`` for the words inside any passage and add the items they come from."""
        for size, (jumps, passages) in self.tables.items():
            if size == 1:
                for at, word in enumerate(words):
                    if word in passages:
                        covered[at] = 1
                        items |= passages[word]
                continue
            end, last, far = size - 1, len(words), size - 1
            while end < last:
                jump = jumps.get((words[end - 1], words[end]), far)
                if jump:
                    end += jump
                    continue
                found = passages.get(b" ".join(words[end - size + 1:end + 1]))
                if found:
                    covered[end - size + 1:end + 1] = b"\1" * size
                    items |= found
                end += 1


def _blocks(items: list[tuple[str, str]], block_chars: int) -> list[list[tuple[str, str]]]:
    blocks, room = [[]], block_chars
    for item, text in items:
        if room <= 0:
            blocks.append([])
            room = block_chars
        blocks[-1].append((item, text))
        room -= len(text)
    return blocks


def passage_search(benchmark: DataFrame, window: int = 13, block_chars: int = 2_000_000,
                   most_chars: int = 200_000_000):
    """A column function: ``n_words``, ``n_hit`` and ``items`` of a text, as ``find_passages`` returns them.

    The benchmark is sent to every executor, after a check that it has at most
    ``most_chars`` characters: split a larger suite and run it part by part. An
    index holds ``block_chars`` of it at a time, so memory stays that of one block.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > most_chars:
        raise ValueError(f"the benchmark has {size} characters; at most {most_chars} fit one run")
    rows = benchmark.where("text is not null").select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").collect()
    shared = benchmark.sparkSession.sparkContext.broadcast(
        _blocks([tuple(r) for r in rows], block_chars))

    @F.pandas_udf(FOUND)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        def index(block):
            return PassageIndex(((item, words_of(text)) for item, text in block), window)

        blocks = shared.value
        only = index(blocks[0]) if len(blocks) == 1 else None
        for texts in batches:
            covered = [None] * len(texts)
            items = [set() for _ in covered]
            for block in blocks:
                own = only or index(block)
                for n, text in enumerate(texts):
                    # Words take many times the room of their text, so only one text's are held at a time.
                    words = words_of(text)
                    covered[n] = covered[n] or bytearray(len(words))
                    own.search(words, covered[n], items[n])
            yield pd.DataFrame({"n_words": [len(flags) for flags in covered],
                                "n_hit": [sum(flags) for flags in covered],
                                "items": [sorted(found) for found in items]})

    return lambda column: search(F.col(column).cast("string"))


def find_passages(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                  **options) -> DataFrame:
    """Every document with how many of its words lie in benchmark passages, and whose.

    A passage is ``window`` consecutive words of an item, or the whole item when it
    has fewer. Adds ``n_words``, ``n_hit`` and ``items`` (item ids as text, sorted);
    input columns of these names are replaced. Null and empty texts have no words;
    null items match nothing; a null ``item_id`` is reported as empty text. For
    ``options`` see ``passage_search``.
    """
    added = ["n_words", "n_hit", "items"]
    found = unused(documents, "_found")
    return (without(documents, added).withColumn(found, passage_search(benchmark, **options)(text_column))
            .select("*", *[F.col(f"{found}.{c}").alias(c) for c in added]).drop(found))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                      share: int = 20, **options) -> DataFrame:
    """``documents`` without those that ``is_contaminated`` tells; columns stay as they are."""
    found = unused(documents, "_found")
    return (documents.withColumn(found, passage_search(benchmark, **options)(text_column))
            .where(~is_contaminated(share, f"{found}.")).drop(found))


def is_contaminated(share: int = 20, prefix: str = ""):
    """True where at least one word in ``share`` lies in a benchmark passage."""
    hit, words = F.col(f"{prefix}n_hit"), F.col(f"{prefix}n_words")
    return (hit > 0) & (F.lit(share) * hit >= words)
