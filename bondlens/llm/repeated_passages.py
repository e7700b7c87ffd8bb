"""Passages that occur more than once in a corpus, removed wherever they stand.

A window is a fixed number of consecutive words. Every window is filed under the
smallest hash among its shorter word strings, which equal windows share. Only strings
that were filed more than once can hold a repeated window; a filter of fixed size tells
them. The stretches around them are the reference. They are dealt into shards by that
string, a suffix automaton is built of each, and streaming the shard's stretches through
it gives, for every word, how long a sequence ending there occurs elsewhere.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlens.llm.automaton import SuffixAutomaton
from bondlens.llm.near_copies import mixed
from bondlens.llm.tables import broadcast_if_small, cut, unused, without

PAGE_BITS = 1 << 15


def words_of(text: str | None) -> list[bytes]:
    """What ASCII white space separates, unchanged; a null text has none."""
    return (text or "").encode("utf-8", "surrogatepass").split()


@lru_cache
def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and of its inverse."""
    base = 0x9E3779B97F4A7C15
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(count - 1, n, np.uint64)]), dtype=np.uint64)
                 for n in (base, pow(base, -1, 1 << 64)))


def stretches(words: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes, and for each stretch of windows filed under one string its hash, first word and end."""
    own = np.fromiter(map(zlib.crc32, words), np.uint32, len(words))
    if len(own) < window:
        none = np.empty(0, np.int64)
        return own, none, none, none
    size = max(1, window // 2)
    with np.errstate(over="ignore"):
        # A string's hash is a difference of running sums, moved back to the start of the text.
        up, down = powers(1 << len(own).bit_length())
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(own * up[:len(own)], dtype=np.uint64)])
        strings = mixed((sums[size:] - sums[:-size]) * down[:len(own) - size + 1])
    # The smallest hash of each window and its place, found in steps of doubled width.
    best = (strings >> np.uint64(32) << np.uint64(32)) + np.arange(len(strings), dtype=np.uint64)
    width, reach = 1, window - size + 1
    while width < reach:
        step = min(width, reach - width)
        best, width = np.minimum(best[:-step], best[step:]), width + step
    choice = (best & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], choice[1:] != choice[:-1]]))
    last = np.concatenate([first[1:], [len(choice)]]) - 1
    return own, strings[choice[first]].view(np.int64), first, last + window


def _repeated_strings(texts: DataFrame, window: int, bits: int) -> np.ndarray:
    """A bit for each string hash, modulo ``bits``, that was filed more than once."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                found = [stretches(words_of(text), window)[1] for text in whole.column(1).slice(at, 2000).to_pylist()]
                keys, times = np.unique(np.concatenate(found), return_counts=True)
                yield pa.record_batch([pa.array(keys), pa.array(times.astype(np.int64))], names=["key", "times"])

    repeated = (texts.mapInArrow(file, "key long, times long").groupBy("key").agg(F.sum("times").alias("times"))
                .where("times > 1").select(F.pmod("key", F.lit(bits)).alias("bit")))
    pages = repeated.groupBy((F.col("bit") / PAGE_BITS).cast("int").alias("page")).agg(
        F.bitmap_construct_agg(F.col("bit") % PAGE_BITS).alias("bits"))
    flags = np.zeros((bits // PAGE_BITS, PAGE_BITS // 8), np.uint8)
    for page, own in pages.toLocalIterator():
        flags[page] = np.frombuffer(own, np.uint8)
    return flags.ravel()


def _reference(texts: DataFrame, window: int, bits: int, flags, with_words: bool) -> DataFrame:
    """Stretches that may hold repeated windows: their place in a text, or their words."""

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = flags.value
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                out = []
                for row, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    own, keys, first, end = stretches(words_of(text), window)
                    place = keys % bits
                    maybe = known[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0
                    for key, a, b in zip(keys[maybe].tolist(), first[maybe].tolist(), end[maybe].tolist()):
                        words = own[a:b].tobytes()
                        name = int.from_bytes(hashlib.blake2b(words, digest_size=8).digest(), "little", signed=True)
                        out.append((key, name, words) if with_words else (row, a, name))
                if out:
                    yield pa.record_batch(list(map(pa.array, zip(*out))), names=names)

    names = ["key", "stretch", "words"] if with_words else ["row", "first", "stretch"]
    return texts.mapInArrow(cut_out, "key long, stretch long, words binary" if with_words
                            else "row long, first long, stretch long")


def _covered(lengths: Iterator[int], window: int) -> list[tuple[int, int]]:
    """Words inside sequences of at least ``window`` words, as begins and ends."""
    spans: list[tuple[int, int]] = []
    for at, length in enumerate(lengths, 1):
        if length >= window:
            begin = at - length
            if spans and begin <= spans[-1][1]:
                spans[-1] = (min(begin, spans[-1][0]), at)
            else:
                spans.append((begin, at))
    return spans


def _judge_shards(window: int):
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(n).to_pylist() for n in range(4))))
        out = []
        for _, shard in groupby(rows, key=lambda row: row[0]):
            shard = [(name, np.frombuffer(words, np.uint32).tolist(), times) for _, name, words, times in shard]
            if len(shard) == 1 and shard[0][2] > 1:
                out.append((shard[0][0], 0, len(shard[0][1])))
            elif len(shard) > 1:
                automaton = SuffixAutomaton([(words, times) for _, words, times in shard])
                out += [(name, *span) for name, words, _ in shard
                        for span in _covered(automaton.repeated(words), window)]
            if len(out) > 50_000:
                yield pa.record_batch(list(map(pa.array, zip(*out))), names=["stretch", "begin", "end"])
                out = []
        if out:
            yield pa.record_batch(list(map(pa.array, zip(*out))), names=["stretch", "begin", "end"])

    return judge


def _judge_windows(large: DataFrame, window: int) -> DataFrame:
    """The same for strings with too many different stretches for one task: windows are counted one by one."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(name, at, hashlib.blake2b(words[4 * at:4 * (at + window)], digest_size=16).digest(), times)
                    for name, words, times in zip(batch["stretch"], batch["words"], batch["times"])
                    for at in range(len(words) // 4 - window + 1)]
            yield pd.DataFrame(rows, columns=["stretch", "begin", "window", "times"])

    each = large.select("stretch", "words", "times").mapInPandas(
        windows, "stretch long, begin long, window binary, times long")
    repeated = cut(each.groupBy("window").agg(F.sum("times").alias("all")).where("all > 1").select("window"))
    return each.join(repeated, "window").select("stretch", "begin", (F.col("begin") + window).alias("end"))


def remove_repeated_passages(documents: DataFrame, text_column: str = "text", window: int = 35,
                             filter_bits: int = 1 << 28, shard_stretches: int = 5000) -> DataFrame:
    """``documents`` with ``kept_text``, ``n_words`` and ``n_removed``.

    A word is removed if a window of ``window`` words around it also starts anywhere else, in
    the same text or another; windows are judged on the input. Words are what ASCII white space
    separates; kept ones are joined by one space. Null, empty and shorter texts lose nothing.
    Repeated rows are copies of each other and so lose every window. Input columns of the added
    names are replaced. ``documents`` is read several times: pass a stored table.

    ``filter_bits`` bounds the filter that executors hold to an eighth of as many bytes.
    """
    own_row, begins, ends, kept = (unused(documents, name) for name in ("_row", "_begins", "_ends", "_kept"))
    rows = (without(documents, ["kept_text", "n_words", "n_removed"])
            .withColumn(own_row, F.monotonically_increasing_id()))
    texts = rows.select(F.col(own_row).alias("_row"), F.col(text_column).cast("string").alias("text"))
    flags = documents.sparkSession.sparkContext.broadcast(_repeated_strings(texts, window, filter_bits))
    # Equal stretches, such as those of copied texts, are counted before they are sent.
    reference = cut(_reference(texts, window, filter_bits, flags, True).groupBy("key", "stretch", "words")
                    .agg(F.count(F.lit(1)).alias("times")))
    large = cut(reference.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > shard_stretches)
                .select("key"))
    judged = cut(reference.join(broadcast_if_small(large, 40), "key", "left_anti")
                 .repartition("key").sortWithinPartitions("key").select("key", "stretch", "words", "times")
                 .mapInArrow(_judge_shards(window), "stretch long, begin long, end long")
                 .union(_judge_windows(reference.join(broadcast_if_small(large, 40), "key", "left_semi"), window)))
    spans = (_reference(texts, window, filter_bits, flags, False).join(judged, "stretch")
             .select("row", F.struct((F.col("first") + F.col("begin")).alias("begin"),
                                     (F.col("first") + F.col("end")).alias("end")).alias("span")))
    spans = cut(spans.groupBy("row").agg(F.collect_set("span").alias("_spans"))
                .select(F.col("row").alias(own_row), F.col("_spans.begin").alias(begins), F.col("_spans.end").alias(ends)))

    @F.pandas_udf("kept_text string, n_words long, n_removed long")
    def keep(text: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
        out = []
        for own, begin, end in zip(text, begins, ends):
            words = words_of(own)
            kept = words
            if begin is not None:
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, begin, 1)
                np.add.at(steps, end, -1)
                kept = [words[n] for n in np.flatnonzero(np.cumsum(steps[:-1]) == 0)]
            out.append((b" ".join(kept).decode("utf-8", "surrogatepass"), len(words), len(words) - len(kept)))
        return pd.DataFrame(out, columns=["kept_text", "n_words", "n_removed"])

    return (rows.join(broadcast_if_small(spans, 400), own_row, "left")
            .withColumn(kept, keep(F.col(text_column).cast("string"), begins, ends))
            .select("*", f"{kept}.*").drop(own_row, begins, ends, kept))
