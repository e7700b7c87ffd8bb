"""Two tokenizers side by side: which of their tokens cover the same bytes, and how often.

A first pass aligns all texts and notes the pairs of ids that overlap. The distinct pairs
get a minimal perfect hash, a number from 0 for each without gaps, so that counts are plain
vectors: every task fills one, and they are added up as a tree. The second pass aligns the
texts again and looks their pairs up; the stored keys prove that a number belongs to its pair.

Batches are aligned as one long text. Where a token of either side ends, one link ends; where
tokens of both do, a group.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bondlens.llm.near_copies import mixed
from bondlens.llm.tables import stored
from bondlens.llm.tokens import TokenEncoder, byte_letters

SLOTS = 1 << 16
DOCUMENTS = 500


class Vocabularies:
    """A byte-level tokenizer (A) and a piece model (B) with the bytes that their ids stand for."""

    def __init__(self, byte_tokenizer: str, piece_model: str):
        # Spark runs a task for each core; the library's own threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.encoder = TokenEncoder(byte_tokenizer, remembered_words=400_000)
        tokenizer = self.encoder.tokenizer
        tokenizer.encode_special_tokens = True
        self.pieces = SentencePieceProcessor(model_file=piece_model)
        values = {letter: byte for byte, letter in byte_letters().items()}
        entries = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        self.a = [bytes(values.get(c, 0) for c in entry or "") for entry in entries]
        self.b = [bytes.fromhex(piece[3:5]) if re.fullmatch("<0x[0-9A-F]{2}>", piece)
                  else piece.replace("▁", " ").encode()
                  for piece in map(self.pieces.id_to_piece, range(self.pieces.get_piece_size()))]
        # Ids as text with what may follow them: two kinds for A, three for B.
        self.names = ([f"{i}{mark}" for i in range(len(self.a)) for mark in ",|"]
                      + [f"{i}{mark}" for i in range(len(self.b)) for mark in ",;\n"])
        self.lengths = [np.array(list(map(len, side)), np.int64) for side in (self.a, self.b)]

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Ids of both sides as 32-bit integers; none where either doesn't spell the text after a space."""
        texts, out = [text or "" for text in texts], []
        for text, b in zip(texts, self.pieces.encode(texts, num_threads=1)):
            a = self.encoder.encode_after_space(text)
            whole = f" {text}".encode("utf-8", "surrogatepass")
            same = (text and b"".join(map(self.a.__getitem__, np.frombuffer(a, "<u4").tolist())) == whole
                    and b"".join(map(self.b.__getitem__, b)) == whole)
            out.append((a, np.array(b, "<u4").tobytes()) if same else (b"", b""))
        return out


@lru_cache(maxsize=1)
def vocabularies(byte_tokenizer: str, piece_model: str) -> Vocabularies:
    """One for each Python worker, kept from task to task."""
    return Vocabularies(byte_tokenizer, piece_model)


class Aligned:
    """Documents' ids of both sides, aligned as if they were one text."""

    def __init__(self, known: Vocabularies, a: list[bytes], b: list[bytes]):
        self.known = known
        self.ids = [np.frombuffer(b"".join(side), "<u4").astype(np.int64) for side in (a, b)]
        self.sizes = [np.array([len(own) // 4 for own in side], np.int64) for side in (a, b)]
        self.ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(known.lengths, self.ids)]
        size = int(self.ends[0][-1]) + 1 if len(self.ends[0]) else 1
        marks = np.zeros((2, size), bool)
        for side, ends in zip(marks, self.ends):
            side[ends] = True
        self.common = marks[0] & marks[1]
        at = np.flatnonzero(marks[0] | marks[1])
        first, second = (ids[(np.cumsum(side) - side)[at]] if len(at) else ids for side, ids in zip(marks, self.ids))
        self.pairs = first << 32 | second
        # Bytes, then links and groups, up to each document's end.
        ends = np.append(0, self.ends[0])[np.cumsum(self.sizes[0])]
        self.last = ends
        self.links = np.searchsorted(at, ends, side="right")
        self.groups = np.cumsum(self.common)[ends]

    def by_document(self, figures: np.ndarray) -> list[int]:
        """Sums of one figure for each link."""
        return np.diff(np.append(0, np.cumsum(figures))[self.links], prepend=0).tolist()

    def written(self) -> list[str]:
        """Each document's groups as text."""
        if not len(self.ids[0]):
            return [""] * len(self.last)
        group = np.cumsum(self.common) - self.common
        own = [group[ends] for ends in self.ends]
        count = [np.cumsum(np.bincount(g, minlength=int(group[-1]) + 1)) for g in own]
        # Within a group A's ids come first, then B's.
        place = [np.arange(len(own[0])) + np.append(0, count[1])[own[0]], np.arange(len(own[1])) + count[0][own[1]]]
        marks = [self.common[ends].astype(np.int64) for ends in self.ends]
        final = np.zeros(len(self.common), np.int64)
        final[self.last] = 1
        codes = np.empty(len(own[0]) + len(own[1]), np.int64)
        codes[place[0]] = 2 * self.ids[0] + marks[0]
        codes[place[1]] = 2 * len(self.known.a) + 3 * self.ids[1] + marks[1] + final[self.ends[1]]
        texts = iter("".join(map(self.known.names.__getitem__, codes.tolist())).split("\n"))
        return [next(texts) if size else "" for size in self.sizes[0].tolist()]


class PairIndex:
    """A minimal perfect hash: each of ``n`` distinct keys has its own number below ``n``.

    Every level gives keys a slot in twice as many; those alone in theirs stay, the others go on.
    """

    def __init__(self, keys: np.ndarray):
        self.levels, left, done = [], keys, 0
        while len(left):
            slots = self._slots(left, len(self.levels), 2 * len(left))
            alone = np.bincount(slots, minlength=2 * len(left)) == 1
            numbers = np.where(alone, np.cumsum(alone) + (done - 1), -1).astype(np.int32)
            self.levels.append(numbers)
            done, left = done + int(alone.sum()), left[~alone[slots]]
        self.keys = np.empty_like(keys)
        self.keys[self._numbers(keys)] = keys

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        with np.errstate(over="ignore"):
            return (mixed(keys.astype(np.uint64) + np.uint64(level + 1) * np.uint64(0x9E3779B97F4A7C15))
                    % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        found = np.full(len(keys), -1, np.int64)
        for level, numbers in enumerate(self.levels):
            open_ = np.flatnonzero(found < 0)
            found[open_] = numbers[self._slots(keys[open_], level, len(numbers))]
        return found

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number, or -1 for one that the index doesn't hold."""
        if not len(self.keys):
            return np.full(len(keys), -1, np.int64)
        found = self._numbers(keys)
        return np.where(self.keys[found] == keys, found, -1)


class PairCounts:
    """How often each pair is linked, and whether no other pair of its second id is linked more often."""

    def __init__(self, index: PairIndex, counts: np.ndarray):
        self.index = index
        second = index.keys & 0xFFFFFFFF
        most = np.zeros(int(second.max(initial=0)) + 1, np.int64)
        np.maximum.at(most, second, counts)
        # One more, of nothing, for pairs that the index doesn't hold.
        self.counts, self.best = np.append(counts, 0), np.append(counts == most[second], False)


def encoded(texts: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """``doc_id`` and the ids of both sides, ``a`` and ``b``, for each row of ``doc_id`` and ``text``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabularies(byte_tokenizer, piece_model)
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS):
                batch = whole.slice(at, DOCUMENTS)
                a, b = zip(*known.encode(batch.column(1).to_pylist()))
                yield pa.record_batch([batch.column(0), pa.array(a, pa.binary()), pa.array(b, pa.binary())],
                                      names=["doc_id", "a", "b"])

    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, a binary, b binary")


def linked_pairs(tokens: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """``pair`` (first id shifted by 32 bits, second id) and ``links``, added up for each task at least once."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, found, held = vocabularies(byte_tokenizer, piece_model), [], 0

        def merged():
            pairs, place = np.unique(np.concatenate([p for p, _ in found]), return_inverse=True)
            links = np.zeros(len(pairs), np.int64)
            np.add.at(links, place, np.concatenate([n for _, n in found]))
            return pairs, links

        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS):
                batch = whole.slice(at, DOCUMENTS)
                own = np.unique(Aligned(known, *(c.to_pylist() for c in batch.columns)).pairs, return_counts=True)
                found.append(own)
                held += len(own[0])
                if held > 2_000_000:
                    found = [merged()]
                    held = len(found[0][0])
                    if held > 1_000_000:
                        yield pa.record_batch(list(map(pa.array, found.pop())), names=["pair", "links"])
                        held = 0
        if found:
            yield pa.record_batch(list(map(pa.array, merged())), names=["pair", "links"])

    return tokens.select("a", "b").mapInArrow(count, "pair long, links long")


def _count_vectors(pairs: DataFrame, index) -> DataFrame:
    """Each task's links as a vector by pair number, in blocks of ``SLOTS`` numbers."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        counts = np.zeros(-(-len(own.keys) // SLOTS) * SLOTS + 1, np.int64)
        for batch in batches:
            np.add.at(counts, own.find(batch.column(0).to_numpy()), batch.column(1).to_numpy())
        # The last entry took the pairs of other indexes.
        blocks = [(n, counts[at:at + SLOTS]) for n, at in enumerate(range(0, len(counts) - 1, SLOTS))]
        blocks = [(n, block.tobytes()) for n, block in blocks if block.any()]
        yield pa.record_batch([pa.array([n for n, _ in blocks], pa.int32()),
                               pa.array([TaskContext.get().partitionId()] * len(blocks), pa.int32()),
                               pa.array([data for _, data in blocks], pa.binary())], names=["block", "part", "counts"])

    return pairs.mapInArrow(fill, "block int, part int, counts binary")


def _add_up(vectors: DataFrame, parts: int) -> DataFrame:
    """Vectors of the same block added up, ``parts`` sums for each; a task holds one vector at a time."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row():
            return pa.record_batch([pa.array([key[0]], pa.int32()), pa.array([key[1]], pa.int32()),
                                    pa.array([total.tobytes()], pa.binary())], names=["block", "part", "counts"])

        key, total = None, None
        for batch in batches:
            for block, part, counts in zip(*batch.columns):
                own = block.as_py(), part.as_py()
                if own != key:
                    if key:
                        yield row()
                    key, total = own, np.zeros(SLOTS, np.int64)
                total += np.frombuffer(counts.as_py(), np.int64)
        if key:
            yield row()

    return (vectors.withColumn("part", F.col("part") % parts).repartition("block", "part")
            .sortWithinPartitions("block", "part").mapInArrow(add, "block int, part int, counts binary"))


def count_pairs(pairs: DataFrame, keys: np.ndarray) -> PairCounts:
    """Corpus-wide links of the pairs ``keys``, added up from the tasks' own."""
    index = PairIndex(np.sort(keys))
    counts = np.zeros(-(-len(keys) // SLOTS) * SLOTS, np.int64)
    shared = pairs.sparkSession.sparkContext.broadcast(index)
    for row in _add_up(_add_up(_count_vectors(pairs, shared), 16), 1).toLocalIterator():
        counts[row["block"] * SLOTS:(row["block"] + 1) * SLOTS] = np.frombuffer(row["counts"], np.int64)
    shared.destroy()
    return PairCounts(index, counts[:len(keys)])


def align_tokenizers(documents: DataFrame, byte_tokenizer: str, piece_model: str, id_column: str = "doc_id",
                     text_column: str = "text", most_pairs: int = 4_000_000) -> DataFrame:
    """One row for each document: how the tokens A of a byte-level vocabulary and B of a piece model align.

    Both encode the text after a space, without special tokens. Where tokens of both end at the
    same byte a group ends. ``groups`` lists them as ``a1,a2|b1;a3|b2,b3``; ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links`` count tokens, groups and overlapping pairs. Over the whole corpus
    each pair of ids has a count of links: ``count_sum`` adds those of the text's links, and
    ``n_best`` counts links that no other pair of their B id exceeds. Null and empty texts, and those
    that either side's tokens don't spell, have no tokens. Repeated rows count each time.

    The counts of ``most_pairs`` pairs are sent to the executors at once. A corpus with more is
    looked up in rounds, each for some of the B ids.
    """
    files = byte_tokenizer, piece_model
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    rows = stored(encoded(rows, *files), "token-ids")
    pairs = stored(linked_pairs(rows, *files), "token-pairs")
    distinct = stored(pairs.select("pair").distinct(), "distinct-pairs")
    rounds = 1 + distinct.count() // most_pairs
    second = F.col("pair").bitwiseAND(0xFFFFFFFF)
    rows = rows.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for n in range(rounds):
        keys = distinct.where(second % rounds == n).toArrow().column(0).to_numpy()
        counts = rows.sparkSession.sparkContext.broadcast(count_pairs(pairs, keys))
        if n < rounds - 1:
            rows = stored(_look_up(rows, counts, *files, last=False), "aligned")
            counts.destroy()
    return _look_up(rows, counts, *files, last=True).withColumnRenamed("doc_id", id_column)


def _look_up(rows: DataFrame, counts, byte_tokenizer: str, piece_model: str, last: bool) -> DataFrame:
    """``rows`` with ``n_best`` and ``count_sum`` grown by the pairs that ``counts`` holds; at the ``last``
    round with the alignment in place of the ids."""
    sums = ["n_best", "count_sum"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, table = vocabularies(byte_tokenizer, piece_model), counts.value
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS):
                batch = whole.slice(at, DOCUMENTS)
                aligned = Aligned(known, batch.column(1).to_pylist(), batch.column(2).to_pylist())
                place = table.index.find(aligned.pairs)
                own = [pa.array(np.array(aligned.by_document(figures[place]), np.int64) + batch.column(3 + n).to_numpy())
                       for n, figures in enumerate((table.best, table.counts))]
                if not last:
                    yield pa.record_batch([*batch.columns[:3], *own], names=["doc_id", "a", "b", *sums])
                    continue
                figures = [*aligned.sizes, np.diff(aligned.groups, prepend=0), np.diff(aligned.links, prepend=0)]
                yield pa.record_batch(
                    [batch.column(0), *[pa.array(f, pa.int64()) for f in figures], *own,
                     pa.array(aligned.written(), pa.string())],
                    names=["doc_id", "n_a", "n_b", "n_groups", "n_links", *sums, "groups"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(measure, f"doc_id {kind}, " + (
        "n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string" if last
        else "a binary, b binary, n_best long, count_sum long"))
