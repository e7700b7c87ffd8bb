"""Packing tokenised documents into training sequences of one length.

Every document is encoded once; documents longer than a sequence are cut. The
plan needs only how many pieces there are of each length, so it is as small for
a large corpus as for a small one: patterns of up to three lengths that fill a
sequence exactly are given repeat counts by non-negative least squares, and what
the rounded counts leave over is placed by best fit. The plan says which piece,
counted within its length, goes where; Spark then looks every piece up in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bondlens.llm.tables import broadcast_if_small, cut, stored
from bondlens.llm.tokens import SharedEncoder

PIECE_SCHEMA = "piece int, start long, length long, tokens binary, task int, nth long"
PLACE = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])


def tokenised_pieces(documents: DataFrame, tokenizer: str, length: int, end_id: int,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's ids and ``end_id``, in pieces of at most ``length`` ids.

    Only longer documents are cut, and only their first piece may be shorter than
    ``length``. ``nth`` counts the pieces of one length within one task.
    """
    rows = documents.select(F.col(id_column), F.col(text_column).cast("string").alias("_text"))
    id_type = rows.schema[0].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()
    size = 4 * length
    shared = documents.sparkSession.sparkContext.broadcast(SharedEncoder(tokenizer))

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = shared.value.encoder.encode, TaskContext.get().partitionId()
        seen = np.zeros(length + 1, np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                source, piece, start, ids, nth = [], [], [], [], []
                for row, text in enumerate(batch.column(1).to_pylist()):
                    tokens = encode(text) + end
                    begin, stop, number = 0, len(tokens) % size or size, 0
                    while begin < len(tokens):
                        part = tokens[begin:stop]
                        source.append(row)
                        piece.append(number)
                        start.append(begin // 4)
                        ids.append(part)
                        nth.append(seen[len(part) // 4])
                        seen[len(part) // 4] += 1
                        begin, stop, number = stop, stop + size, number + 1
                yield pa.record_batch(
                    [batch.column(0).take(pa.array(source, pa.int64())), pa.array(piece, pa.int32()),
                     pa.array(start, pa.int64()), pa.array([len(t) // 4 for t in ids], pa.int64()),
                     pa.array(ids, pa.binary()), pa.array([task] * len(ids), pa.int32()),
                     pa.array(nth, pa.int64())],
                    names=[id_column, "piece", "start", "length", "tokens", "task", "nth"])

    return rows.mapInArrow(encode_all, f"`{id_column}` {id_type}, {PIECE_SCHEMA}")


def filling_patterns(counts: np.ndarray) -> np.ndarray:
    """Rows of up to three lengths, zero-padded, that occur and add up to a whole sequence."""
    full = len(counts) - 1
    present = np.flatnonzero(counts)
    patterns = [np.array([[full, 0, 0]])] if counts[full] else []
    pairs = present[(present <= full - present) & (counts[full - present] > 0) & (present < full)]
    patterns.append(np.stack([full - pairs, pairs, 0 * pairs], 1))
    for small in present[present <= full // 3]:
        middle = present[(present >= small) & (2 * present <= full - small)]
        middle = middle[counts[full - small - middle] > 0]
        patterns.append(np.stack([full - small - middle, middle, small + 0 * middle], 1))
    return np.concatenate(patterns)


def repeat_counts(patterns: np.ndarray, counts: np.ndarray, sweeps: int = 4) -> np.ndarray:
    """Non-negative least squares by coordinate descent: repeats of each pattern.

    Minimises the squared difference between the pieces of each length that the
    repeated patterns use and those that there are.
    """
    left = counts.astype(float).tolist()
    left[0] = 0.0
    repeats = [0.0] * len(patterns)
    rows = patterns.tolist()
    for _ in range(sweeps):
        for n, (a, b, c) in enumerate(rows):
            uses = [length for length in (a, b, c) if length]
            # A length that a pattern uses twice weighs four times in the square.
            weight = sum(uses.count(length) for length in uses)
            step = max(sum(left[length] for length in uses) / weight, -repeats[n])
            if step:
                repeats[n] += step
                for length in uses:
                    left[length] -= step
    return np.array(repeats)


class Plan:
    """Runs of pieces of one length: pieces ``first`` on go to sequences ``sequence`` on."""

    def __init__(self, counts: np.ndarray, share: float = 1.0):
        """``share`` scales the repeats of patterns down, leaving more to best fit."""
        self.full = len(counts) - 1
        self.share = share
        self.used = np.zeros(len(counts), np.int64)
        self.sequences = 0
        self.runs: list[tuple[int, int, int, int]] = []
        self.counts = counts
        self._patterns()
        self._best_fit()
        length, first, sequence, offset = np.array(sorted(self.runs), np.int64).reshape(-1, 4).T
        self.key, self.first, self.sequence, self.offset = (length << 48) + first, first, sequence, offset

    def _place(self, length: int, count: int, sequence: int, offset: int) -> None:
        self.runs.append((length, int(self.used[length]), sequence, offset))
        self.used[length] += count

    def _patterns(self) -> None:
        patterns = filling_patterns(self.counts)
        repeats = np.rint(self.share * repeat_counts(patterns, self.counts)).astype(np.int64)
        for n in np.argsort(-repeats, kind="stable"):
            if not repeats[n]:
                break
            lengths = [int(length) for length in patterns[n] if length]
            count = min(int(repeats[n]), *((self.counts[x] - self.used[x]) // lengths.count(x)
                                           for x in lengths), 1 << 62)
            if count > 0:
                offset = 0
                for length in lengths:
                    self._place(length, int(count), self.sequences, offset)
                    offset += length
                self.sequences += int(count)

    def _best_fit(self) -> None:
        """Longest first, each into the fullest open sequence that has room; many at a time."""
        room: list[list[tuple[int, int]]] = [[] for _ in range(self.full + 1)]
        for length in range(self.full, 0, -1):
            left = int(self.counts[length] - self.used[length])
            for space in range(length, self.full):
                while left and room[space]:
                    sequence, count = room[space].pop()
                    # A sequence that has taken a piece is the fullest, so it takes all that it has room for.
                    taken = min(space // length, left)
                    filled = min(left // taken, count)
                    for n in range(taken):
                        self._place(length, filled, sequence, self.full - space + n * length)
                    if filled < count:
                        room[space].append((sequence + filled, count - filled))
                    room[space - taken * length].append((sequence, filled))
                    left -= taken * filled
                if not left:
                    break
            each = self.full // length
            while left:
                taken = min(each, left)
                count = left // taken
                for n in range(taken):
                    self._place(length, count, self.sequences, n * length)
                room[self.full - taken * length].append((self.sequences, count))
                self.sequences += count
                left -= taken * count

    def find(self, length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = np.searchsorted(self.key, (length.to_numpy() << 48) + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": self.sequence[run] + rank.to_numpy() - self.first[run],
                             "offset": self.offset[run]})


def plan_sequences(counts: np.ndarray, waste: float = 0.003) -> Plan:
    """The plan for ``counts[length]`` pieces of each length that needs the fewest sequences.

    Patterns can use up short pieces that long ones need as fillers. Where the first plan
    leaves more than ``waste`` of its sequences empty, plans with fewer repeats are tried.
    """
    plan = Plan(counts)
    if plan.sequences * (1 - waste) * plan.full > (counts * np.arange(len(counts))).sum():
        plan = min([plan, *(Plan(counts, share) for share in (0.5, 0.0))], key=lambda p: p.sequences)
    return plan


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every piece of every document with its ids and its place in a sequence.

    ``tokenizer`` is the path of a vocabulary file. Returns the id column, ``piece``,
    ``start`` (ids of the document before it), ``length``, ``tokens`` (little-endian
    unsigned 32-bit ids), ``sequence_id`` and ``offset``. A null or empty text is one
    piece that holds ``end_id`` alone. Repeated rows are packed as often as they occur.
    Other columns are not read.
    """
    pieces = stored(tokenised_pieces(documents, tokenizer, length, end_id, id_column, text_column),
                    "pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = cut(by_task.select("length", "task", F.coalesce(F.sum("pieces").over(before), F.lit(0))
                                 .alias("before")))
    # One row for each length that occurs: at most ``length`` rows reach the driver.
    histogram = np.zeros(length + 1, np.int64)
    for size, count in pieces.groupBy("length").count().collect():
        histogram[size] = count
    plan = pieces.sparkSession.sparkContext.broadcast(plan_sequences(histogram))

    @F.pandas_udf(PLACE)
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        return plan.value.find(size, rank)

    ranked = pieces.join(broadcast_if_small(by_task, 50), ["length", "task"])
    return (ranked.withColumn("_place", place("length", F.col("nth") + F.col("before")))
            .select(id_column, "piece", "start", "length", "tokens", "_place.sequence_id",
                    "_place.offset"))
