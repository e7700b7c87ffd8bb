"""Token ids in compressed files: a range asymmetric numeral system over whole corpora.

Documents are sorted by id into files. A file holds segments; a segment holds one
table of id frequencies and the blocks coded with it. Every block can be decoded
alone: it names the token it starts at and its documents' lengths, and carries a
checksum of its ids. Within a block the ids are dealt to interleaved coders, so
that one array operation codes an id of each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlens.llm.tables import broadcast_if_small, cut
from bondlens.llm.tokens import SharedEncoder

SCALE_BITS = 20
LOWEST = np.uint64(1 << 31)
WORD = np.uint64(32)
CODERS = 2048


class ChecksumError(ValueError):
    """A block's ids are not those that were written."""


class Frequencies:
    """Shares of a segment's distinct ids in 2**20, each at least one."""

    def __init__(self, ids: np.ndarray, shares: np.ndarray):
        self.ids, self.shares = ids, shares.astype(np.uint64)
        self.starts = np.cumsum(self.shares) - self.shares
        self.place = np.zeros(int(ids.max(initial=0)) + 1, np.int32)
        self.place[ids] = np.arange(len(ids))

    @classmethod
    def of(cls, tokens: np.ndarray) -> "Frequencies":
        counts = np.bincount(tokens)
        ids = np.flatnonzero(counts)
        spare = (1 << SCALE_BITS) - len(ids)
        if spare < 0:
            raise ValueError(f"at most {1 << SCALE_BITS} distinct ids can share a table")
        shares = 1 + counts[ids] * spare // len(tokens)
        shares[np.argmax(shares)] += (1 << SCALE_BITS) - shares.sum()
        return cls(ids.astype(np.uint32), shares)

    def encode(self, tokens: np.ndarray) -> bytes:
        """The coders' final states, then the 32-bit words that they gave out."""
        place = self.place[tokens]
        shares, starts = self.shares[place], self.starts[place]
        coders = min(CODERS, len(tokens))
        state = np.full(coders, LOWEST, np.uint64)
        scale, limit = np.uint64(SCALE_BITS), np.uint64(63 - SCALE_BITS)
        words = []
        for row in range((len(tokens) - 1) // coders * coders, -1, -coders):
            share, start = shares[row:row + coders], starts[row:row + coders]
            active = state[:len(share)]
            full = active >= share << limit
            if full.any():
                words.append(active[full].astype(np.uint32))
                active[full] >>= WORD
            whole = active // share
            active[:] = (whole << scale) + (active - whole * share) + start
        return b"".join([state.astype("<u8").tobytes(), *(w.astype("<u4").tobytes() for w in words[::-1])])

    def decode(self, data: bytes, count: int, slots: np.ndarray) -> np.ndarray:
        """``count`` ids; ``slots`` is ``self.slots()``, shared by a segment's blocks."""
        coders = min(CODERS, count)
        state = np.frombuffer(data, "<u8", coders).astype(np.uint64)
        words = np.frombuffer(data, "<u4", offset=8 * coders).astype(np.uint64)
        place = np.empty(count, np.int64)
        mask, scale, at = np.uint64((1 << SCALE_BITS) - 1), np.uint64(SCALE_BITS), 0
        for row in range(0, count, coders):
            active = state[:count - row]
            low = active & mask
            own = place[row:row + coders] = slots[low]
            active[:] = self.shares[own] * (active >> scale) + low - self.starts[own]
            empty = np.flatnonzero(active < LOWEST)
            if len(empty):
                active[empty] = active[empty] << WORD | words[at:at + len(empty)]
                at += len(empty)
        return self.ids[place]

    def slots(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ids), dtype=np.int32), self.shares.astype(np.int64))


def write_archive(documents: DataFrame, path: str, tokenizer: str, end_id: int = 1,
                  id_column: str = "doc_id", text_column: str = "text",
                  block_tokens: int = 1 << 19, segment_tokens: int = 1 << 22) -> None:
    """Encode every text, add ``end_id`` and write the ids in ascending id order.

    Blocks hold whole documents, at least ``block_tokens`` ids but for a segment's last;
    segments close at ``segment_tokens`` ids, which bounds what a task holds unless one
    document is longer. Null and empty texts hold ``end_id`` alone. Null ids come first;
    equal ids are ordered by their texts. Fails if ``path`` exists.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"),
                            F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType
    end = np.array([end_id], "<u4").tobytes()
    shared = documents.sparkSession.sparkContext.broadcast(SharedEncoder(tokenizer))
    block = pa.struct([("first_token", pa.int64()), ("lengths", pa.list_(pa.int64())),
                       ("crc32", pa.int64()), ("data", pa.binary())])

    def segment(task: int, number: int, first: int, ids: list, id_type: pa.DataType, tokens: list[bytes]) -> pa.RecordBatch:
        table = Frequencies.of(np.frombuffer(b"".join(tokens), "<u4"))
        blocks, begin = [], 0
        while begin < len(tokens):
            stop, size = begin, 0
            while stop < len(tokens) and size < block_tokens:
                size += len(tokens[stop]) // 4
                stop += 1
            data = b"".join(tokens[begin:stop])
            blocks.append({"first_token": first, "lengths": [len(t) // 4 for t in tokens[begin:stop]],
                           "crc32": zlib.crc32(data), "data": table.encode(np.frombuffer(data, "<u4"))})
            first, begin = first + size, stop
        return pa.record_batch(
            [pa.array([task], pa.int32()), pa.array([number], pa.int32()),
             pa.array([sum(map(len, tokens)) // 4], pa.int64()), pa.array([ids], pa.list_(id_type)),
             pa.array([table.ids.astype("<u4").tobytes()], pa.binary()),
             pa.array([table.shares.astype("<u4").tobytes()], pa.binary()),
             pa.array([blocks], pa.list_(block))],
            names=["file", "segment", "n_tokens", "doc_ids", "ids", "shares", "blocks"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, known = TaskContext.get().partitionId(), shared.value.encoder.encode
        number = first = size = 0
        ids, tokens = [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                tokens.append(known(text.as_py()) + end)
                size += len(tokens[-1]) // 4
                if size >= segment_tokens:
                    yield segment(task, number, first, ids, batch.column(0).type, tokens)
                    number, first, size, ids, tokens = number + 1, first + size, 0, [], []
        if tokens:
            yield segment(task, number, first, ids, batch.column(0).type, tokens)

    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(
        encode, f"file int, segment int, n_tokens long, doc_ids array<{kind.simpleString()}>, "
                "ids binary, shares binary, blocks array<struct<first_token: long, "
                "lengths: array<long>, crc32: long, data: binary>>")
     .write.option("compression", "uncompressed").option("parquet.block.size", 8 << 20).parquet(path))


def read_archive(spark, path: str) -> DataFrame:
    """Every document of an archive: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``tokens`` (little-endian unsigned 32-bit ids). Raises ``ChecksumError``
    for a damaged block."""
    files = spark.read.parquet(path)
    kind = files.schema["doc_ids"].dataType.elementType.simpleString()
    # One row for each file: as many as the writing job had tasks.
    totals = files.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    bases = cut(totals.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                file, doc_ids, ids, shares, blocks = (batch.column(n)[row] for n in range(5))
                table = Frequencies(np.frombuffer(ids.as_py(), "<u4"), np.frombuffer(shares.as_py(), "<u4"))
                slots, done, doc_ids = table.slots(), 0, doc_ids.values
                for block in blocks:
                    lengths = np.array(block["lengths"].as_py(), np.int64)
                    tokens = table.decode(block["data"].as_py(), int(lengths.sum()), slots)
                    data = tokens.astype("<u4").tobytes()
                    if zlib.crc32(data) != block["crc32"].as_py():
                        raise ChecksumError(f"file {file}: the block at {block['first_token']} is damaged")
                    stops = np.cumsum(lengths)
                    begins = stops - lengths
                    yield pa.record_batch(
                        [pa.array([file.as_py()] * len(lengths), pa.int32()),
                         doc_ids.slice(done, len(lengths)),
                         pa.array(block["first_token"].as_py() + begins), pa.array(lengths),
                         pa.array([data[4 * a:4 * b] for a, b in zip(begins, stops)], pa.binary())],
                        names=["file", "doc_id", "at", "n_tokens", "tokens"])
                    done += len(lengths)

    documents = files.select("file", "doc_ids", "ids", "shares", "blocks").mapInArrow(
        decode, f"file int, doc_id {kind}, at long, n_tokens long, tokens binary")
    return documents.join(broadcast_if_small(bases, 50), "file").select(
        "doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "tokens")
