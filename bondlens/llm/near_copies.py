"""Near copies: texts whose sets of five-word strings have a Jaccard similarity of 0.8 or more.

A chosen-path join. In every run each text picks a few of its word strings by a hash
that all texts share, so that similar texts tend to pick the same ones; texts that
picked the same string meet in a bucket. Small buckets are compared pair by pair.
In large ones the texts pick again, which parts those that share only a common
passage. Runs are repeated until similar pairs are missed about once in a thousand.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlens.llm.contamination import words_of
from bondlens.llm.groups import connected_groups
from bondlens.llm.tables import broadcast_if_small, cut, stored

TILE = 1024


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values with every bit of the input spread over all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted 32-bit hashes of the distinct strings of ``words`` words; a shorter text is one string."""
    own = np.fromiter(map(zlib.crc32, words_of(text)), np.uint64)
    if not len(own):
        return np.empty(0, np.uint32)
    size = min(words, len(own))
    total = np.zeros(len(own) - size + 1, np.uint64)
    for n in range(size):
        total = mixed(total + own[n:n + len(total)] + np.uint64(n + 1))
    return np.unique((total >> np.uint64(32)).astype(np.uint32))


def chosen(strings: np.ndarray, path: int, picks: float) -> np.ndarray:
    """Buckets below ``path`` that a text goes to: about ``picks``, one for each string it picks."""
    hashes = mixed(strings.astype(np.uint64) + np.uint64(path & (1 << 64) - 1) * np.uint64(0x9E3779B97F4A7C15))
    if picks < len(strings):
        hashes = hashes[hashes < np.uint64(int(picks / len(strings) * 2 ** 64))]
    return mixed(hashes + np.uint64(1)).view(np.int64)


def profile(strings: np.ndarray) -> bytes:
    """How many of a text's strings lie in each of 64 equal ranges of hashes, at most 255."""
    return np.minimum(np.bincount(strings >> np.uint32(26), minlength=64), 255).astype(np.uint8).tobytes()


def text_sets(documents: DataFrame, id_column: str, text_column: str, runs: int, picks: float) -> DataFrame:
    """A row for each document with its word strings and first buckets; ``row`` tells rows apart."""
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                sets = [shingles(text) for text in batch.column(1).to_pylist()]
                with np.errstate(over="ignore"):
                    keys = [np.concatenate([chosen(s, run + 1, picks) for run in range(runs)]) if len(s)
                            else np.empty(0, np.int64) for s in sets]
                ids = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True)
                       for s in sets]
                yield pa.record_batch(
                    [batch.column(0), pa.array(range(row, row + len(sets)), pa.int64()),
                     pa.array(ids, pa.int64()), pa.array(map(len, sets), pa.int32()),
                     pa.array([s.tobytes() for s in sets], pa.binary()),
                     pa.array(map(profile, sets), pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                    names=["doc_id", "row", "set_id", "size", "strings", "profile", "keys"])
                row += len(sets)

    return rows.mapInArrow(
        read, f"doc_id {kind}, row long, set_id long, size int, strings binary, profile binary, keys array<long>")


def _met(rows: DataFrame) -> DataFrame:
    """``rows(row, key, parent)`` with the size of their bucket, without those alone in one."""
    sizes = rows.groupBy("key").agg(F.count(F.lit(1)).alias("met")).where("met > 1")
    return cut(rows.join(sizes, "key").select("row", "key", "parent", "met"))


def _leaves(sets: DataFrame, first: DataFrame, small: int, levels: int, picks: float) -> DataFrame:
    """Buckets to compare: small ones, and large ones that picking again does not part."""
    met, leaves = _met(first), []
    for _ in range(levels):
        # Where most of a bucket met again, its texts are copies of each other.
        again = (F.col("met") > small) & (2 * F.col("met") <= F.col("parent"))
        leaves.append(met.where(~again))
        large = met.where(again).groupBy("row").agg(F.collect_list(F.struct("key", "met")).alias("paths"))
        if large.isEmpty():
            return _union(leaves)

        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows, keys, parents = [], [], []
                for row, strings, paths in zip(*(c.to_pylist() for c in batch.columns)):
                    own = np.frombuffer(strings, np.uint32)
                    for path in paths:
                        with np.errstate(over="ignore"):
                            below = chosen(own, path["key"], picks).tolist()
                        rows += [row] * len(below)
                        keys += below
                        parents += [path["met"]] * len(below)
                yield pa.record_batch([pa.array(rows, pa.int64()), pa.array(keys, pa.int64()),
                                       pa.array(parents, pa.int64())], names=["row", "key", "parent"])

        met = _met(sets.select("row", "strings").join(broadcast_if_small(cut(large), 150), "row")
                   .select("row", "strings", "paths").mapInArrow(pick, "row long, key long, parent long"))
    return _union([*leaves, met])


def _without_spare(leaves: DataFrame) -> DataFrame:
    """``leaves`` without buckets whose texts all meet in another one too, where they are compared anyway.

    Near copies pick many of the same strings, so most of their buckets hold the same texts. A
    bucket only gives way to a larger one, or to an equal one with a larger key, never in a circle.
    """
    paths = leaves.groupBy("row").agg(F.collect_list(F.struct("met", "key")).alias("paths"))
    buckets = (paths.select("row", F.array_max("paths")["key"].alias("top"), F.explode("paths.key").alias("key"))
               .groupBy("key").agg(F.min("top").alias("low"), F.max("top").alias("high"),
                                   F.count(F.lit(1)).alias("texts"), F.bit_xor(F.xxhash64("row")).alias("members")))
    needed = (buckets.where("low <> high or key = low").groupBy("texts", "members").agg(F.max("key").alias("key"))
              .select("key"))
    return leaves.join(broadcast_if_small(cut(needed), 50), "key", "left_semi")


def may_be_similar(profiles: list[bytes], sizes: list[int], least: float) -> np.ndarray:
    """Whether each text has another one to which its similarity can be ``least`` or more.

    Strings that two texts share lie in the same ranges, so half of what their profiles differ
    by is missing from what they could share at most.
    """
    counts = np.frombuffer(b"".join(profiles), np.uint8).reshape(-1, 64).astype(np.int16)
    size, found = np.array(sizes, np.int64), np.zeros(len(sizes), bool)
    for n in range(len(sizes)):
        both = size + size[n]
        fits = both - np.abs(counts - counts[n]).sum(1) >= 2 * least / (1 + least) * both - 1e-3
        fits[n] = False
        found[n] = fits.any()
    return found


def _comparable(sets: DataFrame, leaves: DataFrame, least: float) -> DataFrame:
    """``leaves(row, key, met)`` without texts to which none in their bucket can be similar.

    Profiles are much smaller than the texts' strings, which then are only sent where they are needed.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out = []
        for _, bucket in groupby(rows, key=lambda r: r[0]):
            bucket = list(bucket)
            found = may_be_similar([r[4] for r in bucket], [r[3] for r in bucket], least)
            out += [bucket[n][:3] for n in np.flatnonzero(found)]
            if len(out) > 50_000:
                yield pa.record_batch(list(map(pa.array, zip(*out))), names=["key", "row", "met"])
                out = []
        if out:
            yield pa.record_batch(list(map(pa.array, zip(*out))), names=["key", "row", "met"])

    profiles = (sets.select("row", "size", "profile")
                .join(broadcast_if_small(leaves.where(F.col("met") <= TILE), 50), "row")
                .select("key", "row", "met", "size", "profile"))
    kept = (profiles.repartition("key").sortWithinPartitions("key")
            .mapInArrow(keep, "key long, row long, met long").select("row", "key", "met"))
    return kept.union(leaves.where(F.col("met") > TILE).select("row", "key", "met"))


def _union(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.union(part)
    return whole


def similar_pairs(sets: list[np.ndarray], least: float) -> Iterator[tuple[int, int]]:
    """Positions of pairs of sets with a Jaccard similarity of ``least`` or more."""
    order = sorted(range(len(sets)), key=lambda n: len(sets[n]))
    sizes = np.array([len(sets[n]) for n in order])
    if len(sets) <= 24:
        known: dict[int, set] = {}
        for a in range(len(order)):
            for b in range(a + 1, len(order)):
                if sizes[a] < least * sizes[b]:
                    break
                one, two = (known.get(n) or known.setdefault(n, set(sets[order[n]].tolist())) for n in (a, b))
                common = len(one & two)
                if common >= least * (len(one) + len(two) - common):
                    yield order[a], order[b]
        return
    strings, place = np.unique(np.concatenate([sets[n] for n in order]), return_inverse=True)
    owner = np.repeat(np.arange(len(order)), sizes)
    shared = np.bincount(place) > 1
    place, owner = (np.cumsum(shared) - 1)[place[shared[place]]], owner[shared[place]]
    common = np.zeros((len(order), len(order)), np.float32)
    by_place = np.argsort(place, kind="stable")
    place, owner = place[by_place], owner[by_place]
    for begin in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(place, [begin, begin + 4096]))
        held = np.zeros((len(order), 4096), np.float32)
        held[owner[part], place[part] - begin] = 1
        common += held @ held.T
    pairs = np.triu(common >= least * (sizes[:, None] + sizes[None, :] - common), 1)
    for a, b in zip(*np.nonzero(pairs)):
        yield order[a], order[b]


def _compare(least: float):
    """Links found in each bucket: for every text how many, and the smallest row that they tie it to there."""

    def links(key: int, tiles: tuple[int, int], rows: list[dict]) -> Iterator[tuple[int, int, int]]:
        counts, lower = {}, {}

        def lowest(row: int) -> int:
            while lower.setdefault(row, row) != row:
                lower[row] = row = lower[lower[row]]
            return row

        for a, b in similar_pairs([np.frombuffer(r["strings"], np.uint32) for r in rows], least):
            one, two = rows[a], rows[b]
            # Across two tiles only pairs of both; a pair that meets in several buckets counts in one.
            if tiles[0] != tiles[1] and one["tile"] == two["tile"]:
                continue
            if min(set(one["keys"]) & set(two["keys"])) != key:
                continue
            for own, other in ((one, two), (two, one)):
                counts[own["row"]] = counts.get(own["row"], 0) + other["copies"]
            low, high = sorted((lowest(one["row"]), lowest(two["row"])))
            lower[high] = low
        return ((row, count, lowest(row)) for row, count in counts.items())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for at in range(0, batch.num_rows, 500)
                for row in batch.slice(at, 500).to_pylist())
        out = []
        for (key, a, b), bucket in groupby(rows, key=lambda r: (r["key"], r["a"], r["b"])):
            out += links(key, (a, b), list(bucket))
            if len(out) > 50_000:
                yield pa.record_batch(list(map(pa.array, zip(*out))), names=["row", "links", "low"])
                out = []
        if out:
            yield pa.record_batch(list(map(pa.array, zip(*out))), names=["row", "links", "low"])

    return compare


def mark_near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     least: float = 0.8, runs: int = 5, picks: float = 2.0, small: int = 128,
                     levels: int = 4) -> DataFrame:
    """One row for each document: its id, ``group_id``, ``copy_id`` and ``n_links``.

    ``copy_id`` is the smallest id among documents with the same word strings, ``group_id``
    the smallest id among all that links tie together, directly or through others, and
    ``n_links`` counts the other documents with a similarity of ``least`` or more. Null
    ids are never chosen while a group has another. Documents without words link to
    nothing and name themselves. Repeated rows are copies of each other.

    A pair at exactly the least similarity of 0.8 is missed with a chance of about
    ``exp(-0.8 * runs * picks)``, 0.0003; closer pairs less often.
    """
    sets = stored(text_sets(documents, id_column, text_column, runs, picks), "text-sets")
    classes = cut(sets.where("size > 0").groupBy("set_id").agg(
        F.min("row").alias("row"), F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("copy_id")))
    # Any number stands for the size of the whole table, from which the first buckets came.
    first = (sets.select("row", F.explode("keys").alias("key")).join(classes.select("row"), "row", "left_semi")
             .withColumn("parent", F.lit(1 << 62)))
    tiles = F.ceil(F.col("met") / TILE).cast("int")
    leaves = cut(_leaves(sets, first, small, levels, picks).dropDuplicates(["row", "key"]).select("row", "key", "met"))
    leaves = _comparable(sets, cut(_without_spare(leaves)), least).select(
        "row", F.struct("key", tiles.alias("tiles")).alias("leaf"))
    meeting = cut(leaves.groupBy("row").agg(F.collect_list("leaf").alias("leaves"))
                  .join(classes.select("row", "copies"), "row"))
    # A bucket of many texts is compared in tiles: each text meets those of every tile once.
    spread = (sets.select("row", "strings").join(broadcast_if_small(meeting, 200), "row")
              .select("row", "strings", "copies", F.col("leaves.key").alias("keys"), F.explode("leaves").alias("leaf"))
              .withColumn("tile", F.pmod(F.xxhash64("row"), F.col("leaf.tiles")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("leaf.tiles") - 1)))
              .select("row", "strings", "copies", "keys", "tile", F.col("leaf.key").alias("key"),
                      F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b")))
    found = cut(spread.repartition("key", "a", "b").sortWithinPartitions("key", "a", "b")
                .mapInArrow(_compare(least), "row long, links long, low long"))
    groups = connected_groups(found.select(F.col("row").alias("a"), F.col("low").alias("b")))
    links = found.groupBy("row").agg(F.sum("links").alias("links"))
    named = (classes.join(links, "row", "left").join(groups.withColumnRenamed("node", "row"), "row", "left")
             .withColumn("label", F.coalesce("label", "row")))
    lowest = named.groupBy("label").agg(F.min("copy_id").alias("group_id"))
    classes = cut(named.join(lowest, "label").select(
        "set_id", "group_id", "copy_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    marked = sets.select("doc_id", "set_id", "size").join(classes, "set_id", "left")
    alone = F.col("size") == 0
    return marked.select(
        F.col("doc_id").alias(id_column), F.when(alone, F.col("doc_id")).otherwise(F.col("group_id")).alias("group_id"),
        F.when(alone, F.col("doc_id")).otherwise(F.col("copy_id")).alias("copy_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def drop_near_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     **options) -> DataFrame:
    """``documents`` with one row of every group of near copies, the one with the smallest id.

    Rows without any link all stay, whatever their ids, and so do all rows that repeat the smallest id.
    """
    marked = mark_near_copies(documents, id_column, text_column, **options)
    dropped = cut(marked.where(f"n_links > 0 and not (`{id_column}` <=> group_id)")
                  .select(F.col(id_column).alias("_dropped")).distinct())
    kept = documents.join(broadcast_if_small(dropped, 50), F.col(id_column).eqNullSafe(F.col("_dropped")), "left_anti")
    return kept
