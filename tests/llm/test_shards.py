"""Shards against prefix sums added up in plain Python."""

import random

from pyspark.sql import functions as F

from bondlens.llm.shards import assign_shards, text_bytes, write_shards
from tests.llm.rows import documents, odd_texts


def expected(sizes, shards):
    """Shard and slot of rows in order."""
    total, before, count, out = sum(sizes), 0, {}, []
    for size in sizes:
        shard = min(shards - 1, (2 * before + size) * shards // (2 * total))
        out.append((shard, count.get(shard, 0)))
        count[shard] = count.get(shard, 0) + 1
        before += size
    return out


def check(spark, sizes, shards, partitions=7):
    rows = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, size int").repartition(partitions)
    found = assign_shards(rows, shards=shards).orderBy("doc_id").collect()
    assert [(r.shard, r.slot) for r in found] == expected(sizes, shards)


def test_same_as_prefix_sums(spark):
    rng = random.Random(5)
    check(spark, [rng.randrange(1, 90) for _ in range(3000)], 16)
    check(spark, [rng.choice([1, 1, 1, 5000]) for _ in range(400)], 5)
    check(spark, [3], 16)
    check(spark, [1, 10_000, 1, 1], 4)
    check(spark, [2] * 40, 1)


def test_odd_rows_and_clashing_columns(spark):
    texts = odd_texts(["a", "b"])
    table = documents(spark, [(None, "x"), (None, "x"), (7, None), (7, "é")] + texts).withColumns(
        {"SLOT": F.lit("old"), "part": F.lit("p"), "own": F.lit(1), "size": text_bytes()})
    found = assign_shards(table, shards=3, order_by=["doc_id", "text"])
    assert found.columns == ["doc_id", "text", "lang", "source", "n_chars", "part", "own", "size", "shard", "slot"]
    rows = found.collect()
    assert len(rows) == len(texts) + 4
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert assign_shards(table.limit(0)).count() == 0


def test_rows_that_share_a_key_are_split(spark):
    """Nine rows in ten have one id; their shards are as large as the others."""
    rows = spark.range(20_000).select(F.when(F.col("id") % 10 > 0, 5).otherwise(F.col("id")).alias("doc_id"),
                                      F.lit(10).alias("size"), F.col("id").alias("line"))
    sizes = assign_shards(rows, order_by=["doc_id", "line"]).groupBy("shard").count().collect()
    assert [r["count"] for r in sizes] == [1250] * 16


def test_written_shards_hold_every_text(spark, tmp_path):
    table = documents(spark, [f"text {n} " * (n % 7) for n in range(200)])
    write_shards(table, str(tmp_path / "shards"), shards=4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.select(*table.columns).exceptAll(table).count() == 0 and back.count() == 200
    by_shard = back.groupBy("shard").agg(F.sum("size").alias("size")).collect()
    assert len(by_shard) == 4 and max(r["size"] for r in by_shard) - min(r["size"] for r in by_shard) < 100
