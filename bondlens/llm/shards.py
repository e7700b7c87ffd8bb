"""Shards of nearly equal size that hold consecutive rows.

The rows are sorted into partitions by range. The partitions' totals, added up in
order, tell how many bytes and rows lie before each of them; where equal targets fall
between two partitions nothing else is needed. Only partitions that a target cuts are
added up row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlens.llm.tables import cut, stored, without


def assign_shards(rows: DataFrame, size_column: str = "size", shards: int = 16,
                  order_by: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``rows`` with ``shard``, 0 to ``shards - 1``, and ``slot``, the place there from 0.

    Read in the order of ``order_by``, nulls first, the shards follow each other and each row
    goes where its middle byte lies, so a shard's size is off its target by at most the longest row.
    Sizes are whole numbers above 0. Rows that tie may swap from run to run: name enough columns
    to tell them apart, also so that rows which share a key can lie in many partitions. Input
    columns named ``shard`` or ``slot`` are replaced.
    """
    given = without(rows, ["shard", "slot"])
    number = F.monotonically_increasing_id()
    placed = stored(given.repartitionByRange(*order_by).sortWithinPartitions(*order_by).select(
        F.struct("*").alias("row"), F.col(size_column).cast("long").alias("size"),
        F.shiftright(number, 33).alias("part"), number.bitwiseAND((1 << 33) - 1).alias("at")), "shard-order")

    # One row for each partition of the sorted table, however many rows that has.
    every, before = Window.partitionBy(), Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    parts = totals.select(
        "part", "bytes", F.sum("bytes").over(every).alias("total"),
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("bytes", "rows")])

    def shard_at(twice_bytes: str):
        return F.expr(f"cast(least({shards - 1}, ({twice_bytes}) * {shards} div (2 * total)) as int)")

    parts = cut(parts.withColumns({"shard": shard_at("2 * bytes_before"),
                                   "last": shard_at("2 * (bytes_before + bytes)")}))
    so_far = Window.partitionBy("part").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    within = (placed.select("part", "at", "size").join(F.broadcast(parts.where("shard < last").drop("shard")), "part")
              .withColumn("end", F.sum("size").over(so_far))
              .withColumn("shard", shard_at("2 * (bytes_before + end) - size"))
              .groupBy("part", "rows_before", "shard").agg(F.min("at").alias("first")))
    spans = parts.where("shard = last").select(
        "part", "rows_before", "shard", F.lit(0).cast("long").alias("first")).unionByName(within)
    opening = F.min(F.col("rows_before") + F.col("first")).over(Window.partitionBy("shard"))
    spans = (spans.withColumn("before", F.col("rows_before") - opening)
             .groupBy("part").agg(F.collect_list(F.struct("first", "shard", "before")).alias("spans")))
    own = F.array_max(F.filter("spans", lambda span: span["first"] <= F.col("at")))
    return placed.join(F.broadcast(cut(spans)), "part").withColumn("own", own).select(
        "row.*", F.col("own.shard").alias("shard"), (F.col("own.before") + F.col("at")).alias("slot"))


def text_bytes(text_column: str = "text"):
    """UTF-8 bytes of a text and one more, for the mark that ends it; a null text has none."""
    return F.coalesce(F.octet_length(F.col(text_column).cast("string")), F.lit(0)).cast("long") + 1


def write_shards(documents: DataFrame, path: str, shards: int = 16, text_column: str = "text",
                 order_by: Sequence[str] = ("doc_id",)) -> None:
    """Write ``documents`` to one folder for each shard, with their ``size`` and ``slot``.

    Tasks write in parallel; a folder holds a file from each task that had rows of its shard.
    Fails if ``path`` exists.
    """
    sized = without(documents, ["size"]).withColumn("size", text_bytes(text_column))
    assign_shards(sized, "size", shards, order_by).write.partitionBy("shard").parquet(path)
