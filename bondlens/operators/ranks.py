"""Exact order statistics that never gather a group into one task.

``median`` and ``percentile`` keep every distinct value of a group in one
aggregation buffer, so a hot group (a model making a third of production)
would sit in one task's memory. Here equal values are counted first, which
leaves one row of any value however common it is, nulls included. The counts are
range-partitioned on ``(group, value)``, which splits a hot group over many
tasks; a value's ranks follow from the counts before it in its partition and the
group's totals in earlier partitions, a small per-partition summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlens.session import checkpoint_root


def exact_median(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Per group of ``keys``: count of non-null ``value`` and its exact median.

    The median is the middle value, or the mean of the two middle values when
    the count is even. Every group appears; one whose values are all null
    has count 0 and a null median.
    """
    checkpoint_root(df.sparkSession)
    counted = df.groupBy(F.struct(*[F.col(k) for k in keys]).alias("_k"), F.col(value).alias("_v")).agg(
        F.count(value).alias("_c"))
    # Materialised once: the ranks below read the same partitions twice.
    placed = counted.repartitionByRange("_k", "_v").withColumn("_p", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("_k").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("_k", "_p").agg(F.sum("_c").alias("_c")).select(
        "_k", "_p", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy("_k")).alias("_n"))
    within = Window.partitionBy("_k", "_p").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = (placed.where(F.col("_v").isNotNull()).withColumn("_last", F.sum("_c").over(within))
              .join(parts, ["_k", "_p"]).withColumn("_last", F.col("_last") + F.col("_off")))

    def at(rank):
        return F.max(F.when(rank.between(F.col("_last") - F.col("_c") + 1, F.col("_last")), F.col("_v")))

    middle = ranked.groupBy("_k").agg(
        ((at(F.floor((F.col("_n") + 1) / 2)) + at(F.ceil((F.col("_n") + 1) / 2))) / 2).alias(out))
    result = parts.groupBy("_k").agg(F.first("_n").alias("_n")).join(middle, "_k", "left")
    return result.select(*[F.col("_k")[k].alias(k) for k in keys],
                         F.col("_n").cast("long").alias(f"{out}_n"), out)
