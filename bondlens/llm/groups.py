"""Connected groups of linked rows, found by exchanging smallest labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlens.llm.tables import cut


def connected_groups(edges: DataFrame) -> DataFrame:
    """``(node, label)`` for every end of ``edges(a, b)``; the label is the group's smallest node.

    Each round points every neighbour at the smallest node it can see, first from the
    larger side of its edges, then from the smaller, which leaves a star for each group
    after about as many rounds as the logarithm of its longest chain. Both steps shuffle
    edges only, never more of them than before, and aggregate before they do.
    """
    edges = cut(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                .distinct())
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .distinct())
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(least.select("a", F.col("low").alias("b"))).distinct())
        edges = cut(small.where("a <> b"))
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).union(
        edges.select("b", "b").distinct())
