"""Episodes of failing pieces: from a machine's first misplaced wire to its next good piece."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlens.functions.times import utc_date

GOOD, MISPLACED = 0, 1


def failure_episodes(verdicts: DataFrame) -> DataFrame:
    """One row per machine and model for each longest run of failures without a good piece between.

    Failures of one run share the last good piece before them, which names the run. It is looked
    for within the day first and then among one row a day, so a machine's whole history is never
    sorted in one task, and a run's failures are added up before they are shuffled. Of verdicts
    at the same instant the good one comes first. Null machines and models are keys as well.
    """
    key = F.struct("sim_id", "mc_id")
    judged = verdicts.where(F.col("code").isin(GOOD, MISPLACED)).select(
        key.alias("_key"), utc_date(F.col("dt")).alias("_day"), "dt", "code",
        F.when(F.col("code") == GOOD, F.col("dt")).alias("_good"))

    def nearest(keys: list[str], order: list, good):
        return F.last(good, ignorenulls=True).over(
            Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1))

    days = judged.groupBy("_key", "_day").agg(F.min("_good").alias("_first"), F.max("_good").alias("_last"))
    days = days.select("_key", "_day", nearest(["_key"], [F.asc("_day")], F.col("_last")).alias("_before"),
                       nearest(["_key"], [F.desc("_day")], F.col("_first")).alias("_after"))
    within = judged.select(
        "*", nearest(["_key", "_day"], [F.asc("dt"), F.asc("code")], F.col("_good")).alias("_since"),
        nearest(["_key", "_day"], [F.desc("dt"), F.desc("code")], F.col("_good")).alias("_until"))
    failed = within.where(F.col("code") == MISPLACED).join(days, ["_key", "_day"])
    runs = failed.groupBy("_key", F.coalesce("_since", "_before").alias("_since")).agg(
        F.min("dt").alias("started"), F.max("dt").alias("last_failed"), F.count(F.lit(1)).alias("failures"),
        F.min(F.coalesce("_until", "_after")).alias("recovered"))
    return runs.select("_key.*", "started", "last_failed", "failures", "recovered")
