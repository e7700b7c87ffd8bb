"""Early warnings of machines whose wire spacing leaves its own normal range while pieces still pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlens.functions.times import utc_date
from bondlens.operators.verdicts import QUALIFIED

SERIES = ["sim_id", "sub_mc_id", "point"]
# A day is judged once this many pieces came before it, by this many standard errors.
LEAST_EARLIER = 20
MOST_ERRORS = 3


def piece_deviations(scored: DataFrame) -> DataFrame:
    """Mean lead and pad offset of each piece that passed, one row a point that has any offset."""
    pieces = scored.groupBy("sim_id", "mc_id", "sub_mc_id", "first_draw_time").agg(
        F.max("code").alias("code"), F.avg("lead_offset").alias("lead"), F.avg("pad_offset").alias("pad"))
    points = F.array(*[F.struct(F.lit(p).alias("point"), F.col(p).alias("deviation")) for p in ("lead", "pad")])
    return pieces.where(F.col("code") == QUALIFIED).select(
        "sim_id", "sub_mc_id", utc_date(F.col("first_draw_time")).alias("day"), F.inline(points)
    ).where("deviation is not null")


def machine_drift_warnings(scored: DataFrame, least_earlier: int = LEAST_EARLIER,
                           most_errors: float = MOST_ERRORS) -> DataFrame:
    """Per machine, base model, point and day: the pieces' mean deviation against all earlier days.

    ``normal`` and ``spread`` are the mean and sample standard deviation of the pieces of earlier
    days, so later pieces never change a row. Each day is reduced to its count, mean and sum of
    squared distances before these are added up over time; a machine's history costs one row a day.
    """
    days = piece_deviations(scored).groupBy(*SERIES, "day").agg(
        F.count(F.lit(1)).alias("pieces"), F.avg("deviation").alias("deviation"),
        (F.var_pop("deviation") * F.count(F.lit(1))).alias("_squares"))
    series = Window.partitionBy(*SERIES).orderBy("day")
    earlier = series.rowsBetween(Window.unboundedPreceding, -1)
    # Distances from the first day's mean stay small, which keeps the sums of squares exact.
    centred = days.withColumn("_centre", F.first("deviation").over(series)).withColumn(
        "_off", F.col("deviation") - F.col("_centre"))
    summed = centred.select(
        *SERIES, "day", "pieces", "deviation", "_centre",
        F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("earlier_pieces"),
        F.sum(F.col("pieces") * F.col("_off")).over(earlier).alias("_sum"),
        F.sum(F.col("_squares") + F.col("pieces") * F.col("_off") * F.col("_off")).over(earlier).alias("_total"))
    n = F.nullif(F.col("earlier_pieces"), F.lit(0))
    squares = F.greatest(F.col("_total") - F.col("_sum") * F.col("_sum") / n, F.lit(0.0))
    judged = summed.select(
        *SERIES, "day", "pieces", "deviation", "earlier_pieces",
        (F.col("_centre") + F.col("_sum") / n).alias("normal"),
        F.sqrt(squares / F.nullif(n - 1, F.lit(0))).alias("spread"))
    allowed = most_errors * F.col("spread") * F.sqrt(1 / F.col("pieces") + 1 / n)
    outside = F.when(n >= least_earlier, F.abs(F.col("deviation") - F.col("normal")) > allowed)
    return judged.withColumn("warning", F.coalesce(outside, F.lit(False)))
