"""Weekly tooling statistics: flattening feed responses and loading a week once."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from bondlens.functions.times import week_label
from bondlens.schemas import WEEKLY_STAT

STAT_COLUMNS = [f.name for f in WEEKLY_STAT.fields]


def json_array_to_rows(df: DataFrame, column: str, element_schema, keep: list[str]) -> DataFrame:
    """One row per object of the JSON array in ``column``; other text gives no row.

    Only text from '[' to ']' is parsed, since a lone object would otherwise be
    read as a one-element array and what follows an array would be ignored;
    invalid JSON parses to null.
    Members are read by name, missing ones are null, extra ones are ignored.
    """
    parsed = F.when(F.col(column).rlike(r"(?s)^\s*\[.*\]\s*\z"),
                    F.from_json(F.col(column), ArrayType(element_schema)))
    objects = F.filter(parsed, lambda x: x.isNotNull())
    return df.select(*keep, F.inline(objects))


def weekly_payload_rows(payloads: DataFrame) -> DataFrame:
    """Typed rows of every statistics response, with its fetch id and time."""
    return json_array_to_rows(payloads, "body", WEEKLY_STAT, ["fetch_id", "fetched_at"])


def is_new_week(today: _dt.date) -> bool:
    """True on the day a new week starts (today's ISO week differs from yesterday's)."""
    return today.isocalendar()[:2] != (today - _dt.timedelta(days=1)).isocalendar()[:2]


def last_week_label(today: _dt.date) -> Column:
    return week_label(F.lit(today - _dt.timedelta(days=1)))


def weekly_slice(rows: DataFrame, today: _dt.date) -> DataFrame:
    """Last week's rows, only on the first day of a new week; otherwise nothing."""
    if not is_new_week(today):
        return rows.where(F.lit(False))
    return rows.where(F.col("week_num") == last_week_label(today))


def append_if_absent(target: DataFrame, incoming: DataFrame, period) -> DataFrame:
    """Incoming rows of ``period`` when the target holds no row of it; else none."""
    period_col = period if isinstance(period, Column) else F.lit(period)
    present = target.where(F.col("week_num") == period_col).select("week_num").limit(1)
    rows = incoming.where(F.col("week_num") == period_col).select(*STAT_COLUMNS)
    return rows.join(present, "week_num", "left_anti").select(*STAT_COLUMNS)


def latest_response(payloads: DataFrame, today: _dt.date) -> DataFrame:
    """The response fetched last at or before today 00:00 UTC; ties to the highest id."""
    midnight = _dt.datetime(today.year, today.month, today.day, tzinfo=_dt.timezone.utc)
    eligible = payloads.where(F.col("fetched_at") <= F.lit(midnight))
    chosen = eligible.agg(F.max(F.struct("fetched_at", "fetch_id")).alias("_m")).select(
        F.col("_m.fetch_id").alias("fetch_id"))
    return payloads.join(chosen, "fetch_id", "left_semi")


def repair_stats(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """The stored statistics, completed and corrected by the ``latest`` ones, with what became of each row.

    One row per week and department, null departments included; of repeated stored rows the
    largest p_cnt wins, then m_cnt, then shared_ratio. A value the feed lacks stays as stored.
    ``action`` is 'added', 'changed', 'unchanged' or, for rows the feed doesn't have, 'kept'.
    """
    values = F.struct(*STAT_COLUMNS[2:])
    both = stored.select(*STAT_COLUMNS[:2], values.alias("_old"), F.lit(None).cast("struct<" + ",".join(
        f"{c}:float" for c in STAT_COLUMNS[2:]) + ">").alias("_new")).union(
        latest.select(*STAT_COLUMNS[:2], F.lit(None), values))
    found = both.groupBy(*STAT_COLUMNS[:2]).agg(F.max("_old").alias("_old"), F.max("_new").alias("_new"))
    repaired = {c: F.coalesce(F.col(f"_new.{c}"), F.col(f"_old.{c}")) for c in STAT_COLUMNS[2:]}
    same = F.struct(*[c.alias(n) for n, c in repaired.items()]).eqNullSafe(F.col("_old"))
    action = (F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "kept")
              .when(same, "unchanged").otherwise("changed"))
    return found.select(*STAT_COLUMNS[:2], *[c.alias(n) for n, c in repaired.items()], action.alias("action"))


def weekly_stats_latest(rows: DataFrame) -> DataFrame:
    """Per week and department, the values of the latest response.

    Ties within a response go to the largest p_cnt, then m_cnt, then
    shared_ratio, nulls lowest.
    """
    keyed = rows.where(F.col("week_num").isNotNull() & F.col("dept_id").isNotNull())
    best = keyed.groupBy("week_num", "dept_id").agg(F.max(F.struct(
        "fetched_at", "fetch_id", "p_cnt", "m_cnt", "shared_ratio")).alias("_b"))
    return best.select("week_num", "dept_id", F.col("_b.p_cnt").alias("p_cnt"),
                       F.col("_b.m_cnt").alias("m_cnt"), F.col("_b.shared_ratio").alias("shared_ratio"),
                       F.col("_b.fetched_at").alias("fetched_at"))

