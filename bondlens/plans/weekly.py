"""Weekly tooling-statistics load and its named queries."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.operators import weekly
from bondlens.session import work_path
from bondlens.sinks.tables import append_table, stored_append, write_version
from bondlens.sources.tables import read_table

log = logging.getLogger(__name__)

# Run day used when none is given, and the week it loads.
DEFAULT_TODAY = _dt.date(2026, 3, 16)
DEFAULT_PERIOD = "2026-11"


def _payload_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return weekly.weekly_payload_rows(read_table(spark, base_dir, "stat_payloads"))


def weekly_payload_rows_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of every weekly statistics response."""
    return _payload_rows(spark, base_dir)


def weekly_slice_query(spark: SparkSession, base_dir: str, today: _dt.date = DEFAULT_TODAY) -> DataFrame:
    """Last week's statistics, on the first day of a new week only."""
    return weekly.weekly_slice(_payload_rows(spark, base_dir), today)


def append_if_absent_query(spark: SparkSession, base_dir: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """The week's statistics, appended to the target when it holds none of that week."""
    target = read_table(spark, base_dir, "fixture_stats")
    rows = weekly.append_if_absent(target, _payload_rows(spark, base_dir), period)
    return stored_append(rows, work_path(spark, "weekly-stats"))


def weekly_stats_latest_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest reported statistics per week and department."""
    return weekly.weekly_stats_latest(_payload_rows(spark, base_dir))


def repair_weekly_stats(stored: DataFrame, payloads: DataFrame, target_path: str, version: str) -> str:
    """Write the stored statistics, repaired from the feed, as a new version of the table; return its path."""
    latest = weekly.weekly_stats_latest(weekly.weekly_payload_rows(payloads))
    return write_version(weekly.repair_stats(stored, latest), target_path, version)


def repair_weekly_stats_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded weekly statistics with half-loaded weeks completed and revised figures corrected."""
    stored, payloads = (read_table(spark, base_dir, name) for name in ("fixture_stats", "stat_payloads"))
    return spark.read.parquet(repair_weekly_stats(stored, payloads, work_path(spark, "weekly-stats"), "repaired"))


def weekly_rows_to_load(payloads: DataFrame, target: DataFrame, today: _dt.date) -> DataFrame:
    """Rows the weekly job appends: last week's elements of the latest response, once."""
    rows = weekly.weekly_payload_rows(weekly.latest_response(payloads, today))
    sliced = weekly.weekly_slice(rows, today)
    return weekly.append_if_absent(target, sliced, weekly.last_week_label(today))


def load_weekly_fixture_stats_query(spark: SparkSession, base_dir: str,
                                    today: _dt.date = DEFAULT_TODAY) -> DataFrame:
    """The weekly load into a new target table; returns the rows it appended, none for a week already loaded."""
    payloads = read_table(spark, base_dir, "stat_payloads")
    target, path = read_table(spark, base_dir, "fixture_stats"), work_path(spark, "weekly-stats")
    loaded = load_weekly_fixture_stats(payloads, target, path, today)
    return target.limit(0) if loaded is None else spark.read.schema(target.schema).parquet(path)


def load_weekly_fixture_stats(payloads: DataFrame, target: DataFrame, target_path: str,
                              today: _dt.date) -> DataFrame | None:
    """The weekly job: on the first day of a week, append last week's rows once.

    Returns the appended rows, or None when the week has not changed or the
    target already holds the week (a warning is logged).
    """
    if not weekly.is_new_week(today):
        return None
    label = weekly.last_week_label(today)
    if not target.where(F.col("week_num") == label).isEmpty():
        log.warning("week %s already loaded; nothing appended", today - _dt.timedelta(days=1))
        return None
    rows = weekly_rows_to_load(payloads, target, today)
    append_table(rows, target_path)
    return rows
