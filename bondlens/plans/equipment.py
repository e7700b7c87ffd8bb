"""Equipment snapshot job, install-date cleaning and their named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondlens.operators import equipment
from bondlens.session import work_path
from bondlens.sinks.tables import append_table
from bondlens.sources.tables import read_table

DEFAULT_NOW = "2026-03-16 00:00:00"


def snapshot_equipment_query(spark: SparkSession, base_dir: str, now=DEFAULT_NOW) -> DataFrame:
    """Stamped copies of the equipment tables, appended to new history tables; returns that of the devices."""
    tables = {name: read_table(spark, base_dir, name) for name in ("devices", "power_boxes")}
    targets = {name: work_path(spark, f"{name}-history") for name in tables}
    snapshot_tables(tables, targets, now)
    return spark.read.parquet(targets["devices"])


def snapshot_tables(tables: dict[str, DataFrame], targets: dict[str, str], now) -> dict[str, DataFrame]:
    """Append a stamped full copy of each table to its target; any schema works."""
    stamped = {}
    for name, df in tables.items():
        stamped[name] = equipment.stamp_load_time(df, now)
        append_table(stamped[name], targets[name])
    return stamped


def normalise_timestamps_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Install dates parsed from twelve layouts; rejected text is flagged and goes to a quarantine."""
    return clean_install_dates(read_table(spark, base_dir, "devices"), work_path(spark, "install-date-quarantine"))


def clean_install_dates(devices: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse install dates; write rows whose text does not parse to the quarantine."""
    parsed = equipment.normalise_timestamps(devices)
    append_table(parsed.where("rejected"), quarantine_path)
    return parsed
