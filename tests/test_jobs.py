"""Job-level steps: appends to targets, quarantines, the weekly gate and skip."""

import datetime as dt

from pyspark.sql import functions as F

from bondlens.plans import equipment, reports, weekly
from bondlens.sources.tables import read_table


def test_snapshot_appends_both_tables(spark, sf001, tmp_path):
    tables = {"devices": read_table(spark, sf001, "devices"),
              "power_boxes": read_table(spark, sf001, "power_boxes")}
    targets = {name: str(tmp_path / name) for name in tables}
    equipment.snapshot_tables(tables, targets, "2026-03-16 00:00:00")
    equipment.snapshot_tables(tables, targets, "2026-03-17 00:00:00")
    for name, df in tables.items():
        stored = spark.read.parquet(targets[name])
        assert stored.count() == 2 * df.count()
        assert {r[0] for r in stored.select("update_time").distinct().collect()} == {
            "20260316000000", "20260317000000"}


def test_quarantines_hold_rejected_rows(spark, odd, tmp_path):
    parsed = equipment.clean_install_dates(read_table(spark, odd, "devices"), str(tmp_path / "dates"))
    assert spark.read.parquet(str(tmp_path / "dates")).count() == parsed.where("rejected").count() > 0
    report = reports.validate_packets(read_table(spark, odd, "bond_packets"), str(tmp_path / "packets"))
    rejected = report.where("reason <> 'accepted'").agg(F.sum("packets")).first()[0]
    assert spark.read.parquet(str(tmp_path / "packets")).count() == rejected > 0


def test_weekly_load_runs_on_mondays_once(spark, sf001, tmp_path):
    payloads = read_table(spark, sf001, "stat_payloads")
    empty = read_table(spark, sf001, "fixture_stats").where(F.lit(False))
    target = str(tmp_path / "stats")
    assert weekly.load_weekly_fixture_stats(payloads, empty, target, dt.date(2026, 3, 17)) is None
    loaded = weekly.load_weekly_fixture_stats(payloads, empty, target, dt.date(2026, 3, 16))
    assert loaded is not None and loaded.count() > 0
    now_stored = spark.read.parquet(target)
    assert weekly.load_weekly_fixture_stats(payloads, now_stored, target, dt.date(2026, 3, 16)) is None
    assert spark.read.parquet(target).count() == loaded.count()
