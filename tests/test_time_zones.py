"""Results do not depend on the session time zone: all dates and stamps are UTC."""

import pytest

from bondlens.functions import times
from bondlens.plans import equipment, incremental, reports

QUERIES = [
    reports.daily_verdict_counts_query,
    reports.machine_hourly_throughput_query,
    reports.late_packet_report_query,
    reports.exception_report_query,
    equipment.normalise_timestamps_query,
    incremental.high_water_mark_query,
    incremental.publish_verdict_messages_query,
]


def test_hour_that_a_session_zone_skips(spark):
    text = "2026-03-08 02:30:00.25"
    moment = times.ts_lit(text)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        row = spark.range(1).select(
            times.utc_text(moment, "yyyy-MM-dd HH:mm:ss"), times.utc_text_with_fraction(moment),
            times.utc_date(moment).cast("string"), times.utc_text_with_fraction(times.utc_trunc("hour", moment)),
            times.utc_text(times.ts_lit(None), "yyyy")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert tuple(row) == (text[:19], text, text[:10], "2026-03-08 02:00:00", None)


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_in_another_session_zone(spark, sf001, query):
    def rows():
        # Instants are compared as epoch microseconds, dates and text as they are.
        df = query(spark, sf001)
        cols = [f"unix_micros(`{f.name}`)" if f.dataType.typeName() == "timestamp" else f"`{f.name}`"
                for f in df.schema.fields]
        return sorted(map(tuple, df.selectExpr(*cols).collect()), key=str)

    base = rows()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
        shifted = rows()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == base and base
