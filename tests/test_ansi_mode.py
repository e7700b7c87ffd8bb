"""Results are the same with ANSI mode on or off: parsing never relies on either."""

import pytest

from bondlens.plans import equipment, inspection, weekly

QUERIES = [
    inspection.parse_wires_query,
    inspection.inspect_pieces_query,
    weekly.weekly_payload_rows_query,
    equipment.normalise_timestamps_query,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_same_rows_without_ansi(spark, odd, query):
    def rows():
        return sorted(map(tuple, query(spark, odd).collect()), key=str)

    base = rows()
    previous = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false" if previous == "true" else "true")
        flipped = rows()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)
    assert flipped == base and base
