"""Readers and writers: round trips with awkward text, JDBC ranges, extension dispatch."""

import datetime as dt
import uuid

import pytest

from bondlens.plans import exports, exports_sql
from bondlens.sinks.files import export_csv
from bondlens.sources.files import UnsupportedFormatError, read_by_extension, read_csv
from tests.compare import assert_same, duck

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
SCHEMA = "id int, note string, at timestamp"
# Invented rows with separators, quotes, line breaks, blanks, Unicode, empty text and nulls.
AWKWARD = [
    (1, 'comma, "quoted" and\nnew line', dt.datetime(2026, 3, 2, 1, 2, 3, 456789)),
    (2, "", dt.datetime(2026, 3, 2, 0, 0)),
    (3, None, None),
    (4, "  padded  ", dt.datetime(2026, 3, 15, 23, 59, 59, 999999)),
    (5, "全角＃テキスト μΩ", dt.datetime(2026, 3, 9, 12, 0, 0, 1)),
]


def test_csv_round_trip_keeps_text_nulls_and_instants(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    path = str(tmp_path / "out.csv")
    export_csv(df, path)
    back = read_csv(spark, path)
    assert dict(back.dtypes) == {"id": "int", "note": "string", "at": "timestamp"}
    assert sorted(back.collect()) == sorted(df.collect())


def test_read_by_extension_is_case_sensitive(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    df.write.parquet(str(tmp_path / "a.parquet"))
    assert read_by_extension(spark, str(tmp_path / "a.parquet")).count() == len(AWKWARD)
    for name in ("a.PARQUET", "a.txt", "noextension"):
        with pytest.raises(UnsupportedFormatError):
            read_by_extension(spark, str(tmp_path / name))


def _derby() -> str:
    return f"jdbc:derby:memory:t{uuid.uuid4().hex};create=true"


def test_export_report_matches_reference_sql(spark, sf01):
    assert_same(exports.export_report_query(spark, sf01), duck(sf01), exports_sql.EXPORT_REPORT_SQL)
