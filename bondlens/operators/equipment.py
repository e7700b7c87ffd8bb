"""Equipment tables: time-stamped snapshots and install-date cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bondlens.functions.times import ts_lit, utc_text

# Load stamp layout of snapshot copies.
SNAPSHOT_STAMP_FORMAT = "yyyyMMddHHmmss"

# Twelve accepted install-date layouts: year, month, optional day, optional
# ' hour:minute', optional ':second'; '-', '/' or '.' between date parts, the
# same throughout; one or two digits for every part but the year.
_DATE_TEXT = (r"^([0-9]{4})([-/.])([0-9]{1,2})"
              r"(?:\2([0-9]{1,2})(?: ([0-9]{1,2}):([0-9]{1,2})(?::([0-9]{1,2}))?)?)?\z")


def stamp_load_time(df: DataFrame, now, column: str = "update_time",
                    fmt: str = SNAPSHOT_STAMP_FORMAT) -> DataFrame:
    """All columns carried as they are, plus a constant UTC load stamp."""
    return df.withColumn(column, utc_text(ts_lit(now), fmt))


def parse_layout_timestamp(text: Column) -> Column:
    """Timestamp (UTC) of text in one of the twelve layouts; null if it fits none.

    Impossible dates or times (month 13, 30 February, second 60) are null.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(text, _DATE_TEXT, i)

    def number(i: int, default: int) -> Column:
        raw = part(i)
        return F.when(raw == "", F.lit(default)).otherwise(raw.try_cast("int"))

    second = number(7, 0)
    ts = F.try_make_timestamp(
        part(1).try_cast("int"), part(3).try_cast("int"), number(4, 1), number(5, 0), number(6, 0),
        second.cast("decimal(8,6)"), F.lit("UTC"))
    return F.when(text.rlike(_DATE_TEXT) & (second <= 59), ts)


def normalise_timestamps(devices: DataFrame, column: str = "install_date") -> DataFrame:
    """Device id, the raw text, its parsed time and whether it was rejected."""
    ts = parse_layout_timestamp(F.col(column))
    return devices.select(
        "device_id", column, ts.alias("install_ts"),
        (F.col(column).isNotNull() & ts.isNull()).alias("rejected"))
