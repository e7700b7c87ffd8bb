"""Time arithmetic and formatting pinned to UTC.

Spark renders and truncates timestamps in the session time zone. The helpers
below work on a timestamp without a zone that holds the UTC wall clock, so that
results are the same in every session zone, hours lost to daylight saving included.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = _dt.timezone.utc
MICROS = {"second": 1_000_000, "hour": 3_600_000_000}


def utc_wall(ts: Column) -> Column:
    """The UTC wall clock of an instant, as a timestamp without a zone."""
    seconds = (F.unix_micros(ts).cast("decimal(18,0)") * F.lit(Decimal("0.000001"))).cast("decimal(18,6)")
    return F.expr("timestamp_ntz'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)


def utc_text(ts: Column, fmt: str) -> Column:
    """Format an instant as UTC text with a datetime pattern.

    ``date_format`` would read the wall clock in the session zone; the CSV writer
    formats timestamps without a zone as they are.
    """
    return F.when(ts.isNotNull(), F.to_csv(F.struct(utc_wall(ts)), {"timestampNTZFormat": fmt}))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return utc_wall(ts).cast("date")


def utc_trunc(unit: str, ts: Column) -> Column:
    """Truncate an instant to a 'second' or 'hour' of UTC time."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS[unit])))


def utc_text_with_fraction(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss', then '.' and the fraction without trailing zeros if non-zero."""
    return utc_wall(ts).cast("string")


def from_micros(micros: int | None) -> _dt.datetime | None:
    """The instant of a ``unix_micros`` value.

    Times are collected as microseconds: Spark hands timestamps to Python without
    a zone, in the zone of the host, which :func:`instant` would take for UTC.
    """
    return None if micros is None else _dt.datetime(1970, 1, 1, tzinfo=UTC) + _dt.timedelta(microseconds=micros)


def instant(value: str | _dt.datetime | None) -> _dt.datetime | None:
    """A timezone-aware UTC datetime from text like '2026-03-16 00:00:00' or a datetime."""
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=UTC)
    text = value.strip().replace("T", " ").removesuffix("UTC").removesuffix("Z").strip()
    return _dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def ts_lit(value: str | _dt.datetime | None) -> Column:
    """A timestamp literal for an instant given in UTC."""
    moment = instant(value)
    if moment is None:
        return F.lit(None).cast("timestamp")
    return F.lit(moment).cast("timestamp")


def week_label(day: Column) -> Column:
    """'{year}-{week}' with Monday-based weeks counted within the calendar year.

    The week number is floor((day_of_year - weekday + 9) / 7) with Monday as
    weekday 0, unpadded, so the days of January before the first Monday are
    week 0.
    """
    week = F.floor((F.dayofyear(day) - F.weekday(day) + 9) / 7).cast("int")
    return F.concat_ws("-", F.year(day).cast("string"), week.cast("string"))
