"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import numpy as np
import pandas as pd


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``base_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(f"{base_dir}/*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _canon(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        r = round(float(v), digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str], digits: int) -> Counter:
    pdf = pdf[columns]
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_canon(v, digits) for v in rec)] += 1
    return out


def spark_rows(df, digits: int = 6) -> tuple[list[str], Counter]:
    rows = df.collect()
    cols = df.columns
    out = Counter()
    for r in rows:
        out[tuple(_canon(v, digits) for v in r)] += 1
    return cols, out


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str, digits: int = 6):
    cols, got = spark_rows(spark_df, digits)
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    assert want_cols == cols, f"columns {cols} vs oracle {want_cols}"
    want = Counter(tuple(_canon(v, digits) for v in rec) for rec in cur.fetchall())
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"{sum(got.values())} rows vs oracle {sum(want.values())}\n"
            f"only in Spark: {extra}\nonly in oracle: {missing}")
