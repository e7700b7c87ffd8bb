"""Domain tables read as Parquet with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondlens import schemas


class MissingColumnsError(ValueError):
    """A source lacks columns the jobs need."""


def require_columns(df: DataFrame, required: list[str], what: str) -> DataFrame:
    """Fail fast when ``df`` lacks any of ``required``."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(f"{what} lacks columns {missing}")
    return df


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet`` with the table's declared schema.

    The declared schema skips inference; Parquet column pruning and filter
    push-down still apply to whatever the caller selects and filters.
    """
    schema = schemas.TABLES[name]
    path = f"{base_dir.rstrip('/')}/{name}.parquet"
    return spark.read.schema(schema).parquet(path)
