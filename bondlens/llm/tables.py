"""Helpers shared by the text operators: reading, intermediate tables, columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.session import checkpoint_root, work_path


def read_text_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``{base_dir}/{name}.parquet``, a file or a folder of part files."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in the shared checkpoint folder and read it back.

    Used where rows are wide or must not be computed again. Spark's own commit
    makes the table complete or absent, so lost executors only repeat tasks.
    """
    path = work_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow table into the shared folder, ending its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, row_bytes: int, most_bytes: int = 128 << 20) -> DataFrame:
    """``df`` marked for broadcast if its rows take at most ``most_bytes``; else Spark
    joins it as it sees fit, by a shuffle if need be. Counts rows, so pass a stored table."""
    return F.broadcast(df) if df.count() * row_bytes <= most_bytes else df


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores put before it until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns that an operator is about to add under these names."""
    taken = {name.lower() for name in names}
    return df.drop(*[c for c in df.columns if c.lower() in taken])
