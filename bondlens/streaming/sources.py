"""Streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondlens.schemas import BOND_PACKETS


def packet_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Packets arriving as Parquet files in ``folder`` (files matching ``file_glob``)."""
    reader = spark.readStream.schema(BOND_PACKETS).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
