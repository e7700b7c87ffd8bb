"""File readers: CSV, JSON lines and Parquet, and a reader chosen by extension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Timestamp layout of CSV exports: microseconds and the zone offset, so a
# round trip keeps the instant whatever the session zone.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
# The CSV parser hands this marker for an unquoted empty field and the empty
# string for a quoted one; only the marker is read as null.
_UNQUOTED_EMPTY = "\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             encoding: str = "UTF-8") -> DataFrame:
    """Header row, inferred (or given) types, multi-line quoted fields.

    ``FAILFAST`` makes a malformed row fail the job instead of turning into
    nulls. An empty quoted field stays empty text while an empty unquoted
    field is null; surrounding blanks are kept. Date-like text stays text; only full timestamps in the
    export layout are read as timestamps.
    """
    reader = (spark.read.option("header", True).option("mode", "FAILFAST")
              .option("multiLine", True).option("escape", '"')
              .option("encoding", encoding).option("emptyValue", "")
              .option("nullValue", _UNQUOTED_EMPTY)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("timestampFormat", CSV_TIMESTAMP_FORMAT).option("preferDate", False))
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON lines; types inferred unless a schema is given. Timestamps stay text."""
    reader = spark.read.option("mode", "FAILFAST").option("inferTimestamp", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


READERS = {"csv": read_csv, "json": read_json, "parquet": read_parquet}


class UnsupportedFormatError(ValueError):
    """The path's extension names no known reader."""


def read_by_extension(spark: SparkSession, path: str) -> DataFrame:
    """Pick the reader from the text after the last dot, case-sensitively."""
    ext = path.rsplit(".", 1)[-1] if "." in path else ""
    reader = READERS.get(ext)
    if reader is None:
        raise UnsupportedFormatError(f"no reader for extension {ext!r} of {path}")
    return reader(spark, path)
