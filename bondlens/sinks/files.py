"""Delimited-text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bondlens.sources.files import CSV_TIMESTAMP_FORMAT


def export_csv(df: DataFrame, path: str, encoding: str = "UTF-8", single_file: bool = True) -> None:
    """Write ``df`` as CSV with a header row, quoting fields that need it.

    Null is an empty unquoted field and empty text a quoted one (``""``);
    leading and trailing blanks are written as they are.

    ``single_file`` produces one attachment-sized file from one task; leave it
    off for large exports, which Spark then writes in parallel.
    """
    # A shuffle, so that only the write runs in one task and not the work before it.
    out = df.repartition(1) if single_file else df
    (out.write.mode("errorifexists").option("header", True).option("encoding", encoding)
     .option("escape", '"').option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", CSV_TIMESTAMP_FORMAT).csv(path))
