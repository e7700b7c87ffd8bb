"""Report exports written as files and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.operators.verdicts import QUALIFIED
from bondlens.plans import inspection
from bondlens.schemas import VERDICTS
from bondlens.session import work_path
from bondlens.sinks.files import export_csv
from bondlens.sources.files import read_csv


def export_failures(verdicts: DataFrame, path: str) -> DataFrame:
    """Write failed verdicts as one UTF-8 CSV file with a header; return them as read back."""
    failed = verdicts.where(F.col("code") != QUALIFIED).select(*VERDICTS.fieldNames())
    export_csv(failed, path)
    return read_csv(verdicts.sparkSession, path, schema=VERDICTS)


def export_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export into a fresh folder under the checkpoint root and read the file back."""
    verdicts = inspection.inspect_pieces_query(spark, base_dir)
    return export_failures(verdicts, work_path(spark, "export-report"))
