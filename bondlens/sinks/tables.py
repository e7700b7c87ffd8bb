"""File-table sinks: appends, and upserts that write a new version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bondlens.session import checkpoint_root


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark reads."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def append_table(df: DataFrame, path: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the table at ``path``."""
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def stored_append(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the table at ``path``, a new one, and return what the table then holds."""
    append_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_ordered(df: DataFrame, path: str, order: list[str], position: str = "position") -> None:
    """Write ``df`` sorted by ``order``, nulls first, with each row's ``position`` from 1 without gaps.

    Files read in the order of their names give the whole table in order. Tasks sort and write
    ranges of it in parallel; a row's position is its number within the range after the
    rows of earlier ranges, of which only counts are gathered.
    """
    checkpoint_root(df.sparkSession)
    number = F.monotonically_increasing_id()
    # Materialised once: the counts below and the write must see the same ranges.
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order).withColumns(
        {"_range": F.shiftright(number, 33), "_at": number.bitwiseAND((1 << 33) - 1)}).checkpoint()
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    (ranges.join(F.broadcast(counts), "_range")
     .select((F.col("_before") + F.col("_at") + 1).alias(position), *df.columns).write.parquet(path))


def upsert_rows(target: DataFrame, updates: DataFrame, keys: list[str],
                as_strings: bool = False) -> DataFrame:
    """Target rows whose key has no update, plus all updates (insert or replace).

    Keys compare null-safely, so a null key replaces a null key. With
    ``as_strings`` both sides are converted to text first, for targets that
    store every value as text.
    """
    if as_strings:
        from bondlens.operators.convert import as_text
        target, updates = as_text(target), as_text(updates)
    cond = None
    renamed = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys]).distinct()
    for k in keys:
        term = F.col(k).eqNullSafe(F.col(f"_u_{k}"))
        cond = term if cond is None else cond & term
    kept = target.join(renamed, cond, "left_anti")
    return kept.unionByName(updates.select(*target.columns))


def write_version(df: DataFrame, base_path: str, version: str, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version folder of a table and return its path.

    A version is never written over the path it was read from, so a failed
    write leaves the previous version intact; readers switch to the new path
    once the write has committed.
    """
    path = f"{base_path.rstrip('/')}/version={version}"
    df.write.mode("errorifexists").format(fmt).save(path)
    return path
