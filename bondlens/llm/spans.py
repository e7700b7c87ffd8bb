"""Positions of pattern matches in texts, with Spark's own functions only.

Spark returns matched texts without their positions. Splitting a text at the same
pattern gives what lies between, so positions are running sums of lengths. They are
summed in a window over small rows: texts themselves are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlens.llm.tables import cut


def locate(documents: DataFrame, patterns: dict[str, str], id_column: str, text_column: str) -> DataFrame:
    """What ``find_spans`` returns, not yet computed: for a filter or join to thin out first."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
                            text.alias("text"))

    def matches(kind: str, pattern: str):
        gaps, hits = F.split("text", pattern, -1), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
        sizes = F.transform(gaps, lambda gap: F.length(gap).cast("long"))
        return F.transform(F.arrays_zip(sizes.alias("gap"), hits.alias("hit")), lambda both, n: F.struct(
            F.lit(kind).alias("kind"), n.alias("n"), both["gap"].alias("gap"), both["hit"].alias("hit")))

    found = F.explode(F.concat(*[matches(*item) for item in patterns.items()]))
    pieces = rows.select("row", "doc_id", found.alias("m")).select("row", "doc_id", "m.*")
    order = Window.partitionBy("row", "kind").orderBy("n")
    size = F.coalesce(F.length("hit"), F.lit(0))
    ends = F.sum(F.col("gap") + size).over(order.rowsBetween(Window.unboundedPreceding, 0))
    first = next(iter(patterns))
    placed = (pieces.repartition("row").withColumn("end", ends)
              .where(F.col("hit").isNotNull() | (F.col("kind") == first)))
    real = F.col("hit").isNotNull()
    return placed.select("row", "doc_id", F.when(real, F.col("kind")).alias("kind"),
                         (F.col("end") - size).alias("start"), "end", "hit")


def find_spans(documents: DataFrame, patterns: dict[str, str], id_column: str, text_column: str) -> DataFrame:
    """A row for each leftmost, non-overlapping match of each pattern, and one more for each document.

    Columns: ``row`` (tells documents apart), ``doc_id``, ``kind``, ``start`` and ``end`` in code
    points, ``hit`` (the matched text). Each document also has a row with a null ``kind``, so that
    one without matches is kept. Patterns must not match empty text.
    """
    return cut(locate(documents, patterns, id_column, text_column))


def by_document(spans: DataFrame, kinds: list[str]) -> DataFrame:
    """``doc_id`` and ``spans``, an array of (start, kind number, end, kind) in order, for each document."""
    number = F.array_position(F.lit(kinds), F.col("kind"))
    span = F.when(F.col("kind").isNotNull(), F.struct("start", number.alias("number"), "end", "kind"))
    return (spans.groupBy("row").agg(F.first("doc_id", ignorenulls=True).alias("doc_id"),
                                     F.array_sort(F.collect_list(span)).alias("spans")).drop("row"))
