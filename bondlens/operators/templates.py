"""Product templates: the active wire set of each model and its wire count.

Templates are dimension data: their size grows with the number of product
models, not with production. :func:`bounded_broadcast` still checks the size
before a template table is broadcast to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVE = 1
DISABLED = 0

# Largest table the jobs broadcast, in bytes; beyond it Spark's own join choice applies.
BROADCAST_BYTES = 128 << 20


def rows_within(df: DataFrame, most_bytes: int = BROADCAST_BYTES) -> int:
    """How many rows of ``df`` fit ``most_bytes``, with 80 bytes for a text and 8 for other values."""
    return most_bytes // (16 + sum(80 if t == "string" else 8 for _, t in df.dtypes))


def bounded_broadcast(df: DataFrame, known_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast only when it takes at most ``BROADCAST_BYTES``.

    Counting stops at the first row too many, so the check is cheap on small
    tables and bounded on big ones; ``known_rows`` (an upper bound already
    measured) skips it. Larger tables are left to Spark, which chooses a
    shuffle join.
    """
    max_rows = rows_within(df)
    rows = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def active_templates(template_wires: DataFrame, model_headers: DataFrame) -> DataFrame:
    """Template wires of models whose header has status 1, with ``std_`` names."""
    active = model_headers.where(F.col("status") == ACTIVE).select("mc_id").distinct()
    return template_wires.join(active, "mc_id", "left_semi").select(
        F.col("mc_id").alias("std_mc_id"),
        F.col("line_no").alias("std_line_no"),
        F.col("lead_x").alias("std_lead_x"),
        F.col("lead_y").alias("std_lead_y"),
        F.col("pad_x").alias("std_pad_x"),
        F.col("pad_y").alias("std_pad_y"),
        "lead_threshold",
        "pad_threshold",
        F.col("lead_diff").alias("std_lead_diff"),
        F.col("pad_diff").alias("std_pad_diff"),
        F.col("wire_len").alias("std_wire_len"),
    )


def template_wire_counts(templates: DataFrame) -> DataFrame:
    """N, the number of wires each active model's template requires."""
    return templates.groupBy("std_mc_id").agg(F.count(F.lit(1)).alias("std_mod_line_cnt"))


def disabled_models(model_headers: DataFrame) -> DataFrame:
    """Distinct model names whose header has status 0, exactly as stored."""
    return model_headers.where(F.col("status") == DISABLED).select("mc_id").distinct()


class TemplateSet:
    """Active templates and their wire counts, size-checked once.

    One count serves both the check that templates exist and the bound that
    allows broadcasting them; the per-model counts table is never larger.
    """

    def __init__(self, template_wires: DataFrame, model_headers: DataFrame):
        self.templates = active_templates(template_wires, model_headers)
        max_rows = rows_within(self.templates)
        self.rows = self.templates.limit(max_rows + 1).count()
        self.small = self.rows <= max_rows
        self.counts = template_wire_counts(self.templates)

    def broadcast_templates(self) -> DataFrame:
        return F.broadcast(self.templates) if self.small else self.templates

    def broadcast_counts(self) -> DataFrame:
        return F.broadcast(self.counts) if self.small else self.counts
