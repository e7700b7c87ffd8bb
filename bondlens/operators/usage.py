"""Bonding wire used in production, beside what the templates call for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlens.functions.times import utc_date
from bondlens.operators.templates import bounded_broadcast


def distinct_wires(wires: DataFrame, parts: int | None = None) -> DataFrame:
    """Wires that are equal in all but their time as one, at the earliest: packets can arrive repeatedly.

    A task holds the different wires of its part, so ``parts`` should grow with the table. Few wires
    repeat, so they are dealt to the parts as they are, not collected by the tasks that read them.
    """
    same = [c for c in wires.columns if c != "dt"]
    if parts:
        wires = wires.repartition(parts, *same)
    return wires.groupBy(*same).agg(F.min("dt").alias("dt")).select(*wires.columns)


def wire_usage(wires: DataFrame, templates: DataFrame, parts: int | None = None) -> DataFrame:
    """Per UTC day, machine and base model: wires, those without a length, and micrometres used and planned.

    ``template_um`` covers the measured wires that have a template wire; a sum of nothing is null.
    For ``parts`` see ``distinct_wires``.
    """
    planned = bounded_broadcast(templates.select(
        F.col("std_mc_id").alias("sub_mc_id"), F.col("std_line_no").alias("line_no"), "std_wire_len"))
    rows = distinct_wires(wires, parts).join(planned, ["sub_mc_id", "line_no"], "left")
    measured = F.col("wire_len").isNotNull()
    return rows.groupBy(utc_date(F.col("dt")).alias("day"), "sim_id", "sub_mc_id").agg(
        F.count(F.lit(1)).alias("wires"), F.count(F.when(~measured, 1)).alias("unmeasured"),
        F.sum("wire_len").alias("used_um"), F.sum(F.when(measured, F.col("std_wire_len"))).alias("template_um"))
