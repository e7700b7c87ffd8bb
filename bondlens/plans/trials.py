"""Templates tried on past production before engineers activate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.functions.text import base_model
from bondlens.operators import telemetry
from bondlens.operators.templates import ACTIVE, active_templates, bounded_broadcast
from bondlens.operators.verdicts import EXTRA_WIRES, MISPLACED, MISSING_WIRES, QUALIFIED
from bondlens.plans.inspection import inspection_stages, load_inputs

OUTCOMES = {"qualified": QUALIFIED, "failed": MISPLACED, "missing": MISSING_WIRES, "extra": EXTRA_WIRES}


def try_inactive_templates(packets: DataFrame, model_headers: DataFrame, template_wires: DataFrame) -> DataFrame:
    """One row per stored template that isn't active: how the pieces already produced would be judged by it.

    All templates are active in the trial, so other models are judged as always. A model never
    produced has zeros, and so has a stored name with a '#', which no piece's base model equals.
    """
    stored = template_wires.select("mc_id").distinct()
    active = active_templates(template_wires, model_headers).select(F.col("std_mc_id").alias("mc_id")).distinct()
    candidates = stored.join(active, "mc_id", "left_anti").join(
        model_headers.select("mc_id", "status"), "mc_id", "left")
    trial = stored.withColumn("status", F.lit(ACTIVE))
    verdicts = inspection_stages(telemetry.filter_packets(packets), trial, template_wires,
                                 check_templates=False).verdicts
    counts = verdicts.groupBy(base_model(F.col("mc_id")).alias("mc_id")).agg(
        *[F.count(F.when(F.col("code") == code, 1)).alias(name) for name, code in OUTCOMES.items()])
    return bounded_broadcast(candidates).join(counts, "mc_id", "left").select(
        "mc_id", "status", *[F.coalesce(name, F.lit(0)).alias(name) for name in OUTCOMES])


def try_inactive_templates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How past production would be judged by each template that isn't active."""
    inputs = load_inputs(spark, base_dir)
    return try_inactive_templates(inputs.packets, inputs.model_headers, inputs.template_wires)
