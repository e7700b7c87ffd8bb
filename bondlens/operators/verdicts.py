"""Verdicts: one row per judged piece (or machine and model) with a code.

Codes: 0 qualified, 1 misplaced wires, 2 missing wires, 3 no template,
4 extra wires. Every aggregate here is a two-phase hash aggregate, so a hot
machine is combined map-side before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlens.functions.text import one_decimal
from bondlens.operators.pieces import EXTRA, MISSING, MISSING_AND_EXTRA, NO_TEMPLATE
from bondlens.operators.templates import bounded_broadcast

QUALIFIED, MISPLACED, MISSING_WIRES, NO_PROGRAM, EXTRA_WIRES = 0, 1, 2, 3, 4
# Program name the inspection writes into history and status rows.
PROGRAM_NAME = "wb_comparison"
VERDICT_COLUMNS = ["sim_id", "mc_id", "dt", "code", "description"]
# Description of a passing piece and of a disabled model under the override.
QUALIFIED_TEXT = "qualified"
INVALIDATED_TEXT = "Invalidation"
NO_PROGRAM_TEXT = "NO PROGRAM"


def no_template_verdicts(routes: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """One code 3 verdict per machine and model without an active template."""
    return (routes.where(F.col("branch") == NO_TEMPLATE)
            .groupBy(*scope, "sim_id", "mc_id").agg(F.min("port_first_dt").alias("dt"))
            .select(*scope, "sim_id", "mc_id", "dt", F.lit(NO_PROGRAM).alias("code"),
                    F.lit(NO_PROGRAM_TEXT).alias("description")))


def _count_verdicts(routes: DataFrame, branches: tuple[str, ...], scope: tuple[str, ...]) -> DataFrame:
    return (routes.where(F.col("branch").isin(*branches))
            .groupBy(*scope, "sim_id", "mc_id", F.col("first_draw_time").alias("dt"))
            .agg(F.max("check_port").alias("c"), F.max("n").alias("m")))


def missing_wire_verdicts(routes: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Code 2 for pieces declaring fewer wires than the template, or exactly one more.

    The required count printed is N, or N + 2 for a piece declaring N + 1.
    """
    g = _count_verdicts(routes, (MISSING, MISSING_AND_EXTRA), scope)
    required = F.when(F.col("c") < F.col("m"), F.col("m")).otherwise(F.col("m") + 2)
    text = F.format_string("lackWire: [actual/required: %d/%d]", F.col("c"), required)
    return g.select(*scope, "sim_id", "mc_id", "dt", F.lit(MISSING_WIRES).alias("code"),
                    text.alias("description"))


def extra_wire_verdicts(routes: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Code 4 for pieces declaring one more wire than the template, or more than two extra."""
    g = _count_verdicts(routes, (MISSING_AND_EXTRA, EXTRA), scope)
    required = F.when(F.col("c") == F.col("m") + 1, F.col("m")).otherwise(F.col("m") + 2)
    text = F.format_string("outOfBond: [actual/required:%d/%d]", F.col("c"), required)
    return g.select(*scope, "sim_id", "mc_id", "dt", F.lit(EXTRA_WIRES).alias("code"),
                    text.alias("description"))


def geometry_verdicts(scored: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Pass or fail per piece start, listing failing wires in wire order.

    Each failing wire prints as ``ln{line_no}LeOf{lead}PaOf{pad}`` with one
    decimal; the list is sorted inside the aggregate, so the text does not
    depend on row order.
    """
    text = F.concat(F.lit("ln"), F.col("line_no").cast("string"), F.lit("LeOf"),
                    one_decimal(F.col("lead_offset")), F.lit("PaOf"), one_decimal(F.col("pad_offset")))
    failing = F.when(F.col("code") == MISPLACED,
                     F.struct(F.col("line_no").alias("l"), F.col("dt").alias("t"), text.alias("s")))
    g = scored.groupBy(*scope, "sim_id", "mc_id", F.col("first_draw_time").alias("dt")).agg(
        F.max("code").alias("code"), F.array_sort(F.collect_list(failing)).alias("_f"))
    description = F.when(F.size("_f") == 0, F.lit(QUALIFIED_TEXT)).otherwise(
        F.array_join(F.transform("_f", lambda x: x["s"]), ";"))
    return g.select(*scope, "sim_id", "mc_id", "dt", F.col("code").cast("int"),
                    description.alias("description"))


def union_verdicts(*frames: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """Union-all of verdict frames by column name."""
    picked = [f.select(*scope, *VERDICT_COLUMNS) for f in frames]
    return reduce(DataFrame.unionByName, picked)


def with_program(verdicts: DataFrame, program: str = PROGRAM_NAME,
                 scope: tuple[str, ...] = ()) -> DataFrame:
    return verdicts.select(*scope, *VERDICT_COLUMNS, F.lit(program).alias("program_name"))


def split_disabled(verdicts: DataFrame, disabled: DataFrame) -> DataFrame:
    """Add ``disabled``: the full model name is listed as disabled, exactly.

    A left join to the distinct, non-null list replaces ``IN``/``NOT IN``, so a
    null in the list can neither match nor hide other rows.
    """
    names = bounded_broadcast(disabled.where(F.col("mc_id").isNotNull())
                              .select(F.col("mc_id").alias("_disabled_mc")).distinct())
    joined = verdicts.join(names, F.col("mc_id") == F.col("_disabled_mc"), "left")
    return joined.withColumn("disabled", F.col("_disabled_mc").isNotNull()).drop("_disabled_mc")


def override_disabled(verdicts: DataFrame, disabled: DataFrame) -> DataFrame:
    """Report verdicts of disabled models as code 0 'Invalidation'."""
    marked = split_disabled(verdicts, disabled)
    out = marked.withColumns({
        "code": F.when(F.col("disabled"), F.lit(QUALIFIED)).otherwise(F.col("code")).cast("int"),
        "description": F.when(F.col("disabled"), F.lit(INVALIDATED_TEXT)).otherwise(F.col("description")),
    })
    return out.drop("disabled")
