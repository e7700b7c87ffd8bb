"""Position-ordered inspection: wires ordered by where they are, not by number.

Machines sometimes report wires with shifted or swapped numbers. Ordering
the wires of a piece geometrically (origin at the lowest-left pad, two sides
of the diagonal through the far corner, rank along each side) and doing the
same to the template makes the comparison independent of the reported
numbering: the k-th wire in geometric order is compared with the template's
k-th wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.operators import geometry, pieces, verdicts
from bondlens.plans import inspection

PROFILE = geometry.PROFILE_COLUMNS


def _comparable(spark: SparkSession, base_dir: str):
    st = inspection.stages_for(spark, base_dir)
    return st, st.comparable


def normalise_origin_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comparable wires shifted so each piece's lowest-left pad is the origin."""
    _, comparable = _comparable(spark, base_dir)
    return geometry.normalise_origin(comparable).select(*PROFILE)


def order_by_diagonal_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised wires with their side of the diagonal and rank along it."""
    _, comparable = _comparable(spark, base_dir)
    ordered = geometry.order_by_diagonal(geometry.normalise_origin(comparable))
    return ordered.select(*PROFILE, "slope", "side", "side_rank")


def diagonal_distances_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Neighbour distances along the geometric wire order."""
    _, comparable = _comparable(spark, base_dir)
    ordered = geometry.order_by_diagonal(geometry.normalise_origin(comparable))
    return geometry.diagonal_distances(ordered).select(
        *PROFILE, "slope", "side", "side_rank", "lead_len", "pad_len")


def score_absolute_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalised wires scored by distance from the template's points."""
    st, comparable = _comparable(spark, base_dir)
    scored = geometry.score_absolute(geometry.normalise_origin(comparable), st.templates, checked=True)
    return scored.select(*PROFILE, "lead_threshold", "pad_threshold", "lead_offset", "pad_offset", "code")


def template_pieces(tpl: DataFrame) -> DataFrame:
    """Active templates shaped as one comparable piece per model."""
    return tpl.select(
        F.lit(None).cast("string").alias("sim_id"), F.col("std_mc_id").alias("mc_id"),
        F.col("std_mc_id").alias("sub_mc_id"), F.lit(None).cast("timestamp").alias("dt"),
        F.col("std_line_no").alias("line_no"), F.col("std_pad_x").alias("pad_x"),
        F.col("std_pad_y").alias("pad_y"), F.col("std_lead_x").alias("lead_x"),
        F.col("std_lead_y").alias("lead_y"), F.col("std_wire_len").alias("wire_len"),
        F.lit(0).alias("check_port"), F.lit(None).cast("long").alias("pieces_index"),
        "lead_threshold", "pad_threshold",
    ).withColumn(pieces.PIECE_KEY, pieces.piece_key())


def _exchanged(df: DataFrame, pairs: dict[str, str], condition) -> DataFrame:
    """``df`` with the two columns of each pair exchanged where ``condition`` holds."""
    both = pairs | {other: one for one, other in pairs.items()}
    return df.withColumns({c: F.when(condition, F.col(other)).otherwise(F.col(c)) for c, other in both.items()})


def spacing_by_position(wires: DataFrame) -> DataFrame:
    """Wires with their ordinal by position and the distances to their neighbours in that order.

    Positions are those of the pads, or of the leads where ``by_lead`` is true.
    """
    turned = _exchanged(wires, {"pad_x": "lead_x", "pad_y": "lead_y"}, F.col("by_lead"))
    ordered = geometry.order_by_diagonal(geometry.normalise_origin(turned))
    spaced = geometry.diagonal_distances(geometry.geometric_ordinal(ordered))
    return _exchanged(spaced, {"pad_len": "lead_len"}, F.col("by_lead"))


def geometric_template(tpl: DataFrame) -> DataFrame:
    """Template spacing in the order of its pads and in that of its leads, with the thresholds."""
    wires = template_pieces(tpl)
    either = [spacing_by_position(wires.withColumn("by_lead", F.lit(by_lead))) for by_lead in (False, True)]
    return either[0].union(either[1]).select(
        F.col("sub_mc_id").alias("std_mc_id"), F.col("by_lead").alias("std_by_lead"),
        F.col("ordinal").alias("std_ordinal"), F.col("lead_len").alias("std_lead_len"),
        F.col("pad_len").alias("std_pad_len"), "lead_threshold", "pad_threshold")


def inspect_by_geometry(comparable: DataFrame, tpl: DataFrame) -> DataFrame:
    """Verdicts of full and linked pieces with wires matched by geometric position.

    A pad without a coordinate has no place among the others and would shift them, so
    such a piece is ordered by its leads. If leads lack coordinates too, it has no order
    to judge, and like any missing measurement that fails no wire.

    Failing wires are listed by their geometric ordinal, as
    ``ln{ordinal}LeOf{lead}PaOf{pad}``; a piece with none is 'qualified'.
    """
    spaced = spacing_by_position(comparable.withColumn(
        "by_lead", F.when(geometry.all_placed("pad_x", "pad_y"), False)
        .when(geometry.all_placed("lead_x", "lead_y"), True)))
    joined = spaced.join(geometric_template(tpl), (F.col("sub_mc_id") == F.col("std_mc_id"))
                         & (F.col("by_lead") == F.col("std_by_lead"))
                         & (F.col("ordinal") == F.col("std_ordinal")), "left")
    lead_off = F.col("lead_len") - F.col("std_lead_len")
    pad_off = F.col("pad_len") - F.col("std_pad_len")
    scored = joined.withColumn("lead_offset", lead_off).withColumn("pad_offset", pad_off)
    fail = (F.abs("lead_offset") > F.col("lead_threshold")) | (F.abs("pad_offset") > F.col("pad_threshold"))
    scored = scored.withColumn("code", F.when(fail, 1).otherwise(0).cast("int")).withColumn(
        "line_no", F.col("ordinal"))
    return verdicts.with_program(verdicts.geometry_verdicts(scored))


def inspect_by_geometry_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts with wires matched to the template by geometric position."""
    st = inspection.stages_for(spark, base_dir)
    return inspect_by_geometry(st.comparable, st.templates)
