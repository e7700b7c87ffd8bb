"""Per-piece geometry: link-wire trimming, neighbour spacing and scoring.

Inputs are comparable wires (see :func:`bondlens.operators.pieces.comparable_wires`):
pieces of bounded size, partitioned by ``(piece_key, check_port)``. Every
window below partitions on those columns, so the whole chain runs in the
stage of that join with no further exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondlens.functions.numbers import distance
from bondlens.operators.pieces import FULL, LINKED, PIECE_KEY, PROFILE_COLUMNS
from bondlens.operators.templates import bounded_broadcast

# Within comparable rows the declared count is constant per piece, so these
# columns delimit exactly one piece; they are also the keys the rows are
# partitioned by.
PIECE_WINDOW = [PIECE_KEY, "check_port"]
# Rows of a piece in wire-number order; ties broken by time and coordinates.
WIRE_ORDER = ["line_no", "dt", "pad_x", "pad_y", "lead_x", "lead_y"]


def _piece_window() -> Window:
    return Window.partitionBy(*PIECE_WINDOW)


def trim_link_wires(comparable: DataFrame) -> DataFrame:
    """Drop the two link wires of 'linked' pieces and renumber the rest.

    Candidates are rows ranked 1 or 2 by ``line_no`` from either end. Those
    numbered 1 or 2 form the head group, the rest the tail group. The group
    with the smaller total length goes (a null total counts as smallest); on a
    tie, or with one group only, every candidate goes. Survivors get their
    rank as ``line_no``. Rows of other branches pass through unchanged; the
    wire number before renumbering is kept as ``_line_no_in`` for ordering.
    """
    piece = _piece_window()
    full = piece.orderBy(*[F.col(c).asc_nulls_first() for c in WIRE_ORDER])
    same_number = Window.partitionBy(*PIECE_WINDOW, "line_no")
    linked = F.col("branch") == LINKED
    # One sort by the full wire order serves every window here and after:
    # the rank from the bottom is the smallest row number among equal wire
    # numbers, the rank from the top the piece's rows less the largest one,
    # plus one (equal numbers share a rank either way).
    comparable = comparable.withColumn("_rn", F.row_number().over(full))
    rank_up = F.min("_rn").over(same_number)
    rank_down = F.count(F.lit(1)).over(piece) - F.max("_rn").over(same_number) + 1
    cand = (rank_up <= 2) | (rank_down <= 2)
    marked = comparable.withColumn("_cand", linked & cand).withColumn(
        "_head", F.col("_cand") & F.col("line_no").isin(1, 2)
    ).withColumn("_tail", F.col("_cand") & ~F.col("line_no").isin(1, 2))

    head_total = F.sum(F.when(F.col("_head"), F.col("wire_len"))).over(piece)
    tail_total = F.sum(F.when(F.col("_tail"), F.col("wire_len"))).over(piece)
    has_head = F.max(F.col("_head").cast("int")).over(piece) == 1
    has_tail = F.max(F.col("_tail").cast("int")).over(piece) == 1
    marked = marked.select(
        "*", head_total.alias("_ht"), tail_total.alias("_tt"),
        has_head.alias("_hh"), has_tail.alias("_th"),
    )
    ht, tt = F.col("_ht"), F.col("_tt")
    both = F.col("_hh") & F.col("_th")
    head_smaller = F.coalesce((ht.isNull() & tt.isNotNull()) | (ht < tt), F.lit(False))
    tail_smaller = F.coalesce((tt.isNull() & ht.isNotNull()) | (tt < ht), F.lit(False))
    removed = F.col("_cand") & (
        ~both
        | (F.col("_head") & head_smaller)
        | (F.col("_tail") & tail_smaller)
        | (~head_smaller & ~tail_smaller)
    )
    kept = marked.where(~removed).withColumn("_line_no_in", F.col("line_no"))
    renumbered = F.when(linked, F.rank().over(piece.orderBy(F.col("_line_no_in").asc()))).otherwise(
        F.col("line_no"))
    return kept.withColumn("line_no", renumbered.cast("int")).drop(
        "_rn", "_cand", "_head", "_tail", "_ht", "_tt", "_hh", "_th")


# Wire order by the number before renumbering; the same order as WIRE_ORDER
# on trimmed rows, and already the order the partitions are sorted in.
INPUT_WIRE_ORDER = ["_line_no_in", "dt", "pad_x", "pad_y", "lead_x", "lead_y"]


def neighbour_distances(comparable: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Distance of each lead and pad from the previous row's in the piece.

    ``order`` defaults to wire-number order; nulls sort first. The first row
    of a piece, and rows next to a missing coordinate, get nulls.
    """
    cols = [F.col(c).asc_nulls_first() for c in (order or WIRE_ORDER)]
    w = _piece_window().orderBy(*cols)
    prev = {c: F.lag(c, 1).over(w) for c in ("lead_x", "lead_y", "pad_x", "pad_y")}
    return comparable.select(
        "*",
        distance(prev["lead_x"], prev["lead_y"], F.col("lead_x"), F.col("lead_y")).alias("lead_len"),
        distance(prev["pad_x"], prev["pad_y"], F.col("pad_x"), F.col("pad_y")).alias("pad_len"),
    )


def _join_templates(wires: DataFrame, templates: DataFrame, columns: list[str],
                    checked: bool = False) -> DataFrame:
    picked = templates.select("std_mc_id", "std_line_no", *columns)
    small = picked if checked else bounded_broadcast(picked)
    cond = (F.col("sub_mc_id") == F.col("std_mc_id")) & (F.col("line_no") == F.col("std_line_no"))
    return wires.join(small, cond, "left").drop("std_mc_id", "std_line_no")


def _fails(lead: Column, pad: Column) -> Column:
    """1 when a test is true; a null test never fails."""
    return F.when(lead | pad, 1).otherwise(0).cast("int")


def score_wires(spaced: DataFrame, templates: DataFrame, two_sided: bool = True,
                checked: bool = False) -> DataFrame:
    """Compare neighbour spacing with the template's.

    Offsets are signed: measured minus template spacing. A wire fails when an
    offset's magnitude (or, one-sided, the offset itself) is strictly above
    its threshold.
    """
    joined = _join_templates(spaced, templates,
                             ["std_lead_diff", "std_pad_diff", "lead_threshold", "pad_threshold"],
                             checked)
    lead_off = F.col("lead_len") - F.col("std_lead_diff")
    pad_off = F.col("pad_len") - F.col("std_pad_diff")
    joined = joined.withColumn("lead_offset", lead_off).withColumn("pad_offset", pad_off)
    lo, po = F.col("lead_offset"), F.col("pad_offset")
    if two_sided:
        lo, po = F.abs(lo), F.abs(po)
    return joined.withColumn(
        "code", _fails(lo > F.col("lead_threshold"), po > F.col("pad_threshold")))


def normalise_origin(comparable: DataFrame) -> DataFrame:
    """Shift each piece so that its lowest-left complete pad is the origin.

    The origin is the complete pad with the smallest ``pad_x + pad_y``, ties to
    the lowest ``line_no`` then ``pad_x``; a piece without one is unchanged.
    """
    complete = F.col("pad_x").isNotNull() & F.col("pad_y").isNotNull()
    origin = F.min(F.when(complete, F.struct(
        (F.col("pad_x") + F.col("pad_y")).alias("s"), F.col("line_no").alias("l"),
        F.col("pad_x").alias("x"), F.col("pad_y").alias("y")))).over(_piece_window())
    with_origin = comparable.withColumn("_o", origin)
    ox = F.coalesce(F.col("_o.x"), F.lit(0.0))
    oy = F.coalesce(F.col("_o.y"), F.lit(0.0))
    return with_origin.withColumns({
        "pad_x": F.col("pad_x") - ox, "lead_x": F.col("lead_x") - ox,
        "pad_y": F.col("pad_y") - oy, "lead_y": F.col("lead_y") - oy,
    }).drop("_o")


def order_by_diagonal(normalised: DataFrame) -> DataFrame:
    """Side of the diagonal through the far corner, and rank along each side.

    The corner is the complete pad with the largest ``pad_x + pad_y``, ties to
    the lowest ``line_no``; ``slope`` is its y over x (null when x is 0).
    Side 0 holds the corner and rows on or above the line ``y = slope * x``;
    every other row, nulls included, is side 1. ``side_rank`` ranks by
    ``pad_x + pad_y`` within the side, nulls first.
    """
    complete = F.col("pad_x").isNotNull() & F.col("pad_y").isNotNull()
    corner = F.max(F.when(complete, F.struct(
        (F.col("pad_x") + F.col("pad_y")).alias("s"), (-F.col("line_no")).alias("l"),
        F.col("pad_x").alias("x"), F.col("pad_y").alias("y")))).over(_piece_window())
    df = normalised.withColumn("_c", corner)
    slope = F.try_divide(F.col("_c.y"), F.when(F.col("_c.x") != 0, F.col("_c.x")))
    df = df.withColumn("slope", slope.cast("double"))
    is_corner = F.coalesce(-F.col("_c.l") == F.col("line_no"), F.lit(False)) & F.coalesce(
        (F.col("_c.x") == F.col("pad_x")) & (F.col("_c.y") == F.col("pad_y")), F.lit(False))
    above = F.coalesce(F.col("slope") * F.col("pad_x") <= F.col("pad_y"), F.lit(False))
    df = df.withColumn("side", F.when(is_corner | above, 0).otherwise(1).cast("int"))
    side_w = Window.partitionBy(*PIECE_WINDOW, "side").orderBy(
        (F.col("pad_x") + F.col("pad_y")).asc_nulls_first())
    return df.withColumn("side_rank", F.rank().over(side_w).cast("int")).drop("_c")


# Geometric wire order: side of the diagonal, rank along it, then wire number
# and the remaining columns as tie-breakers.
DIAGONAL_ORDER = ["side", "side_rank", "line_no", "dt", "pad_x", "pad_y", "lead_x", "lead_y"]


def diagonal_distances(ordered: DataFrame) -> DataFrame:
    """Neighbour distances along (side, side_rank, line_no) instead of wire numbers."""
    return neighbour_distances(ordered, order=DIAGONAL_ORDER)


def geometric_ordinal(ordered: DataFrame) -> DataFrame:
    """Add ``ordinal``: 1-based position of each wire in the geometric order."""
    w = _piece_window().orderBy(*[F.col(c).asc_nulls_first() for c in DIAGONAL_ORDER])
    return ordered.withColumn("ordinal", F.row_number().over(w).cast("int"))


def all_placed(x: str, y: str) -> Column:
    """Whether every wire of the piece has both coordinates."""
    return F.min(F.col(x).isNotNull() & F.col(y).isNotNull()).over(_piece_window())


def score_absolute(normalised: DataFrame, templates: DataFrame, checked: bool = False) -> DataFrame:
    """Distance of each normalised lead and pad from the template's point."""
    joined = _join_templates(normalised, templates, [
        "std_lead_x", "std_lead_y", "std_pad_x", "std_pad_y", "lead_threshold", "pad_threshold"],
        checked)
    joined = joined.withColumn(
        "lead_offset", distance(F.col("std_lead_x"), F.col("std_lead_y"), F.col("lead_x"), F.col("lead_y"))
    ).withColumn(
        "pad_offset", distance(F.col("std_pad_x"), F.col("std_pad_y"), F.col("pad_x"), F.col("pad_y")))
    joined = joined.withColumn("code", _fails(F.col("lead_offset") > F.col("lead_threshold"),
                                              F.col("pad_offset") > F.col("pad_threshold")))
    return joined.drop("std_lead_x", "std_lead_y", "std_pad_x", "std_pad_y")


def comparable_columns(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Project comparable wires to the profile columns plus ``extra``."""
    return df.select(*PROFILE_COLUMNS, *(extra or []))


__all__ = [
    "FULL", "LINKED", "trim_link_wires", "neighbour_distances", "score_wires",
    "normalise_origin", "order_by_diagonal", "diagonal_distances", "score_absolute",
    "comparable_columns",
]
