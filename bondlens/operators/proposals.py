"""Draft templates for models in production that have none, from the pieces machines sent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlens.functions.numbers import distance
from bondlens.operators.pieces import PIECE_KEY, drop_mixed_pieces, with_piece_key
from bondlens.operators.ranks import exact_median
from bondlens.operators.templates import bounded_broadcast

COORDINATES = ["lead_x", "lead_y", "pad_x", "pad_y"]


def complete_pieces(lines: DataFrame) -> DataFrame:
    """Pieces whose rows are wires 1 to ``cnt``, each once and all declaring that count, with the pad of wire 1.

    ``lines`` holds a row for each wire number of a piece, with how often it came.
    """
    pieces = lines.groupBy(PIECE_KEY, "sub_mc_id", "cnt").agg(
        F.min("line_no").alias("_low"), F.max("line_no").alias("_high"), F.max("_times").alias("_times"),
        F.min("_declared").alias("_declared"),
        F.max(F.when(F.col("line_no") == 1, F.struct("pad_x", "pad_y"))).alias("_origin"))
    return pieces.where("_low = 1 and _high = cnt and _times = 1 and _declared = 1").select(
        PIECE_KEY, "sub_mc_id", "cnt", "_origin")


def propose_templates(wires: DataFrame, template_counts: DataFrame) -> DataFrame:
    """One row per model without an active template and wire: its median place relative to wire 1.

    A model's template gets the size that most of its complete pieces have, the smaller of two
    equally frequent ones, and only pieces of this size are used. Coordinates are measured from
    the pad of a piece's own wire 1, so where a piece lay on the machine doesn't matter. Medians
    ignore missing coordinates and average the two middle values of an even number.
    """
    known = bounded_broadcast(template_counts.select(F.col("std_mc_id").alias("sub_mc_id")))
    rows = with_piece_key(drop_mixed_pieces(wires)).join(known, "sub_mc_id", "left_anti")
    # A wire number that came once has one row's coordinates; others rule their piece out.
    lines = rows.groupBy(PIECE_KEY, "sub_mc_id", "cnt", "line_no").agg(
        F.count(F.lit(1)).alias("_times"), F.count(F.when(F.col("check_port") == F.col("cnt"), 1)).alias("_declared"),
        *[F.max(c).alias(c) for c in COORDINATES])
    pieces = complete_pieces(lines)
    sizes = pieces.groupBy("sub_mc_id", "cnt").agg(F.count(F.lit(1)).alias("_n"))
    chosen = sizes.groupBy("sub_mc_id").agg(F.max(F.struct("_n", (-F.col("cnt")).alias("_size"))).alias("_best")).select(
        "sub_mc_id", F.col("_best._n").alias("pieces"), (-F.col("_best._size")).alias("cnt"))
    used = lines.select(PIECE_KEY, "line_no", *COORDINATES).join(
        pieces.join(chosen, ["sub_mc_id", "cnt"]), PIECE_KEY)
    places = used.select(
        F.col("sub_mc_id").alias("mc_id"), "line_no", "pieces",
        F.inline(F.array(*[F.struct(F.lit(c).alias("axis"), (F.col(c) - F.col(f"_origin.pad_{c[-1]}")).alias("at"))
                           for c in COORDINATES])))
    medians = exact_median(places, ["mc_id", "line_no", "pieces", "axis"], "at", "middle")
    drafts = medians.groupBy("mc_id", "line_no", "pieces").agg(
        *[F.max(F.when(F.col("axis") == c, F.col("middle"))).alias(c) for c in COORDINATES])
    before = Window.partitionBy("mc_id").orderBy("line_no")
    moved = {f"{end}_diff": distance(F.lag(f"{end}_x").over(before), F.lag(f"{end}_y").over(before),
                                     F.col(f"{end}_x"), F.col(f"{end}_y")) for end in ("lead", "pad")}
    return drafts.select("mc_id", "line_no", "pieces", *COORDINATES, *[c.alias(n) for n, c in moved.items()],
                         distance(*map(F.col, ["pad_x", "pad_y", "lead_x", "lead_y"])).alias("wire_len"))
