"""Pieces: grouping wires into products, profiling and routing them.

A piece is ``(sim_id, mc_id, pieces_index)`` over the whole input. Piece
statistics come from a two-phase aggregate at ``(piece, check_port)`` grain,
so a machine or index that holds a large share of the rows is combined
map-side before the shuffle instead of landing whole in one task. Wire rows
travel back to their piece through an equi-join on :data:`PIECE_KEY`, a
non-null struct whose null fields compare equal, which the later per-piece
windows reuse without another exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondlens.operators.templates import bounded_broadcast

PIECE = ["sim_id", "mc_id", "pieces_index"]
INDEX = ["sim_id", "pieces_index"]
PIECE_KEY = "piece_key"
# No product has as many wires; a piece with more rows comes from a piece counter that is stuck.
MOST_PIECE_ROWS = 1_000_000

PROFILE_COLUMNS = [
    "sim_id", "mc_id", "sub_mc_id", "dt", "line_no", "pad_x", "pad_y", "lead_x", "lead_y",
    "wire_len", "check_port", "pieces_index", "first_draw_time", "cnt",
]

# Inspection branches of a (piece, declared count) pair.
NO_TEMPLATE = "no_template"
UNROUTED = "unrouted"
MISSING = "missing"
FULL = "full"
MISSING_AND_EXTRA = "missing_and_extra"
LINKED = "linked"
EXTRA = "extra"


def piece_key(scope: tuple[str, ...] = ()) -> Column:
    """Struct of the piece columns, led by any ``scope`` columns (such as a run time)."""
    return F.struct(*[F.col(c) for c in (*scope, *PIECE)])


def with_piece_key(df: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    return df.withColumn(PIECE_KEY, piece_key(scope))


def port_stats(wires: DataFrame, scope: tuple[str, ...] = ()) -> DataFrame:
    """One row per (piece, check_port) with piece-wide statistics.

    ``port_first_dt`` and ``port_rows`` describe the rows declaring that
    count; ``first_draw_time`` and ``cnt`` the whole piece; ``n_models`` the
    number of base models seen under the machine and index. The windows run
    over the aggregated rows, whose number per index is bounded by the
    distinct models and declared counts, not by production volume.
    ``scope`` columns lead every key, so separate runs over one table never mix.
    """
    # sub_mc_id is a function of mc_id, so grouping by it changes no group
    # and keeps the aggregate a fixed-width hash aggregate.
    port = wires.groupBy(*scope, *PIECE, "check_port", "sub_mc_id").agg(
        F.min("dt").alias("port_first_dt"),
        F.count(F.lit(1)).alias("port_rows"),
    )
    w_piece = Window.partitionBy(*scope, *PIECE)
    w_index = Window.partitionBy(*scope, *INDEX)
    return port.select(
        "*",
        F.min("port_first_dt").over(w_piece).alias("first_draw_time"),
        F.sum("port_rows").over(w_piece).alias("cnt"),
        F.size(F.collect_set("sub_mc_id").over(w_index)).cast("long").alias("n_models"),
    )


def piece_table(ports: DataFrame) -> DataFrame:
    """One row per piece: key, first_draw_time, cnt and n_models."""
    first = Window.partitionBy(*PIECE).orderBy(F.col("check_port").asc_nulls_first())
    return (ports.withColumn("_rn", F.row_number().over(first)).where(F.col("_rn") == 1)
            .select(piece_key().alias(PIECE_KEY), "first_draw_time", "cnt", "n_models"))


def piece_profile(wires: DataFrame, ports: DataFrame | None = None,
                  keep_n_models: bool = False) -> DataFrame:
    """Each wire with its piece's earliest time and received row count."""
    ports = port_stats(wires) if ports is None else ports
    joined = with_piece_key(wires).join(piece_table(ports), PIECE_KEY, "inner")
    cols = PROFILE_COLUMNS + (["n_models"] if keep_n_models else [])
    return joined.select(*cols)


def models_per_piece(wires: DataFrame) -> DataFrame:
    """Exact number of distinct base models per (sim_id, pieces_index)."""
    return wires.groupBy(*INDEX).agg(F.countDistinct("sub_mc_id").alias("n_models"))


def drop_mixed_pieces(wires: DataFrame, ports: DataFrame | None = None) -> DataFrame:
    """Profiled wires without machine-and-index pairs seen under several base models."""
    profiled = piece_profile(wires, ports, keep_n_models=True)
    return profiled.where(F.col("n_models") <= 1).drop("n_models")


def branch(c: Column, n: Column, cnt: Column) -> Column:
    """Inspection branch from declared count c, template count n and received cnt."""
    return (
        F.when(n.isNull(), NO_TEMPLATE)
        .when(c.isNull(), UNROUTED)
        .when(c < n, MISSING)
        .when((c == n) & (cnt == c), FULL)
        .when(c == n + 1, MISSING_AND_EXTRA)
        .when((c == n + 2) & (cnt == c), LINKED)
        .when(c > n + 2, EXTRA)
        .otherwise(UNROUTED)
    )


def attach_expected_count(ports: DataFrame, counts: DataFrame, checked: bool = False) -> DataFrame:
    """Add ``n``, the template's wire count for the base model, null without one.

    ``checked`` means ``counts`` already carries a size-checked broadcast hint.
    """
    renamed = counts.select("std_mc_id", F.col("std_mod_line_cnt").alias("n"))
    small = renamed if checked else bounded_broadcast(renamed)
    return ports.join(small, F.col("sub_mc_id") == F.col("std_mc_id"), "left").drop("std_mc_id")


def route_ports(ports: DataFrame, counts: DataFrame, checked: bool = False) -> DataFrame:
    """Port rows with ``n`` and their inspection branch (mixed pieces included)."""
    with_n = attach_expected_count(ports, counts, checked)
    return with_n.withColumn("branch", branch(F.col("check_port"), F.col("n"), F.col("cnt")))


def route_pieces(routed: DataFrame) -> DataFrame:
    """The routing table: one row per kept (piece, check_port) with its branch."""
    return routed.where(F.col("n_models") <= 1).select(
        *PIECE, "check_port", "sub_mc_id", "first_draw_time", "cnt", "n", "branch")


def comparable_wires(accepted_packets: DataFrame, routed: DataFrame,
                     scope: tuple[str, ...] = ()) -> DataFrame:
    """Wire rows of pieces routed 'full' or 'linked', with their piece profile.

    Such a piece has exactly ``cnt = check_port`` rows, at most the template's
    count plus two, so every later per-piece window works on a bounded group.
    The join runs on accepted packets, not wires: piece key and declared
    count are packet columns, a packet is a tenth of the rows of its wires,
    and only packets of eligible pieces are parsed again after the shuffle.
    The output stays partitioned by the join keys, ``(piece_key, check_port)``,
    for the windows that follow. Packets of a stuck piece counter, which may be a
    machine's whole output, are dropped before that shuffle.
    """
    from bondlens.operators.telemetry import packet_piece_key, parse_wires, unpivot_slots
    eligible = routed.where(
        (F.col("n_models") <= 1) & F.col("branch").isin(FULL, LINKED)
    ).select(piece_key(scope).alias(PIECE_KEY), F.col("check_port").alias("_port"),
             "first_draw_time", "cnt", "branch")
    keyed = accepted_packets.withColumn(PIECE_KEY, packet_piece_key(scope)).withColumn(
        "_port", F.col("ECount"))
    # Few by definition: at most one for every MOST_PIECE_ROWS rows of the input.
    stuck = routed.where(F.col("cnt") > MOST_PIECE_ROWS).select(piece_key(scope).alias(PIECE_KEY))
    keyed = keyed.join(F.broadcast(stuck), PIECE_KEY, "left_anti")
    joined = keyed.join(eligible, [PIECE_KEY, "_port"], "inner")
    carry = (*scope, PIECE_KEY, "first_draw_time", "cnt", "branch")
    slots = unpivot_slots(joined, split_fields=True, carry=carry, port_column="_port")
    return parse_wires(slots, carry=carry)


# Reasons a piece's rows get no verdict.
MIXED_MODELS = "mixed_models"
NO_DECLARED_COUNT = "no_declared_count"
COUNT_MISMATCH = "count_mismatch"


def unrouted_pieces(routed: DataFrame) -> DataFrame:
    """Rows that get no verdict, by piece and reason, with their row count."""
    c, n, cnt = F.col("check_port"), F.col("n"), F.col("cnt")
    reason = (
        F.when(F.col("n_models") > 1, MIXED_MODELS)
        .when(n.isNotNull() & c.isNull(), NO_DECLARED_COUNT)
        .when(n.isNotNull() & ((c == n) | (c == n + 2)) & (cnt != c), COUNT_MISMATCH)
    )
    return (routed.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy(*PIECE, "reason").agg(F.sum("port_rows").alias("rows")))
