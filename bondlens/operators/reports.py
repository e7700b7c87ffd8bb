"""Quality and production reports over packets, wires, scores and verdicts.

All are two-phase aggregates or windows over bounded groups; none gathers a
machine's or a model's full history into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bondlens.functions.text import base_model, html_escape
from bondlens.functions.times import utc_date, utc_text, utc_trunc
from bondlens.operators import telemetry
from bondlens.operators.pieces import PIECE
from bondlens.operators.ranks import exact_median
from bondlens.operators.templates import bounded_broadcast
from bondlens.operators.verdicts import (EXTRA_WIRES, MISPLACED, MISSING_WIRES, NO_PROGRAM,
                                         QUALIFIED)


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def daily_verdict_counts(verdicts: DataFrame) -> DataFrame:
    """Verdicts per UTC day, base model and code."""
    return verdicts.groupBy(
        utc_date(F.col("dt")).alias("day"), base_model(F.col("mc_id")).alias("sub_mc_id"), "code",
    ).agg(F.count(F.lit(1)).alias("verdicts"))


def machine_defect_rates(verdicts: DataFrame) -> DataFrame:
    """Per machine: pieces judged on geometry, failures and their share, other outcomes."""
    code = F.col("code")
    g = verdicts.groupBy("sim_id").agg(
        _count_if(code.isin(QUALIFIED, MISPLACED)).alias("judged"),
        _count_if(code == MISPLACED).alias("failed"),
        _count_if(code == MISSING_WIRES).alias("missing"),
        _count_if(code == EXTRA_WIRES).alias("extra"),
        _count_if(code == NO_PROGRAM).alias("no_program"),
    )
    rate = F.when(F.col("judged") > 0, F.col("failed") / F.col("judged"))
    return g.select("sim_id", "judged", "failed", rate.cast("double").alias("fail_rate"),
                    "missing", "extra", "no_program")


def top_failing_machines(verdicts: DataFrame, top: int = 3) -> DataFrame:
    """Per base model, machines ranked by geometry failures; ties at the cut stay."""
    per_machine = (verdicts.where(F.col("code") == MISPLACED)
                   .groupBy(base_model(F.col("mc_id")).alias("sub_mc_id"), "sim_id")
                   .agg(F.count(F.lit(1)).alias("failures")))
    w = Window.partitionBy("sub_mc_id").orderBy(F.col("failures").desc())
    ranked = per_machine.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= top)


def wire_failure_hotspots(scored: DataFrame) -> DataFrame:
    """Per base model and wire position: scored rows, failures and mean deviations."""
    g = scored.groupBy("sub_mc_id", "line_no").agg(
        F.count(F.lit(1)).alias("scored"),
        _count_if(F.col("code") == MISPLACED).alias("failed"),
        F.avg(F.abs("lead_offset")).alias("mean_abs_lead_offset"),
        F.avg(F.abs("pad_offset")).alias("mean_abs_pad_offset"),
    )
    return g.select("sub_mc_id", "line_no", "scored", "failed",
                    (F.col("failed") / F.col("scored")).cast("double").alias("fail_share"),
                    "mean_abs_lead_offset", "mean_abs_pad_offset")


# Rank accuracy of the approximate quantiles: relative rank error 1/10000.
QUANTILE_ACCURACY = 10_000


def offset_quantiles_approx(scored: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 95th percentile of absolute deviations per model and wire.

    ``percentile_approx`` keeps a fixed-size summary per group and merges
    partial summaries, so memory does not grow with the group.
    """
    lead, pad = F.abs("lead_offset"), F.abs("pad_offset")
    g = scored.groupBy("sub_mc_id", "line_no").agg(
        F.count(lead).alias("n_lead"), F.count(pad).alias("n_pad"),
        F.percentile_approx(lead, [0.5, 0.95], accuracy).alias("_lq"),
        F.percentile_approx(pad, [0.5, 0.95], accuracy).alias("_pq"),
    ).where((F.col("n_lead") > 0) | (F.col("n_pad") > 0))
    return g.select("sub_mc_id", "line_no", "n_lead", "n_pad",
                    F.col("_lq")[0].alias("lead_p50"), F.col("_lq")[1].alias("lead_p95"),
                    F.col("_pq")[0].alias("pad_p50"), F.col("_pq")[1].alias("pad_p95"))


# log2 of the HLL sketch's bucket count: relative error about 0.4%; small sets
# are counted exactly in the sketch's list and set modes.
SKETCH_LG_K = 16


def models_per_piece_approx(wires: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Sketch estimate of distinct base models per machine and piece index.

    The sketch leaves out empty text, so each model gets a letter before it.
    """
    g = wires.groupBy("sim_id", "pieces_index").agg(F.hll_sketch_agg(F.concat(F.lit("="), "sub_mc_id"), lg_k).alias("_s"))
    return g.select("sim_id", "pieces_index", F.hll_sketch_estimate("_s").alias("n_models_est"))


def distinct_pieces_per_model_day_approx(wires: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Sketch estimate of distinct (machine, index) pieces per base model and UTC day."""
    piece = F.to_json(F.struct("sim_id", "pieces_index"))
    g = wires.groupBy(utc_date(F.col("dt")).alias("day"), "sub_mc_id").agg(
        F.hll_sketch_agg(piece, lg_k).alias("_s"), F.count(F.lit(1)).alias("rows"))
    return g.select("day", "sub_mc_id", F.hll_sketch_estimate("_s").alias("pieces_est"), "rows")


def template_spacing_drift(scored: DataFrame) -> DataFrame:
    """Exact medians of signed offsets of qualified pieces per model and wire position.

    Lead and pad offsets are stacked into one column so that a single ranked
    pass computes both medians and lists every group.
    """
    verdict = Window.partitionBy("sim_id", "mc_id", "first_draw_time")
    qualified = scored.withColumn("_vc", F.max("code").over(verdict)).where(F.col("_vc") == QUALIFIED)
    keys = ["sub_mc_id", "line_no"]
    long = qualified.select(*keys, F.expr("stack(2, 'lead', lead_offset, 'pad', pad_offset) AS (_which, _v)"))
    med = exact_median(long, keys + ["_which"], "_v", "_m")
    lead, pad = F.col("_which") == "lead", F.col("_which") == "pad"
    return med.groupBy(*keys).agg(
        F.max(F.when(lead, F.col("_m_n"))).alias("n"),
        F.max(F.when(lead, F.col("_m"))).alias("lead_median"),
        F.max(F.when(pad, F.col("_m"))).alias("pad_median"),
    )


def line_quality_summary(verdicts: DataFrame, devices: DataFrame) -> DataFrame:
    """Daily outcome counts per workshop and line; unknown machines under nulls."""
    lines = bounded_broadcast(devices.where(F.col("sim_id").isNotNull())
                              .select(F.col("sim_id").alias("_dev_sim"), "workshop", "line_name"))
    joined = verdicts.join(lines, F.col("sim_id") == F.col("_dev_sim"), "left")
    code = F.col("code")
    return joined.groupBy("workshop", "line_name", utc_date(F.col("dt")).alias("day")).agg(
        _count_if(code == QUALIFIED).alias("qualified"),
        _count_if(code == MISPLACED).alias("failed"),
        _count_if(code == MISSING_WIRES).alias("missing"),
        _count_if(code == NO_PROGRAM).alias("no_program"),
        _count_if(code == EXTRA_WIRES).alias("extra"),
    )


def distinct_pieces(wires: DataFrame) -> DataFrame:
    """One row per piece with its start time and base model (a two-phase aggregate)."""
    return wires.groupBy(*PIECE, "sub_mc_id").agg(F.min("dt").alias("first_draw_time"))


def model_changeovers(pieces: DataFrame) -> DataFrame:
    """Where a machine's consecutive pieces change base model.

    Pieces are ordered per machine by start time, model and index. The lag
    runs inside (machine, UTC hour) buckets, whose size a machine's output
    rate bounds; the first piece of a bucket takes the last piece of the
    machine's previous non-empty bucket from a per-bucket summary.
    """
    order = [F.col("first_draw_time"), F.col("sub_mc_id"), F.col("pieces_index")]
    p = pieces.withColumn("_b", utc_trunc("hour", F.col("first_draw_time")))
    in_bucket = Window.partitionBy("sim_id", "_b").orderBy(*order)
    p = p.withColumn("_prev", F.lag("sub_mc_id").over(in_bucket)).withColumn(
        "_rn", F.row_number().over(in_bucket))
    last = p.groupBy("sim_id", "_b").agg(
        F.max_by("sub_mc_id", F.struct(*order)).alias("_last"))
    prev_bucket = Window.partitionBy("sim_id").orderBy("_b")
    last = last.withColumn("_prev_last", F.lag("_last").over(prev_bucket)).select(
        F.col("sim_id").alias("_s"), F.col("_b").alias("_bb"), "_prev_last")
    p = p.join(last, F.col("sim_id").eqNullSafe(F.col("_s")) & (F.col("_b") == F.col("_bb")), "left")
    prev = F.when(F.col("_rn") == 1, F.col("_prev_last")).otherwise(F.col("_prev"))
    p = p.withColumn("from_model", prev)
    changed = F.col("from_model").isNotNull() & ~F.col("from_model").eqNullSafe(F.col("sub_mc_id"))
    return p.where(changed).select("sim_id", F.col("first_draw_time").alias("at"), "from_model",
                                   F.col("sub_mc_id").alias("to_model"))


def machine_hourly_throughput(pieces: DataFrame) -> DataFrame:
    """Pieces started and distinct base models per machine and UTC hour."""
    return pieces.groupBy("sim_id", utc_trunc("hour", F.col("first_draw_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("pieces"), F.countDistinct("sub_mc_id").alias("models"))


def packet_rejections(packets: DataFrame) -> DataFrame:
    """Every packet with the first acceptance rule it breaks ('accepted' if none)."""
    return packets.withColumn("reason", telemetry.packet_rejection(packets))


def packet_validation_report(packets: DataFrame) -> DataFrame:
    """Accepted and rejected packets per UTC day, machine and first broken rule."""
    return packet_rejections(packets).groupBy(
        utc_date(F.col("__time")).alias("day"), "SIMID", "reason",
    ).agg(F.count(F.lit(1)).alias("packets"))


def late_packet_report(accepted: DataFrame) -> DataFrame:
    """Per machine and event day: packets, and those received on a later day."""
    event_day = utc_date(F.col("__time"))
    received = F.try_to_date(F.col("receive_date"), "yyyy-MM-dd")
    return accepted.groupBy("SIMID", event_day.alias("event_day")).agg(
        F.count(F.lit(1)).alias("packets"),
        _count_if(received > event_day).alias("late"),
    )


def _cell(c: Column) -> Column:
    return F.concat(F.lit("<td>"), F.coalesce(html_escape(c), F.lit("")), F.lit("</td>"))


# Header row of the daily exception table.
EXCEPTION_TABLE_HEADER = ("<table><tr><th>sim_id</th><th>mc_id</th><th>dt</th><th>code</th>"
                          "<th>description</th></tr>")


def exception_report(verdicts: DataFrame) -> DataFrame:
    """One HTML table of failed verdicts per UTC day, rows sorted, cells escaped.

    Rows are first assembled per (day, machine), then the machine fragments
    per day, so no single aggregation buffer holds a day's rows.
    """
    failed = verdicts.where(F.col("code") != QUALIFIED)
    row_html = F.concat(
        F.lit("<tr>"), _cell(F.col("sim_id")), _cell(F.col("mc_id")),
        _cell(utc_text(F.col("dt"), "yyyy-MM-dd HH:mm:ss")), _cell(F.col("code").cast("string")),
        _cell(F.col("description")), F.lit("</tr>"))
    per_machine = failed.groupBy(utc_date(F.col("dt")).alias("day"), "sim_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.array_sort(F.collect_list(F.struct("mc_id", "dt", "code", "description",
                                             row_html.alias("h")))).alias("_rows"))
    per_machine = per_machine.select(
        "day", "sim_id", "_n", F.array_join(F.transform("_rows", lambda r: r["h"]), "").alias("_h"))
    per_day = per_machine.groupBy("day").agg(
        F.sum("_n").alias("failures"),
        F.array_sort(F.collect_list(F.struct("sim_id", "_h"))).alias("_parts"))
    html = F.concat(F.lit(EXCEPTION_TABLE_HEADER),
                    F.array_join(F.transform("_parts", lambda r: r["_h"]), ""), F.lit("</table>"))
    return per_day.select("day", F.col("failures").cast("long"), html.alias("html"))


# Template state of a base model seen in production.
TEMPLATE_ACTIVE, TEMPLATE_DISABLED, TEMPLATE_MISSING = "active", "disabled", "missing"


def template_coverage(wires: DataFrame, model_headers: DataFrame, counts: DataFrame) -> DataFrame:
    """Per base model in production: pieces, machines, first and last start, template state.

    ``template`` is 'active' when the model has active template wires,
    'disabled' when its header is disabled, else 'missing'; ``n`` is the
    active template's wire count. Pieces and machines are exact two-phase
    distinct counts.
    """
    per_piece = wires.groupBy("sim_id", "mc_id", "pieces_index", "sub_mc_id").agg(
        F.min("dt").alias("start"))
    models = per_piece.groupBy("sub_mc_id").agg(
        F.count(F.lit(1)).alias("pieces"), F.countDistinct("sim_id").alias("machines"),
        F.min("start").alias("first_start"), F.max("start").alias("last_start"))
    n = bounded_broadcast(counts.select(F.col("std_mc_id").alias("_t"), F.col("std_mod_line_cnt").alias("n")))
    heads = bounded_broadcast(model_headers.groupBy(F.col("mc_id").alias("_h")).agg(
        F.max(F.col("status") == 0).alias("_disabled")))
    joined = models.join(n, F.col("sub_mc_id") == F.col("_t"), "left").join(
        heads, F.col("sub_mc_id") == F.col("_h"), "left")
    state = (F.when(F.col("n").isNotNull(), TEMPLATE_ACTIVE)
             .when(F.coalesce(F.col("_disabled"), F.lit(False)), TEMPLATE_DISABLED)
             .otherwise(TEMPLATE_MISSING))
    return joined.select("sub_mc_id", "pieces", "machines", "first_start", "last_start",
                         state.alias("template"), "n")


def duplicate_packet_report(packets: DataFrame) -> DataFrame:
    """Per machine and UTC day: packets, exact copies, and packets re-sent later.

    An exact copy repeats every column of an earlier packet; a re-sent packet
    repeats a packet's machine, model, piece index and slots at another time.
    Both counts leave out the first occurrence; a re-sent packet counts on the
    day it was sent again.
    """
    from bondlens.schemas import BOND_PACKETS, SLOT_NAMES
    cols = BOND_PACKETS.fieldNames()
    day = utc_date(F.col("__time")).alias("day")
    exact = packets.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).groupBy(
        "SIMID", day).agg(F.sum("_n").alias("packets"), F.sum(F.col("_n") - 1).alias("exact_copies"))
    content = ["SIMID", "MachineType", "Sendcount", *SLOT_NAMES]
    # Times of a packet by day; the first one of all is the packet itself.
    times = packets.groupBy(*content, day).agg(F.countDistinct("__time").alias("_t"))
    first_day = F.min("day").over(Window.partitionBy(*content))
    resent = times.select("SIMID", "day", (F.col("_t") - (F.col("day") == first_day).cast("int")).alias("_r")) \
        .groupBy("SIMID", "day").agg(F.sum("_r").alias("resent"))
    out = exact.join(resent, [exact["SIMID"].eqNullSafe(resent["SIMID"]), exact["day"] == resent["day"]],
                     "left").select(exact["SIMID"], exact["day"], "packets", "exact_copies",
                                    F.coalesce(resent["resent"], F.lit(0)).alias("resent"))
    return out.select("SIMID", "day", F.col("packets").cast("long"), F.col("exact_copies").cast("long"),
                      F.col("resent").cast("long"))
