"""Wire-bond inspection: packets and templates to verdicts in one lazy plan.

Plan shape (see ``explain``): the packet scan, filter, slot unpivot and parse
are one narrow stage. Piece statistics are a two-phase aggregate at
(piece, declared count) grain. Routed 'full' and 'linked' pieces join back to
their wires on a struct key; trimming, neighbour spacing and scoring are
windows in the join's stage, with the template tables broadcast after a size
check. The verdicts are two-phase aggregates. Templates are read once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.operators import episodes, geometry, pieces, proposals, telemetry, templates, verdicts
from bondlens.session import checkpoint_root, work_path
from bondlens.sinks.tables import write_ordered
from bondlens.sources.checks import EmptyInputError
from bondlens.sources.tables import read_table


@dataclass
class InspectionInputs:
    packets: DataFrame
    model_headers: DataFrame
    template_wires: DataFrame


def load_inputs(spark: SparkSession, base_dir: str) -> InspectionInputs:
    return InspectionInputs(
        read_table(spark, base_dir, "bond_packets"),
        read_table(spark, base_dir, "model_headers"),
        read_table(spark, base_dir, "template_wires"),
    )


@dataclass
class InspectionStages:
    """Intermediate frames of one inspection, for reports and checks."""
    wires: DataFrame
    templates: DataFrame
    counts: DataFrame
    routed: DataFrame
    comparable: DataFrame
    spaced: DataFrame
    scored: DataFrame
    verdicts: DataFrame


def inspection_stages(accepted: DataFrame, model_headers: DataFrame, template_wires: DataFrame,
                      check_templates: bool = True, scope: tuple[str, ...] = (),
                      materialize: bool = True) -> InspectionStages:
    """Build every stage of the inspection over accepted packets.

    ``scope`` names columns of ``accepted`` that lead every piece and verdict
    key, so that several independent inspections (one per scheduled run, say)
    run as one plan; the verdicts keep those columns first. With
    ``materialize`` the routing table is checkpointed (an eager job).
    """
    tset = templates.TemplateSet(template_wires, model_headers)
    if check_templates and tset.rows == 0:
        raise EmptyInputError("no active templates: the run stops before writing anything")
    tpl, counts = tset.broadcast_templates(), tset.broadcast_counts()
    slots = telemetry.unpivot_slots(accepted, split_fields=True, carry=scope)
    wires = telemetry.parse_wires(slots, carry=scope)
    routed = pieces.route_ports(pieces.port_stats(wires, scope), counts, checked=True)
    if materialize:
        checkpoint_root(accepted.sparkSession)
        # The routing table (one row per piece and declared count) feeds four
        # branches; writing it once to the checkpoint folder keeps the packet
        # scan, parse and piece aggregate from running once per branch.
        routed = routed.checkpoint()
    kept = routed.where(F.col("n_models") <= 1)
    comparable = geometry.trim_link_wires(pieces.comparable_wires(accepted, routed, scope))
    spaced = geometry.neighbour_distances(comparable, order=geometry.INPUT_WIRE_ORDER)
    scored = geometry.score_wires(spaced, tpl, checked=True)
    all_verdicts = verdicts.union_verdicts(
        verdicts.no_template_verdicts(kept, scope),
        verdicts.missing_wire_verdicts(kept, scope),
        verdicts.extra_wire_verdicts(kept, scope),
        verdicts.geometry_verdicts(scored, scope),
        scope=scope,
    )
    return InspectionStages(wires, tpl, counts, routed, comparable, spaced, scored,
                            verdicts.with_program(all_verdicts, scope=scope))


def inspect_pieces(packets: DataFrame, model_headers: DataFrame, template_wires: DataFrame,
                   override: bool = False) -> DataFrame:
    """Verdicts for every piece in ``packets``.

    Raises when no active template exists. With ``override``, verdicts of
    models listed as disabled are reported as code 0 'Invalidation'.
    """
    accepted = telemetry.filter_packets(packets)
    out = inspection_stages(accepted, model_headers, template_wires).verdicts
    if override:
        out = verdicts.override_disabled(out, templates.disabled_models(model_headers))
    return out


def stages_for(spark: SparkSession, base_dir: str) -> InspectionStages:
    inputs = load_inputs(spark, base_dir)
    accepted = telemetry.filter_packets(inputs.packets)
    return inspection_stages(accepted, inputs.model_headers, inputs.template_wires)


# Named queries over a folder of tables ------------------------------------

SCORED_COLUMNS = geometry.PROFILE_COLUMNS + [
    "lead_len", "pad_len", "std_lead_diff", "std_pad_diff", "lead_threshold", "pad_threshold",
    "lead_offset", "pad_offset", "code"]


def filter_packets_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bonder packets that carry wire data; other devices, incomplete packets and status messages dropped."""
    return telemetry.filter_packets(read_table(spark, base_dir, "bond_packets"))


def unpivot_slots_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten slot rows per kept packet with machine, trimmed model, time, declared count and piece index."""
    return telemetry.unpivot_slots(filter_packets_query(spark, base_dir))


def parse_wires_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed wire row per parsable slot, with base model and wire length."""
    return telemetry.parse_wires(unpivot_slots_query(spark, base_dir))


def active_templates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Template wires of models whose header is active, under the names the inspection uses."""
    inputs = load_inputs(spark, base_dir)
    return templates.active_templates(inputs.template_wires, inputs.model_headers)


def template_wire_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wires each active model's template requires."""
    return templates.template_wire_counts(active_templates_query(spark, base_dir))


def disabled_models_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model names whose template header is disabled."""
    return templates.disabled_models(read_table(spark, base_dir, "model_headers"))


def piece_profile_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every wire with its piece's start time and received row count."""
    return pieces.piece_profile(parse_wires_query(spark, base_dir))


WIRE_ORDER = ["sim_id", "mc_id", "first_draw_time", "pieces_index", "line_no", "dt", "pad_x", "pad_y",
              "lead_x", "lead_y", "check_port"]


def order_wires_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every profiled wire, written in output order with its position: machine, model, piece, wire number."""
    path = work_path(spark, "ordered-wires")
    write_ordered(piece_profile_query(spark, base_dir), path, WIRE_ORDER)
    return spark.read.parquet(path)


def propose_templates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draft templates for models produced without an active one."""
    return proposals.propose_templates(parse_wires_query(spark, base_dir),
                                       template_wire_counts_query(spark, base_dir))


def failure_episodes_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each machine kept misplacing wires before a good piece followed."""
    return episodes.failure_episodes(inspect_pieces_query(spark, base_dir))


def models_per_piece_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact number of base models seen per machine and piece index."""
    return pieces.models_per_piece(parse_wires_query(spark, base_dir))


def drop_mixed_pieces_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiled wires without machine-and-index pairs seen under several base models."""
    return pieces.drop_mixed_pieces(parse_wires_query(spark, base_dir))


def route_pieces_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inspection branch of every kept piece and declared count."""
    return pieces.route_pieces(stages_for(spark, base_dir).routed)


def unrouted_pieces_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces that get no verdict, by reason, with their row counts."""
    return pieces.unrouted_pieces(stages_for(spark, base_dir).routed)


def trim_link_wires_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wires of linked pieces after removing the two link wires and renumbering."""
    inputs = load_inputs(spark, base_dir)
    accepted = telemetry.filter_packets(inputs.packets)
    st = inspection_stages(accepted, inputs.model_headers, inputs.template_wires)
    linked = pieces.comparable_wires(accepted, st.routed).where(F.col("branch") == pieces.LINKED)
    return geometry.comparable_columns(geometry.trim_link_wires(linked))


def neighbour_distances_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lead and pad distance of every comparable wire from the previous one."""
    return geometry.comparable_columns(stages_for(spark, base_dir).spaced, ["lead_len", "pad_len"])


def score_wires_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comparable wires scored against the template spacing, two-sided."""
    return stages_for(spark, base_dir).scored.select(*SCORED_COLUMNS)


def score_one_sided_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Comparable wires scored against the template spacing; only too-long spacing fails."""
    st = stages_for(spark, base_dir)
    return geometry.score_wires(st.spaced, st.templates, two_sided=False, checked=True).select(
        *SCORED_COLUMNS)


def no_template_verdicts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code 3 verdicts per machine and model without an active template."""
    return verdicts.no_template_verdicts(stages_for(spark, base_dir).routed.where("n_models <= 1"))


def missing_wire_verdicts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code 2 verdicts for pieces declaring too few wires (or exactly one extra)."""
    return verdicts.missing_wire_verdicts(stages_for(spark, base_dir).routed.where("n_models <= 1"))


def extra_wire_verdicts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code 4 verdicts for pieces declaring one extra or more than two extra wires."""
    return verdicts.extra_wire_verdicts(stages_for(spark, base_dir).routed.where("n_models <= 1"))


def geometry_verdicts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pass or fail of complete pieces on wire geometry, listing misplaced wires."""
    return verdicts.geometry_verdicts(stages_for(spark, base_dir).scored)


def inspect_pieces_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """All verdicts of the inspection over the whole packet table."""
    inputs = load_inputs(spark, base_dir)
    return inspect_pieces(inputs.packets, inputs.model_headers, inputs.template_wires)


def split_disabled_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """All verdicts, marked when their full model name is listed as disabled."""
    inputs = load_inputs(spark, base_dir)
    out = inspect_pieces(inputs.packets, inputs.model_headers, inputs.template_wires)
    return verdicts.split_disabled(out, templates.disabled_models(inputs.model_headers))


def override_disabled_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """All verdicts, with listed disabled models reported as invalidated."""
    inputs = load_inputs(spark, base_dir)
    return inspect_pieces(inputs.packets, inputs.model_headers, inputs.template_wires, override=True)


# Default slice of a manual replay: one UTC day and one model family.
REPLAY_START = "2026-03-08 00:00:00"
REPLAY_END = "2026-03-08 23:59:59"
REPLAY_MODEL_PREFIX = "KT"


def replay_slice(packets: DataFrame, start, end, model_prefix: str) -> DataFrame:
    """Accepted packets with ``start <= __time <= end`` and a raw model starting with the prefix."""
    from bondlens.functions.times import ts_lit
    return telemetry.filter_packets(packets).where(
        F.col("__time").between(ts_lit(start), ts_lit(end))
        & F.col("MachineType").startswith(model_prefix))


def replay_inspection_slice_query(spark: SparkSession, base_dir: str, start=REPLAY_START,
                                  end=REPLAY_END, model_prefix: str = REPLAY_MODEL_PREFIX) -> DataFrame:
    """The inspection re-run over a closed time range and one model family."""
    inputs = load_inputs(spark, base_dir)
    sliced = replay_slice(inputs.packets, start, end, model_prefix)
    return inspect_pieces(sliced, inputs.model_headers, inputs.template_wires)
