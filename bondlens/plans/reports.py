"""Quality and production reports as named queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bondlens.operators import drift, reports, telemetry, usage
from bondlens.plans import inspection
from bondlens.session import work_path
from bondlens.sources.tables import read_table

# Packets whose wires one task compares: ten wires a packet, so some 50 MB.
PACKETS_PER_PART = 20_000


def _verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return inspection.inspect_pieces_query(spark, base_dir)


def _scored(spark: SparkSession, base_dir: str) -> DataFrame:
    return inspection.stages_for(spark, base_dir).scored


def daily_verdict_counts_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts per UTC day, base model and code."""
    return reports.daily_verdict_counts(_verdicts(spark, base_dir))


def machine_defect_rates_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per machine: geometry judgements, failures and their share, other outcomes."""
    return reports.machine_defect_rates(_verdicts(spark, base_dir))


def top_failing_machines_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per base model, the machines with the most geometry failures, ties kept."""
    return reports.top_failing_machines(_verdicts(spark, base_dir))


def wire_failure_hotspots_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model and wire position: scored rows, failures and mean deviations."""
    return reports.wire_failure_hotspots(_scored(spark, base_dir))


def offset_quantiles_approx_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of absolute deviations per model and wire."""
    return reports.offset_quantiles_approx(_scored(spark, base_dir))


def models_per_piece_approx_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimate of base models per machine and piece index."""
    return reports.models_per_piece_approx(inspection.parse_wires_query(spark, base_dir))


def distinct_pieces_per_model_day_approx_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimate of distinct pieces per base model and UTC day."""
    return reports.distinct_pieces_per_model_day_approx(inspection.parse_wires_query(spark, base_dir))


def template_spacing_drift_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median offsets of qualified pieces per model and wire position."""
    return reports.template_spacing_drift(_scored(spark, base_dir))


def line_quality_summary_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily outcome counts per workshop and production line."""
    return reports.line_quality_summary(_verdicts(spark, base_dir), read_table(spark, base_dir, "devices"))


def model_changeovers_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each machine switched base model between consecutive pieces."""
    pieces = reports.distinct_pieces(inspection.parse_wires_query(spark, base_dir))
    return reports.model_changeovers(pieces)


def machine_hourly_throughput_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pieces started and models run per machine and UTC hour."""
    pieces = reports.distinct_pieces(inspection.parse_wires_query(spark, base_dir))
    return reports.machine_hourly_throughput(pieces)


def packet_validation_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted and rejected packets per day, machine and first broken rule; rejected ones go to a quarantine."""
    return validate_packets(read_table(spark, base_dir, "bond_packets"), work_path(spark, "packet-quarantine"))


def validate_packets(packets: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rejected packets with their reason to ``quarantine_path``; return the report."""
    checked = reports.packet_rejections(packets)
    checked.where("reason <> 'accepted'").write.mode("append").parquet(quarantine_path)
    return reports.packet_validation_report(packets)


def late_packet_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per machine and event day, packets and those received on a later day."""
    return reports.late_packet_report(telemetry.filter_packets(read_table(spark, base_dir, "bond_packets")))


def exception_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily HTML table of failed verdicts."""
    return reports.exception_report(_verdicts(spark, base_dir))


def template_coverage_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which production models run with an active, disabled or missing template."""
    from bondlens.plans.inspection import load_inputs
    from bondlens.operators import templates
    inputs = load_inputs(spark, base_dir)
    counts = templates.template_wire_counts(
        templates.active_templates(inputs.template_wires, inputs.model_headers))
    return reports.template_coverage(inspection.parse_wires_query(spark, base_dir),
                                     inputs.model_headers, counts)


def duplicate_packet_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies and re-sent packets per machine and day."""
    return reports.duplicate_packet_report(read_table(spark, base_dir, "bond_packets"))


def wire_usage_report_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bonding wire used per day, machine and base model, beside what the templates call for."""
    packets = read_table(spark, base_dir, "bond_packets")
    parts = packets.count() // PACKETS_PER_PART + 1
    return usage.wire_usage(telemetry.packets_to_wires(packets.repartition(parts)),
                            inspection.active_templates_query(spark, base_dir), parts)


def machine_drift_warnings_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Machines whose wire spacing leaves their own normal range while their pieces still pass."""
    return drift.machine_drift_warnings(_scored(spark, base_dir))
