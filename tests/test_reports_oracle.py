"""Report queries match their reference SQL; approximate ones stay within bounds."""

import math

import pytest

from bondlens.plans import reports as R
from bondlens.plans import reports_sql as S
from bondlens.plans.trials import try_inactive_templates_query
from tests.compare import assert_same, duck

CASES = [
    ("daily_verdict_counts", R.daily_verdict_counts_query, S.DAILY_VERDICT_COUNTS_SQL),
    ("machine_defect_rates", R.machine_defect_rates_query, S.MACHINE_DEFECT_RATES_SQL),
    ("top_failing_machines", R.top_failing_machines_query, S.TOP_FAILING_MACHINES_SQL),
    ("wire_failure_hotspots", R.wire_failure_hotspots_query, S.WIRE_FAILURE_HOTSPOTS_SQL),
    ("late_packet_report", R.late_packet_report_query, S.LATE_PACKET_REPORT_SQL),
    ("packet_validation_report", R.packet_validation_report_query, S.PACKET_VALIDATION_REPORT_SQL),
    ("template_spacing_drift", R.template_spacing_drift_query, S.TEMPLATE_SPACING_DRIFT_SQL),
    ("line_quality_summary", R.line_quality_summary_query, S.LINE_QUALITY_SUMMARY_SQL),
    ("model_changeovers", R.model_changeovers_query, S.MODEL_CHANGEOVERS_SQL),
    ("machine_hourly_throughput", R.machine_hourly_throughput_query, S.MACHINE_HOURLY_THROUGHPUT_SQL),
    ("models_per_piece_approx", R.models_per_piece_approx_query, S.MODELS_PER_PIECE_APPROX_SQL),
    ("exception_report", R.exception_report_query, S.EXCEPTION_REPORT_SQL),
    ("template_coverage", R.template_coverage_query, S.TEMPLATE_COVERAGE_SQL),
    ("duplicate_packet_report", R.duplicate_packet_report_query, S.DUPLICATE_PACKET_REPORT_SQL),
    ("wire_usage_report", R.wire_usage_report_query, S.WIRE_USAGE_REPORT_SQL),
    ("machine_drift_warnings", R.machine_drift_warnings_query, S.MACHINE_DRIFT_WARNINGS_SQL),
    ("try_inactive_templates", try_inactive_templates_query, S.TRY_INACTIVE_TEMPLATES_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql)


def test_distinct_pieces_estimate_within_five_percent(spark, sf01):
    got = {(r.day, r.sub_mc_id): (r.pieces_est, r.rows)
           for r in R.distinct_pieces_per_model_day_approx_query(spark, sf01).collect()}
    from bondlens.plans.inspection_sql import WIRES_CTE
    exact = duck(sf01).execute("WITH" + WIRES_CTE + """
        SELECT CAST(dt AS DATE), sub_mc_id, count(DISTINCT (sim_id, pieces_index)), count(*)
        FROM wires GROUP BY ALL""").fetchall()
    assert len(exact) == len(got)
    for day, model, n, rows in exact:
        est, got_rows = got[(day, model)]
        assert got_rows == rows
        assert abs(est - n) <= 0.05 * n


def test_offset_quantiles_within_rank_error(spark, sf01):
    from bondlens.plans.inspection_sql import SCORED_CTE
    got = {(r.sub_mc_id, r.line_no): r for r in R.offset_quantiles_approx_query(spark, sf01).collect()}
    values = duck(sf01).execute("WITH" + SCORED_CTE + """
        SELECT sub_mc_id, line_no, list(abs(lead_offset) ORDER BY abs(lead_offset))
                                     FILTER (WHERE lead_offset IS NOT NULL),
               list(abs(pad_offset) ORDER BY abs(pad_offset)) FILTER (WHERE pad_offset IS NOT NULL)
        FROM scored GROUP BY ALL
        HAVING count(lead_offset) + count(pad_offset) > 0""").fetchall()
    assert len(values) == len(got)
    for model, line, leads, pads in values:
        row = got[(model, line)]
        for vals, p50, p95 in ((leads or [], row.lead_p50, row.lead_p95), (pads or [], row.pad_p50, row.pad_p95)):
            if not vals:
                assert p50 is None and p95 is None
                continue
            n = len(vals)
            for q, v in ((0.5, p50), (0.95, p95)):
                target = math.ceil(q * n)
                ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
                assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
