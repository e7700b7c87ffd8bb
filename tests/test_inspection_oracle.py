"""Each inspection step matches its reference SQL on real and odd tables."""

import pytest

from bondlens.plans import inspection as I
from bondlens.plans import inspection_sql as S
from tests.compare import assert_same, duck

CASES = [
    ("filter_packets", I.filter_packets_query, S.FILTER_PACKETS_SQL),
    ("unpivot_slots", I.unpivot_slots_query, S.UNPIVOT_SLOTS_SQL),
    ("parse_wires", I.parse_wires_query, S.PARSE_WIRES_SQL),
    ("active_templates", I.active_templates_query, S.ACTIVE_TEMPLATES_SQL),
    ("template_wire_counts", I.template_wire_counts_query, S.TEMPLATE_WIRE_COUNTS_SQL),
    ("disabled_models", I.disabled_models_query, S.DISABLED_MODELS_SQL),
    ("piece_profile", I.piece_profile_query, S.PIECE_PROFILE_SQL),
    ("models_per_piece", I.models_per_piece_query, S.MODELS_PER_PIECE_SQL),
    ("drop_mixed_pieces", I.drop_mixed_pieces_query, S.DROP_MIXED_PIECES_SQL),
    ("route_pieces", I.route_pieces_query, S.ROUTE_PIECES_SQL),
    ("unrouted_pieces", I.unrouted_pieces_query, S.UNROUTED_PIECES_SQL),
    ("trim_link_wires", I.trim_link_wires_query, S.TRIM_LINK_WIRES_SQL),
    ("neighbour_distances", I.neighbour_distances_query, S.NEIGHBOUR_DISTANCES_SQL),
    ("score_wires", I.score_wires_query, S.SCORE_WIRES_SQL),
    ("score_one_sided", I.score_one_sided_query, S.SCORE_ONE_SIDED_SQL),
    ("no_template_verdicts", I.no_template_verdicts_query, S.NO_TEMPLATE_VERDICTS_SQL),
    ("missing_wire_verdicts", I.missing_wire_verdicts_query, S.MISSING_WIRE_VERDICTS_SQL),
    ("extra_wire_verdicts", I.extra_wire_verdicts_query, S.EXTRA_WIRE_VERDICTS_SQL),
    ("geometry_verdicts", I.geometry_verdicts_query, S.GEOMETRY_VERDICTS_SQL),
    ("inspect_pieces", I.inspect_pieces_query, S.INSPECT_PIECES_SQL),
    ("split_disabled", I.split_disabled_query, S.SPLIT_DISABLED_SQL),
    ("override_disabled", I.override_disabled_query, S.OVERRIDE_DISABLED_SQL),
    ("order_wires", I.order_wires_query, S.ORDER_WIRES_SQL),
    ("propose_templates", I.propose_templates_query, S.PROPOSE_TEMPLATES_SQL),
    ("failure_episodes", I.failure_episodes_query, S.FAILURE_EPISODES_SQL),
    ("replay_inspection_slice", I.replay_inspection_slice_query, S.REPLAY_INSPECTION_SLICE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql)
