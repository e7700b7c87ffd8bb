"""Position-ordered geometry: reference SQL, the documented example and invariance."""

import pytest
from pyspark.sql import functions as F

from bondlens.operators import geometry, pieces
from bondlens.plans import geometry as G
from bondlens.plans import geometry_sql as S
from tests.compare import assert_same, duck

CASES = [
    ("normalise_origin", G.normalise_origin_query, S.NORMALISE_ORIGIN_SQL),
    ("order_by_diagonal", G.order_by_diagonal_query, S.ORDER_BY_DIAGONAL_SQL),
    ("diagonal_distances", G.diagonal_distances_query, S.DIAGONAL_DISTANCES_SQL),
    ("score_absolute", G.score_absolute_query, S.SCORE_ABSOLUTE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql)


def _piece(spark, points, shift=(0.0, 0.0), numbers=None):
    """An invented eight-wire piece: pads on a zig-zag, leads offset by (300, 400)."""
    rows = []
    for i, (x, y) in enumerate(points, start=1):
        n = numbers[i - 1] if numbers else i
        px, py = x + shift[0], y + shift[1]
        rows.append(("S1", "M0", "M0", None, n, px, py, px + 300.0, py + 400.0, 500.0, 8, 7, None, 8))
    schema = ("sim_id string, mc_id string, sub_mc_id string, dt timestamp, line_no int, pad_x double, "
              "pad_y double, lead_x double, lead_y double, wire_len double, check_port int, "
              "pieces_index long, first_draw_time timestamp, cnt long")
    return spark.createDataFrame(rows, schema).withColumn(pieces.PIECE_KEY, pieces.piece_key())


ZIGZAG = [(100.0 * i, 75.0 * (i % 2)) for i in range(1, 9)]


def test_diagonal_order_of_clean_piece(spark):
    ordered = geometry.order_by_diagonal(geometry.normalise_origin(_piece(spark, ZIGZAG)))
    seq = [r.line_no for r in ordered.orderBy("side", "side_rank").collect()]
    assert seq == [1, 3, 5, 7, 8, 2, 4, 6]


def test_shift_and_renumbering_leave_distances_unchanged(spark):
    def distances(df):
        ordered = geometry.order_by_diagonal(geometry.normalise_origin(df))
        rows = geometry.diagonal_distances(ordered).select("lead_len", "pad_len").collect()
        return sorted((round(r.lead_len or -1, 9), round(r.pad_len or -1, 9)) for r in rows)

    base = distances(_piece(spark, ZIGZAG))
    assert distances(_piece(spark, ZIGZAG, shift=(1234.5, -77.25))) == base
    assert distances(_piece(spark, ZIGZAG, numbers=[8, 7, 6, 5, 4, 3, 2, 1])) == base


@pytest.mark.parametrize("numbers", [None, [8, 7, 6, 5, 4, 3, 2, 1]], ids=["numbered", "renumbered"])
@pytest.mark.parametrize("missing", [None, 1, 4, 8])
def test_missing_pad_passes_and_displaced_wire_fails(spark, missing, numbers):
    """Invented pieces: as the template says, and with one wire moved by 60 where 20 is allowed."""
    template = spark.createDataFrame(
        [("M0", n, x + 300.0, y + 400.0, x, y, 20.0, 20.0, 500.0) for n, (x, y) in enumerate(ZIGZAG, 1)],
        "std_mc_id string, std_line_no int, std_lead_x double, std_lead_y double, std_pad_x double, "
        "std_pad_y double, lead_threshold double, pad_threshold double, std_wire_len double")
    moved = [(x + 60.0 * (n == 5), y) for n, (x, y) in enumerate(ZIGZAG, 1)]
    for points, code in ((ZIGZAG, 0), (moved, 1)):
        piece = _piece(spark, points, shift=(10.0, 20.0), numbers=numbers)
        if missing:
            piece = piece.withColumn("pad_x", F.when(F.col("line_no") != missing, F.col("pad_x")))
        assert [r.code for r in G.inspect_by_geometry(piece, template).collect()] == [code]


def test_inspect_by_geometry_ignores_numbering(spark, sf01):
    st = G.inspection.stages_for(spark, sf01)
    plain = G.inspect_by_geometry(st.comparable, st.templates)
    renumbered = st.comparable.withColumn("line_no", F.lit(1000) - F.col("line_no"))
    shuffled = G.inspect_by_geometry(renumbered, st.templates)
    key = ["sim_id", "mc_id", "dt"]
    a = {tuple(r[:3]): r.code for r in plain.select(*key, "code").collect()}
    b = {tuple(r[:3]): r.code for r in shuffled.select(*key, "code").collect()}
    assert a == b and len(a) > 0
