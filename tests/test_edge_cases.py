"""Edge cases of single operators on small invented rows."""

import datetime as dt

from pyspark.sql import functions as F

from bondlens.operators import geometry, pieces, telemetry, verdicts, weekly
from bondlens.schemas import BOND_PACKETS

T0 = dt.datetime(2026, 3, 2, 8, 0, 0)


def _packets(spark, rows):
    """Invented packets: (B1, B2, device_type, receive_date, MachineType) per row."""
    full = []
    for i, (b1, b2, device, received, model) in enumerate(rows):
        full.append(("S1", model, T0 + dt.timedelta(seconds=i), received, device, 8, 100 + i,
                     b1, b2, None, None, None, None, None, None, None, None))
    return spark.createDataFrame(full, BOND_PACKETS)


def test_status_text_in_first_slot_drops_the_packet(spark):
    rows = [(b1, "2,1,1,1,1", "WB", "2026-03-02", "M0")
            for b1 in ("DIE1", "LEAD1", ".05", "1,j", "ln2", None)]
    rows += [("1,1,1,1,1", "DIE2", "WB", "2026-03-02", "M0"),   # only B1 is tested
             ("1,1,1,1,1", None, "DB", "2026-03-02", "M0"),
             ("1,1,1,1,1", None, "WB", None, "M0"),
             ("1,1,1,1,1", None, "WB", "2026-03-02", None)]
    kept = telemetry.filter_packets(_packets(spark, rows)).collect()
    assert [r.B2 for r in kept] == ["DIE2"]


def test_slot_parsing(spark):
    slots = ["2,10,20,30,40", None, "", "0,1,1,1,1", "x,1,1,1,1", "2,10,20", "7.0,1,2,3,4",
             "7.9,1,N/A,3,4", " 3 ,1,2,3,4,99", "-4,1,1,1,1", "7.,1,1,1,1"]
    rows = [(s, None, "WB", "2026-03-02", " M0#A ") for s in slots]
    wires = telemetry.packets_to_wires(_packets(spark, rows))
    got = sorted(((r.line_no, r.pad_x, r.pad_y, r.lead_x, r.lead_y) for r in wires.collect()), key=str)
    assert got == sorted([(2, 10.0, 20.0, 30.0, 40.0), (2, 10.0, 20.0, None, None), (3, 1.0, 2.0, 3.0, 4.0),
                          (7, 1.0, 2.0, 3.0, 4.0), (7, 1.0, None, 3.0, 4.0)], key=str)
    assert {r.mc_id for r in wires.collect()} == {"M0#A"}
    assert {r.sub_mc_id for r in wires.collect()} == {"M0"}


def _comparable(spark, wires, branch):
    """Invented wires of one piece as comparable rows: (line_no, pad_x, pad_y, lead_x, lead_y)."""
    rows = [("S1", "M0", "M0", T0, n, px, py, lx, ly,
             None if None in (px, py, lx, ly) else ((lx - px) ** 2 + (ly - py) ** 2) ** 0.5,
             len(wires), 1, T0, len(wires), branch) for n, px, py, lx, ly in wires]
    schema = ("sim_id string, mc_id string, sub_mc_id string, dt timestamp, line_no int, pad_x double, "
              "pad_y double, lead_x double, lead_y double, wire_len double, check_port int, "
              "pieces_index long, first_draw_time timestamp, cnt long, branch string")
    return spark.createDataFrame(rows, schema).withColumn(pieces.PIECE_KEY, pieces.piece_key())


def test_equal_link_groups_remove_all_four_candidates(spark):
    wires = [(i, 100.0 * i, 0.0, 100.0 * i + 300, 400.0) for i in range(1, 11)]
    kept = geometry.trim_link_wires(_comparable(spark, wires, pieces.LINKED)).collect()
    assert sorted(r.pad_x for r in kept) == [100.0 * i for i in range(3, 9)]
    assert sorted(r.line_no for r in kept) == list(range(1, 7))


def test_shorter_link_group_is_removed(spark):
    wires = [(1, 10.0, 0.0, 13.0, 4.0), (2, 20.0, 0.0, 23.0, 4.0)]
    wires += [(i, 100.0 * i, 0.0, 100.0 * i + 300, 400.0) for i in range(3, 11)]
    kept = geometry.trim_link_wires(_comparable(spark, wires, pieces.LINKED)).collect()
    assert sorted(r.pad_x for r in kept) == [100.0 * i for i in range(3, 11)]
    assert sorted(r.line_no for r in kept) == list(range(1, 9))


def test_failure_text_prints_null_offsets(spark):
    scored = spark.createDataFrame(
        [("S1", "M0", T0, T0, 8, None, -10.0, 1), ("S1", "M0", T0, T0, 3, 10.0, 0.0, 1),
         ("S1", "M0", T0, T0, 1, None, None, 0), ("S2", "M0", T0, T0, 1, 0.25, -0.04, 0)],
        "sim_id string, mc_id string, dt timestamp, first_draw_time timestamp, line_no int, "
        "lead_offset double, pad_offset double, code int")
    got = {r.sim_id: (r.code, r.description) for r in verdicts.geometry_verdicts(scored).collect()}
    assert got == {"S1": (1, "ln3LeOf10.0PaOf0.0;ln8LeOfnullPaOf-10.0"), "S2": (0, "qualified")}


def test_week_labels_at_year_edges(spark):
    days = [dt.date(2024, 1, 7), dt.date(2023, 1, 1), dt.date(2026, 3, 15), dt.date(2024, 12, 31)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [r[0] for r in df.select(weekly.week_label(F.col("d"))).collect()]
    assert got == ["2024-1", "2023-0", "2026-11", "2024-53"]
    assert weekly.is_new_week(dt.date(2024, 1, 8)) and not weekly.is_new_week(dt.date(2024, 1, 9))
