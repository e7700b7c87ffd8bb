"""Failure episodes, drafted templates, repaired statistics and ordered files, by rows worked out by hand."""

import datetime as dt
import glob

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bondlens.operators.drift import machine_drift_warnings
from bondlens.operators.episodes import failure_episodes
from bondlens.operators.proposals import propose_templates
from bondlens.operators.usage import distinct_wires, wire_usage
from bondlens.operators.weekly import repair_stats
from bondlens.sinks.tables import write_ordered


def at(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


def test_episodes_join_across_days_and_end_at_the_next_good_piece(spark):
    verdicts = [("M", "A", at(2, 1), 1), ("M", "A", at(2, 2), 0), ("M", "A", at(2, 3), 1), ("M", "A", at(2, 4), 2),
                ("M", "A", at(3, 1), 1), ("M", "A", at(7, 1), 1), ("M", "A", at(9, 1), 0), ("M", "A", at(9, 2), 0),
                ("M", "A", at(9, 3), 1), ("M", "A#x", at(2, 5), 1), (None, "A", at(2, 1), 0), (None, "A", at(4, 1), 1)]
    df = spark.createDataFrame(verdicts, "sim_id string, mc_id string, dt timestamp, code int")
    found = sorted(map(tuple, failure_episodes(df).collect()), key=str)
    assert found == sorted([
        ("M", "A", at(2, 1), at(2, 1), 1, at(2, 2)), ("M", "A", at(2, 3), at(7, 1), 3, at(9, 1)),
        ("M", "A", at(9, 3), at(9, 3), 1, None), ("M", "A#x", at(2, 5), at(2, 5), 1, None),
        (None, "A", at(4, 1), at(4, 1), 1, None)], key=str)


def piece(index, pads, port=None, model="NEW#1", shift=0.0):
    """Invented wires of a piece, leads 3 and 4 away from their pads."""
    return [("M", model, model.split("#")[0], at(2, index), line, None if x is None else x + shift, 0.0 + shift,
             None if x is None else x + shift + 3, 4.0 + shift, 5.0, port or len(pads), index)
            for line, x in enumerate(pads, 1)]


def drafts(spark, rows):
    schema = ("sim_id string, mc_id string, sub_mc_id string, dt timestamp, line_no int, pad_x double, pad_y double, "
              "lead_x double, lead_y double, wire_len double, check_port int, pieces_index long")
    known = spark.createDataFrame([("KNOWN", 2)], "std_mc_id string, std_mod_line_cnt long")
    return sorted(map(tuple, propose_templates(spark.createDataFrame(rows, schema), known).collect()))


def test_templates_are_medians_of_the_usual_size_wherever_pieces_lay(spark):
    rows = piece(1, [0, 10]) + piece(2, [0, 13]) + piece(3, [0, None]) + piece(4, [0, 10, 20])
    rows += piece(5, [0, 99], port=3) + piece(6, [0, 99])[:1] + piece(7, [0, 1], model="KNOWN")
    moved = piece(1, [0, 10], shift=500.0) + piece(2, [0, 13], shift=-7.5) + rows[4:]
    want = [("NEW", 1, 3, 3.0, 4.0, 0.0, 0.0, None, None, 5.0), ("NEW", 2, 3, 14.5, 4.0, 11.5, 0.0, 11.5, 11.5, 5.0)]
    assert drafts(spark, rows) == want == drafts(spark, moved)
    # Two sizes are equally frequent: the smaller one counts.
    assert len(drafts(spark, piece(1, [0, 1, 2]) + piece(2, [0, 1]))) == 2


def test_repaired_statistics_stay_repaired(spark):
    schema = "week_num string, dept_id int, p_cnt float, m_cnt float, shared_ratio float"
    stored = spark.createDataFrame([("2026-9", 1, 5.0, 2.0, 0.5), ("2026-9", 1, 4.0, 9.0, 0.5), ("2026-9", 2, 1.0, None, 1.0),
                                    ("2026-9", None, 1.0, 1.0, 1.0), ("2026-10", 1, 3.0, 3.0, 1.0)], schema)
    latest = spark.createDataFrame([("2026-9", 1, 6.0, None, 0.5), ("2026-9", 2, 1.0, None, None),
                                    ("2026-10", 2, None, 1.0, 1.0)], schema)
    repaired = repair_stats(stored, latest)
    assert sorted(map(tuple, repaired.collect()), key=str) == sorted([
        ("2026-9", 1, 6.0, 2.0, 0.5, "changed"), ("2026-9", 2, 1.0, None, 1.0, "unchanged"),
        ("2026-9", None, 1.0, 1.0, 1.0, "kept"), ("2026-10", 1, 3.0, 3.0, 1.0, "kept"),
        ("2026-10", 2, None, 1.0, 1.0, "added")], key=str)
    again = repair_stats(repaired.drop("action"), latest)
    assert again.drop("action").exceptAll(repaired.drop("action")).isEmpty()
    assert {r.action for r in again.select("action").distinct().collect()} == {"kept", "unchanged"}


def test_files_in_name_order_hold_the_table_in_order(spark, tmp_path):
    # Small ranges would be merged into one file, which could not be out of order.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = spark.range(5000).select(F.when(F.col("id") % 3 > 0, F.col("id") * 7919 % 5000).alias("key"), "id")
    try:
        write_ordered(rows.repartition(9), str(tmp_path / "out"), ["key", "id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = sorted(glob.glob(str(tmp_path / "out" / "*.parquet")))
    read = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert len(files) > 1 and [r["position"] for r in read] == list(range(1, 5001))
    assert [(r["key"], r["id"]) for r in read] == sorted(
        [(r.key, r.id) for r in rows.collect()], key=lambda r: (r[0] is not None, r))


def test_drift_is_judged_by_earlier_days_only(spark):
    """Invented offsets: 20 pieces at 1 or 3, then a usual day, then one far off, then a failing piece."""
    offsets = [(2, n, 1.0 + 2 * (n % 2), 0) for n in range(20)] + [(3, 0, 2.5, 0), (5, 0, 9.0, 0), (6, 0, 99.0, 1)]
    rows = [(None, "A#1", "A", at(day, n), offset, None, code) for day, n, offset, code in offsets]
    schema = ("sim_id string, mc_id string, sub_mc_id string, first_draw_time timestamp, lead_offset double, "
              "pad_offset double, code int")
    found = {r.day.day: r for r in machine_drift_warnings(spark.createDataFrame(rows, schema)).collect()}
    assert {day: (r.point, r.pieces, r.earlier_pieces, r.warning) for day, r in found.items()} == {
        2: ("lead", 20, 0, False), 3: ("lead", 1, 20, False), 5: ("lead", 1, 21, True)}
    assert found[2].normal is None and found[2].spread is None
    assert found[3].normal == 2.0 and abs(found[3].spread - (20 / 19) ** 0.5) < 1e-12
    before = spark.createDataFrame([r for r in rows if r[3] < at(5)], schema)
    assert {r.day.day: r for r in machine_drift_warnings(before).collect()} == {d: found[d] for d in (2, 3)}


def test_wire_usage_counts_a_packet_sent_again_once(spark):
    """Invented wires: one sent again a day later, one without a length, one the template lacks."""
    schema = "sim_id string, sub_mc_id string, dt timestamp, line_no int, wire_len double, pieces_index long"
    wires = [("M", "A", at(2), 1, 10.0, 1), ("M", "A", at(3), 1, 10.0, 1), ("M", "A", at(2), 2, None, 1),
             ("M", "A", at(2), 9, 5.0, 1), (None, "B", at(2), 1, None, None), (None, "B", at(4), 1, None, None)]
    plan = spark.createDataFrame([("A", 1, 11.0), ("A", 2, 12.0)], "std_mc_id string, std_line_no int, std_wire_len double")
    found = {tuple(r) for r in wire_usage(spark.createDataFrame(wires, schema), plan).collect()}
    assert found == {(at(2).date(), "M", "A", 3, 1, 15.0, 11.0), (at(2).date(), None, "B", 1, 1, None, None)}


def test_distinct_wires_are_found_in_as_many_parts_as_asked_for(spark):
    wires = spark.range(600).selectExpr("id % 200 AS line_no", "timestamp_seconds(id) AS dt")
    found = distinct_wires(wires, parts=13)
    assert found.rdd.getNumPartitions() == 13
    assert sorted((r.line_no, r.dt.timestamp()) for r in found.collect()) == [(n, n) for n in range(200)]
