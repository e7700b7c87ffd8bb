"""A stuck piece counter puts a large share of rows under one key; results stay exact."""

import os
import shutil

from pyspark.sql import functions as F

from bondlens.operators import pieces
from bondlens.plans import inspection
from bondlens.plans.inspection_sql import INSPECT_PIECES_SQL
from tests.compare import assert_same, duck


def _stuck_copy(spark, sf01, folder):
    """The sf0.01 tables, with the busiest machine's piece counter stuck at 7 (invented fault)."""
    packets = spark.read.parquet(f"{sf01}/bond_packets.parquet")
    busiest = packets.groupBy("SIMID").count().orderBy(F.desc("count")).first()["SIMID"]
    stuck = packets.withColumn(
        "Sendcount", F.when(F.col("SIMID") == busiest, F.lit(7).cast("long")).otherwise(F.col("Sendcount")))
    os.makedirs(folder)
    stuck.coalesce(1).write.parquet(f"{folder}/bond_packets.parquet")
    for name in ("model_headers", "template_wires"):
        shutil.copy(f"{sf01}/{name}.parquet", f"{folder}/{name}.parquet")
    return busiest


def test_stuck_counter_is_judged_exactly(spark, sf01, tmp_path, monkeypatch):
    # So low that the stuck piece of this small table is over it.
    monkeypatch.setattr(pieces, "MOST_PIECE_ROWS", 1000)
    folder = str(tmp_path / "stuck")
    busiest = _stuck_copy(spark, sf01, folder)
    verdicts = inspection.inspect_pieces_query(spark, folder)
    assert_same(verdicts, duck(folder), INSPECT_PIECES_SQL)
    assert "LeftAnti, BuildRight" in verdicts._jdf.queryExecution().executedPlan().toString()
    stuck_geometry = verdicts.where((F.col("sim_id") == busiest) & F.col("code").isin(0, 1)).count()
    assert stuck_geometry == 0


def test_piece_statistics_combine_map_side(spark, sf01):
    from bondlens.operators.pieces import port_stats
    stats = port_stats(inspection.parse_wires_query(spark, sf01))
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert "partial_min(dt" in plan and "partial_count(1)" in plan


def test_verdicts_ignore_row_order_and_partitioning(spark, odd):
    inputs = inspection.load_inputs(spark, odd)
    base = inspection.inspect_pieces(inputs.packets, inputs.model_headers, inputs.template_wires)
    shuffled = inputs.packets.repartition(13).orderBy(F.rand(7))
    again = inspection.inspect_pieces(shuffled, inputs.model_headers, inputs.template_wires)
    a = sorted(map(tuple, base.collect()), key=str)
    b = sorted(map(tuple, again.collect()), key=str)
    assert a == b and a
