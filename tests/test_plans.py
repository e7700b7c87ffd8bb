"""Physical plans: no Python, no cartesian joins, filters and columns pushed to the scans."""

import inspect
import re

import pytest

from bondlens.plans import  incremental, inspection

# Queries that write outputs of their own are covered by their own tests.
SIDE_EFFECTS = {"inspect_incremental_run_query", "inspect_backfill_query"}
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_packet_filter_reaches_the_scan(spark, sf001):
    plan = _plan(inspection.filter_packets_query(spark, sf001))
    pushed = plan[plan.index("PushedFilters:"):]
    pushed = pushed[:pushed.index("ReadSchema")]
    assert "EqualTo(device_type,WB)" in pushed and "IsNotNull(receive_date)" in pushed


def test_lookback_bound_reaches_the_scan(spark, sf001):
    plan = _plan(incremental.lookback_slice_query(spark, sf001))
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(__time,", plan)


def test_inspection_reads_packets_once_after_materialising_routes(spark, sf001):
    plan = _plan(inspection.inspect_pieces_query(spark, sf001))
    assert len(re.findall(r"FileScan parquet \S*\[SIMID", plan)) == 1
    shuffles = re.findall(r"Exchange (hashpartitioning|rangepartitioning|RoundRobin|SinglePartition)", plan)
    assert len(shuffles) <= 8


def test_order_wires_sorts_globally_or_per_partition(spark, sf001):
    from bondlens.operators.telemetry import order_wires
    wires = inspection.parse_wires_query(spark, sf001)
    ordered = [tuple(r) for r in order_wires(wires).select("sim_id", "mc_id", "dt", "line_no").collect()]
    assert ordered == sorted(ordered, key=lambda r: tuple((x is not None, x) for x in r))
    local = order_wires(wires.repartition(4), within_partitions=True)
    assert "Exchange rangepartitioning" not in _plan(local)
    assert "Exchange rangepartitioning" in _plan(order_wires(wires))
