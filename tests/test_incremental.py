"""Incremental run queries: reference SQL, replay safety and mark handling."""

import datetime as dt

import pytest
from bondlens.plans import incremental as P
from bondlens.plans import incremental_sql as S
from bondlens.plans import inspection
from bondlens.sources.checks import EmptyInputError
from bondlens.sources.tables import read_table
from tests.compare import assert_same, duck

CASES = [
    ("lookback_slice", P.lookback_slice_query, S.LOOKBACK_SLICE_SQL),
    ("high_water_mark", P.high_water_mark_query, S.HIGH_WATER_MARK_SQL),
    ("new_wire_archive", P.new_wire_archive_query, S.NEW_WIRE_ARCHIVE_SQL),
    ("new_verdicts", P.new_verdicts_query, S.NEW_VERDICTS_SQL),
    ("status_upsert", P.status_upsert_query, S.STATUS_UPSERT_SQL),
    ("publish_status_messages", P.publish_status_messages_query, S.PUBLISH_STATUS_MESSAGES_SQL),
    ("publish_verdict_messages", P.publish_verdict_messages_query, S.PUBLISH_VERDICT_MESSAGES_SQL),
    ("input_presence_check", P.input_presence_check_query, S.INPUT_PRESENCE_CHECK_SQL),
    ("inspect_incremental_run", P.inspect_incremental_run_query, S.INSPECT_INCREMENTAL_RUN_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_reference_sql(spark, request, which, name, query, sql):
    base = request.getfixturevalue(which)
    assert_same(query(spark, base), duck(base), sql)


def _run(spark, base, targets, now, marks=None):
    inputs = inspection.load_inputs(spark, base)
    status = read_table(spark, base, "machine_status")
    if marks is None:
        marks = read_table(spark, base, "job_marks")
    return P.run_incremental(spark, inputs.packets, inputs.model_headers, inputs.template_wires,
                             marks, status, now, targets)


def test_second_run_appends_nothing_and_replay_stores_no_row_twice(spark, sf01, tmp_path):
    targets = P.RunTargets.under(str(tmp_path / "out"))
    first = _run(spark, sf01, targets, P.DEFAULT_NOW)
    n_verdicts = first.appended_verdicts.count()
    n_wires = first.appended_wires.count()
    assert n_verdicts > 0 and n_wires > 0
    again = _run(spark, sf01, targets, P.DEFAULT_NOW)
    assert again.appended_verdicts.count() == 0
    assert again.appended_wires.count() == 0
    history = spark.read.parquet(targets.verdict_history)
    assert history.count() == n_verdicts
    assert history.select(*P.VERDICT_KEY).distinct().count() == n_verdicts
    assert spark.read.parquet(targets.wire_archive).count() == n_wires


def test_unfinished_versions_are_skipped(spark, tmp_path):
    from bondlens.sinks.tables import write_version
    base = str(tmp_path / "t")
    assert P.latest_version(spark, base) is None
    write_version(spark.range(3), base, "1")
    (tmp_path / "t" / "version=2").mkdir()
    assert P.latest_version(spark, base).count() == 3


def test_run_stops_without_packets(spark, sf01, tmp_path):
    targets = P.RunTargets.under(str(tmp_path / "out"))
    with pytest.raises(EmptyInputError):
        _run(spark, sf01, targets, "2030-01-01 00:00:00")
    assert not (tmp_path / "out").exists()


def test_backfill_plan_matches_sequential_runs(spark, sf01, tmp_path):
    inputs = inspection.load_inputs(spark, sf01)
    status = read_table(spark, sf01, "machine_status")
    args = (inputs.packets, inputs.model_headers, inputs.template_wires, status,
            "2026-03-09 00:00:00", "2026-03-09 02:00:00", dt.timedelta(minutes=15))
    one_plan = P.backfill(spark, *args, P.RunTargets.under(str(tmp_path / "a")))
    runs = P.backfill_sequential(spark, *args, P.RunTargets.under(str(tmp_path / "b")),
                                 str(tmp_path / "b_out"))
    cols = one_plan.columns
    got = sorted(tuple(r) for r in one_plan.select(*cols).collect())
    want = sorted(tuple(r) for r in runs.select(*cols).collect())
    assert got == want and len(got) > 0
    marks_a = spark.read.parquet(str(tmp_path / "a" / "marks")).orderBy("job_name").collect()
    marks_b = P.latest_version(spark, str(tmp_path / "b" / "marks")).orderBy("job_name").collect()
    assert [tuple(r)[:2] for r in marks_a] == [tuple(r)[:2] for r in marks_b]


def test_upsert_rows_replaces_by_key_and_can_bind_text(spark):
    from bondlens.sinks.tables import upsert_rows
    target = spark.createDataFrame([(1, "a", 1.5), (2, "b", 2.5), (None, "n", 0.0)], "k int, v string, x double")
    updates = spark.createDataFrame([(2, "B", 9.0), (3, "c", 3.0), (None, "N", 1.0)], "k int, v string, x double")
    merged = sorted(map(tuple, upsert_rows(target, updates, ["k"]).collect()), key=str)
    assert merged == sorted([(1, "a", 1.5), (2, "B", 9.0), (3, "c", 3.0), (None, "N", 1.0)], key=str)
    text = upsert_rows(target, updates, ["k"], as_strings=True)
    assert dict(text.dtypes) == {"k": "string", "v": "string", "x": "string"}
