"""Stored marks mean the same on a host in any time zone."""

import time

import pytest

from bondlens.plans import incremental as P


@pytest.fixture
def shanghai(monkeypatch):
    monkeypatch.setenv("TZ", "Asia/Shanghai")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def _rows(spark, base):
    # Text leaves out how Python shows a time on this host.
    return [sorted(map(str, df.selectExpr(*[f"cast(`{c}` as string) `{c}`" for c in df.columns]).collect()))
            for df in (P.lookback_slice_query(spark, base), P.new_verdicts_query(spark, base),
                       P.inspect_incremental_run_query(spark, base))]


def test_marks(spark, sf01, request):
    want = _rows(spark, sf01)
    request.getfixturevalue("shanghai")
    assert _rows(spark, sf01) == want
    assert all(want)
