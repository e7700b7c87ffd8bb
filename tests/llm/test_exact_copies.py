"""Exact copies against a plain grouping of the texts."""

import hashlib
from collections import defaultdict

import pytest

from bondlens.llm.exact_copies import drop_exact_copies, mark_exact_copies
from tests.llm.rows import documents, odd_texts


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    out = []
    for doc_id, text in rows:
        own = groups[text or ""]
        keep = max((i for i in own if i is not None), default=None)
        out.append((doc_id, keep, len(own), doc_id == keep,
                    hashlib.sha256((text or "").encode()).hexdigest()))
    return sorted(out, key=str)


# A filter of 64 bits sends nearly every row down the grouping path.
@pytest.mark.parametrize("bits", [64, 1 << 20])
def test_matches_plain_grouping(spark, bits):
    rows = list(enumerate(odd_texts(["one", "two", "three"]))) + [(4, "one two three"), (None, "one"), (None, "x")]
    got = mark_exact_copies(documents(spark, rows), filter_bits=bits).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_one_row_of_each_text_stays_with_its_columns(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, None), (4, ""), (5, "b")]
    table = documents(spark, rows)
    kept = drop_exact_copies(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 5]


def test_empty_table_and_clashing_names(spark):
    assert mark_exact_copies(documents(spark, [])).count() == 0
    named = documents(spark, ["a", "a"]).selectExpr("*", "'x' as kept", "1.5 as GROUP_SIZE")
    assert {r.group_size for r in mark_exact_copies(named).collect()} == {2}


def test_whole_table(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    got = mark_exact_copies(table).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    assert sorted(map(tuple, got.collect()), key=str) == expected([tuple(r) for r in table.collect()])
    assert "Python" not in got._jdf.queryExecution().toString()
