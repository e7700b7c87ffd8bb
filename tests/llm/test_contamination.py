"""Benchmark passages against a search of every window of every text."""

import re

from bondlens.llm.contamination import find_passages
from tests.llm.rows import documents, odd_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(rows, items, window=13):
    passages = {}
    for item, text in items:
        own = words(text)
        for n in range(max(1, len(own) - window + 1) if own else 0):
            passages.setdefault(tuple(own[n:n + window]), set()).add(str(item))
    sizes = {len(p) for p in passages}
    out = []
    for doc_id, text in rows:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for n in range(len(own) - size + 1):
                if (key := tuple(own[n:n + size])) in passages:
                    hit |= set(range(n, n + size))
                    found |= passages[key]
        out.append((doc_id, len(own), len(hit), sorted(found)))
    return sorted(out, key=str)


def run(spark, table, benchmark, **options):
    found = find_passages(table, benchmark, **options).select("doc_id", "n_words", "n_hit", "items")
    return sorted(((r[0], r[1], r[2], list(r[3])) for r in found.collect()), key=str)


def test_small_rows_in_one_and_many_blocks(spark):
    long_item = [f"w{n}" for n in range(40)]
    items = [(1, " ".join(long_item)), (2, "Only three words"), (3, "single"), (4, None), (5, "--"),
             (6, " ".join(long_item[5:30])), (7, "two words"), (7, "two words"), (8, "É à b")]
    texts = odd_texts(long_item) + [
        " ".join(long_item[3:16]) + "! only THREE words, " + " ".join(long_item[20:32]),
        "two two words single two", "É À b é à b", "single", "w0 " * 30 + " ".join(long_item[:13])]
    rows = list(enumerate(texts))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = expected(rows, items)
    assert run(spark, documents(spark, rows), benchmark) == want
    assert run(spark, documents(spark, rows), benchmark, block_chars=20) == want


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert run(spark, documents(spark, ["a b"]), none) == [(0, 2, 0, [])]
    assert run(spark, documents(spark, []), none) == []


def test_whole_table(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{odd}/benchmark.parquet")
    got = run(spark, table, benchmark)
    assert got == expected([tuple(r) for r in table.collect()],
                           [(r.item_id, r.text) for r in benchmark.collect()])
    assert any(r[2] for r in got)
