"""Ranked documents against scores computed one by one."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from bondlens.llm import ranking
from bondlens.llm.ranking import rank_documents
from tests.llm.rows import documents, odd_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(rows, items, most):
    bags = [(i, Counter(terms(text))) for i, text in rows if terms(text)]
    n, total = len(bags), sum(bag.total() for _, bag in bags)
    held = Counter(t for _, bag in bags for t in bag)
    out = {}
    for item, text in items:
        scores = []
        for i, bag in bags:
            m = 50 + 50 * bag.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * bag[t] // (1000 * bag[t] + 20 * m)) for t in set(terms(text)) if bag[t])
            scores += [(-score, i is not None, i)] if score > 0 else []
        for rank, (score, _, i) in enumerate(sorted(scores)[:most], 1):
            out[item, rank] = (i, -score)
    return out


def found(table, items, **options):
    return {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in rank_documents(table, items, **options).collect()}


def made_up(rng, words, most):
    return " ".join(rng.choices(words, [1 / (n + 1) for n in range(len(words))], k=rng.randrange(1, most)))


def test_same_as_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(ranking, "VECTOR_BUCKET", 16)
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeÉ", k=4)) for _ in range(400)]
    rows = [(n, made_up(rng, words, 300 if n % 9 else 9)) for n in range(900)]
    rows += [(n + 2000, rows[0][1]) for n in range(150)]
    items = [(n, made_up(rng, words, 30)) for n in range(25)] + [(90, rows[0][1]), (91, "zzzz"), (92, None)]
    searched = spark.createDataFrame(items, "item_id long, text string")
    want = expected(rows, items, 20)
    table = documents(spark, rows).repartition(5)
    assert found(table, searched, most=20) == want
    assert found(table, searched, most=20, block_chars=900) == want


def test_odd_rows(spark):
    rows = list(enumerate(odd_texts(["Ab", "c9"]))) + [(None, "ab c9"), (3, "c9")]
    items = [("x", "AB, c9"), ("x", "AB, c9"), ("y", "漢字"), (None, "c9 c9")]
    searched = spark.createDataFrame(items, "item_id string, text string").withColumn("rank", F.lit(0))
    assert found(documents(spark, rows), searched) == expected(rows, items, 50)
    assert found(documents(spark, rows).limit(0), searched) == {}
    assert found(documents(spark, rows), searched.limit(0)) == {}
    named = documents(spark, rows).withColumn("doc_id", F.concat(F.lit("d"), "doc_id"))
    assert found(named, searched) == expected([(i if i is None else f"d{i}", t) for i, t in rows], items, 50)
