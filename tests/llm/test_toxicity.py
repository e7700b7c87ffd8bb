"""Toxicity scores by accuracy on labelled texts that were held out."""

import random

import pytest
from pyspark.sql import functions as F

from bondlens.llm.queries import held_out
from bondlens.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.rows import documents, odd_texts


def made_up(n, toxic, rng):
    """Invented words, with a few rude ones for the test where ``toxic``."""
    words = ["".join(rng.choices("abcd", k=5)) for _ in range(rng.randrange(5, 200))]
    for _ in range(toxic * (1 + len(words) // 40)):
        words[rng.randrange(len(words))] = rng.choice(["rotterly", "rotterish", "vilenesse"])
    return " ".join(words)


def test_small_rows(spark):
    rng = random.Random(3)
    rows = [(n, made_up(n, n % 5 == 0, rng)) for n in range(400)]
    labels = spark.createDataFrame([(n, int(n % 5 == 0)) for n in range(300)] + [(None, 1), (1, None)],
                                   "doc_id long, toxic int")
    model = fit_toxicity(documents(spark, rows), labels)
    extra = documents(spark, odd_texts(["a", "b"]), first=1000).withColumn("SCORE", F.lit("x"))
    scores = {r.doc_id: r.score for r in score_toxicity(documents(spark, rows), model).collect()}
    assert all((scores[n] >= 0.7) == (n % 5 == 0) for n in range(300, 400))
    assert all(0 <= r.score < 0.5 for r in score_toxicity(extra, model).collect())


def test_texts_that_share_a_long_header_are_all_learnt_from(spark):
    rng, header = random.Random(4), "the same header of every page " * 10
    rows = [(n, header + made_up(n, n % 5 == 0, rng)) for n in range(400)]
    labels = spark.createDataFrame([(n, int(n % 5 == 0)) for n in range(300)], "doc_id long, toxic int")
    table = documents(spark, rows)
    scores = {r.doc_id: r.score for r in score_toxicity(table, fit_toxicity(table, labels)).collect()}
    assert all((scores[n] >= 0.7) == (n % 5 == 0) for n in range(300, 400))


def test_without_evidence_nothing_is_toxic(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    for labels in (none, spark.createDataFrame([(0, 1)], "doc_id long, toxic int")):
        model = fit_toxicity(documents(spark, ["a b c", None]), labels)
        assert all(r.score <= 0.5 for r in score_toxicity(documents(spark, ["a b c", None]), model).collect())


@pytest.mark.parametrize("folder, caught, right", [("sf0.1", 0.9, 0.93), ("sf0.01", 0.8, 0.9), ("odd", 0.8, 0.9)])
def test_held_out_accuracy(spark, root, folder, caught, right):
    base = f"{root}/{folder}"
    table = spark.read.parquet(f"{base}/documents.parquet")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    model = fit_toxicity(table, labels.where(~held_out(F.col("doc_id"))))
    rows = score_toxicity(table, model).join(labels.where(held_out(F.col("doc_id"))), "doc_id").where(
        "toxic is not null").select((F.col("score") >= 0.7).cast("int"), "toxic").collect()
    found = [toxic for said, toxic in rows if said]
    assert sum(found) >= caught * sum(toxic or 0 for _, toxic in rows)
    assert sum(found) >= right * len(found)
