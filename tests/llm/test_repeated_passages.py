"""Repeated passages against a count of every window of the corpus."""

import random
import re
from collections import Counter

import pytest

from bondlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.rows import documents, odd_texts


def expected(rows, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    starts = Counter(tuple(w[n:n + window]) for w in split for n in range(len(w) - window + 1))
    out = []
    for (doc_id, _), words in zip(rows, split):
        gone = set()
        for n in range(len(words) - window + 1):
            if starts[tuple(words[n:n + window])] > 1:
                gone |= set(range(n, n + window))
        out.append((doc_id, len(words), len(gone), " ".join(w for n, w in enumerate(words) if n not in gone)))
    return sorted(out, key=str)


def run(table, **options):
    kept = remove_repeated_passages(table, **options).select("doc_id", "n_words", "n_removed", "kept_text")
    return sorted(map(tuple, kept.collect()), key=str)


# With shards of two stretches at most, most windows are counted one by one.
@pytest.mark.parametrize("shard", [2, 5000])
def test_small_rows(spark, shard):
    rng = random.Random(9)
    passages = [[rng.choice("abcdefghij") for _ in range(rng.randrange(5, 40))] for _ in range(12)]
    texts = [" ".join(w for _ in range(rng.randrange(6)) for w in
                      rng.choice(passages)[rng.randrange(4):] + rng.choices("klmnop", k=rng.randrange(9)))
             for _ in range(150)]
    rows = list(enumerate(texts + ["x " * 500, "x\x1fy\xa0z " * 9] + odd_texts(list("uvw")))) + [(3, texts[3]), (None, "q r s")]
    assert run(documents(spark, rows), window=8, shard_stretches=shard) == expected(rows, 8)
    assert run(documents(spark, [])) == []


def test_whole_table(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in table.collect()]
    got = run(table)
    assert got == expected(rows, 35)
    assert any(r[2] for r in got)
