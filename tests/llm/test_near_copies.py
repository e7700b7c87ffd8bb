"""Near copies against a comparison of all pairs."""

import random
from collections import defaultdict
from itertools import combinations, permutations

from bondlens.llm.near_copies import (_comparable, _without_spare, drop_near_copies, mark_near_copies, profile,
                                    shingles)
from tests.llm.rows import documents, odd_texts


def expected(rows, least=0.8):
    """Group and number of links of every row, from an index of all word strings."""
    sets = [set(shingles(text).tolist()) for _, text in rows]
    holders = defaultdict(list)
    for n, own in enumerate(sets):
        for string in own:
            holders[string].append(n)
    group = list(range(len(rows)))

    def root(n):
        while group[n] != n:
            n = group[n]
        return n

    links = [0] * len(rows)
    for n, own in enumerate(sets):
        common = defaultdict(int)
        for string in own:
            for m in holders[string]:
                common[m] += 1
        for m, c in common.items():
            if m != n and c >= least * (len(own) + len(sets[m]) - c):
                links[n] += 1
                group[root(n)] = root(m)
    low = {}
    for n, (doc_id, _) in enumerate(rows):
        low[root(n)] = min(low.get(root(n), doc_id), doc_id)
    return [(doc_id, low[root(n)], links[n]) for n, (doc_id, _) in enumerate(rows)]


def changed(words, rng, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def run(spark, rows, **options):
    got = mark_near_copies(documents(spark, rows), **options).select("doc_id", "group_id", "n_links")
    return sorted(map(tuple, got.collect()))


def test_large_groups_and_common_passages(spark):
    rng = random.Random(5)
    word = [f"w{n}" for n in range(3000)]
    base, passage = rng.choices(word, k=300), " ".join(rng.choices(word, k=40))
    texts = [changed(base, rng, rng.randrange(8)) for _ in range(300)]
    texts += [passage + " " + " ".join(rng.choices(word, k=rng.randrange(20, 200))) for _ in range(300)]
    texts += texts[:20] + odd_texts(base[:9])
    rows = list(enumerate(texts))
    want = sorted(expected(rows))
    got = run(spark, rows, small=20)
    assert [r[:2] for r in got] == [r[:2] for r in want]
    assert sum(r[2] for r in got) >= 0.995 * sum(r[2] for r in want)
    assert all(a[2] <= b[2] for a, b in zip(got, want))


def test_chains_and_stars_stay_whole_in_every_row_order(spark):
    """Stretches of one text are near copies of their neighbours only."""
    rows = []
    for size in (3, 4):
        for n, order in enumerate(permutations(range(size))):
            rows += [(len(rows) + at, " ".join(f"w{size}x{n}x{w}" for w in range(8 * step, 8 * step + 104)))
                     for at, step in enumerate(order)]
    want = sorted(expected(rows))
    assert {r[2] for r in want} == {1, 2}
    assert run(spark, rows, runs=12) == want


def test_spare_buckets_are_left_out_without_losing_a_meeting(spark):
    rng = random.Random(3)
    buckets = {key: rng.sample(range(12 * (key % 5), 12 * (key % 5) + 12), rng.randrange(2, 7)) for key in range(60)}
    buckets |= {100 + n: list(range(200, 205 - n % 3)) for n in range(9)}

    def meetings(rows):
        texts = defaultdict(set)
        for row, key in rows:
            texts[key].add(row)
        return {pair for own in texts.values() for pair in combinations(sorted(own), 2)}, texts

    rows = [(row, key, len(own)) for key, own in buckets.items() for row in own]
    left = _without_spare(spark.createDataFrame(rows, "row long, key long, met long")).select("row", "key").collect()
    pairs, texts = meetings(left)
    assert pairs == meetings([r[:2] for r in rows])[0]
    assert len([key for key in texts if key >= 100]) == 1


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{n}" for n in range(100))
    rows = [(1, text), (2, text + " more"), (3, None), (4, ""), (5, "other words"), (6, text)]
    table = documents(spark, rows)
    kept = drop_near_copies(table)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
    assert drop_near_copies(documents(spark, [])).count() == 0
    assert {r.n_links for r in mark_near_copies(documents(spark, [(None, text), (None, text)])).collect()} == {1}


def test_whole_table(spark, root):
    table = spark.read.parquet(f"{root}/sf0.01/documents.parquet")
    rows = [(r.doc_id, r.text) for r in table.select("doc_id", "text").collect()]
    assert run(spark, rows) == sorted(expected(rows))


def test_texts_with_only_a_passage_in_common_are_not_sent_for_comparison(spark):
    rng = random.Random(8)
    word = [f"w{n}" for n in range(3000)]
    passage, base = rng.choices(word, k=40), rng.choices(word, k=300)
    texts = [" ".join(passage + rng.choices(word, k=300)) for _ in range(20)]
    texts += [changed(base, rng, n) for n in range(6)] + ["one word", "one word more"]
    sets = [shingles(text) for text in texts]
    table = spark.createDataFrame([(n, len(own), bytearray(profile(own))) for n, own in enumerate(sets)],
                                  "row long, size int, profile binary")
    leaves = spark.createDataFrame([(n, 7, len(sets)) for n in range(len(sets))], "row long, key long, met long")
    similar = {n for a, b in combinations(range(len(sets)), 2) for n in (a, b)
               if len(set(sets[a]) & set(sets[b])) >= 0.8 * len(set(sets[a]) | set(sets[b]))}
    kept = {r.row for r in _comparable(table, leaves, 0.8).collect()}
    assert len(similar) >= 2 and similar <= kept <= set(range(20, len(sets)))
