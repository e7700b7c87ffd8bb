"""Token ids against the tokenizers library, packing and the token archive as round trips."""

import gc
import os
import random
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bondlens.llm.archive import read_archive, write_archive
from bondlens.llm.packing import pack_documents, plan_sequences
from bondlens.llm.tokens import TokenEncoder
from tests.llm.rows import documents, odd_texts

BYTES, WORDS = (os.path.join(os.environ["TOKENIZER_DIR"], f)
                for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))
PARTS = [" ", "  ", "\n", "\t", "a", "The", "É", "'s", ".", "1", "　", "\x1f", "é", "́",
         "ß", "Σ", "İ", "<|endoftext|>", "\x85", "\xa0", "word", "mot"]


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_ids_equal_the_library_s(path):
    ours, theirs, rng = TokenEncoder(path, remembered_words=50), Tokenizer.from_file(path), random.Random(7)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(15))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(ours.encode(text), "<u4").tolist() == \
            theirs.encode(text, add_special_tokens=False).ids, repr(text)
        assert np.frombuffer(ours.encode_after_space(text), "<u4").tolist() == \
            theirs.encode(" " + text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("path", [BYTES, WORDS])
def test_words_in_use_stay_remembered(path):
    encoder, made = TokenEncoder(path, remembered_words=20), []
    letters_only = encoder.letters_only
    encoder.letters_only = lambda gap, word: made.append(word) or letters_only(gap, word)
    for n in range(500):
        encoder.encode(f"first common {chr(97 + n % 26)}{chr(97 + n // 26)} common, (common) common***")
    assert made.count("common") == 1
    assert len(encoder.words) + len(encoder.words.older) <= 20


def ids_by_document(rows, path, end):
    theirs = Tokenizer.from_file(path)
    return [(i, theirs.encode(t or "", add_special_tokens=False).ids + [end]) for i, t in rows]


def check_packing(packed, rows, length):
    left = sorted((i, ids) for i, ids in ids_by_document(rows, BYTES, 0))
    pieces = sorted(packed.collect(), key=lambda r: (r.doc_id, r.piece))
    sequences, whole = {}, {}
    for r in pieces:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length <= length and (r.piece == 0 or r.length == length)
        whole.setdefault(r.doc_id, {}).setdefault(r.start, []).append(ids)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, ids in left:
        for start, parts in whole[i].items():
            assert ids[start:start + len(parts[0])] in parts or len(parts) > 1
    assert sum(r.length for r in pieces) == sum(len(ids) for _, ids in left)
    for places in sequences.values():
        end = 0
        for offset, size in sorted(places):
            assert offset == end
            end += size
        assert end <= length
    return len(sequences)


def test_packing_small_rows(spark):
    rows = list(enumerate(odd_texts(["one", "two", "three"])))
    assert check_packing(pack_documents(documents(spark, rows), BYTES, length=64), rows, 64) > 0
    assert pack_documents(documents(spark, []), BYTES).count() == 0


def test_packing_fills_sequences(spark, odd):
    table = spark.read.parquet(f"{odd}/documents.parquet").where("doc_id is not null").dropDuplicates(["doc_id"])
    rows = [(r.doc_id, r.text) for r in table.select("doc_id", "text").collect()]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), BYTES)
    used = check_packing(packed, rows, 2048)
    assert used <= 1.03 * packed.agg(F.sum("length")).first()[0] / 2048 + 1


def test_workers_free_the_encoder_when_packing_is_done(spark):
    pack_documents(documents(spark, odd_texts(["one", "two", "three"])), BYTES).collect()

    def encoders(batches):
        for batch in batches:
            yield batch.assign(id=sum(type(held).__name__ == "TokenEncoder" for held in gc.get_objects()))

    found = spark.range(0, 64, numPartitions=32).mapInPandas(encoders, "id long")
    assert found.agg(F.sum("id")).first()[0] == 0


def best_fit(counts):
    """Sequences that best fit needs when it places one piece at a time, longest first."""
    space = np.zeros(len(counts), np.int64)
    for length in range(len(counts) - 1, 0, -1):
        for _ in range(counts[length]):
            open_ = np.flatnonzero(space[length:-1])
            at = length + open_[0] if len(open_) else len(counts) - 1
            space[at] -= 1
            space[at - length] += 1
    return -space[-1]


@pytest.mark.parametrize("seed", range(5))
def test_plans_place_every_piece_once(seed):
    rng = np.random.default_rng(seed)
    counts = np.concatenate([[0], rng.integers(0, 10 ** (1 + seed), 100) * (rng.random(100) < 0.6)])
    plan, filled = plan_sequences(counts), {}
    assert (plan.used == counts).all()
    for length in np.flatnonzero(counts):
        ranks = np.unique(np.concatenate([np.arange(min(300, counts[length])), [counts[length] - 1]]))
        found = plan.find(pd.Series([length] * len(ranks)), pd.Series(ranks))
        for sequence, offset in found.itertuples(index=False):
            filled.setdefault(sequence, []).append((offset, length))
    for places in filled.values():
        places.sort()
        assert all(a + n <= b for (a, n), (b, _) in zip(places, places[1:]))
        assert places[-1][0] + places[-1][1] <= 100
    if seed < 3:
        assert plan.sequences <= 1.01 * best_fit(counts) + 1


@pytest.mark.parametrize("pieces", [{1500: 1000, 100: 5000}, {1500: 1000, 100: 4321}, {1100: 70, 300: 400, 7: 9000}])
def test_few_lengths_fill_sequences_like_best_fit(pieces):
    counts = np.zeros(2049, np.int64)
    counts[list(pieces)] = list(pieces.values())
    plan = plan_sequences(counts)
    assert (plan.used == counts).all()
    assert plan.sequences <= best_fit(counts)


def check_archive(spark, table, path, **options):
    write_archive(table, path, WORDS, **options)
    rows = sorted(((r.doc_id, r.text or "") for r in table.collect()),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode()))
    start, want = 0, []
    for doc_id, ids in ids_by_document(rows, WORDS, 1):
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    got = read_archive(spark, path).select("doc_id", "start", "n_tokens", F.crc32("tokens")).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_archive_round_trip_small_blocks(spark, tmp_path):
    rows = list(enumerate(odd_texts(["one", "two", "three"]))) + [(None, "x"), (3, "one more"), (3, "one more")]
    check_archive(spark, documents(spark, rows), str(tmp_path / "a"), block_tokens=7, segment_tokens=50)
    check_archive(spark, documents(spark, []), str(tmp_path / "b"))


def test_archive_round_trip_whole_table(spark, odd, tmp_path):
    check_archive(spark, spark.read.parquet(f"{odd}/documents.parquet"), str(tmp_path / "a"))
