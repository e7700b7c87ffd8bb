"""Token alignment against whole texts encoded by the libraries and compared byte by byte."""

import os
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bondlens.llm.alignment import PairIndex, align_tokenizers
from bondlens.llm.tokens import byte_letters
from tests.llm.rows import documents, odd_texts

BYTES, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
PARTS = [" ", " ", "  ", "\n", "\n\n", "\t", ";\r", "\r\n", "a", "The", "É", "'s", ".", "1", "　", "\x1f", "é", "́",
         "ß", "</s>", "<0x0A>", "<|endoftext|>", "\x85", "\xa0", "word", "mot", "漢字", "👍🏽", "unlikeliest", "\x00"]


def spelled(text, theirs, pieces, letters):
    """Both sides' ``(id, begin, end)``, or none."""
    a = [(i, bytes(letters[c] for c in theirs.id_to_token(i)))
         for i in theirs.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    if not text or any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
        return [], []
    out = []
    for side in (a, b):
        ends = np.cumsum([len(t) for _, t in side]).tolist()
        out.append([(i, end - len(t), end) for (i, t), end in zip(side, ends)])
    return out


def expected(rows):
    theirs, pieces = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    theirs.encode_special_tokens = True
    letters = {letter: byte for byte, letter in byte_letters().items()}
    known = [(i, *spelled(text or "", theirs, pieces, letters)) for i, text in rows]
    links = [[(x, y) for x, p, q in a for y, r, s in b if p < s and r < q] for _, a, b in known]
    counts = Counter(pair for own in links for pair in own)
    most = {}
    for (_, y), n in counts.items():
        most[y] = max(n, most.get(y, 0))
    out = []
    for (i, a, b), own in zip(known, links):
        ends = sorted({t[2] for t in a} & {t[2] for t in b})
        groups = [",".join(str(t[0]) for t in a if begin < t[2] <= end) + "|"
                  + ",".join(str(t[0]) for t in b if begin < t[2] <= end) for begin, end in zip([0, *ends], ends)]
        out.append((i, len(a), len(b), len(groups), len(own), sum(counts[p] == most[p[1]] for p in own),
                    sum(counts[p] for p in own), ";".join(groups)))
    return sorted(out, key=str)


def found(table, **options):
    columns = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    return sorted((tuple(r) for r in align_tokenizers(table, BYTES, PIECES, **options).select(columns).collect()),
                  key=str)


def test_same_as_the_libraries_on_whole_texts(spark):
    rng = random.Random(9)
    rows = [(n, "".join(rng.choices(PARTS, k=rng.randrange(25)))) for n in range(600)]
    rows += [(7, rows[7][1]), (None, "The word"), (900, "x▁y"), (901, None)]
    rows += [(1000 + n, text[:3000]) for n, text in enumerate(odd_texts(["The", "unlikeliest"])) if text]
    table = documents(spark, rows).withColumn("GROUPS", F.lit("old")).repartition(3)
    want = expected(rows)
    assert found(table) == want
    assert found(table, most_pairs=200) == want
    assert found(table.limit(0)) == []


def test_pair_index_numbers_are_gapless_and_verified():
    keys = np.random.default_rng(1).choice(1 << 60, 20_000, replace=False)
    index = PairIndex(keys[:15_000])
    assert sorted(index.find(keys[:15_000])) == list(range(15_000))
    assert (index.find(keys[15_000:]) == -1).all()
    assert PairIndex(keys[:0]).find(keys[:2]).tolist() == [-1, -1]
