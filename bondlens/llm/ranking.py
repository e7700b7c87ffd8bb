"""The best documents for each of a set of search texts, by summed term impacts.

Documents are vectors of impacts, search texts vectors of weights, and a score is their
product. As in LEMP, vectors are ordered by length and searched in buckets: a bucket is
skipped for a text when even the longest vector in it, pointing the same way, could not
reach the text's best scores so far. In the others, the coordinates of the heaviest terms
bound what the rest can add, and what survives is scored again in whole numbers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlens.llm.contamination import words_of
from bondlens.llm.tables import stored

VECTOR_BUCKET = 512
# Share of a search text's squared length that its heaviest terms hold.
HEAVY = 0.7


@dataclass
class SearchText:
    """Weights by falling size; the first ``heavy`` of them bound what the others can add."""

    terms: np.ndarray
    weights: np.ndarray

    def __post_init__(self):
        order = np.argsort(-self.weights, kind="stable")
        self.terms, self.weights = self.terms[order], self.weights[order]
        squares = np.cumsum(self.weights.astype(float) ** 2)
        whole = squares[-1] if len(squares) else 0.0
        self.heavy = int(np.searchsorted(squares, HEAVY * whole)) + 1
        self.length = math.sqrt(whole)
        self.rest = math.sqrt(max(0.0, whole - squares[self.heavy - 1])) if whole else 0.0


class Best:
    """The ``most`` highest scores of a search text; equal scores by rising id, null first."""

    def __init__(self, most: int):
        self.most, self.rows, self.least = most, [], 1

    def add(self, scores: list[int], ids: list) -> None:
        self.rows = sorted(self.rows + [(-s, i is not None, i) for s, i in zip(scores, ids)])[:self.most]
        if len(self.rows) == self.most:
            self.least = -self.rows[-1][0]


def search_bucket(vectors: "Vectors", rows: np.ndarray, texts: list[SearchText], best: list[Best],
                  active: list[int]) -> list[int]:
    """Add the bucket's rows, which come by falling length, to ``best``; the texts worth a look at later ones."""
    matrix, place = vectors.matrix(rows)
    lengths = vectors.lengths[rows]
    active = [n for n in active if texts[n].length * lengths[0] * (1 + 1e-9) >= best[n].least]
    for n in active:
        text, least = texts[n], best[n].least
        # Cauchy and Schwarz: no product is greater than that of the lengths.
        near = int(np.searchsorted(-lengths * text.length * (1 + 1e-9), -least, side="right"))
        columns = place[text.terms]
        known = columns >= 0
        heavy = known[:text.heavy]
        part = matrix[:near, columns[:text.heavy][heavy]].astype(float)
        left = np.sqrt(np.maximum(lengths[:near] ** 2 * (1 + 1e-9) - (part ** 2).sum(1), 0))
        bound = part @ text.weights[:text.heavy][heavy] + left * text.rest
        found = np.flatnonzero(bound * (1 + 1e-9) >= least)
        if len(found):
            scores = matrix[found][:, columns[known]] @ text.weights[known]
            good = scores >= least
            if good.any():
                best[n].add(scores[good].tolist(), [vectors.ids[r] for r in rows[found[good]]])
    return active


class Vectors:
    """A batch of documents as sparse vectors of impacts."""

    def __init__(self, ids: list, terms: pa.ListArray, counts: pa.ListArray, divisors: np.ndarray, size: int):
        self.ids, self.place = ids, np.full(size, -1, np.int64)
        self.begins = terms.offsets.to_numpy().astype(np.int64)
        self.begins -= self.begins[0]
        self.terms = terms.flatten().to_numpy().astype(np.int64)
        count = counts.flatten().to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(len(ids)), np.diff(self.begins))
        self.impacts = 1_000_000_000 * count // (1000 * count + 20 * divisors[owner])
        self.lengths = np.sqrt(np.bincount(owner, self.impacts.astype(float) ** 2, len(ids)))

    def matrix(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows' impacts, a column for each term in use, and the column of every term (or -1)."""
        sizes = self.begins[rows + 1] - self.begins[rows]
        at = np.repeat(self.begins[rows] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        used, column = np.unique(self.terms[at], return_inverse=True)
        matrix = np.zeros((len(rows), len(used)), np.int64)
        matrix[np.repeat(np.arange(len(rows)), sizes), column] = self.impacts[at]
        self.place[:] = -1
        self.place[used] = np.arange(len(used))
        return matrix, self.place


def _vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """For each document with a term: its number of terms, and those of the vocabulary with their counts."""
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)
    kind = documents.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = known.value.get
        for whole in batches:
            for at in range(0, whole.num_rows, 2000):
                batch = whole.slice(at, 2000)
                sizes, ends, terms, counts = [], [0], [], []
                for text in batch.column(1).to_pylist():
                    words = words_of(text)
                    found = Counter(map(find, words))
                    found.pop(None, None)
                    sizes.append(len(words))
                    terms += found.keys()
                    counts += found.values()
                    ends.append(len(terms))
                ends = pa.array(ends, pa.int32())
                yield pa.record_batch(
                    [batch.column(0), pa.array(sizes, pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(terms, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(counts, pa.int32()))],
                    names=["doc_id", "n", "terms", "counts"])

    return documents.mapInArrow(count, f"doc_id {kind}, n long, terms array<int>, counts array<int>").where("n > 0")


def _rank_block(documents: DataFrame, items: list[tuple], item_kind: str, most: int) -> DataFrame:
    """The best documents of some items, which fit in memory, ranked."""
    spark, kind = documents.sparkSession, documents.schema["doc_id"].dataType.simpleString()
    words: dict = {}
    for item, text in items:
        words.setdefault(item, set()).update(words_of(text))
    vocabulary = {word: n for n, word in enumerate(sorted(set().union(*words.values())))}
    vectors = stored(_vectors(documents, vocabulary), "term-vectors")
    n_documents, n_terms = vectors.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, count in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * h + 1))) for h in held.tolist()],
                       np.int64)
    places = [np.array(sorted(vocabulary[word] for word in own), np.int64) for own in words.values()]
    texts = spark.sparkContext.broadcast([SearchText(place, weights[place]) for place in places])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(most) for _ in texts.value]
        for batch in batches:
            n = batch.column(1).to_numpy()
            vectors = Vectors(batch.column(0).to_pylist(), batch.column(2), batch.column(3),
                              50 + 50 * n * n_documents // n_terms, len(weights))
            order = np.argsort(-vectors.lengths, kind="stable")
            active = list(range(len(found)))
            for at in range(0, len(order), VECTOR_BUCKET):
                if not active:
                    break
                active = search_bucket(vectors, order[at:at + VECTOR_BUCKET], texts.value, found, active)
        rows = [(item, i, -s) for item, best in enumerate(found) for s, _, i in best.rows]
        yield pa.record_batch([pa.array([r[0] for r in rows], pa.int32()),
                               pa.array([r[1] for r in rows], id_kind),
                               pa.array([r[2] for r in rows], pa.int64())], names=["item", "doc_id", "score"])

    id_kind = pa.string() if kind == "string" else {"int": pa.int32()}.get(kind, pa.int64())
    scored = vectors.mapInArrow(search, f"item int, doc_id {kind}, score long")
    # Each task sends its own best; they meet in some groups for each item, then in one.
    order = [F.desc("score"), F.asc("doc_id")]
    for keys in (["item", F.pmod(F.xxhash64("doc_id"), F.lit(32))], ["item"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(
            F.col("rank") <= most)
    names = spark.createDataFrame(list(enumerate(words)), f"item int, item_id {item_kind}")
    return scored.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(documents: DataFrame, items: DataFrame, most: int = 50, id_column: str = "doc_id",
                   text_column: str = "text", block_chars: int = 20_000_000) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``most`` best documents for each item.

    A term is a run of letters and digits, ASCII letters in lower case. It weighs more the fewer
    documents hold it, and counts more the more often a document does and the shorter that is.
    Only scores above 0 count; equal ones are ranked by rising document id. ``items`` has
    ``item_id`` and ``text``; rows of one ``item_id`` (null is one as well) are searched for together.
    Null and empty texts have no terms. Each row of ``documents`` is ranked on its own; ids are
    whole numbers or text. Items are searched for in blocks of about ``block_chars`` characters.
    """
    rows = documents.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    items = items.select("item_id", F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks, ranked = 1 + size // block_chars, None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        found = _rank_block(rows, [tuple(r) for r in own.collect()], items.schema["item_id"].dataType.simpleString(),
                            most)
        ranked = found if ranked is None else ranked.unionByName(found)
    return ranked
