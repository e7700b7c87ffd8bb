"""Toxic language, told by two Kneser-Ney models: one of toxic texts, one of ordinary texts.

The models spell words letter by letter, given the word's beginning, so that all forms of
a rare expression share the evidence of their stem, however long it is. Each discounts its
own counts and gives what it takes off to a backoff distribution that both share: how many
different words of the whole corpus go on with a letter. A text's figure is the difference of
log-likelihoods over its telling words, for each word of the text; a logistic curve fitted to
the labelled rows turns it into a score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.llm.tables import cut, without

WORDS = re.compile(r"\w+").findall
DISCOUNT = 0.75
# A word is telling if toxic texts use it e**3, or 20, times as often; beyond e**5 it counts no more.
TELLING, MOST = 3.0, 5.0
# The figure of a text without a telling word.
NO_EVIDENCE = math.log(0.001)
# Parts of the labelled texts, each judged by a model of the others.
PARTS = 4


def expressions(text: str | None, letters: int) -> list[str]:
    """Every word in lower case with a space at its end, cut to ``letters``; none for a null text."""
    return [(word + " ")[:letters] for word in WORDS((text or "").lower())]


@dataclass
class ToxicityModel:
    """Log-likelihood ratios of word beginnings and the curve from figures to scores."""

    ratios: dict[str, float]
    letters: int
    slope: float = 1.0
    middle: float = 0.0

    def ratio(self, word: str) -> float:
        """That of the longest known beginning; letters after it are as likely in either model."""
        while word and word not in self.ratios:
            word = word[:-1]
        return self.ratios.get(word, 0.0)

    def figures(self, texts: pd.Series) -> pd.Series:
        """Logarithm of the mean ratio, to which only telling words add; short texts weigh a little less."""
        ratio = lru_cache(1 << 17)(self.ratio)

        def figure(text: str | None) -> float:
            words = expressions(text, self.letters)
            found = sum([min(own, MOST) for own in map(ratio, words) if own > TELLING])
            return math.log(math.exp(NO_EVIDENCE) + found / (len(words) + 30))

        return texts.map(figure, na_action=None).astype(float)

    def scores(self, texts: pd.Series) -> pd.Series:
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.figures(texts) - self.middle), -500, 500)))


def fit_curve(figures: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve, by Newton's method with a weak prior.

    Toxic texts without a telling word look like any other, so no curve can find them; left in,
    they would flatten it where labels are few. If none is left, the models tell nothing apart,
    and the curve keeps every score at 0.5 or less.
    """
    kept = (toxic == 0) | (figures > NO_EVIDENCE + 1e-9)
    figures, toxic = figures[kept], toxic[kept]
    if not len(figures) or toxic.all() or not toxic.any():
        return 1.0, math.log(MOST)
    x = np.stack([figures, np.ones(len(figures))], 1)
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        slope = x.T @ (toxic - p) - 0.01 * weights
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        weights += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    slope = max(weights[0], 1e-3)
    return float(slope), float(-weights[1] / slope)


def labelled_sample(texts: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """At most ``most`` labelled ids, the same ones each time; an id counts as toxic if any row says so.

    ``_part`` deals them to ``PARTS`` parts. Of equal labelled texts only one is kept, since
    many copies of a text would make its rare words look typical.
    """
    sample = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
              .agg(F.max("toxic").alias("_toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most))
    return (texts.join(F.broadcast(sample), "doc_id")
            .groupBy(F.xxhash64("text").alias("_copies"), "_toxic")
            .agg(F.min("doc_id").alias("doc_id"))
            .select("doc_id", "_toxic", F.pmod(F.xxhash64("_copies"), F.lit(PARTS)).cast("int").alias("_part")))


def beginning_counts(documents: DataFrame, letters: int) -> DataFrame:
    """For each beginning of a word: how many words have it, and how many times each part's ordinary
    (``seen0``, ``seen2``, ...) and toxic texts (``seen1``, ``seen3``, ...) do.

    A text counts once for each of its words, so that one which repeats itself weighs no more.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, own = set(), {}

        def rows():
            found = chain(((word, None, 0) for word in known),
                          ((word, kind, n) for kind, words in own.items() for word, n in words.items()))
            while part := list(islice(found, 20_000)):
                words, kinds, counts = zip(*part)
                yield pa.record_batch([pa.array(words, pa.string()), pa.array(kinds, pa.int32()),
                                       pa.array(counts, pa.int64())], names=["word", "kind", "n"])

        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                for text, kind in zip(*(c.to_pylist() for c in whole.slice(at, 1000).columns)):
                    words = set(expressions(text, letters))
                    known.update(words)
                    if kind >= 0:
                        own.setdefault(kind, Counter()).update(words)
                if len(known) > 200_000:
                    yield from rows()
                    known, own = set(), {}
        yield from rows()

    kind = F.coalesce(2 * F.col("_part") + F.when(F.col("_toxic") > 0, 1).otherwise(0), F.lit(-1))
    words = (documents.select("text", kind.alias("_kind")).mapInArrow(count, "word string, kind int, n long")
             .groupBy("word").agg(*[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(f"seen{k}")
                                    for k in range(2 * PARTS)]))
    beginnings = F.explode(F.transform(F.sequence(F.lit(0), F.length("word")), lambda n: F.left("word", n)))
    seen = [f"seen{k}" for k in range(2 * PARTS)]
    return (words.select(beginnings.alias("beginning"), *seen).groupBy("beginning")
            .agg(F.count(F.lit(1)).alias("words"), *[F.sum(c).alias(c) for c in seen]))


class Beginnings:
    """Counted beginnings as arrays. Each but the empty one stands with that which is a letter shorter."""

    def __init__(self, counts: pa.Table):
        self.texts = counts["beginning"].combine_chunks()
        self.length = pc.utf8_length(self.texts).to_numpy(zero_copy_only=False)
        self.shorter = pc.index_in(pc.utf8_slice_codeunits(self.texts, 0, -1),
                                   value_set=self.texts).to_numpy(zero_copy_only=False)
        self.words = counts["words"].to_numpy()
        self.seen = np.stack([counts[f"seen{k}"].to_numpy() for k in range(2 * PARTS)])

    def log_ratios(self, least_seen: int, without_part: int | None = None) -> dict[str, float]:
        """Kneser-Ney log-likelihood ratio of each beginning, the sum of those of its letters.

        Only ratios that tell are kept, and those of longer beginnings, which overrule them.
        """
        learnt = [k for k in range(2 * PARTS) if k // 2 != without_part]
        kinds = [self.seen[[k for k in learnt if k % 2 == toxic]].sum(0) for toxic in (1, 0)]
        if not len(self.words) or not all(seen.any() for seen in kinds):
            return {}
        known = (kinds[0] + kinds[1] >= least_seen) | (self.length == 0)
        shorter, ratios = self.shorter, np.zeros(len(self.words))
        for seen, sign in zip(kinds, (1, -1)):
            own = np.where(known & (self.length > 0), np.maximum(seen - DISCOUNT, 0), 0)
            # What the discounts took off, and beginnings too rare to be listed, go to the shared distribution.
            free = (seen - np.bincount(shorter, own, len(own)))[shorter]
            free[seen[shorter] == 0] = 1
            ratios += sign * np.log((own + free * self.words / self.words[shorter]) / np.maximum(seen[shorter], 1))
        ratios[self.length == 0] = 0
        tells = np.zeros(len(ratios), bool)
        for length in range(1, int(self.length.max()) + 1):
            rows = np.flatnonzero((self.length == length) & known)
            ratios[rows] += ratios[shorter[rows]]
            tells[rows] = (ratios[rows] > TELLING) | tells[shorter[rows]]
        return dict(zip(self.texts.filter(pa.array(tells)).to_pylist(), ratios[tells].tolist()))


def fit_toxicity(documents: DataFrame, labels: DataFrame, letters: int = 32,
                 most_labelled: int = 100_000, least_seen: int = 3) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic`` 0 or 1) and the texts of all ``documents``.

    At most ``most_labelled`` labelled rows are used, which bounds the model: it keeps
    only word beginnings that they hold ``least_seen`` times. The shared backoff counts
    cover every document. The curve from figures to scores is fitted to every labelled row,
    each judged by a model that learnt from the other parts only.
    Without any toxic, or any ordinary, labelled text all scores are 0.5 or less.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    sample = cut(labelled_sample(texts, labels, most_labelled))
    texts = texts.join(F.broadcast(sample), "doc_id", "left")
    seen = sum(F.col(f"seen{k}") for k in range(2 * PARTS))
    known = Beginnings(beginning_counts(texts, letters).where((F.col("beginning") == "") | (seen >= least_seen))
                       .toArrow())
    model = ToxicityModel(known.log_ratios(least_seen), letters)
    parts = documents.sparkSession.sparkContext.broadcast(
        [ToxicityModel(known.log_ratios(least_seen, part), letters) for part in range(PARTS)])

    @F.pandas_udf("double")
    def figure(texts: pd.Series, part: pd.Series) -> pd.Series:
        found = [parts.value[n].figures(own) for n, own in texts.groupby(part)]
        return pd.concat(found).reindex(texts.index) if found else texts.astype(float)

    rows = texts.where("_part is not null").select(figure("text", "_part").alias("figure"), "_toxic").toPandas()
    parts.destroy()
    model.slope, model.middle = fit_curve(rows["figure"].to_numpy(), rows["_toxic"].to_numpy())
    if not model.ratios:
        model.middle = 1.0
    return model


def toxicity_of(spark: SparkSession, model: ToxicityModel):
    """A column function: the score of a text column's texts."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return shared.value.scores(texts)

    return lambda column: score(F.col(column).cast("string"))


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score``, 0 to 1, higher for texts likelier to be toxic.

    Null and empty texts get the score of a text without any evidence. An input
    column of this name is replaced.
    """
    score = toxicity_of(documents.sparkSession, model)
    return without(documents, ["score"]).withColumn("score", score("text"))


def drop_toxic(documents: DataFrame, model: ToxicityModel, reject_from: float = 0.7) -> DataFrame:
    """``documents`` without texts that score ``reject_from`` or more; columns stay as they are."""
    return documents.where(toxicity_of(documents.sparkSession, model)("text") < reject_from)
