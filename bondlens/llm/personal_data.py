"""Personal data in texts, and the words of the same texts that would give it away.

Taking out an address or a number is not enough if a name in the same text hardly ever
stands anywhere else. How strongly a word reveals an entity is estimated from the whole
corpus, by the pointwise mutual information of the two: at its most, the information that
the entity itself holds, the word stands in no document without it.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bondlens.llm.spans import by_document, find_spans, locate
from bondlens.llm.tables import broadcast_if_small, cut, stored

LOCAL = "A-Za-z0-9._%+-"
# Long runs are matched from their start only, which keeps the search linear.
ENTITIES = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Every text with a valid match has one of these; most others need no closer look.
HINT = (rf"[{LOCAL}]@[A-Za-z0-9-]++\.[A-Za-z0-9-]|[0-9]\.[0-9]++\.[0-9]++\.[0-9]"
        r"|[0-9](?:[\x20-]?[0-9]){13}|\+[0-9]")
KINDS = [*ENTITIES, "term"]
TERM = r"\p{L}{4,}"


def _valid():
    """Whether a match is what its pattern looks for."""
    digits = F.regexp_replace("hit", "[^0-9]", "")
    count = F.length(digits)
    parts = F.transform(F.split("hit", r"\."), lambda part: F.regexp_replace(part, "^0+", ""))
    small = F.forall(parts, lambda part: (F.length(part) <= 3) & (F.coalesce(part.try_cast("int"), F.lit(0)) <= 255))
    return (F.when(F.col("kind") == "email", True).when(F.col("kind") == "ip", small)
            .when(F.col("kind") == "card", count.between(14, 19) & F.when(count.between(14, 19), F.call_function("luhn_check", digits)))
            .when(F.col("kind") == "phone", count.between(10, 15)).otherwise(True))


def _words(text):
    """The different words of four or more letters in a text, in lower case."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), F.lower))


def _classes(held: DataFrame, thing: str) -> DataFrame:
    """Each ``thing`` of ``held(row, thing)``, in how many rows it is, and a class for those in the same rows."""
    members = F.bit_xor(F.xxhash64("row"))
    return held.groupBy(thing).agg(F.count(F.lit(1)).alias("held"), members.alias("members")).select(
        thing, "held", F.xxhash64("held", "members").alias(f"{thing}_class"))


def revealing_words(texts: DataFrame, entities: DataFrame, spread: DataFrame, every: int,
                    least_significance: float, disclosure: float) -> DataFrame:
    """``(row, word)`` for every word of ``texts(row, text)`` that reveals one of the row's ``entities(row, entity)``.

    ``spread(word, documents)`` counts the documents of each word among all ``every``. Words in the
    same documents are judged as one, and so are such entities: a text with thousands of both has
    few pairs to judge.
    """
    words = texts.select("row", F.explode(_words(F.col("text"))).alias("word"))
    # A word that is mostly in documents without any entity reveals none.
    rare = cut(_classes(words, "word").join(spread, "word").where(F.col("held") >= disclosure * F.col("documents"))
               .select("word", "word_class", "documents"))
    words = cut(words.join(broadcast_if_small(rare, 100), "word"))
    holders = cut(_classes(entities, "entity"))
    entities = entities.join(broadcast_if_small(holders, 50), "entity").select(
        "row", "entity_class", F.col("held").alias("holders")).distinct()
    together = cut(words.select("row", "word_class", "documents").distinct().join(entities, "row"))
    pair = ["word_class", "entity_class"]
    both, one, other = (F.col(name).cast("double") for name in ("together", "holders", "documents"))
    total = F.lit(float(every))
    information = F.ln(both * total / (one * other))
    telling = (together.groupBy(*pair, "documents", "holders").agg(F.count(F.lit(1)).alias("together"))
               .where((information > 0) & (information >= F.ln(total / one) + math.log(disclosure) - 1e-9)
                      & (significance(both, one, other, total) >= least_significance)).select(*pair))
    told = together.join(telling, pair, "left_semi").select("row", "word_class").distinct()
    return cut(words.join(told, ["row", "word_class"]).select("row", "word"))


def significance(both, one, other, every):
    """Dunning's log-likelihood ratio of two things that meet in ``both`` of ``every`` document.

    Unlike a least count it also judges what occurs only once or twice.
    """

    def weigh(*counts):
        return sum(F.when(n > 0, n * F.ln(n)).otherwise(0.0) for n in counts)

    return 2 * (weigh(both, one - both, other - both, every - one - other + both) + weigh(every)
                - weigh(one, every - one, other, every - other))


def find_personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       least_significance: float = 10.83, disclosure: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` for each document, in order of position.

    Kinds: ``email``, ``ip``, ``card`` (14 to 19 digits that pass the Luhn check), ``phone``
    (10 to 15 digits after a plus sign), and ``term``: a word of four or more letters, anywhere in a
    document with one of these but not inside it, that reveals it. Its mutual information with the entity
    falls short of the entity's own information by at most ``-log(disclosure)``, so at 0.5 at least
    half of the word's documents hold that entity; and ``least_significance`` bounds
    their log-likelihood ratio, 10.83 being a chance of one in a thousand. Null and empty texts
    have none; repeated rows each get their own. Other columns are not read.
    """
    text = F.col(text_column).cast("string")
    # Stored once, since both row numbers and texts are needed again; a text that can hold nothing is left out.
    texts = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"),
                                    F.when(F.rlike(text, F.lit(HINT)), text).alias("text")), "personal-data")
    found = (find_spans(texts.where("text is not null"), ENTITIES, "row", "text").where("kind is not null")
             .where(_valid()).select(F.col("doc_id").alias("row"), "kind", "start", "end", "hit"))
    entities = cut(found.select("row", F.xxhash64("kind", "hit").alias("entity")).distinct())
    spread = documents.select(F.explode(_words(text)).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("documents"))
    holding = texts.join(broadcast_if_small(entities.select("row").distinct(), 20), "row", "left_semi")
    telling = revealing_words(holding, entities, spread, texts.count(), least_significance, disclosure)
    terms = (locate(holding.join(broadcast_if_small(telling.select("row").distinct(), 20), "row", "left_semi"),
                    {"term": TERM}, "row", "text")
             .select(F.col("doc_id").alias("row"), "kind", "start", "end", F.lower("hit").alias("word"))
             .join(broadcast_if_small(telling, 60), ["row", "word"], "left_semi"))
    spans = found.drop("hit").unionByName(terms.drop("word"))
    # Words inside an entity are part of it already.
    reach = F.max(F.when(F.col("kind") != "term", F.col("end"))).over(Window.partitionBy("row").orderBy("start"))
    spans = spans.withColumn("reach", reach).where("kind <> 'term' or reach is null or end > reach").drop("reach")
    each = texts.select("row", "doc_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
        ("kind", "string"), ("start", "long"), ("end", "long"))])
    return by_document(each.unionByName(spans.withColumn("doc_id", F.lit(None)), allowMissingColumns=True), KINDS)


def sanitised(text, spans):
    """``text`` with every span generalised to its kind, as in ``[email]``; overlapping spans as one.

    ``spans`` is the array that ``find_personal_data`` returns for the same text.
    """
    state = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(so_far, span):
        gap = F.substring(text, (so_far["at"] + 1).cast("int"), (span["start"] - so_far["at"]).cast("int"))
        return F.when(span["start"] < so_far["at"], F.struct(
            so_far["done"].alias("done"), F.greatest(so_far["at"], span["end"]).alias("at"))).otherwise(F.struct(
                F.concat(so_far["done"], gap, F.lit("["), span["kind"], F.lit("]")).alias("done"), span["end"].alias("at")))

    return F.aggregate(spans, state, step, lambda last: F.concat(
        last["done"], F.substring(text, (last["at"] + 1).cast("int"), F.length(text))))
