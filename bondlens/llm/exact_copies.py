"""Exact copies of texts, found with a Bloom filter before anything is shuffled.

The first pass sets two slots of a Bloom filter for every text and keeps the
slots that were set more than once. In the second pass a text whose two slots
are not both among them is certainly unique and goes straight through; only the
others are grouped by their digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bondlens.llm.tables import cut, without

RESULT = ["keep_id", "group_size", "kept", "text_sha256"]


def _repeated_slots(prints: DataFrame, bits: int) -> DataFrame:
    """The slots set at least twice, packed 64 to a row: at most ``bits / 64`` rows."""
    slot = F.explode(F.array(*_slots(F.col("_print"), bits))).alias("slot")
    return (prints.select(slot).groupBy("slot").count().where("count > 1")
            .groupBy(F.shiftright("slot", 6).alias("cell"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("set")))


def _slots(fingerprint, bits: int) -> list:
    return [F.pmod(fingerprint, F.lit(bits)), F.pmod(F.xxhash64(fingerprint), F.lit(bits))]


def _split(documents: DataFrame, id_column: str, text_column: str,
           filter_bits: int) -> tuple[DataFrame, DataFrame]:
    """Rows that are certainly unique, and possible copies with their group's figures."""
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = without(documents, RESULT).withColumn("_print", F.xxhash64(text))
    cells = cut(_repeated_slots(rows.select("_print"), filter_bits))
    marked = rows
    for n, slot in enumerate(_slots(F.col("_print"), filter_bits)):
        # The filter has a fixed greatest size, filter_bits / 4 bytes, so it may be broadcast.
        own = cells.select(F.col("cell").alias(f"_cell{n}"), F.col("set").alias(f"_set{n}"))
        marked = (marked.withColumn(f"_slot{n}", slot)
                  .join(F.broadcast(own), F.shiftright(f"_slot{n}", 6) == F.col(f"_cell{n}"), "left"))
    hit = [f"coalesce(shiftright(_set{n}, cast(_slot{n} & 63 as int)) & 1, 0) = 1" for n in (0, 1)]
    marked = marked.withColumn("_maybe", F.expr(" and ".join(hit)))
    scratch = ["_print", "_maybe", *[f"_{c}{n}" for c in ("slot", "cell", "set") for n in (0, 1)]]
    digest = F.sha2(text, 256)
    unique = (marked.where("not _maybe").drop(*scratch)
              .withColumns({"keep_id": F.col(id_column), "group_size": F.lit(1).cast("long"),
                            "kept": F.lit(True), "text_sha256": digest}))
    maybe = marked.where("_maybe").drop(*scratch).withColumn("text_sha256", digest)
    # The groups end in a table of their own, so that Spark may split a group
    # that holds many of the rows when it joins them back.
    groups = cut(maybe.groupBy(F.col("text_sha256").alias("_digest"))
                 .agg(F.max(id_column).alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    copies = (maybe.join(groups, F.col("text_sha256") == F.col("_digest")).drop("_digest")
              .withColumn("kept", F.col(id_column).eqNullSafe(F.col("keep_id"))))
    return unique, copies


def mark_exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      filter_bits: int = 1 << 28) -> DataFrame:
    """Every row with the id of the copy that stays and the size of its group.

    Texts are equal when identical; a null text counts as empty. The row with the
    largest id stays; null ids lose to any id. Rows that repeat both id and text
    are one document and get the same decision. Adds ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``; input columns of these names are replaced.
    ``filter_bits`` bounds the broadcast filter to a quarter of as many bytes. When
    far more texts than that are read, more rows are grouped; results do not change.
    """
    unique, copies = _split(documents, id_column, text_column, filter_bits)
    return unique.unionByName(copies)


def drop_exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      filter_bits: int = 1 << 28) -> DataFrame:
    """One row of each text, the one with the largest id, with the input's columns.

    Of rows that repeat both id and text, any one stays.
    """
    # Numbered names, so that no column of the input clashes with one that is added here.
    names = {column.lower(): f"column{n}" for n, column in enumerate(documents.columns)}
    unique, copies = _split(documents.toDF(*names.values()), names[id_column.lower()], names[text_column.lower()],
                            filter_bits)
    kept = copies.where("kept").dropDuplicates(["text_sha256"])
    return unique.unionByName(kept).select(*names.values()).toDF(*documents.columns)
