"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, base_dir)`` and returns a DataFrame, which is written
as Parquet and read again as the next stage's documents. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.llm import contamination, exact_copies, near_copies, packing, toxicity
from bondlens.llm.queries import held_out, tokenizer_file
from bondlens.llm.tables import read_text_table, stored


def without_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject; it never learns from held-out labels."""
    labels = read_text_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def without_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_copies.drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents of which less than a twentieth lies in benchmark passages."""
    return contamination.drop_contaminated(docs, read_text_table(spark, base_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 2048 ids."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``base_dir``."""
    docs = read_text_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
