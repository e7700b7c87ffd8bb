"""The text operators as named queries over the tables of one folder.

Each function takes ``(spark, base_dir)``, applies an operator to a whole table and
derives compact columns (counts, digests, positions) from what the operator returns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bondlens.llm import (alignment, archive, contamination, credentials, exact_copies, main_text, near_copies,
                          packing, personal_data, ranking, repeated_passages, shards, toxicity)
from bondlens.llm.tables import read_text_table
from bondlens.session import work_path

TOXIC_FROM = 0.7


def tokenizer_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(doc_id):
    """One document in three, by the checksum of its id; labels are never learnt from these."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 3 == 1


def toxicity_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from labels of documents not held out."""
    documents = read_text_table(spark, base_dir, "documents")
    labels = read_text_table(spark, base_dir, "labels").where(~held_out(F.col("doc_id")))
    scored = toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def packing_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of 2048 ids."""
    packed = packing.pack_documents(read_text_table(spark, base_dir, "documents"),
                                    tokenizer_file("byte_bpe_50k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "sequence_id", "offset")


def exact_copies_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, which row of equal texts stays and how many there are."""
    marked = exact_copies.mark_exact_copies(
        read_text_table(spark, base_dir, "documents").select("doc_id", "text"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def archive_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus written as compressed token files and read back, document by document."""
    path = work_path(spark, "token-archive")
    archive.write_archive(read_text_table(spark, base_dir, "documents"), path,
                          tokenizer_file("word_bpe_49k.json"))
    return archive.read_archive(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def contamination_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and of which items."""
    found = contamination.find_passages(
        read_text_table(spark, base_dir, "documents").select("doc_id", "text"),
        read_text_table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contamination.is_contaminated().alias("contaminated"))


def near_copies_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, its group of near copies and how many others it links to."""
    return near_copies.mark_near_copies(read_text_table(spark, base_dir, "documents"))


def span_columns(found: DataFrame, base: list[str]) -> DataFrame:
    """Counts of the ``base`` kinds, a digest of their spans, and all spans as ``kind:start:end``."""

    def written(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kinds):
        return F.filter("spans", lambda s: s["kind"].isin(kinds))

    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(written(of(base)), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"))


def secrets_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds passwords, access keys and other secrets."""
    found = credentials.find_secrets(read_text_table(spark, base_dir, "documents"))
    return span_columns(found, ["assign", "access", "hex"])


def personal_data_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds addresses, card and phone numbers, and words that reveal them."""
    found = personal_data.find_personal_data(read_text_table(spark, base_dir, "documents"))
    return span_columns(found, ["email", "ip", "card", "phone"])


def main_text_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article of every web page."""
    texts = main_text.extract_main_text(read_text_table(spark, base_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document stand in passages that occur elsewhere, and what is left."""
    kept = repeated_passages.remove_repeated_passages(
        read_text_table(spark, base_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def ranking_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 50 documents that answer each benchmark item best."""
    return ranking.rank_documents(read_text_table(spark, base_dir, "documents"),
                                  read_text_table(spark, base_dir, "benchmark"))


def alignment_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary split every document, and how usual their links are."""
    aligned = alignment.align_tokenizers(read_text_table(spark, base_dir, "documents"),
                                         tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          digest.alias("groups_sha256"))


def shards_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document lies in 16 shards of nearly equal size."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = read_text_table(spark, base_dir, "documents").select(
        "doc_id", shards.text_bytes().alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shards.assign_shards(rows, shards=16, order_by=["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
