"""Every named text query runs on small odd tables and returns a row for each document or page."""

import pytest

from bondlens.llm import queries

COLUMNS = {
    queries.toxicity_query: "doc_id held_out score predicted",
    queries.packing_query: "doc_id piece start length ids_crc32 sequence_id offset",
    queries.repeated_passages_query: "doc_id n_words n_removed kept_sha256",
    queries.exact_copies_query: "doc_id keep_id group_size kept text_sha256",
    queries.main_text_query: "page_id url text n_chars",
    queries.archive_query: "doc_id start n_tokens ids_crc32",
    queries.secrets_query: "doc_id n_assign n_access n_hex base_sha256 spans",
    queries.personal_data_query: "doc_id n_email n_ip n_card n_phone base_sha256 spans",
    queries.contamination_query: "doc_id n_words n_hit n_items items_sha256 contaminated",
    queries.near_copies_query: "doc_id group_id copy_id n_links",
    queries.ranking_query: "item_id rank doc_id score",
    queries.alignment_query: "doc_id n_a n_b n_groups n_links n_best count_sum groups_sha256",
    queries.shards_query: "doc_id size text_crc32 law shard slot grown_shard",
}


@pytest.mark.parametrize("query", COLUMNS, ids=lambda q: q.__name__)
def test_query(spark, odd, query):
    out = query(spark, odd)
    assert out.columns == COLUMNS[query].split()
    table = "pages" if "page_id" in out.columns else "documents"
    rows = spark.read.parquet(f"{odd}/{table}.parquet").count()
    if "rank" in out.columns:
        assert 0 < out.count() <= 50 * spark.read.parquet(f"{odd}/benchmark.parquet").count()
    else:
        assert out.count() >= rows if "piece" in out.columns else out.count() == rows
