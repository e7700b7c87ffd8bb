"""Input columns stay as they are, whatever their names; ids may be of any integer type."""

import os

from pyspark.sql import functions as F

from bondlens.llm.archive import read_archive, write_archive
from bondlens.llm.contamination import drop_contaminated, find_passages
from bondlens.llm.exact_copies import drop_exact_copies
from bondlens.llm.repeated_passages import remove_repeated_passages
from tests.llm.rows import documents

PASSAGE = " ".join(f"w{n}" for n in range(40))


def with_columns(spark, texts, *names):
    return documents(spark, texts).withColumns({name: F.concat(F.lit(name), "doc_id") for name in names})


def test_exact_copies_keep_columns_named_like_their_figures(spark):
    table = with_columns(spark, ["a", "a", None], "kept", "Keep_ID", "group_size", "text_sha256", "_print")
    left = drop_exact_copies(table)
    assert left.columns == table.columns
    assert sorted(map(tuple, left.collect())) == sorted(map(tuple, table.where("doc_id > 0").collect()))


def test_benchmark_passages_keep_other_columns(spark):
    table = with_columns(spark, [PASSAGE, "clean", None], "_found", "__found")
    benchmark = spark.createDataFrame([("i", PASSAGE)], "item_id string, text string")
    left = drop_contaminated(table, benchmark)
    assert left.columns == table.columns
    assert sorted(r["_found"] for r in left.collect()) == ["_found1", "_found2"]
    assert {(r["__found"], r.n_hit) for r in find_passages(table, benchmark).collect()} == {
        ("__found0", 40), ("__found1", 0), ("__found2", 0)}


def test_repeated_passages_keep_other_columns(spark):
    table = with_columns(spark, [PASSAGE, PASSAGE + " more", None], "_row", "_begins", "_ends", "_kept", "_spans")
    got = remove_repeated_passages(table)
    assert got.columns == [*table.columns, "kept_text", "n_words", "n_removed"]
    assert {(r["_row"], r["_kept"], r.kept_text) for r in got.collect()} == {
        ("_row0", "_kept0", ""), ("_row1", "_kept1", "more"), ("_row2", "_kept2", "")}


def test_archive_of_short_integer_ids(spark, tmp_path):
    table = documents(spark, ["one", None, "two"]).withColumn("doc_id", F.col("doc_id").cast("int"))
    write_archive(table, f"{tmp_path}/ids", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    back = read_archive(spark, f"{tmp_path}/ids")
    assert back.schema["doc_id"].dataType.simpleString() == "int"
    assert [r.doc_id for r in back.orderBy("start").collect()] == [0, 1, 2]
