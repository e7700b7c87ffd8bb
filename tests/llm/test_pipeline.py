"""The corpus pipeline over a whole small table."""

import corpus_pipeline


def test_stages_keep_the_columns_and_only_remove_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    before = {tuple(r) for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd)
        after = {tuple(r) for r in out.collect()}
        assert out.columns == docs.columns and after < before, name
        docs, before = spark.createDataFrame(sorted(after, key=str), docs.schema), after
    assert {r.doc_id for r in corpus_pipeline.packed(spark, docs, odd).collect()} == {r[0] for r in before}


def test_run_and_empty_table(spark, odd):
    assert corpus_pipeline.run(spark, odd).count() > 0
    docs = spark.read.parquet(f"{odd}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, odd).count() == 0, name
