"""The corpus pipeline over a small table set."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_filter_deduplicate_and_mix(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet").cache()
    columns, kept = docs.columns, {row.doc_id for row in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, root).cache()
        assert after.columns == columns
        ids = {row.doc_id for row in after.collect()}
        assert ids <= kept and len(ids) > 0.5 * len(kept), name
        docs, kept = after, ids
    assert docs.count() == docs.selectExpr("doc_id", "lower(text) as text").distinct().count()
    mixed = corpus_pipeline.mix_by_source(spark, docs, root)
    assert mixed.columns == columns and mixed.count() > 0
    tokens = corpus_pipeline.tokenize(spark, mixed, root)
    assert tokens.where("n_tokens * 4 <> octet_length(token_ids)").count() == 0
    assert tokens.count() == mixed.count()


def test_toxic_documents_leave_the_corpus(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "0.1"), (2, "0.29"), (3, "0.3"), (4, "0.45"), (5, "0.9")], "doc_id long, text string")
    monkeypatch.setattr(corpus_pipeline, "read_parquet", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline.toxicity, "fit_toxicity", lambda *_: None)
    monkeypatch.setattr(corpus_pipeline.toxicity, "toxicity_column", lambda _, text: text.cast("double"))
    assert {row.doc_id for row in corpus_pipeline.drop_toxic(spark, docs, "").collect()} == {1, 2}


def test_an_id_with_several_texts_keeps_those_without_a_copy(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "X y z"), (2, "x y z"), (2, "x y z"), (None, "A b c"), (None, None)], "doc_id long, text string")
    kept = corpus_pipeline.drop_exact_copies(spark, docs, "").collect()
    assert sorted(map(str, kept)) == sorted(map(str, spark.createDataFrame([(1, "a b c"), (2, "x y z"), (None, None)], docs.schema).collect()))


def test_whole_runs_over_odd_rows_and_none(spark, scratch_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    found = corpus_pipeline.run(spark, root)
    assert found.count() > 0 and found.where("n_tokens * 4 <> octet_length(token_ids)").count() == 0
    spark.read.parquet(f"{root}/documents.parquet").limit(0).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.read.parquet(f"{root}/labels.parquet").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []
