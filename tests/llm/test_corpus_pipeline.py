"""The corpus pipeline stage by stage."""

from __future__ import annotations

import corpus_pipeline


def test_stages_keep_rows_and_columns(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    docs, before = documents, documents.count()
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, docs, sf001).persist()
        count = after.count()
        assert 0 < count <= before, name
        if name != "token ids":
            assert after.schema.names == documents.schema.names
        if name == "quality":
            kept = {r.doc_id for r in after.select("doc_id").collect()}
            good = [doc_id in kept for doc_id, quality in labels.items() if quality]
            assert sum(good) >= 0.97 * len(good)
        docs, before = after, count
    assert docs.where("n_tokens <> size(token_ids)").count() == 0
    assert docs.select("doc_id").distinct().count() == before


def test_extra_columns_and_odd_rows(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").selectExpr("*", "'x' as quality", "1 as n_words", "2 as n_tokens")
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd_dir)
        assert docs.columns == documents.columns, name
    assert docs.count() > 0
    assert corpus_pipeline.keep_good(spark, documents.limit(0), odd_dir).count() == 0
