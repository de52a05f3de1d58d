"""The corpus pipeline over small tables; all texts are made up."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, odd_docs, scratch):
    root = os.path.join(scratch, "tables")
    odd_docs.write.parquet(os.path.join(root, "documents.parquet"))
    spark.createDataFrame([(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(os.path.join(root, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, root)
        assert docs.columns == before.columns
    result = corpus_pipeline.run(spark, root)
    assert {r["doc_id"] for r in result.collect()} <= {r["doc_id"] for r in odd_docs.collect()}
    assert result.where("doc_id = 2").count() == 0
