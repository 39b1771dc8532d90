"""The whole pipeline over the small documents table."""

from __future__ import annotations

import corpus_pipeline


def test_pipeline_runs(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    mixed = corpus_pipeline.run(spark, small_dir)
    assert mixed.columns == docs.columns
    ids = [r.doc_id for r in mixed.select("doc_id").collect()]
    assert ids and max(map(ids.count, set(ids))) <= 2
    assert set(ids) < {r.doc_id for r in docs.select("doc_id").collect()}
