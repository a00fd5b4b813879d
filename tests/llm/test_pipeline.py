from __future__ import annotations

import corpus_pipeline


def test_all_stages(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    documents = spark.read.parquet(f"{small_dir}/documents.parquet").count()
    assert documents / 2 < len(rows) < documents
    assert all(r.intact and r.n_tokens for r in rows)
