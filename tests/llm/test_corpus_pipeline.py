from __future__ import annotations

import corpus_pipeline
from ledgerlens.llm.storage import stored


def test_stages_keep_columns_and_clean_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    labels = {r["doc_id"]: r for r in spark.read.parquet(f"{medium_dir}/labels.parquet").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r["doc_id"] for r in docs.select("doc_id").collect()}
        kept = stored(stage(spark, docs, medium_dir), "stage")
        assert kept.schema == docs.schema
        after = {r["doc_id"] for r in kept.select("doc_id").collect()}
        assert after and after < before, name
        if name in ("quality", "toxicity"):
            clean = {d for d in before if d in labels and labels[d]["quality"] == 1 and labels[d]["toxic"] == 0}
            assert len(clean & after) >= 0.97 * len(clean)
        docs = kept
    packed = corpus_pipeline.pack(spark, docs, medium_dir).collect()
    assert {d for row in packed for d in row["doc_ids"]} == after
    assert all(row["n_tokens"] <= 4096 for row in packed)
