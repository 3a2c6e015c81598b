from __future__ import annotations

import corpus_pipeline
from tallymart.llm.common import stored


def test_stages_hand_on_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
        assert docs.columns == columns and docs.count() > 0
    assert corpus_pipeline.run(spark, folder).count() == docs.count()


def test_empty_table(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(0)
    assert all(stage(spark, docs, "").count() == 0 for _, stage in corpus_pipeline.STAGES)
