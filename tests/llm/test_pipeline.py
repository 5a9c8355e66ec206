import os

import corpus_pipeline
from tests.llm.rows import documents, odd_texts


def test_each_stage_takes_effect_and_keeps_columns(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, sf0001)
        assert out.columns == docs.columns, name
        before, after = ({r[0] for r in t.select("doc_id").collect()} for t in (docs, out))
        assert after < before and len(after) > 0.5 * len(before), name
    final = corpus_pipeline.run(spark, sf0001)
    assert final.columns == [*docs.columns, "shard", "slot"]
    rows = final.select("shard", "slot").collect()
    assert len(set(rows)) == len(rows) > 0


def test_stages_take_odd_and_empty_documents(spark, sf0001):
    docs = documents(spark, odd_texts(), extra=True)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, sf0001).count() > 0
        assert stage(spark, docs.limit(0), sf0001).count() == 0
