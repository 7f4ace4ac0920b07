"""All stages of the corpus pipeline on the small tables."""

import os

import corpus_pipeline


def test_documents_go_through_all_stages(spark):
    tables = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    packed = corpus_pipeline.run(spark, tables)
    ids = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert ids < {r["doc_id"] for r in docs.collect()}
    assert len(ids) > 0.5 * docs.count()
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
