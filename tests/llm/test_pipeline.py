"""All stages of the corpus pipeline on a small table and on rows with nulls and copies."""

import pytest

from pyspark.sql import functions as F

import corpus_pipeline


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stages_keep_clean_documents(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    tokens = corpus_pipeline.run(spark, tables)
    ids = [r.doc_id for r in tokens.select("doc_id").collect()]
    assert len(ids) == len(set(ids)) and 0.7 * docs.select("doc_id").distinct().count() < len(ids) <= docs.count()
    for _, step in corpus_pipeline.STAGES[:-1]:
        assert step(spark, docs.limit(0), tables).columns == docs.columns


def test_documents_with_missing_or_shared_ids_stay(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    mixed = docs.withColumn("doc_id", F.when(F.col("doc_id") % 3 == 0, None).when(F.col("doc_id") % 3 == 1, 7).otherwise(F.col("doc_id")))
    for _, step in corpus_pipeline.STAGES[:2]:
        assert step(spark, mixed, small_dir).count() == step(spark, docs, small_dir).count()
