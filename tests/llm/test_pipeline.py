from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, small_dir)
        assert out.columns == docs.columns, name
    result = corpus_pipeline.run(spark, small_dir)
    assert result.where(F.col("n_tokens") * 4 != F.octet_length("token_ids")).isEmpty()
    assert not result.isEmpty()


def test_empty_input(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0, name
