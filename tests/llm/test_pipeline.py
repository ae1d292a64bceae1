"""The corpus pipeline on odd tables: columns stay until the last stage, rows follow the rules."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from locusframe.llm.common import stored


def test_stages_on_odd_tables(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    docs = docs.unionByName(docs.limit(5))
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns, name
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3]
    packed = corpus_pipeline.packed(spark, docs, odd_dir)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_empty_documents(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, odd_dir), "stage")
        assert docs.count() == 0


def test_columns_with_any_names(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    for name in ("my-lang", "row", "score", "size", "copies", "a b", "key", "masked"):
        docs = docs.withColumn(name, F.col("lang"))
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, stored(stage(spark, docs, odd_dir), "stage")
        assert docs.columns == columns or name == "packing"
        assert docs.count()
