"""The whole pipeline over a small table."""

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_the_columns_and_lose_no_source(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    result = corpus_pipeline.run(spark, folder)
    assert result.columns[:len(docs.columns)] == docs.columns
    kept = {r.doc_id for r in result.select("doc_id").distinct().collect()}
    good = {r.doc_id for r in spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1").collect()}
    assert kept <= {r.doc_id for r in docs.collect()} and len(good & kept) > 0.6 * len(good)
    assert result.select("source").distinct().count() == docs.select("source").distinct().count()


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_further_columns_pass_through_unchanged(spark, name, stage):
    folder = data_dir("sf0.001")
    extra = ["weight", "name", "epoch", "n_dropped", "label", "others", "document", "block"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "*", *[F.concat(F.lit(c), F.col("doc_id").cast("string")).alias(c) for c in extra])
    kept = stage(spark, docs, folder)
    assert kept.columns[:len(docs.columns)] == docs.columns and len(set(kept.columns)) == len(kept.columns)
    rows = kept.select("doc_id", *extra).collect()
    assert rows and all(r[c] == f"{c}{r.doc_id}" for r in rows for c in extra)
