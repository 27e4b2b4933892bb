"""The corpus pipeline: every stage's decision holds in the final documents."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from keyflow.llm import decontaminate, secrets, simhash


def test_pipeline_on_stored_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    final = corpus_pipeline.run(spark, sf001)
    assert final.columns == [*docs.columns, "copies"]
    assert final.select("doc_id").distinct().count() == final.count() > 0.5 * docs.count()
    groups = simhash.near_duplicates(final)
    # Masking can bring a few texts closer together after duplicates were dropped.
    assert groups.where("doc_id <> component_id").count() <= 2
    benchmark = spark.read.parquet(f"{sf001}/benchmark.parquet")
    assert final.where(decontaminate.benchmark_matches(final, benchmark)["n_hit"] > 0).count() == 0
    assert final.where(F.size(secrets.secret_spans("text", [0.0] * 128 * 128)) > 0).count() == 0
    assert final.where("n_chars <> char_length(text)").count() == 0
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    assert final.join(labels, "doc_id").where("quality = 0").count() <= 3


def test_stages_keep_columns_of_odd_and_empty_tables(spark, odd):
    stored = spark.read.parquet(f"{odd}/documents.parquet").limit(60).withColumn("score", F.lit("clash"))
    for docs in (stored, stored.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            kept = stage(spark, docs, odd)
            assert kept.columns == docs.columns and kept.count() <= docs.count()
        assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).columns == [*docs.columns, "copies"]

