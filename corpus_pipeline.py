"""Prepare a text corpus for training: filter, deduplicate, decontaminate, mask and mix.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and returns
the documents it keeps, with all their columns; ``folder`` holds the label and benchmark
tables. :func:`run` applies them to the stored documents, writing each result as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import decontaminate, mixing, quality_model, secrets, simhash
from keyflow.llm.common import read_table, word_count
from keyflow.session import materialize, ship_package

LEAST_QUALITY = 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose labelled neighbours are mostly of low quality."""
    ship_package(spark)
    model = quality_model.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(quality_model.quality_score(docs, model) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten successive words of a benchmark item."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials by a mask; every document stays."""
    return secrets.mask_secrets(docs, secrets.train(secrets.labelled_tokens(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents of a weighted source mix; ``copies`` says how often each is used."""
    size = word_count("text")
    targets = {s: t for s, (_, t) in mixing.source_targets(docs, size).items()}
    mixed = mixing.mix(docs, F.array("source"), size, targets)
    return mixed.withColumn("copies", F.size("copies")).where("copies > 0")


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scan", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
