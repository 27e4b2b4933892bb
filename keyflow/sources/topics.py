"""Topic records as envelope DataFrames.

An envelope row is one message-log record: ``key, value`` bytes plus
``topic, partition, offset, timestamp, timestampType``. The same shape comes
from Spark's Kafka source and from landed topic dumps in Parquet, so every
operator works on either.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.text import utf8_text
from keyflow.schemas import ENVELOPE

RECORD_ID = ("topic", "partition", "offset")
ENVELOPE_COLUMNS = tuple(f.name for f in ENVELOPE.fields)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One stored table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_dump(spark: SparkSession, path: str | Iterable[str]) -> DataFrame:
    """Landed topic dump(s) in Parquet with the envelope schema."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(ENVELOPE).parquet(*paths)


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Iterable[str],
    *,
    starting_offsets: str = "earliest",
    ending_offsets: str = "latest",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Batch read of topics from a Kafka cluster as envelopes.

    Needs the Spark Kafka connector on the classpath.
    """
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", names)
        .option("startingOffsets", starting_offsets)
        .option("endingOffsets", ending_offsets)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE_COLUMNS)


def stream_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: str | Iterable[str],
    *,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Streaming read of topics from a Kafka cluster as envelopes."""
    names = topics if isinstance(topics, str) else ",".join(topics)
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", names)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE_COLUMNS)


def stream_dump(
    spark: SparkSession,
    folder: str,
    *,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    spread: int | None = None,
) -> DataFrame:
    """Streaming read of envelope Parquet files landing in ``folder``.

    ``glob`` chooses among its entries. An entry is a file or a folder of files, as Spark
    writes a table.

    ``spread`` redistributes each micro-batch over that many tasks before
    decoding, for landings of few large files (a Kafka stream gets the same
    from the connector's ``minPartitions`` option).
    """
    reader = spark.readStream.schema(ENVELOPE).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.load(f"{folder.rstrip('/')}/{glob}" if glob else folder)
    return df.repartition(spread) if spread else df


def ensure_parallelism(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks before CPU-heavy work.

    Parsing JSON costs far more than reading it. Large inputs already arrive
    in many file splits and pass through unchanged; a small input that lands
    in fewer splits than the cluster has cores is spread round-robin first.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) plan the input as it is.
        return df
    return df if splits >= target else df.repartition(target)


def sample_files(df: DataFrame, fraction: float, *, min_files: int = 1) -> tuple[DataFrame, float]:
    """Read about ``fraction`` of a file-based DataFrame's files.

    Returns the sample and the fraction of files it really holds. Sampling
    whole files reads only what it keeps, unlike a row sample over a scan.
    """
    files = sorted(df.inputFiles())
    wanted = max(min_files, math.ceil(len(files) * fraction))
    if not files or wanted >= len(files):
        return df, 1.0
    step = len(files) / wanted
    chosen = [files[int(i * step)] for i in range(wanted)]
    return df.sparkSession.read.schema(df.schema).parquet(*chosen), wanted / len(files)


def dedupe(env: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Redelivered copies are byte-for-byte equal, so keeping any one is exact.
    Records with equal payloads under different offsets are all kept.
    """
    return env.dropDuplicates(list(RECORD_ID))


def as_text(env: DataFrame) -> DataFrame:
    """Envelope with key and value decoded as UTF-8 text, nothing parsed."""
    return env.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        utf8_text("key").alias("key"),
        utf8_text("value").alias("value"),
    )


def to_records(df: DataFrame, topic: str, key: str = "key", value: str = "value") -> DataFrame:
    """Shape text ``key``/``value`` columns as records for a topic sink."""
    cols = [
        F.col(key).cast("binary").alias("key"),
        F.col(value).cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    ]
    if "timestamp" in df.columns:
        cols.append(F.col("timestamp"))
    return df.select(*cols)


def write_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Batch write of ``key, value, topic`` records to Kafka."""
    (
        records.select("key", "value", "topic")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .save()
    )


def write_folder(records: DataFrame, folder: str, *, mode: str = "append") -> None:
    """Write ``key, value, topic[, timestamp]`` records as a topic folder in Parquet."""
    records.write.mode(mode).parquet(folder)


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Records previously written with :func:`write_folder`."""
    return spark.read.parquet(folder)


# One row per topic record across the four landed dumps, in plain SQL
# (DuckDB dialect); copies are identical, so any one may be kept.
DEDUPED_ENVELOPES_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset")
       key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp", "timestampType"
FROM (SELECT * FROM user_records UNION ALL SELECT * FROM location_records
      UNION ALL SELECT * FROM profile_records UNION ALL SELECT * FROM location_lists)
"""
