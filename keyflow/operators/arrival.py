"""The order in which records arrived, for topics whose timestamps can go backwards.

A record that arrives late carries a timestamp below earlier ones of its topic
partition. Its arrival time is the highest timestamp seen there so far, which
never falls as offsets rise.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.monitoring import DEFAULT_OFFSETS_PER_CHUNK, late_records
from keyflow.session import materialize
from keyflow.sources.topics import RECORD_ID

ARRIVED = "arrived"


def with_arrival_time(env: DataFrame, *, offsets_per_chunk: int = DEFAULT_OFFSETS_PER_CHUNK) -> DataFrame:
    """Add ``arrived``: the highest timestamp of the record's topic partition up to its own offset.

    Only late records differ from their own timestamp. They are few, so just their
    narrow ids are written and joined; payloads stay where they are read.
    """
    late = late_records(env, lateness=timedelta(0), offsets_per_chunk=offsets_per_chunk)
    late = materialize(late.select(*RECORD_ID, F.col("max_before").alias("_before")), "late-records")
    joined = env.join(late, list(RECORD_ID), "left")
    return joined.withColumn(ARRIVED, F.coalesce("_before", "timestamp")).drop("_before")
