"""Run monitoring: late records, key skew and per-stage record counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.session import materialize


DEFAULT_LATENESS = timedelta(minutes=3)
DEFAULT_OFFSETS_PER_CHUNK = 1_000_000


def late_records(
    env: DataFrame,
    *,
    lateness: timedelta = DEFAULT_LATENESS,
    offsets_per_chunk: int = DEFAULT_OFFSETS_PER_CHUNK,
) -> DataFrame:
    """Records whose timestamp is more than ``lateness`` below the largest
    timestamp among lower offsets of the same topic partition.

    A topic partition can be far larger than one task should hold, so the
    running maximum is computed in two levels: each partition is cut into
    chunks of ``offsets_per_chunk`` offsets, a small per-chunk summary gives
    the maximum of all earlier chunks, and a window inside each chunk
    continues from there. Copies of one record share an offset and are
    dropped in the same window.
    """
    part = ["topic", "partition"]
    rows = env.select(
        *part, "offset", "timestamp",
        F.floor(F.col("offset") / F.lit(offsets_per_chunk)).alias("_chunk"),
    )
    per_chunk = rows.groupBy(*part, "_chunk").agg(F.max("timestamp").alias("_chunk_max"))
    before = Window.partitionBy(*part).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(
        *part, "_chunk", F.max("_chunk_max").over(before).alias("_carry")
    )
    joined = rows.join(carry, [*part, "_chunk"], "left")
    w = Window.partitionBy(*part, "_chunk").orderBy("offset")
    lower = w.rangeBetween(Window.unboundedPreceding, -1)
    scanned = joined.select(
        *part,
        "offset",
        "timestamp",
        F.lag("offset").over(w).alias("_prev"),
        F.greatest(F.max("timestamp").over(lower), F.col("_carry")).alias("max_before"),
    )
    limit = F.expr(f"INTERVAL {int(lateness.total_seconds() * 1000)} MILLISECONDS")
    late = scanned.where(
        (F.col("_prev").isNull() | (F.col("_prev") != F.col("offset")))
        & (F.col("timestamp") < F.col("max_before") - limit)
    )
    return late.select(
        *part,
        "offset",
        "timestamp",
        "max_before",
        (F.unix_millis("max_before") - F.unix_millis("timestamp")).alias("lag_ms"),
    )


def key_shares(locations: DataFrame, *, key: str = "key", min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their exact share.

    Counts are aggregated per key with map-side combining; the per-key table
    is written once so that the total and the report both read it.
    """
    counts = materialize(locations.groupBy(key).agg(F.count(F.lit(1)).alias("n")), "key-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return counts.where(F.lit(False)).select(key, F.lit(0.0).alias("share"))
    return counts.where(F.col("n") >= F.lit(min_share * total)).select(
        key, (F.col("n") / F.lit(float(total))).alias("share")
    )


# Late records stated in plain SQL over the two raw topic tables
# (DuckDB dialect), used to check the chunked window plan above.
LATE_RECORDS_SQL = """
WITH records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp"
    FROM (SELECT topic, "partition", "offset", "timestamp" FROM user_records
          UNION ALL
          SELECT topic, "partition", "offset", "timestamp" FROM location_records)
),
scanned AS (
    SELECT *, max("timestamp") OVER (
        PARTITION BY topic, "partition" ORDER BY "offset"
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
    FROM records
)
SELECT topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp",
       timezone('UTC', max_before) AS max_before,
       epoch_ms(max_before) - epoch_ms("timestamp") AS lag_ms
FROM scanned
WHERE "timestamp" < max_before - INTERVAL 3 MINUTE
"""
