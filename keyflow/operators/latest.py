"""Latest record per key, point-in-time snapshots and version history.

The live job keeps a table of users in which each new record replaces the
previous one whole: a NULL field in the newer record overwrites a value.
So the record is carried as one struct and the winner is chosen with
``max_by`` over the record order, which Spark aggregates partially on the map
side; a hot key never gathers its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.skew import HOT, SLICE, add_slices, all_slices, effective
from keyflow.schemas import USER_FIELDS


def record_order(*cols: str) -> Column:
    """Struct that sorts records by the given columns, in order."""
    return F.struct(*[F.col(c) for c in cols])


def latest_by_key(
    records: DataFrame,
    *,
    key: str = "key",
    fields: tuple[str, ...] = USER_FIELDS,
    order: tuple[str, ...] = ("timestamp", "partition", "offset"),
) -> DataFrame:
    """The last whole record of each key in ``order``.

    Returns ``key``, the fields, then the ``order`` columns of the winner.
    Redelivered copies are harmless: they tie with themselves.
    """
    payload = F.struct(*[F.col(c) for c in (*fields, *order)])
    winner = F.max_by(payload, record_order(*order)).alias("_w")
    return records.groupBy(key).agg(winner).select(
        key, *[F.col(f"_w.{c}").alias(c) for c in (*fields, *order)]
    )


def users_as_of(records: DataFrame, as_of, **kwargs) -> DataFrame:
    """The user table as it stood at ``as_of`` (inclusive).

    The time filter reaches the Parquet scan as a pushed predicate.
    """
    bound = F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of
    return latest_by_key(records.where(F.col("timestamp") <= bound), **kwargs)


def user_versions(
    records: DataFrame,
    *,
    key: str = "key",
    fields: tuple[str, ...] = USER_FIELDS,
    hot: DataFrame | None = None,
) -> DataFrame:
    """Every record as a numbered version with the span it was current.

    ``version`` counts a key's records 1, 2, 3 in ``(timestamp, partition,
    offset)`` order; ``valid_to`` is the next record's timestamp, NULL for the
    last. Copies of one record (same partition and offset) count once; they
    sort next to each other, so they are dropped inside the same window
    without another shuffle.

    Keys in ``hot`` (see :mod:`keyflow.operators.skew`) are numbered per time
    slice; a small per-slice summary supplies how many versions earlier
    slices hold and the first timestamp of the next non-empty slice.
    """
    hot = effective(hot)
    rows = add_slices(records, hot, key=key)
    w = Window.partitionBy(key, SLICE).orderBy("timestamp", "partition", "offset")
    prev = F.lag(F.struct("partition", "offset")).over(w)
    unique = rows.withColumn("_prev", prev).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.struct("partition", "offset"))
    )
    numbered = unique.select(
        key, SLICE, HOT, *fields, "timestamp", "partition", "offset",
        F.row_number().over(w).alias("_n"),
        F.lead("timestamp").over(w).alias("_next"),
    )
    if hot is None:
        numbered = numbered.withColumn("_before", F.lit(0)).withColumn(
            "_next_slice", F.lit(None).cast("timestamp")
        )
    else:
        summary = unique.where(F.col(HOT)).groupBy(key, SLICE).agg(
            F.count(F.lit(1)).alias("_cnt"), F.min("timestamp").alias("_first")
        )
        grid = all_slices(hot, key="key").withColumnRenamed("key", key).join(summary, [key, SLICE], "left")
        earlier = Window.partitionBy(key).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
        later = Window.partitionBy(key).orderBy(SLICE).rowsBetween(1, Window.unboundedFollowing)
        carry = grid.select(
            key, SLICE,
            F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)).alias("_before"),
            F.first("_first", ignorenulls=True).over(later).alias("_next_slice"),
        )
        numbered = numbered.join(carry, [key, SLICE], "left")
    return numbered.select(
        key,
        (F.col("_n") + F.coalesce(F.col("_before"), F.lit(0))).cast("int").alias("version"),
        *fields,
        F.col("timestamp").alias("valid_from"),
        F.coalesce(F.col("_next"), F.col("_next_slice")).alias("valid_to"),
        "partition",
        "offset",
    )
