"""Window join of both topics without grace, in the order in which records arrive.

A record stays open for partners until one of its partition number arrives with a time
more than the window above its own. An out-of-order record therefore still meets
partners that are open, where a watermark would drop it for being late.

Besides the tables of :mod:`keyflow.streaming.jobs`, each micro-batch writes::

    staged/batch_id=N     its new records with their arrival times
    timed/batch_id=N      ids and times of these and of the records that were still open
    waiting/batch_id=N    records whose windows are open after the batch
    clocks/batch_id=N     highest times of each topic partition so far

It reads only what the batch before it wrote, and overwrites its own folders when it runs again.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators.arrival import ARRIVED, with_arrival_time
from keyflow.operators.interval import DEFAULT_WINDOW, concat_payloads, near_in_time, with_payloads
from keyflow.schemas import USERS_TOPIC
from keyflow.sources import topics
from keyflow.streaming.jobs import StreamFolders, batch_path, split_topics, start_batches, write_batch, write_pairs
from keyflow.streaming.records_once import new_records

RECORD_ID = list(topics.RECORD_ID)
CLOCKS = "topic string, partition int, seen timestamp, joined timestamp"
_TIMES = "batch long, arrived timestamp, clock timestamp, matched boolean"
TIMED = f"topic string, partition int, offset long, timestamp timestamp, key binary, {_TIMES}"
WAITING = f"{TIMED}, value binary"
_CHUNK_MS = 3_600_000


def with_clock(records: DataFrame) -> DataFrame:
    """Add ``clock``: the highest timestamp of the partition number, in either topic, once the record has arrived.

    Records go by arrival time, users before locations, then by offset. Each hour of
    arrivals is a group of its own and starts from the maximum of earlier hours, so no task gets a
    whole partition. A column ``_before`` holds the clock before the first record.
    """
    hours = records.withColumn("_hour", F.floor(F.unix_millis(ARRIVED) / F.lit(_CHUNK_MS)))
    earlier = Window.partitionBy("partition").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    tops = hours.groupBy("partition", "_hour").agg(F.max("timestamp").alias("_top"))
    tops = tops.select("partition", "_hour", F.max("_top").over(earlier).alias("_carry"))
    order = Window.partitionBy("partition", "_hour").orderBy(ARRIVED, F.col("topic") != USERS_TOPIC, "offset")
    reached = F.max("timestamp").over(order.rowsBetween(Window.unboundedPreceding, 0))
    timed = hours.join(tops, ["partition", "_hour"]).withColumn("clock", F.greatest(reached, "_carry", "_before"))
    return timed.drop("_hour", "_carry", "_before")


def open_pairs(timed: DataFrame, batch_id: int, within: timedelta) -> DataFrame:
    """Ids of users and locations that met in this batch while the first to arrive was open."""
    sides = []
    for env, prefix in zip(split_topics(timed), ("user", "location"), strict=True):
        sides.append(env.drop("topic", "matched").withColumnsRenamed({c: f"{prefix}_{c}" for c in env.columns}))
    same_batch = F.col("user_batch") == F.col("location_batch")
    user_first = (F.col("user_batch") < F.col("location_batch")) | (
        same_batch & (F.col("user_arrived") <= F.col("location_arrived"))
    )
    first = F.when(user_first, F.col("user_timestamp")).otherwise(F.col("location_timestamp"))
    return near_in_time(*sides, within).where(
        (F.col("user_partition") == F.col("location_partition"))
        & (F.greatest("user_batch", "location_batch") == batch_id)
        & ~_closed(first, F.greatest("user_clock", "location_clock"), within)
    )


def _closed(timestamp: Column, clock: Column, within: timedelta) -> Column:
    return F.unix_millis(clock) - F.unix_millis(timestamp) > int(within.total_seconds() * 1000)


def start_open_window_join(
    env: DataFrame,
    out: StreamFolders,
    *,
    within: timedelta = DEFAULT_WINDOW,
    available_now: bool = True,
    kafka_servers: str | None = None,
) -> StreamingQuery:
    """Left join of users to locations of the same key and partition number at most ``within`` apart.

    ``env`` is one stream of both topics. Copies count once, and records without a key or
    value take no part. A user without partner is written once its window has closed;
    :func:`close_windows` writes those still open when the input ends.
    """
    spark = env.sparkSession

    def read(table: str, schema: str, batch_id: int) -> DataFrame:
        if batch_id < 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(batch_path(out.table(table), batch_id))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        clocks, waiting = read("clocks", CLOCKS, batch_id - 1), read("waiting", WAITING, batch_id - 1)
        arrived = with_arrival_time(new_records(batch, out.table("taken"), batch_id))
        arrived = arrived.join(F.broadcast(clocks.select("topic", "partition", "seen")), ["topic", "partition"], "left")
        arrived = arrived.withColumn(ARRIVED, F.greatest(ARRIVED, "seen"))
        columns = [*RECORD_ID, "timestamp", "key", "value", ARRIVED]
        write_batch(arrived.select(*columns), out.table("staged"), batch_id)
        staged = read("staged", WAITING, batch_id).select(*columns)

        takes_part = F.col("key").isNotNull() & F.col("value").isNotNull()
        top = F.max(F.when(takes_part, F.col("timestamp")))
        now = staged.groupBy("topic", "partition").agg(F.max("timestamp").alias("seen"), top.alias("joined"))
        now = now.unionByName(clocks).groupBy("topic", "partition").agg(F.max("seen").alias("seen"), F.max("joined").alias("joined"))
        write_batch(now, out.table("clocks"), batch_id)

        before = clocks.groupBy("partition").agg(F.max("joined").alias("_before"))
        fresh = staged.where(takes_part).drop("value").join(F.broadcast(before), "partition", "left")
        fresh = with_clock(fresh).withColumns({"batch": F.lit(batch_id).cast("long"), "matched": F.lit(False)})
        write_batch(fresh.unionByName(waiting.drop("value")), out.table("timed"), batch_id)
        timed = read("timed", TIMED, batch_id)

        pairs = open_pairs(timed, batch_id, within).select(
            "user_partition", "user_offset", "user_key", "location_partition", "location_offset"
        )
        met = pairs.select(
            F.lit(USERS_TOPIC).alias("topic"),
            F.col("user_partition").alias("partition"),
            F.col("user_offset").alias("offset"),
            F.lit(True).alias("_met"),
        ).distinct()
        latest = read("clocks", CLOCKS, batch_id).groupBy("partition").agg(F.max("joined").alias("_latest"))
        after = timed.join(met, RECORD_ID, "left").join(F.broadcast(latest), "partition")
        after = after.withColumn("matched", F.col("matched") | F.col("_met").isNotNull())
        closed = _closed(F.col("timestamp"), F.col("_latest"), within)

        payloads = staged.where(takes_part).unionByName(waiting.select(*columns))
        still_open = after.where(~closed).drop("_met", "_latest")
        still_open = still_open.join(payloads.select(*RECORD_ID, "value"), RECORD_ID)
        write_batch(still_open, out.table("waiting"), batch_id)
        rows = pairs.unionByName(_alone(after.where(closed)), allowMissingColumns=True)
        write_pairs(concat_payloads(with_payloads(rows, *split_topics(payloads))), out, batch_id, kafka_servers)

    return start_batches(env, out.checkpoint("open-window-join"), each_batch, available_now=available_now)


def _alone(records: DataFrame) -> DataFrame:
    """The users among ``records`` that met no location."""
    users = records.where((F.col("topic") == USERS_TOPIC) & ~F.col("matched"))
    return users.select(*(F.col(c).alias(f"user_{c}") for c in ("partition", "offset", "key")))


def close_windows(spark: SparkSession, out: StreamFolders) -> None:
    """Write the users that still wait for a partner when the input of a stopped join has ended.

    They take the place of the next micro-batch. If the join goes on after all, that batch
    replaces them and they wait on, so no row is lost or repeated.
    """
    last = spark.read.schema(f"{CLOCKS}, batch_id long").parquet(out.table("clocks")).agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    waiting = spark.read.schema(WAITING).parquet(batch_path(out.table("waiting"), last))
    rows = _alone(waiting).withColumns(
        {"location_partition": F.lit(None).cast("int"), "location_offset": F.lit(None).cast("long")}
    )
    write_pairs(concat_payloads(with_payloads(rows, *split_topics(waiting))), out, last + 1)
