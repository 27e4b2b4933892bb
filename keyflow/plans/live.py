"""The two jobs end to end, with their side tables.

``run_enrich_locations`` is the live job: users and locations are decoded
and rekeyed, bad records are quarantined, each location is joined to the
user version current at that point, and the result is published as
``users-data`` JSON records. An audit table records every raw input and
every published record.

``run_window_join`` is the dormant job: raw user records left-joined to raw
location records with the same producer key within three minutes, payloads
concatenated and published as ``(key, value)`` records, with the same audit.

Layout of a run folder::

    staged                           every record once, classified and matched
    quarantine                       bad records: topic, partition, offset, key, value, reason
    counts                           stage, records
    users-data | output              published records
    audit                            stage, key, value (partitioned by stage)
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.encode import json_text
from keyflow.functions.records import TOMBSTONE, raw_record
from keyflow.functions.text import utf8_text
from keyflow.operators.asof import LOCATION_SIDE, USER_SIDE, replay_users
from keyflow.operators.decode import (
    META,
    classify_locations,
    classify_users,
    decode_locations,
    decode_users,
)
from keyflow.operators.interval import DEFAULT_WINDOW, concat_payloads, interval_pairs
from keyflow.operators.skew import DEFAULT_ROWS_PER_SPLIT, either, frequent_keys, heavy_keys
from keyflow.schemas import LOCATION, LOCATION_FIELDS, PROFILES_TOPIC, USER, USER_FIELDS
from keyflow.session import materialize, write_table
from keyflow.sources.topics import (
    dedupe,
    ensure_parallelism,
    sample_files,
    to_records,
    write_folder,
)

GOOD, BAD, TOMB = "good", "bad", "tombstone"


def status_of(reason_col: str = "reason"):
    r = F.col(reason_col)
    return (
        F.when(r.isNull(), F.lit(GOOD))
        .when(r == F.lit(TOMBSTONE), F.lit(TOMB))
        .otherwise(F.lit(BAD))
    )


def stage_classified(classified: DataFrame, folder: str) -> DataFrame:
    """Write classified records once, partitioned by status, and read them back.

    Later steps read only the status and columns they need, and the written
    table cuts the lineage: a lost executor never re-parses the payloads.
    """
    return write_table(classified.withColumn("status", status_of()), folder, "status")


def quarantine_rows(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("status") == F.lit(BAD)).select(
        "topic",
        "partition",
        "offset",
        *raw_record(),
        "reason",
    )


def good_users(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("status") == F.lit(GOOD)).select(*META, "key", *USER_FIELDS)


def good_locations(staged: DataFrame) -> DataFrame:
    return staged.where(F.col("status") == F.lit(GOOD)).select(*META, "key", *LOCATION_FIELDS)


def joined_rows(staged: DataFrame) -> DataFrame:
    """Replayed locations that met a user, with the fields of both."""
    met = (F.col("status") == F.lit(GOOD)) & (F.col("side") == LOCATION_SIDE) & F.col("_user").isNotNull()
    return staged.where(met).select(
        "partition", "offset", "timestamp", "key",
        *[F.col(f"_user.{f}").alias(f) for f in USER_FIELDS],
        F.col("loc.id").alias("location_id"), "loc.lat", "loc.lng", "loc.user_id",
    )


def users_data_value(user_field: Callable[[str], Column] = F.col) -> Column:
    """JSON value of the ``users-data`` record of a joined row; ``user_field`` finds a user field by name."""
    loc = F.struct(
        F.col("location_id").alias("id"), F.col("lat"), F.col("lng"), F.col("user_id")
    )
    return json_text(F.struct(*[user_field(f).alias(f) for f in USER_FIELDS], F.array(loc).alias("user_locations")))


def users_data_records(joined: DataFrame, *more: str) -> DataFrame:
    """Point-in-time join rows as ``users-data`` records: key, JSON value, timestamp.

    Each record holds the user fields and a one-element list with the
    location; NULL fields are omitted. Columns named in ``more`` are kept.
    """
    return joined.select("key", users_data_value().alias("value"), "timestamp", *more)


@dataclass(frozen=True)
class RunFolders:
    """Paths of one run's tables."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join((self.root, *parts))

    @property
    def quarantine(self) -> str:
        return self.path("quarantine")

    @property
    def counts(self) -> str:
        return self.path("counts")

    @property
    def users_data(self) -> str:
        return self.path("users-data")

    @property
    def pairs(self) -> str:
        return self.path("pairs")

    @property
    def output(self) -> str:
        return self.path("output")

    @property
    def audit(self) -> str:
        return self.path("audit")


def detect_hot_keys(
    users_env: DataFrame,
    locations_env: DataFrame | None = None,
    *,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    file_fraction: float = 0.02,
) -> DataFrame:
    """Hot user keys of the given topics, as a written table.

    Nearly all records carry the user id as producer key, so the narrow key and
    time columns of every file are sketched, whichever partition a user lives in.
    Payload ids that are spread over many producer keys (such as a JSON null) occur
    everywhere; for these a row sample of a few files is decoded too.
    """
    envs = [e for e in (users_env, locations_env) if e is not None]
    narrow = [e.where("key is not null").select(utf8_text("key").alias("key"), "timestamp") for e in envs]
    counted = frequent_keys(reduce(DataFrame.unionByName, narrow), rows_per_split=rows_per_split)

    samples = [sample_files(e, file_fraction) for e in envs]
    files = min(f for _, f in samples)
    rows = min(1.0, 2000.0 / max(rows_per_split * files, 1.0))
    keyed = [
        decode(env.sample(fraction=rows, seed=29) if rows < 1.0 else env, dedupe=False).select("key", "timestamp")
        for (env, _), decode in zip(samples, (decode_users, decode_locations), strict=False)
    ]
    sampled = heavy_keys(
        reduce(DataFrame.unionByName, keyed), rows_per_split=rows_per_split, input_fraction=files * rows
    )
    return materialize(either(counted, sampled), "hot-keys")


def classify_topics(users_env: DataFrame, locations_env: DataFrame) -> DataFrame:
    """Both topics classified and decoded, one tagged row per record (copies kept).

    ``user`` / ``loc`` hold the decoded payload of good records, else NULL.
    ``route`` is the user key for good records and the record id otherwise,
    so that copies of any record meet in one task.
    """

    def shape(c: DataFrame, side: int) -> DataFrame:
        good = F.col("reason").isNull()
        user = F.struct(*USER_FIELDS) if side == USER_SIDE else None
        loc = F.struct(*LOCATION_FIELDS) if side == LOCATION_SIDE else None
        return c.select(
            "topic", "partition", "offset", "timestamp", F.lit(side).alias("side"),
            "old_key", "value_text", "raw", "reason", "key",
            (F.when(good, user) if user is not None else F.lit(None).cast(USER)).alias("user"),
            (F.when(good, loc) if loc is not None else F.lit(None).cast(LOCATION)).alias("loc"),
        )

    rows = shape(classify_users(ensure_parallelism(users_env)), USER_SIDE).unionByName(
        shape(classify_locations(ensure_parallelism(locations_env)), LOCATION_SIDE)
    )
    record_id = F.concat_ws("/", "topic", F.col("partition").cast("string"), F.col("offset").cast("string"))
    return rows.withColumn("route", F.when(F.col("reason").isNull(), F.col("key")).otherwise(record_id))


def run_enrich_locations(
    spark: SparkSession,
    users_env: DataFrame,
    locations_env: DataFrame,
    folder: str,
    *,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    hot: DataFrame | None = None,
) -> RunFolders:
    """Run the live job in batch over two envelope DataFrames into ``folder``.

    One exchange does all keyed work: records are routed by user key (hot
    keys cut into time slices), and inside each sorted partition redelivered
    copies are dropped and each location meets the current user. The result
    (every record once, with its status and match) is written once; the
    quarantine, counts, published records and audit are cheap projections of
    it.
    """
    out = RunFolders(folder)
    if hot is None:
        hot = detect_hot_keys(users_env, locations_env, rows_per_split=rows_per_split)
    replayed = replay_users(classify_topics(users_env, locations_env), route="route", hot=hot)
    # Not partitioned by status: such a write sorts the payloads again, while the replay still holds its own sort.
    staged = write_table(replayed.withColumn("status", status_of()).drop("route", "user"), out.path("staged"))

    quarantine_rows(staged).write.parquet(out.quarantine)
    side_of = F.when(F.col("side") == USER_SIDE, F.lit("users")).otherwise(F.lit("locations"))
    counts = staged.groupBy(side_of.alias("s"), "status").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((F.col("side") == LOCATION_SIDE) & F.col("_user").isNotNull()).alias("j"),
    )
    stage_table(counts).write.parquet(out.counts)

    joined = joined_rows(staged)
    write_folder(to_records(users_data_records(joined), PROFILES_TOPIC), out.users_data)

    published = spark.read.parquet(out.users_data).select(*[utf8_text(c).alias(c) for c in ("key", "value")])
    raw = [
        staged.where(F.col("side") == side).select(F.col("old_key").alias("key"), F.col("value_text").alias("value"))
        for side in (USER_SIDE, LOCATION_SIDE)
    ]
    write_audit(out.audit, users_in=raw[0], locations_in=raw[1], joined=published)
    return out


def write_audit(folder: str, **stages: DataFrame) -> None:
    """Write the ``key, value`` rows of each stage as one partition of the audit table.

    Each stage is written by itself, so no task has to sort payloads by stage.
    """
    for stage, rows in stages.items():
        rows.write.parquet(f"{folder}/stage={stage}")


def stage_table(counts: DataFrame) -> DataFrame:
    """The nine monitoring rows from per-topic, per-status counts."""
    def total(side: str, status: str | None = None):
        cond = F.col("s") == F.lit(side)
        if status is not None:
            cond = cond & (F.col("status") == F.lit(status))
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    joined = F.coalesce(F.sum("j"), F.lit(0)).cast("long")
    wide = counts.agg(
        total("users").alias("users_in"),
        total("locations").alias("locations_in"),
        total("locations", TOMB).alias("tombstones"),
        total("users", BAD).alias("bad_users"),
        total("locations", BAD).alias("bad_locations"),
        total("users", GOOD).alias("users_good"),
        total("locations", GOOD).alias("locations_good"),
        joined.alias("joined"),
        (total("locations", GOOD) - joined).alias("lost"),
    )
    return wide.unpivot([], wide.columns, "stage", "records")


def run_window_join(
    spark: SparkSession,
    users_env: DataFrame,
    locations_env: DataFrame,
    folder: str,
    *,
    within: timedelta = DEFAULT_WINDOW,
) -> RunFolders:
    """Run the dormant window-join job in batch into ``folder``."""
    out = RunFolders(folder)
    pairs = concat_payloads(interval_pairs(users_env, locations_env, within=within))
    pairs.write.parquet(out.pairs)
    written = spark.read.parquet(out.pairs)
    write_folder(to_records(written, "output"), out.output)

    def raw(env: DataFrame) -> DataFrame:
        return dedupe(env).select(utf8_text("key").alias("key"), utf8_text("value").alias("value"))

    write_audit(out.audit, users_in=raw(users_env), locations_in=raw(locations_env), joined=written.select("key", "value"))
    return out
