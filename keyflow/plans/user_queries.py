"""Queries over decoded users and locations, and the two jobs in batch.

Every function takes a session and the folder holding the landed topic
dumps and returns a DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import asof, latest, places
from keyflow.operators.arrival import ARRIVED, with_arrival_time
from keyflow.operators.decode import decode_locations, decode_users
from keyflow.operators.interval import concat_payloads as concat_pairs
from keyflow.operators.interval import interval_left_join as interval_join
from keyflow.operators.interval import interval_pairs
from keyflow.operators.map_tiles import visit_tiles
from keyflow.plans.live import detect_hot_keys, run_enrich_locations, run_window_join, users_data_records, users_data_value
from keyflow.schemas import PROFILES_TOPIC, USER_FIELDS
from keyflow.session import materialize, run_folder, write_table
from keyflow.sources.topics import read_table, to_records, write_folder

# Moment of the snapshot served by ``users_as_of``.
AS_OF = datetime(2026, 3, 9, tzinfo=timezone.utc)


def _users(spark: SparkSession, folder: str, *, dedupe: bool = True) -> DataFrame:
    return decode_users(read_table(spark, folder, "user_records"), dedupe=dedupe)


def _locations(spark: SparkSession, folder: str, *, dedupe: bool = True) -> DataFrame:
    return decode_locations(read_table(spark, folder, "location_records"), dedupe=dedupe)


def latest_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Last whole user record per key. Copies tie with themselves, so no dedupe."""
    return latest.latest_by_key(_users(spark, folder, dedupe=False))


def users_as_of(spark: SparkSession, folder: str, as_of: datetime = AS_OF) -> DataFrame:
    """The user table as it stood at ``as_of``."""
    return latest.users_as_of(_users(spark, folder, dedupe=False), as_of)


def user_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Every user record as a numbered version with its validity span."""
    env = read_table(spark, folder, "user_records")
    return latest.user_versions(decode_users(env, dedupe=False), hot=detect_hot_keys(env))


def _joined_inputs(spark: SparkSession, folder: str):
    users_env = read_table(spark, folder, "user_records")
    locs_env = read_table(spark, folder, "location_records")
    hot = detect_hot_keys(users_env, locs_env)
    return decode_users(users_env, dedupe=False), decode_locations(locs_env, dedupe=False), hot


def point_in_time_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each location with the user version current at that point."""
    users, locs, hot = _joined_inputs(spark, folder)
    return asof.point_in_time_join(users, locs, hot=hot)


def unmatched_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Locations the live join drops, and why."""
    users, locs, hot = _joined_inputs(spark, folder)
    return asof.unmatched_locations(users, locs, hot=hot)


def _by_arrival(spark: SparkSession, folder: str):
    """Decoded users and locations with their arrival times, copies kept, and hot keys."""
    envs = [read_table(spark, folder, t) for t in ("user_records", "location_records")]
    users, locs = (
        decode(with_arrival_time(env), dedupe=False, keep=(ARRIVED,))
        for decode, env in zip((decode_users, decode_locations), envs, strict=True)
    )
    return users, locs, detect_hot_keys(*envs)


def _publish(spark: SparkSession, records: DataFrame, job: str) -> DataFrame:
    """Write ``users-data`` records to the topic folder of a run; returns them as written, other columns included."""
    out = run_folder(spark, job)
    written = write_table(records, f"{out}/records")
    write_folder(to_records(written, PROFILES_TOPIC), f"{out}/{PROFILES_TOPIC}")
    return written


def enrich_locations_by_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """The live job's records when users and locations meet in the order in which they arrived.

    This is what the live job publishes where timestamps go backwards: it takes
    records as they come, whatever their time.
    """
    users, locs, hot = _by_arrival(spark, folder)
    joined = asof.point_in_time_join(users, locs, hot=hot, time=ARRIVED)
    records = _publish(spark, users_data_records(joined, "partition", "offset"), "enrich-by-arrival")
    return records.select("partition", "offset", "key", "value", "timestamp")


def correct_late_enrichments(spark: SparkSession, folder: str) -> DataFrame:
    """Records to publish again because late records gave a location the wrong user version, or none.

    Both orders are replayed over the same decoded records. ``published`` is what the
    arrival order gave, NULL where it gave nothing.
    """
    users, locs, hot = _by_arrival(spark, folder)
    users, locs = materialize(users, "users"), materialize(locs, "locations")
    due = asof.point_in_time_join(users, locs, hot=hot)
    sent = asof.point_in_time_join(users, locs, hot=hot, time=ARRIVED)
    sent = sent.select("partition", "offset", F.struct(*USER_FIELDS).alias("shown"))
    both = due.join(sent, ["partition", "offset"], "left")
    wrong = both.where(F.col("shown").isNull() | ~F.struct(*USER_FIELDS).eqNullSafe(F.col("shown")))
    # Both records hold the same location, so only the users have to meet.
    old = users_data_value(lambda f: F.col(f"shown.{f}"))
    wrong = wrong.withColumn("published", F.when(F.col("shown").isNotNull(), old))
    records = _publish(spark, users_data_records(wrong, "partition", "offset", "published"), "correct-late")
    return records.select("partition", "offset", "key", "value", "timestamp", "published")


def nest_location(spark: SparkSession, folder: str) -> DataFrame:
    """The users-data record of each joined location, one location per list."""
    j = point_in_time_join(spark, folder)
    loc = F.struct(F.col("location_id").alias("id"), "lat", "lng", "user_id")
    return j.select("partition", "offset", *USER_FIELDS, F.array(loc).alias("user_locations"))


def collect_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Per user key, one entry per place id in order of each id's last visit."""
    return places.collect_locations(_locations(spark, folder, dedupe=False))


def visit_map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and visitors per web map tile at every zoom level."""
    return visit_tiles(_locations(spark, folder))


def place_visit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Visits per user and place, each location record counted once."""
    return places.place_visit_counts(_locations(spark, folder))


def user_profiles_with_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Latest user record per key with the accumulated list of places.

    Both sides are aggregated by key, so the join reuses their partitioning.
    """
    users = latest.latest_by_key(_users(spark, folder, dedupe=False))
    lists = places.collect_locations(_locations(spark, folder, dedupe=False))
    joined = users.join(lists, users["key"] == lists["user_id"], "left")
    return joined.select(
        users["key"],
        *[users[f] for f in USER_FIELDS],
        F.coalesce(lists["locations"], F.array().cast(lists.schema["locations"].dataType)).alias(
            "user_locations"
        ),
    )


def enrich_locations(spark: SparkSession, folder: str) -> DataFrame:
    """The live job in batch; returns the published users-data records."""
    out = run_enrich_locations(
        spark,
        read_table(spark, folder, "user_records"),
        read_table(spark, folder, "location_records"),
        run_folder(spark, "enrich-locations"),
    )
    return spark.read.parquet(out.users_data).select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "timestamp",
    )


def audit_tap(spark: SparkSession, folder: str) -> DataFrame:
    """The live job in batch; returns its audit table."""
    out = run_enrich_locations(
        spark,
        read_table(spark, folder, "user_records"),
        read_table(spark, folder, "location_records"),
        run_folder(spark, "audit-tap"),
    )
    audit = spark.read.schema("key string, value string, stage string").parquet(out.audit)
    return audit.select("stage", "key", "value")


def interval_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Raw users left-joined to raw locations of the same key within three minutes."""
    return interval_join(
        read_table(spark, folder, "user_records"), read_table(spark, folder, "location_records")
    )


def concat_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Both payloads of each window-join pair as one text."""
    pairs = interval_pairs(
        read_table(spark, folder, "user_records"), read_table(spark, folder, "location_records")
    )
    return concat_pairs(pairs).drop("key")


def window_join_records(spark: SparkSession, folder: str) -> DataFrame:
    """The dormant window-join job in batch; returns its published pairs."""
    out = run_window_join(
        spark,
        read_table(spark, folder, "user_records"),
        read_table(spark, folder, "location_records"),
        run_folder(spark, "window-join"),
    )
    return spark.read.parquet(out.pairs)


def backfill_lost_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Records the live join lost because a location came before its user's first record.

    Such a location has no earlier user, so the first one to follow it is the
    first of its key. The records are published like those of the live job.
    """
    users, locs, hot = _joined_inputs(spark, folder)
    lost = asof.as_of_matches(users, locs, hot=hot, with_user_presence=True).where("_user is null and _key_has_user")
    order = F.struct("timestamp", "partition", "offset")
    first = users.groupBy("key").agg(F.min_by(F.struct(*USER_FIELDS), order).alias("first"))
    rows = lost.join(first, "key").select(
        "partition", "offset", "timestamp", "key", "first.*",
        F.col("loc.id").alias("location_id"), "loc.lat", "loc.lng", "loc.user_id",
    )
    return _publish(spark, users_data_records(rows, "partition", "offset"), "backfill").select("partition", "offset", "key", "value", "timestamp")
