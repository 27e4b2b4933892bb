"""Decode and rekey the two live topics.

The live job parses each user record keyed by its payload ``id`` and each
non-tombstone location record keyed by its payload ``user_id``; the
producer's own key is discarded. These functions expose each step as a
DataFrame transformation over envelope rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.functions.records import decode_flat, is_bad, is_good
from keyflow.functions.text import utf8_text
from keyflow.schemas import LOCATION_FIELDS, USER_FIELDS
from keyflow.sources.topics import ensure_parallelism

META = ("partition", "offset", "timestamp")
RECORD_ID = ["topic", "partition", "offset"]


def _once(rows: DataFrame, *cols) -> DataFrame:
    """Project, then keep one row per record.

    Copies of a record are byte-identical, so they classify and decode the
    same way; deduplicating after the filter and projection shuffles only
    the rows and columns that are kept.
    """
    return rows.select("topic", *cols).dropDuplicates(RECORD_ID)


def classify_users(env: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every user record with its ``reason`` (NULL when good), key and fields."""
    return decode_flat(env, USER_FIELDS, "id", null_is_tombstone=False, keep=keep)


def classify_locations(env: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every location record with its ``reason``; NULL values are tombstones."""
    return decode_flat(env, LOCATION_FIELDS, "user_id", null_is_tombstone=True, keep=keep)


def decode_users(env: DataFrame, *, dedupe: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Good user records: ``partition, offset, timestamp``, columns to ``keep``, ``key`` and the user fields."""
    good = classify_users(ensure_parallelism(env), keep).where(is_good())
    cols = [*META, *keep, "key", *USER_FIELDS]
    return _once(good, *cols).select(*cols) if dedupe else good.select(*cols)


def decode_locations(env: DataFrame, *, dedupe: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Good location records: ``partition, offset, timestamp``, columns to ``keep``, ``key`` and the location fields."""
    good = classify_locations(ensure_parallelism(env), keep).where(is_good())
    cols = [*META, *keep, "key", *LOCATION_FIELDS]
    return _once(good, *cols).select(*cols) if dedupe else good.select(*cols)


def drop_tombstones(env: DataFrame, *, dedupe: bool = True) -> DataFrame:
    """Location records whose value is not NULL, key and value as text."""
    kept = env.where(F.col("value").isNotNull())
    cols = [*META, utf8_text("key").alias("key"), utf8_text("value").alias("value")]
    if not dedupe:
        return kept.select(*cols)
    return kept.select("topic", *cols).dropDuplicates(RECORD_ID).select(*META, "key", "value")


def rekey_by_field(users_env: DataFrame, locations_env: DataFrame) -> DataFrame:
    """Good records of both topics with the producer key and the payload key.

    ``old_key`` is the producer key as text; ``key`` is the payload ``id``
    (users) or ``user_id`` (locations) as text.
    """
    cols = ["partition", "offset", "old_key", "key"]
    users = _once(classify_users(ensure_parallelism(users_env)).where(is_good()), *cols)
    locs = _once(classify_locations(ensure_parallelism(locations_env)).where(is_good()), *cols)
    return users.unionByName(locs)


def bad_records(users_env: DataFrame, locations_env: DataFrame) -> DataFrame:
    """Every record of either topic that cannot be decoded, with its reason.

    Columns: ``topic, partition, offset, reason, value`` (raw value as text).
    """
    cols = ["partition", "offset", "reason", F.col("value_text").alias("value")]
    users = _once(classify_users(ensure_parallelism(users_env)).where(is_bad()), *cols)
    locs = _once(classify_locations(ensure_parallelism(locations_env)).where(is_bad()), *cols)
    return users.unionByName(locs)


def bad_record_counts(bad: DataFrame) -> DataFrame:
    """Number of bad records per topic and reason."""
    return bad.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("records"))


def key_mismatches(rekeyed: DataFrame) -> DataFrame:
    """Rekeyed records whose producer key is NULL or differs from the payload key."""
    return rekeyed.where(F.col("old_key").isNull() | (F.col("old_key") != F.col("key")))
