"""Point-in-time (backward as-of) join of locations to user versions.

Each location meets the user record of its key that was current at that
point: the latest user earlier in the order ``(timestamp, users before
locations, partition, offset)``. A location with no earlier user is dropped
(kept aside by :func:`unmatched_locations`); a later user never changes an
earlier row. Where timestamps can go backwards, callers may name another time column
to order by, such as the arrival time (:mod:`keyflow.operators.arrival`).

Plan: both inputs are tagged and unioned, then one hash exchange on the key
and one sorted window compute a running ``last(user, ignorenulls)``. Hot
keys are cut into time slices (see :mod:`keyflow.operators.skew`); each slice
starts from the last user of all earlier slices, taken from a small
per-slice summary, so no task holds more than about one slice of rows.
Redelivered copies sort next to each other and are dropped inside the same
window, so no separate deduplication shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.skew import HOT, SLICE, add_slices, all_slices, effective
from keyflow.schemas import LOCATION, LOCATION_FIELDS, USER, USER_FIELDS

USER_SIDE = 0
LOCATION_SIDE = 1


def tag_union(users: DataFrame, locations: DataFrame, *, key: str = "key", time: str = "timestamp") -> DataFrame:
    """One row per input record: ``key, timestamp, side, partition, offset, user, loc`` and another ``time`` column."""
    times = list(dict.fromkeys(["timestamp", time]))
    u = users.select(
        F.col(key).alias("key"),
        *times,
        F.lit(USER_SIDE).alias("side"),
        "partition",
        "offset",
        F.struct(*USER_FIELDS).alias("user"),
        F.lit(None).cast(LOCATION).alias("loc"),
    )
    loc = locations.select(
        F.col(key).alias("key"),
        *times,
        F.lit(LOCATION_SIDE).alias("side"),
        "partition",
        "offset",
        F.lit(None).cast(USER).alias("user"),
        F.struct(*LOCATION_FIELDS).alias("loc"),
    )
    return u.unionByName(loc)


def _slice_carry(rows: DataFrame, hot: DataFrame, route: str, time: str) -> DataFrame:
    """For each slice of each hot key: the last user of all earlier slices.

    Also whether the key has any user at all. Size: one row per hot slice.
    """
    order = F.struct(time, "side", "partition", "offset")
    last_in_slice = (
        rows.where(F.col(HOT) & (F.col("side") == USER_SIDE))
        .groupBy(F.col(route).alias("key"), SLICE)
        .agg(F.max_by("user", order).alias("_last"))
    )
    grid = all_slices(hot.select("key", "pieces")).join(last_in_slice, ["key", SLICE], "left")
    before = Window.partitionBy("key").orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("key")
    return grid.select(
        F.col("key").alias(route),
        SLICE,
        F.last("_last", ignorenulls=True).over(before).alias("_carry"),
        F.max(F.col("_last").isNotNull()).over(whole).alias("_hot_has_user"),
    )


def replay_users(
    rows: DataFrame,
    *,
    route: str = "key",
    hot: DataFrame | None = None,
    time: str = "timestamp",
    with_user_presence: bool = False,
) -> DataFrame:
    """Replay records of both sides in order and attach the current user.

    ``rows`` holds ``route`` (the partitioning key: the user key for good
    records), ``timestamp, side, partition, offset`` and ``user`` (a struct
    for good user records, else NULL), plus any other columns, which are
    kept. ``time`` names the column that orders them. Returns every distinct record once (copies dropped) with ``_user``,
    the latest user at or before it, and optionally ``_key_has_user``.
    """
    hot = effective(hot)
    rows = add_slices(rows, hot, key=route, ts=time)
    if hot is not None:
        rows = rows.join(_slice_carry(rows, hot, route, time), [route, SLICE], "left")
    else:
        rows = rows.withColumn("_carry", F.lit(None).cast(USER)).withColumn(
            "_hot_has_user", F.lit(None).cast("boolean")
        )
    w = Window.partitionBy(route, SLICE).orderBy(time, "side", "partition", "offset")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ident = F.struct("side", "partition", "offset")
    rows = rows.withColumn("_prev", F.lag(ident).over(w)).withColumn(
        "_user", F.coalesce(F.last("user", ignorenulls=True).over(running), F.col("_carry"))
    )
    if with_user_presence:
        whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        any_user = F.max(F.col("user").isNotNull()).over(whole)
        rows = rows.withColumn(
            "_key_has_user", F.when(F.col(HOT), F.col("_hot_has_user")).otherwise(any_user)
        )
    distinct = rows.where(F.col("_prev").isNull() | (F.col("_prev") != ident))
    return distinct.drop("_prev", "_carry", "_hot_has_user", SLICE, HOT)


def as_of_matches(
    users: DataFrame,
    locations: DataFrame,
    *,
    key: str = "key",
    hot: DataFrame | None = None,
    time: str = "timestamp",
    with_user_presence: bool = False,
) -> DataFrame:
    """Every distinct location record with ``_user``, its matched user struct or NULL.

    With ``with_user_presence`` also ``_key_has_user``: whether any user
    record of the key exists anywhere in the order.
    """
    rows = tag_union(users, locations, key=key, time=time)
    replayed = replay_users(rows, hot=hot, time=time, with_user_presence=with_user_presence)
    return replayed.where(F.col("side") == LOCATION_SIDE)


def point_in_time_join(
    users: DataFrame,
    locations: DataFrame,
    *,
    key: str = "key",
    hot: DataFrame | None = None,
    time: str = "timestamp",
) -> DataFrame:
    """Locations joined to the user version current at that point, in the order of the column ``time``.

    Columns: the location's ``partition, offset, timestamp``; ``key``; the
    user's ``id, first_name, last_name, user_address``; the location's
    ``location_id, lat, lng, user_id``.
    """
    m = as_of_matches(users, locations, key=key, hot=hot, time=time)
    return m.where(F.col("_user").isNotNull()).select(
        "partition",
        "offset",
        "timestamp",
        "key",
        *[F.col(f"_user.{f}").alias(f) for f in USER_FIELDS],
        F.col("loc.id").alias("location_id"),
        F.col("loc.lat").alias("lat"),
        F.col("loc.lng").alias("lng"),
        F.col("loc.user_id").alias("user_id"),
    )


def unmatched_locations(
    users: DataFrame,
    locations: DataFrame,
    *,
    key: str = "key",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Locations the join drops, with ``reason`` ``user_later`` or ``no_user``."""
    m = as_of_matches(users, locations, key=key, hot=hot, with_user_presence=True)
    reason = F.when(F.col("_key_has_user"), F.lit("user_later")).otherwise(F.lit("no_user"))
    return m.where(F.col("_user").isNull()).select(
        "partition", "offset", "timestamp", "key", reason.alias("reason")
    )
