"""Per-user lists of visited places.

A user's list holds one entry per place id: a new visit removes the first
entry with the same id and is appended at the end. Over a whole table that
means: for each ``(user, place id)`` keep the last visit, and order the
survivors by when that last visit happened. Both steps are aggregations,
so Spark combines them on the map side before shuffling, and the per-user
collection only ever sees one row per distinct place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.schemas import LOCATION_FIELDS, LOCATION_LIST


def collect_locations(
    locations: DataFrame,
    *,
    key: str = "key",
    order: tuple[str, ...] = ("timestamp", "partition", "offset"),
) -> DataFrame:
    """One row per key: ``user_id`` (the key) and ``locations``.

    All NULL place ids count as one id.
    """
    pos = F.struct(*[F.col(c) for c in order])
    loc = F.struct(*[F.col(f) for f in LOCATION_FIELDS])
    last_visit = locations.groupBy(key, "id").agg(
        F.max_by(F.struct(pos.alias("pos"), loc.alias("loc")), pos).alias("_e")
    )
    lists = last_visit.groupBy(key).agg(F.array_sort(F.collect_list("_e")).alias("_es"))
    return lists.select(
        F.col(key).alias("user_id"),
        F.transform("_es", lambda e: e["loc"]).alias("locations"),
    )


def upsert_location(stored: Column, loc: Column) -> Column:
    """List expression: remove the first entry whose id equals ``loc.id``
    (NULL equal to NULL; NULL elements never match), then append ``loc``.

    A NULL list counts as empty; a NULL ``loc`` leaves the list unchanged.
    """
    base = F.coalesce(stored, F.array().cast(LOCATION_LIST))
    hits = F.transform(
        base,
        lambda e, i: F.when(e.isNotNull() & e["id"].eqNullSafe(loc["id"]), i),
    )
    first = F.array_min(hits)
    kept = F.filter(base, lambda e, i: first.isNull() | (i != first))
    return F.when(loc.isNull(), stored).otherwise(F.concat(kept, F.array(loc)))


def place_visit_counts(locations: DataFrame, *, key: str = "key") -> DataFrame:
    """Per user key and place id: visits, first and last visit time.

    Sizes the per-place groups that list building and profile merges
    aggregate over; one partial aggregation, so hot users are combined on
    the map side. All NULL place ids count as one place.
    """
    return locations.groupBy(key, "id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.min("timestamp").alias("first_visit"),
        F.max("timestamp").alias("last_visit"),
    ).select(F.col(key).alias("user_id"), F.col("id").alias("place_id"), "visits", "first_visit", "last_visit")
