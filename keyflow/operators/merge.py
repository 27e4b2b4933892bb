"""Upsert stored profiles with new user versions and location visits.

Records are applied in the order ``(timestamp, users before locations,
partition, offset)``. A user record replaces the profile's names and
address (NULLs included); a new id starts with an empty list. A location is
merged only if its user id already exists at that point (stored, or a user
record came earlier): the first list entry with the same place id is removed
and the visit appended. Rows no record touches stay exactly as stored.

Replaying visits one at a time is inherently sequential, but its outcome
has a closed form. For one profile and one place id, let ``k`` be the
number of stored entries with that id and ``m`` the number of merged visits:
the same-id entries behave as a queue of length ``max(k, 1)``, so stored
entries beyond the first ``m`` survive in place, and the last
``min(m, max(k, 1))`` visits survive, appended in visit order after every
surviving stored entry. Stored lists rarely repeat an id, so the common case
(``k <= 1``, keep the last visit) is a ``max_by`` aggregation; only pairs
whose stored list repeats the id rank their visits with a window.

Two intermediate tables feed several branches of the plan (the per-user
summary and the surviving visits); each is written once
under the shared checkpoint folder and read back, so that it is computed
once and the lineage stays short. The function runs those jobs when called.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.schemas import LOCATION_FIELDS, LOCATION_LIST, USER_FIELDS
from keyflow.session import materialize


def _order(side: int):
    return F.struct(F.col("timestamp"), F.lit(side).alias("side"), F.col("partition"), F.col("offset"))


def merge_profiles(store: DataFrame, users: DataFrame, locations: DataFrame) -> DataFrame:
    """The merged profile table.

    ``store``: ``id, first_name, last_name, user_address, user_locations,
    updated_at``. ``users`` and ``locations``: decoded good records with
    ``partition, offset, timestamp, key`` and their fields. Redelivered
    copies may be present: the per-user summary and the last visits ignore
    them and the rare repeated-id path drops them, so no separate
    deduplication shuffle is needed.
    """
    # Last user record and first user order per key.
    user_rec = F.struct(*[F.col(f) for f in USER_FIELDS], F.col("timestamp").alias("ts"))
    per_user = materialize(
        users.groupBy("key").agg(
            F.max_by(user_rec, _order(0)).alias("_u"),
            F.min(_order(0)).alias("_first"),
        ),
        "merge-users",
    )
    stored_ids = store.select(F.col("id").alias("key"), F.lit(True).alias("_stored"))
    presence = stored_ids.join(per_user.select("key", "_first"), "key", "full")

    def merged(visits: DataFrame) -> DataFrame:
        """Visits whose user exists when they are applied."""
        known = F.col("_stored").isNotNull() | (F.col("ord") > F.col("_first"))
        return visits.join(presence, "key").where(known).drop("_stored", "_first")

    visits = locations.select(
        "key",
        F.col("id").alias("place"),
        _order(1).alias("ord"),
        F.struct(*[F.col(f) for f in LOCATION_FIELDS]).alias("loc"),
    )

    # Place ids that a stored list holds more than once, with their number of entries.
    places = F.transform(F.filter("user_locations", lambda e: e.isNotNull()), lambda e: e["id"])
    repeated = (
        store.where(F.size(places) > F.size(F.array_distinct(places)))
        .select(F.col("id").alias("_key"), F.explode(places).alias("_place"))
        .groupBy("_key", "_place")
        .agg(F.count("*").alias("k"))
        .where("k > 1")
    )
    # Place ids compare NULL-safely: all NULL ids are one place.
    is_repeated = (F.col("key") == F.col("_key")) & F.col("place").eqNullSafe(F.col("_place"))

    # Common case: the last visit of each place replaces the stored entry, if any. Visits are
    # reduced before they meet the users: if the last one comes too early, all of them do.
    last = visits.groupBy("key", "place").agg(F.max_by(F.struct("ord", "loc"), "ord").alias("_last"))
    simple = merged(last.select("key", "place", "_last.*")).join(repeated, is_repeated, "left_anti")
    # The stored list repeats the place id: keep the last min(m, k) visits.
    whole = Window.partitionBy("key", "place")
    multi = (
        merged(visits.join(repeated, is_repeated).drop("_key", "_place"))
        .dropDuplicates(["key", "place", "ord"])
        .withColumn("rn", F.row_number().over(whole.orderBy(F.col("ord").desc())))
        .withColumn("m", F.count("*").over(whole))
        .where("rn <= k")
    )
    kept_visits = materialize(
        simple.select("key", "place", F.lit(1).cast("long").alias("m"), "ord", "loc").unionByName(
            multi.select("key", "place", "m", "ord", "loc")
        ),
        "merge-kept-visits",
    )
    removed = kept_visits.select("key", "place", "m").distinct()
    touched = kept_visits.select("key").distinct()

    # Entries of the stored lists that change, with their rank among same-id entries of their list.
    stored_entries = (
        store.select(F.col("id").alias("key"), "user_locations")
        .join(touched, "key", "left_semi")
        .select("key", F.posexplode("user_locations").alias("pos", "loc"))
    )
    same_id = Window.partitionBy("key", F.col("loc").isNull(), F.col("loc.id")).orderBy("pos")
    stored_entries = stored_entries.withColumn(
        "rank", F.when(F.col("loc").isNotNull(), F.row_number().over(same_id))
    )

    surviving_stored = (
        stored_entries.join(
            removed, (stored_entries["key"] == removed["key"])
            & stored_entries["loc"]["id"].eqNullSafe(removed["place"]), "left"
        )
        .where(F.col("rank").isNull() | F.col("m").isNull() | (F.col("rank") > F.col("m")))
        .select(
            stored_entries["key"],
            F.struct(F.lit(0).alias("g"), F.col("pos").cast("long").alias("p"),
                     F.lit(None).cast("struct<timestamp:timestamp,side:int,partition:int,offset:bigint>").alias("o"),
                     F.col("loc").alias("loc")).alias("e"),
        )
    )
    appended = kept_visits.select(
        "key",
        F.struct(F.lit(1).alias("g"), F.lit(None).cast("long").alias("p"), F.col("ord").alias("o"),
                 F.col("loc").alias("loc")).alias("e"),
    )
    entries = surviving_stored.unionByName(appended)
    new_lists = entries.groupBy("key").agg(
        F.transform(F.array_sort(F.collect_list("e")), lambda e: e["loc"]).alias("_list"),
        F.max(F.col("e.o.timestamp")).alias("_loc_ts"),
    )

    base = store.select(
        F.col("id").alias("key"),
        *[F.col(f).alias(f"_s_{f}") for f in (*USER_FIELDS[1:], "user_locations", "updated_at")],
        F.lit(True).alias("_in_store"),
    )
    rows = base.join(per_user.select("key", "_u"), "key", "full").join(new_lists, "key", "left")
    has_user = F.col("_u").isNotNull()
    out_fields = [
        F.when(has_user, F.col(f"_u.{f}")).otherwise(F.col(f"_s_{f}")).alias(f) for f in USER_FIELDS[1:]
    ]
    lists = (
        F.when(F.col("_list").isNotNull(), F.col("_list"))
        .when(F.col("_in_store").isNotNull(), F.col("_s_user_locations"))
        .otherwise(F.array().cast(LOCATION_LIST))
    )
    updated = F.coalesce(
        F.greatest(F.col("_u.ts"), F.col("_loc_ts")), F.col("_s_updated_at")
    )
    return rows.select(
        F.col("key").alias("id"), *out_fields, lists.alias("user_locations"), updated.alias("updated_at")
    )
