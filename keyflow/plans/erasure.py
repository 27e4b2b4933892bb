"""Erase users who asked for it from every stored table.

A ``users`` record without a value asks for the deletion of the user named by its producer key,
unless a later record brings that user back. All topic dumps and the stored
profiles are written anew without the records that such a user owns or is listed in. The
deletion records themselves stay, so that later copies of old data can be erased again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.records import is_good
from keyflow.functions.text import utf8_text
from keyflow.operators.decode import RECORD_ID, classify_locations, classify_users
from keyflow.operators.profiles import classify_profiles, load_location_lists
from keyflow.session import materialize, run_folder, write_table
from keyflow.sources.topics import ensure_parallelism, read_table


@dataclass(frozen=True)
class Concerned:
    """Which users each row of a table concerns: ``key`` columns and one ``user_id`` a row."""

    rows: DataFrame
    key: list[str]


def deleted_users(users: DataFrame) -> DataFrame:
    """``user_id`` of every user whose last record has no value.

    ``users`` holds classified records; bad records are ignored.
    """
    gone = F.col("value_text").isNull()
    last = users.where(is_good() | gone).groupBy(_owner("id").alias("user_id")).agg(
        F.max_by(gone, F.struct("timestamp", "partition", "offset")).alias("gone")
    )
    return last.where("gone and user_id is not null").select("user_id")


def _owner(field: str, key: str = "old_key") -> Column:
    """The user id in a good record, else the producer key."""
    return F.coalesce(F.when(is_good(), F.col(field)), F.col(key))


def _concerned(rows: DataFrame, key: list[str], owner: Column, places: str | None = None) -> Concerned:
    """The owner of each row and the users in its list of ``places``."""
    users = F.array(owner)
    if places:
        listed = F.transform(places, lambda e: e["user_id"])
        users = F.array_distinct(F.concat(users, F.coalesce(listed, F.array().cast("array<string>"))))
    each = rows.select(*key, F.explode(users).alias("user_id")).where("user_id is not null")
    return Concerned(each.distinct(), key)


def erase_users(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write the five tables of ``folder`` to ``out`` without the data of deleted users.

    Returns ``user_id, source, erased``: for each deleted user and table, the number of records and
    profiles that were removed or changed and that the user owns or is listed in.
    """
    names = ("user_records", "location_records", "profile_records", "location_lists")
    topics = {name: read_table(spark, folder, name) for name in names}
    spread = {name: ensure_parallelism(env) for name, env in topics.items()}
    users = classify_users(spread["user_records"])
    deleted = materialize(deleted_users(users), "deleted")

    lists = load_location_lists(topics["location_lists"]).select("partition", "offset", "locations")
    listing = spread["location_lists"].select(*RECORD_ID, utf8_text("key").alias("key"))
    profiles = classify_profiles(spread["profile_records"])
    readable = profiles.withColumn("reason", F.when(F.col("is_null"), "no value").otherwise(F.col("reason")))
    store = read_table(spark, folder, "profile_store")
    concerned = {
        "user_records": _concerned(users.where("value_text is not null"), RECORD_ID, _owner("id")),
        "location_records": _concerned(classify_locations(spread["location_records"]), RECORD_ID, _owner("user_id")),
        "profile_records": _concerned(readable, RECORD_ID, _owner("id", "key"), "user_locations"),
        "location_lists": _concerned(
            listing.join(lists, ["partition", "offset"], "left"), RECORD_ID, F.col("key"), "locations"
        ),
        "profile_store": _concerned(store, ["id"], F.col("id"), "user_locations"),
    }
    counts = None
    for name, found in concerned.items():
        erased = materialize(found.rows.join(deleted, "user_id"), f"erased_{name}")
        own = erased.groupBy("user_id").agg(F.count("*").alias("erased")).select("user_id", F.lit(name).alias("source"), "erased")
        counts = own if counts is None else counts.unionByName(own)
        if name == "profile_store":
            write_table(_without_users(store, erased), f"{out}/{name}.parquet")
        else:
            write_table(topics[name].join(erased, found.key, "left_anti").select(*topics[name].columns), f"{out}/{name}.parquet")
    return counts


def _without_users(store: DataFrame, erased: DataFrame) -> DataFrame:
    """Stored profiles without those of deleted users, nor places of such users in the lists of others."""
    gone = erased.groupBy("id").agg(F.collect_set("user_id").alias("_gone"))  # at most a profile's list and owner
    joined = store.join(gone, "id", "left").where("_gone is null or not array_contains(_gone, id)")
    left = F.filter("user_locations", lambda e: ~F.coalesce(F.array_contains("_gone", e["user_id"]), F.lit(False)))
    kept = F.when(F.col("_gone").isNull(), F.col("user_locations")).otherwise(left)
    return joined.withColumn("user_locations", kept).select(*store.columns)


def erase_deleted_users(spark: SparkSession, folder: str) -> DataFrame:
    """Erase deleted users from all tables of ``folder`` into a new run folder; returns what was erased."""
    return erase_users(spark, folder, f"{run_folder(spark, 'erase-users')}/tables")
