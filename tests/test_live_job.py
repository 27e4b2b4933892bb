"""The live job in batch: published records, quarantine, counts and audit."""

from __future__ import annotations

import json
import os

import pytest

import brute_force as bf
from conftest import data_dir
from keyflow.plans.live import run_enrich_locations
from keyflow.sources.topics import read_table


def expected_value(row) -> dict:
    _, _, _, _, uid, first, last, addr, lid, lat, lng, user_id = row
    user = {k: v for k, v in zip(bf.USER_FIELDS, (uid, first, last, addr)) if v is not None}
    loc = {k: v for k, v in zip(bf.LOCATION_FIELDS, (lid, lat, lng, user_id)) if v is not None}
    return {**user, "user_locations": [loc]}


def run(spark, folder, out, **kw):
    return run_enrich_locations(
        spark, read_table(spark, folder, "user_records"), read_table(spark, folder, "location_records"),
        out, **kw,
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_live_job_outputs_match_model(spark, scale, scratch):
    folder = data_dir(scale)
    out = run(spark, folder, os.path.join(scratch, "run"))
    joined, unmatched = bf.replay(folder)

    records = spark.read.parquet(out.users_data).collect()
    got = sorted((bytes(r.key).decode(), json.dumps(json.loads(bytes(r.value).decode())), r.timestamp) for r in records)
    want = sorted((j[3], json.dumps(expected_value(j)), j[2]) for j in joined)
    assert got == want
    # Field order is part of the format.
    for r in records[:50]:
        assert list(json.loads(bytes(r.value).decode()))[0] == "id" or "id" not in json.loads(bytes(r.value).decode())

    users, locs = bf.users(folder), bf.locations(folder)
    bad = {(r["topic"], r["partition"], r["offset"]): r["reason"]
           for r in users + locs if r["reason"] not in (None, "tombstone")}
    q = {(r.topic, r.partition, r.offset): r.reason for r in spark.read.parquet(out.quarantine).collect()}
    assert q == bad

    counts = {r.stage: r.records for r in spark.read.parquet(out.counts).collect()}
    good_u, good_l = len(bf.good(users)), len(bf.good(locs))
    assert counts == {
        "users_in": len(users), "locations_in": len(locs),
        "tombstones": sum(r["reason"] == "tombstone" for r in locs),
        "bad_users": sum(r["reason"] not in (None, "tombstone") for r in users),
        "bad_locations": sum(r["reason"] not in (None, "tombstone") for r in locs),
        "users_good": good_u, "locations_good": good_l,
        "joined": len(joined), "lost": len(unmatched),
    }

    audit = spark.read.parquet(out.audit)
    by_stage = {r.stage: r["count"] for r in audit.groupBy("stage").count().collect()}
    assert by_stage == {"users_in": len(users), "locations_in": len(locs), "joined": len(joined)}


def test_matched_records_are_written_without_another_sort(spark, scratch):
    """A write partitioned by status would sort all payloads of a task once more."""
    out = run(spark, data_dir("sf0.001"), os.path.join(scratch, "run"))
    names = os.listdir(out.path("staged"))
    assert any(n.endswith(".parquet") for n in names) and not any("=" in n for n in names)
    assert sorted(n for n in os.listdir(out.audit) if "=" in n) == ["stage=joined", "stage=locations_in", "stage=users_in"]


def test_live_job_with_hot_slices_publishes_the_same(spark, sf001, scratch):
    plain = run(spark, sf001, os.path.join(scratch, "plain"))
    sliced = run(spark, sf001, os.path.join(scratch, "sliced"), rows_per_split=40)
    from keyflow.plans.live import detect_hot_keys

    hot = detect_hot_keys(
        read_table(spark, sf001, "user_records"), read_table(spark, sf001, "location_records"), rows_per_split=40
    )
    assert hot.count() > 3 and hot.agg({"pieces": "max"}).first()[0] > 10

    def rows(o):
        return sorted((bytes(r.key), bytes(r.value), r.timestamp) for r in spark.read.parquet(o.users_data).collect())

    assert rows(plain) == rows(sliced)


def test_hot_user_of_one_partition_is_found(spark, scratch):
    """One file for each topic partition; a made-up user owns 40% of all rows, all in one of them."""
    from pyspark.sql import functions as F

    from keyflow.plans.live import detect_hot_keys

    ids = spark.range(20_000)
    hot = F.col("id") < 8_000
    env = ids.select(
        F.when(hot, "42").otherwise(F.concat(F.lit("u"), F.col("id") % 5_000)).cast("binary").alias("key"),
        F.lit('{"id":"42"}').cast("binary").alias("value"),
        F.lit("users").alias("topic"),
        F.when(hot, 33).otherwise(F.col("id") % 57).cast("int").alias("partition"),
        F.col("id").alias("offset"),
        F.timestamp_millis(F.col("id")).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    path = os.path.join(scratch, "topic")
    env.repartition(57, "partition").write.partitionBy("timestampType").parquet(path)
    found = detect_hot_keys(spark.read.parquet(path), rows_per_split=2_000)
    assert "42" in {r.key for r in found.collect()}
