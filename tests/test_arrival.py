"""The live job in arrival order, and what late records changed."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import brute_force as bf
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from keyflow.plans.live import users_data_value
from keyflow.operators.arrival import with_arrival_time
from keyflow.plans import user_queries as uq
from keyflow.schemas import ENVELOPE


def arrivals(folder: str, table: str) -> dict[tuple, datetime]:
    """Arrival time of each record, replayed one by one."""
    highest, out = {}, {}
    for r in sorted(bf.dedupe(bf.load(folder, table)), key=lambda r: (r["partition"], r["offset"])):
        highest[r["partition"]] = max(highest.get(r["partition"], r["timestamp"]), r["timestamp"])
        out[r["partition"], r["offset"]] = highest[r["partition"]]
    return out


def replay_by_arrival(folder: str) -> dict[tuple, tuple]:
    """User fields that each location met, in arrival order."""
    events = []
    for side, table, rows in ((0, "user_records", bf.users(folder)), (1, "location_records", bf.locations(folder))):
        at = arrivals(folder, table)
        events += [(at[r["partition"], r["offset"]], side, r["partition"], r["offset"], r) for r in bf.good(rows)]
    current, met = {}, {}
    for _, side, partition, offset, r in sorted(events, key=lambda e: e[:4]):
        if side == 0:
            current[r["new_key"]] = tuple(r["fields"][f] for f in bf.USER_FIELDS)
        elif r["new_key"] in current:
            met[partition, offset] = current[r["new_key"]]
    return met


def shown(value: str | None) -> tuple | None:
    fields = json.loads(value) if value else None
    return fields and tuple(fields.get(f) for f in bf.USER_FIELDS)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_live_job_in_arrival_order(spark, scale):
    folder = data_dir(scale)
    met = replay_by_arrival(folder)
    rows = uq.enrich_locations_by_arrival(spark, folder).collect()
    assert {(r.partition, r.offset): shown(r.value) for r in rows} == met and len(rows) == len(met)
    times = {(r["partition"], r["offset"]): r["timestamp"] for r in bf.load(folder, "location_records")}
    assert all(r.timestamp == times[r.partition, r.offset] for r in rows)

    due = {(r[0], r[1]): r[4:8] for r in bf.replay(folder)[0]}
    wrong = {k: (fields, met.get(k)) for k, fields in due.items() if met.get(k) != fields}
    rows = uq.correct_late_enrichments(spark, folder).collect()
    assert {(r.partition, r.offset): (shown(r.value), shown(r.published)) for r in rows} == wrong
    assert len(rows) == len(wrong) > 0


def test_arrival_time_never_falls(spark):
    start = datetime(2026, 3, 2)
    minutes = [5, 3, 9, 9, 1, 12]
    rows = [(None, None, "t", p, o, start + timedelta(minutes=m), 0) for p in (0, 1) for o, m in enumerate(minutes)]
    env = spark.createDataFrame([*rows, rows[4]], ENVELOPE)
    for chunk in (2, 1_000_000):
        found = with_arrival_time(env, offsets_per_chunk=chunk).orderBy("partition", "offset").collect()
        found = [(r.arrived - start).seconds // 60 for r in found]
        assert found == [5, 5, 9, 9, 9, 9, 12, 5, 5, 9, 9, 9, 12]


def test_record_value_with_another_version_of_the_user(spark):
    user = "struct<id: string, first_name: string, last_name: string, user_address: string>"
    row = (("1", "Ann", None, None), "new", "p", "1", "2", "1")
    joined = spark.createDataFrame([row], f"shown {user}, first_name string, location_id string, lat string, lng string, user_id string")
    value = joined.select(users_data_value(lambda field: F.col(f"shown.{field}"))).first()[0]
    assert value == '{"id":"1","first_name":"Ann","user_locations":[{"id":"p","lat":"1","lng":"2","user_id":"1"}]}'
