"""Point-in-time join, latest per key, place lists, interval join, late records."""

from __future__ import annotations

from datetime import datetime

import pytest

import brute_force as bf
from conftest import data_dir
from keyflow.operators import latest, places
from keyflow.operators.decode import decode_users
from keyflow.plans import user_queries as uq
from keyflow.sources.topics import read_table

SCALES = ["sf0.01", "odd"]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_point_in_time_join_matches_replay(spark, scale):
    folder = data_dir(scale)
    joined, _ = bf.replay(folder)
    assert rows(uq.point_in_time_join(spark, folder)) == sorted(joined)


@pytest.mark.parametrize("scale", SCALES)
def test_unmatched_locations_matches_replay(spark, scale):
    folder = data_dir(scale)
    _, unmatched = bf.replay(folder)
    assert rows(uq.unmatched_locations(spark, folder)) == sorted(unmatched)


@pytest.mark.parametrize("scale", SCALES)
def test_latest_by_key_matches_model(spark, scale):
    folder = data_dir(scale)
    assert rows(uq.latest_by_key(spark, folder)) == sorted(bf.latest_by_key(folder).values())


def test_users_as_of_matches_model(spark, sf001):
    want = bf.latest_by_key(sf001, as_of=datetime(2026, 3, 9))
    assert rows(uq.users_as_of(spark, sf001)) == sorted(want.values())


def test_user_versions_are_consecutive(spark, sf001):
    v = uq.user_versions(spark, sf001)
    good = bf.good(bf.users(sf001))
    assert v.count() == len(good)
    by_key = {}
    for r in v.collect():
        by_key.setdefault(r.key, []).append(r)
    for rs in by_key.values():
        rs.sort(key=lambda r: r.version)
        assert [r.version for r in rs] == list(range(1, len(rs) + 1))
        order = [(r.valid_from, r.partition, r.offset) for r in rs]
        assert order == sorted(order)
        for a, b in zip(rs, rs[1:]):
            assert a.valid_to == b.valid_from
        assert rs[-1].valid_to is None


@pytest.mark.parametrize("scale", SCALES)
def test_collect_locations_matches_list_upsert(spark, scale):
    folder = data_dir(scale)
    got = {r.user_id: [tuple(e) for e in r.locations] for r in uq.collect_locations(spark, folder).collect()}
    assert got == bf.collect_locations(folder)


def test_list_upsert_expression(spark):
    df = spark.createDataFrame(
        [([("a", "1", None, "u"), ("b", "2", None, "u"), None, ("a", "9", None, "u")], ("a", "3", None, "u"))],
        "l array<struct<id:string,lat:string,lng:string,user_id:string>>, "
        "x struct<id:string,lat:string,lng:string,user_id:string>",
    )
    out = df.select(places.upsert_location(df["l"], df["x"]).alias("r")).first().r
    assert [None if e is None else (e.id, e.lat) for e in out] == [("b", "2"), None, ("a", "9"), ("a", "3")]


def test_user_profiles_with_locations(spark, sf001):
    lists = bf.collect_locations(sf001)
    latest_rows = bf.latest_by_key(sf001)
    got = {r.key: r for r in uq.user_profiles_with_locations(spark, sf001).collect()}
    assert set(got) == set(latest_rows)
    for k, r in got.items():
        assert (r.key, r.id, r.first_name, r.last_name, r.user_address) == latest_rows[k][:5]
        assert [tuple(e) for e in r.user_locations] == lists.get(k, [])


@pytest.mark.parametrize("scale", SCALES)
def test_window_join_matches_brute_force(spark, scale):
    folder = data_dir(scale)
    got = rows(uq.concat_payloads(spark, folder))
    want = sorted(bf.interval_left_join(folder), key=lambda t: tuple((x is None, x) for x in t))
    got = sorted(got, key=lambda t: tuple((x is None, x) for x in t))
    assert got == want


def test_late_records_chunked_gives_same_rows(spark, sf001):
    from keyflow.operators.monitoring import late_records

    env = read_table(spark, sf001, "user_records").unionByName(read_table(spark, sf001, "location_records"))
    assert rows(late_records(env, offsets_per_chunk=7)) == rows(late_records(env))


@pytest.mark.parametrize("scale", SCALES)
def test_user_versions_match_model(spark, scale):
    from conftest import sorted_rows

    folder = data_dir(scale)
    assert sorted_rows(uq.user_versions(spark, folder).collect()) == sorted_rows(bf.user_versions(folder))


def test_place_visit_counts_match_model(spark, sf001):
    from collections import Counter

    visits = Counter()
    first, last = {}, {}
    for x in bf.good(bf.locations(sf001)):
        k = (x["new_key"], x["fields"]["id"])
        visits[k] += 1
        first[k] = min(first.get(k, x["timestamp"]), x["timestamp"])
        last[k] = max(last.get(k, x["timestamp"]), x["timestamp"])
    got = {(r.user_id, r.place_id): (r.visits, r.first_visit, r.last_visit)
           for r in uq.place_visit_counts(spark, sf001).collect()}
    assert got == {k: (n, first[k], last[k]) for k, n in visits.items()}
