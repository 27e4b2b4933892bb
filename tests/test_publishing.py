"""Topic reading, ingestion and republished records against the record-at-a-time model."""

from __future__ import annotations

import json

import pytest

import brute_force as bf
from conftest import data_dir
from keyflow.plans import user_queries as uq

SCALES = ("sf0.01", "odd")


def raw(folder: str, *tables: str) -> list[dict]:
    return [r for t in tables for r in bf.dedupe(bf.load(folder, t))]


@pytest.mark.parametrize("scale", SCALES)
def test_backfill_covers_what_the_live_join_lost(spark, scale):
    folder = data_dir(scale)
    _, unmatched = bf.replay(folder)
    places = {(x["partition"], x["offset"]): x["fields"] for x in bf.good(bf.locations(folder))}
    first: dict = {}
    for u in sorted(bf.good(bf.users(folder)), key=lambda u: (u["timestamp"], u["partition"], u["offset"])):
        first.setdefault(u["new_key"], u["fields"])

    def present(fields, names):
        return {f: fields[f] for f in names if fields[f] is not None}

    want = {
        (p, o): (key, present(first[key], bf.USER_FIELDS) | {"user_locations": [present(places[p, o], bf.LOCATION_FIELDS)]})
        for p, o, _, key, reason in unmatched
        if reason == "user_later"
    }
    rows = uq.backfill_lost_locations(spark, folder).collect()
    assert {(r.partition, r.offset): (r.key, json.loads(r.value)) for r in rows} == want and len(rows) == len(want) > 0
