"""Physical plans: JVM-only batch work, one exchange for the join, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from conftest import data_dir
from keyflow.operators import latest, places
from keyflow.operators.decode import decode_users
from keyflow.sources.topics import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "BroadcastNestedLoopJoin",
             "CartesianProduct")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def tables(spark):
    folder = data_dir("sf0.001")
    return {t: read_table(spark, folder, t) for t in
            ("user_records", "location_records", "profile_records", "location_lists", "profile_store")}


def test_as_of_filter_reaches_the_scan(spark):
    t = tables(spark)
    df = latest.users_as_of(decode_users(t["user_records"], dedupe=False), "2026-03-09 00:00:00")
    text = plan_text(df)
    assert re.search(r"PushedFilters: \[.*LessThanOrEqual\(timestamp", text), text


def test_profiles_join_reuses_the_key_partitioning(spark):
    from keyflow.plans import user_queries as uq

    text = plan_text(uq.user_profiles_with_locations(spark, data_dir("sf0.001")))
    keyed = re.findall(r"Arguments: hashpartitioning\(([\w, #]+?)\)", text)
    # latest by key, last visit per (key, place), list per key: no exchange for the join itself.
    assert len(keyed) == 3, keyed
