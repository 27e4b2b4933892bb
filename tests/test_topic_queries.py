"""Rows of the rekeying, monitoring and nesting queries, and records that are hard to decode."""

from __future__ import annotations
from datetime import datetime

import brute_force as bf
import pytest
from conftest import sorted_rows
from keyflow.functions.records import raw_record
from keyflow.operators.decode import classify_users
from keyflow.plans import user_queries as uq
from keyflow.schemas import ENVELOPE


def test_each_location_is_nested_in_its_user(spark, sf001):
    wanted = [(*r[:2], *r[4:8], (r[8:12],)) for r in bf.replay(sf001)[0]]
    rows = uq.nest_location(spark, sf001).collect()
    assert sorted_rows((*r[:6], tuple(tuple(e) for e in r.user_locations)) for r in rows) == sorted_rows(wanted)


def test_long_numbers_closed_lists_and_raw_bytes(spark):
    """Payloads are made up for the test."""
    digits = "1234567890" * 4
    values = [
        f'{{"id":{digits},"first_name":{digits}.500,"last_name":5.0,"user_address":"1.50"}}'.encode(),
        b'{"id":1},0]',
        b'{"id":1},"end":0} x',
        b'{"id":"\x80"',
    ]
    rows = [(b"k\xff", v, "users", 0, i, datetime(2026, 3, 3), 0) for i, v in enumerate(values)]
    found = classify_users(spark.createDataFrame(rows, ENVELOPE))
    first, *others = found.orderBy("offset").collect()
    assert first[-4:] == (digits, f"{digits}.5", "5", "1.50") and first.key == digits
    assert [r.reason for r in others] == ["not_object"] * 3
    kept = found.select("offset", *raw_record()).orderBy("offset").collect()
    assert [(bytes(r.key), bytes(r.value)) for r in kept] == [(b"k\xff", v) for v in values]
