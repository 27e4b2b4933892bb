"""Decoding of user and location payloads: whole tables and hand-written cases."""

from __future__ import annotations

import pytest

import brute_force as bf
from keyflow.operators import decode as dec
from keyflow.schemas import ENVELOPE


def envelopes(spark, values, topic="users"):
    rows = [
        (None if k is None else k.encode(), None if v is None else v.encode("utf-8", "surrogateescape"),
         topic, 0, i, None, 0)
        for i, (k, v) in enumerate(values)
    ]
    return spark.createDataFrame(rows, ENVELOPE)


# Payloads below are made up for the test.
USER_CASES = [
    ('{"id":9007199254740993}', ("9007199254740993", "9007199254740993", None, None, None)),
    ('{"id":true}', ("true", "true", None, None, None)),
    ('{"id":null}', ("null", None, None, None, None)),
    ('{"id":1,"firstName":"Ana"}', ("1", "1", None, None, None)),
    ("{id:'1'}", ("1", "1", None, None, None)),
    ('{"id":1,"user_address":0.0001}', ("1", "1", None, None, "0.0001")),
    ('{"id":1,"user_address":106.800}', ("1", "1", None, None, "106.8")),
    ('{"id":1,"user_address":120.000}', ("1", "1", None, None, "120")),
    ('{"id":" 7","first_name":"\\u00e5 b "}', (" 7", " 7", "å b ", None, None)),
    ('{"user_address":"x","id":"007","extra":{"a":[1]}}', ("007", "007", None, None, "x")),
    (None, "null_value"),
    ("", "not_object"),
    ("null", "not_object"),
    ("{bad", "not_object"),
    ('[{"id":1}]', "not_object"),
    ('{"id":1,}', "not_object"),
    ("{}", "no_key"),
    ('{"ID":1}', "no_key"),
    ('{"id":1,"id":2}', "repeated_name"),
    ('{"id":1,"first_name":{"a":1}}', "not_text"),
    ('{"id":[1]}', "not_text"),
]


def test_user_cases(spark):
    env = envelopes(spark, [("k", v) for v, _ in USER_CASES])
    rows = {r.offset: r for r in dec.classify_users(env).collect()}
    for i, (_, want) in enumerate(USER_CASES):
        r = rows[i]
        if isinstance(want, str):
            assert r.reason == want, (i, USER_CASES[i])
        else:
            assert r.reason is None, (i, USER_CASES[i], r.reason)
            assert (r.key, r.id, r.first_name, r.last_name, r.user_address) == want, USER_CASES[i]


def test_invalid_utf8_is_replaced(spark):
    # A made-up payload with a deliberately invalid byte.
    env = spark.createDataFrame(
        [(b"k", b'{"id":1,"first_name":"\xffZe"}', "users", 0, 0, None, 0)], ENVELOPE
    )
    r = dec.decode_users(env).collect()[0]
    assert r.first_name == "�Ze"


def test_location_tombstone_is_not_bad(spark):
    env = envelopes(spark, [("k", None), ("k", '{"id":"a","user_id":1,"lat":-6.20}')], "users-location")
    rows = {r.offset: r for r in dec.classify_locations(env).collect()}
    assert rows[0].reason == "tombstone"
    assert rows[1].reason is None and rows[1].key == "1" and rows[1].lat == "-6.2"
    assert dec.bad_records(envelopes(spark, []), env).count() == 0


def test_copies_count_once(spark):
    env = envelopes(spark, [("k", '{"id":1}')])
    doubled = env.unionByName(env)
    assert dec.decode_users(doubled).count() == 1


def test_read_dump_applies_the_envelope_schema(spark, sf001):
    from keyflow.sources.topics import read_dump

    env = read_dump(spark, f"{sf001}/user_records.parquet")
    assert env.schema == ENVELOPE
    assert env.count() == spark.read.parquet(f"{sf001}/user_records.parquet").count()


def test_text_after_the_object_is_bad(spark):
    """Payloads made up for the test: one object, and nothing else, is a record."""
    values = ['{"id":1}', ' {"id":1} ', '{"id":1} x', '{"id":1}{"id":2}', '{"id":1}}', '{"id":1},', '{"id":1,"id":2} x']
    env = envelopes(spark, [("k", v) for v in values])
    reasons = [r.reason for r in dec.classify_users(env).orderBy("offset").collect()]
    assert reasons == [None, None] + ["not_object"] * 5
