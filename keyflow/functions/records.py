"""Decoding of flat JSON payloads (users, locations) into typed rows.

A record is classified by the first rule that applies:

``null_value``     a NULL value where one is not allowed (users)
``not_object``     empty, ``null``, malformed JSON, an array or other non-object
``repeated_name``  the object repeats a name
``no_key``         the key field is absent (names are case-sensitive)
``not_text``       an object or array sits in one of the payload fields

A NULL location value is a tombstone: it is neither good nor bad. Unknown
names are ignored; absent fields and JSON nulls give NULL.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import (
    evaluate_once,
    field,
    is_malformed,
    is_nested,
    long_numbers_as_text,
    parse_variant,
    scalar_text,
    starts_object,
    utf8_text,
)

TOMBSTONE = "tombstone"
NULL_VALUE = "null_value"
NOT_OBJECT = "not_object"
REPEATED_NAME = "repeated_name"
NO_KEY = "no_key"
NOT_TEXT = "not_text"


def unreadable_bytes() -> Column:
    """``raw``: an envelope's key and value bytes where either is not UTF-8, else NULL."""
    readable = [F.coalesce(F.is_valid_utf8(F.col(c).cast("string")), F.lit(True)) for c in ("key", "value")]
    return F.when(~(readable[0] & readable[1]), F.struct("key", "value")).alias("raw")


def raw_record(key: str = "old_key") -> list[Column]:
    """``key`` and ``value`` of a classified record as the bytes that arrived."""
    return [
        F.when(F.col("raw").isNull(), F.col(text).cast("binary")).otherwise(F.col(f"raw.{name}")).alias(name)
        for name, text in (("key", key), ("value", "value_text"))
    ]


def decode_flat(
    env: DataFrame,
    fields: tuple[str, ...],
    key_field: str,
    *,
    null_is_tombstone: bool,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Classify and decode every envelope row of one topic.

    Returns the envelope's ``topic, partition, offset, timestamp`` and the columns
    named in ``keep``, the producer key and raw value as text (``old_key``,
    ``value_text``), their bytes where these are not UTF-8 (``raw``), a ``reason`` (NULL for a good record, ``tombstone`` for a NULL location
    value, else the bad-record reason), the new ``key`` and each field as text.
    Rows are not deduplicated here.
    """
    staged = env.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        *keep,
        utf8_text("key").alias("old_key"),
        utf8_text("value").alias("value_text"),
        unreadable_bytes(),
    )
    parsed = evaluate_once(staged, parse_variant(long_numbers_as_text(F.col("value_text"))), "_v")
    text = F.col("value_text")
    v = F.col("_v")
    members = {f: field(v, f) for f in fields}
    nested_any = reduce(or_, [is_nested(members[f]) for f in fields])
    reason = (
        F.when(text.isNull(), F.lit(TOMBSTONE if null_is_tombstone else NULL_VALUE))
        .when(
            v.isNull(),
            F.when(is_malformed(text), F.lit(NOT_OBJECT)).otherwise(F.lit(REPEATED_NAME)),
        )
        .when(~starts_object(text), F.lit(NOT_OBJECT))
        .when(members[key_field].isNull(), F.lit(NO_KEY))
        .when(nested_any, F.lit(NOT_TEXT))
    )
    key_text = F.coalesce(scalar_text(members[key_field]), F.lit("null"))
    decoded = F.struct(
        reason.alias("reason"),
        key_text.alias("key"),
        *[scalar_text(members[f]).alias(f) for f in fields],
    )
    out = evaluate_once(parsed, decoded, "_d")
    good = F.col("_d.reason").isNull()
    return out.select(
        "topic",
        "partition",
        "offset",
        "timestamp",
        *keep,
        "old_key",
        "value_text",
        "raw",
        F.col("_d.reason").alias("reason"),
        F.when(good, F.col("_d.key")).alias("key"),
        *[F.when(good, F.col(f"_d.{f}")).alias(f) for f in fields],
    )

def is_good(reason: Column | None = None) -> Column:
    r = F.col("reason") if reason is None else reason
    return r.isNull()


def is_bad(reason: Column | None = None) -> Column:
    r = F.col("reason") if reason is None else reason
    return r.isNotNull() & (r != F.lit(TOMBSTONE))
