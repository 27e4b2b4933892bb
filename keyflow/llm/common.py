"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.session import ship_package
from keyflow.sources.topics import ensure_parallelism

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Columns of one stored table, spread over the cores before heavy text work."""
    ship_package(spark)
    table = spark.read.parquet(f"{folder}/{name}.parquet")
    return ensure_parallelism(table.select(*columns) if columns else table)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, inside a single projection."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def utf8(text: str | Column) -> Column:
    """Text as UTF-8 bytes for Arrow functions, which then need no decoding."""
    return (F.col(text) if isinstance(text, str) else text).cast("binary")


def raw_values(texts: pa.Array) -> list[bytes]:
    """The bytes of each text of an Arrow batch; NULL counts as empty."""
    return [v or b"" for v in texts.to_pylist()]


def number_array(values) -> Column:
    """A constant array<double> that stays one literal in the plan."""
    return F.split(F.lit(",".join(repr(float(v)) for v in np.ravel(values))), ",").cast("array<double>")


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """True where the CRC-32 of the id's text leaves remainder ``fold``; NULL ids are in no fold."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def word_count(text: str | Column) -> Column:
    """Number of words separated by ASCII white space; 0 for NULL."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    return F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")).cast("long")


def sample_texts(docs: DataFrame, doc_id: str, text: str, sample: int) -> DataFrame:
    """Column ``text`` of at most ``sample`` documents, the first by hash of their id.

    The hashes alone are sorted; texts are read only where their hash is small enough.
    """
    order = F.xxhash64(doc_id)
    last = docs.select(order.alias("h")).orderBy("h").limit(sample).agg(F.max("h")).first()[0]
    return docs.where(order <= F.lit(last)).select(F.coalesce(text, F.lit("")).alias("text")).limit(sample)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


_SCAN_BLOCK = 128


def running(values: Column, add) -> Column:
    """Running totals of an array of whole numbers of 0 or more under ``add``, such as a sum or a maximum.

    ``add`` is associative with 0 as its neutral element. Totals are built in blocks and then
    carried on, so the time grows with the array's length and not with its square.
    """

    def last(totals: Column) -> Column:
        return F.coalesce(F.get(totals, F.size(totals) - 1), F.lit(0))

    def grown(totals: Column, value: Column) -> Column:
        return F.array_append(totals, add(last(totals), value))

    none = F.array().cast("array<int>")
    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(_SCAN_BLOCK))
    blocks = F.transform(starts, lambda at: F.aggregate(F.slice(values, at, _SCAN_BLOCK), none, grown))

    def carried(own: Column) -> Column:
        before = F.aggregate(own, F.array(F.lit(0)), lambda acc, block: grown(acc, last(block)))
        return let(before, lambda b: F.flatten(F.transform(own, lambda block, i: F.transform(block, lambda v: add(F.get(b, i), v)))))

    return let(blocks, carried)
