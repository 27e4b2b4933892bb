"""Near-duplicate documents by SimHash fingerprints.

A fingerprint is the bitwise majority of the hashes of a text's word shingles,
so texts that share most shingles differ in few bits. Close fingerprints are
found by splitting the 64 bits into ``max_bits + 2`` blocks: two fingerprints
within ``max_bits`` agree on at least two whole blocks, so they meet in a join on
some pair of blocks, after which their distance is checked.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import free_name, raw_values, utf8
from keyflow.llm.components import connected_components
from keyflow.session import materialize

HASH_SEED = 42
# Fingerprints that share a pair of blocks are compared pair by pair up to this many.
PAIRWISE_LIMIT = 64


def simhash(text: bytes, shingle_words: int) -> int:
    """Signed 64-bit fingerprint of one text; 0 when it has no words.

    A text shorter than a shingle counts as one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist(), strict=True)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[s:e], HASH_SEED) for s, e in spans), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        chunk = hashes[part : part + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(chunk, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes)).view(">i8")[0])


def fingerprint(text: str | Column, shingle_words: int) -> Column:
    """Fingerprint column (LONG) of a text column; NULL and wordless texts give 0."""

    @F.arrow_udf("bigint")
    def prints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([simhash(t, shingle_words) for t in raw_values(texts)], pa.int64())

    return prints(utf8(text))


def _block_keys(max_bits: int) -> Column:
    """One key for each pair of blocks: the bits of both blocks, salted with the pair's number."""
    cuts = [round(64 * i / (max_bits + 2)) for i in range(max_bits + 3)]
    masks = [((1 << hi) - (1 << lo)) for lo, hi in zip(cuts, cuts[1:], strict=False)]
    keys = []
    for number, (left, right) in enumerate(combinations(masks, 2)):
        mask = left | right
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("pair"), F.col("print").bitwiseAND(F.lit(signed)).alias("bits")))
    return F.array(*keys)


def _meeting_points(max_bits: int) -> Column:
    """Values at which two fingerprints meet exactly when they are within ``max_bits`` (1 or 2)."""
    bits = [F.lit(1 << i if i < 63 else -(1 << 63)) for i in range(64)]
    if max_bits == 1:  # equal once one bit is cleared
        points = [(i, F.col("print").bitwiseAND(F.bitwise_not(bit))) for i, bit in enumerate(bits)]
    else:  # both at most one bit away from the same value
        points = [(0, F.col("print")), *((0, F.col("print").bitwiseXOR(bit)) for bit in bits)]
    return F.array(*(F.struct(F.lit(i).alias("bit"), value.alias("value")) for i, value in points))


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``max_bits`` (1 or 2) of each other.

    ``prints`` holds distinct fingerprints in column ``print``. Where up to
    :data:`PAIRWISE_LIMIT` fingerprints share two blocks, each close pair is a link.
    Larger groups would make too many pairs, so their members are grouped by the
    values one bit away instead, and linked to the smallest fingerprint they meet.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    blocks = prints.select("print", F.explode(_block_keys(max_bits)).alias("key"))
    sizes = blocks.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = materialize(blocks.join(sizes, "key"), "blocks")
    few = shared.where(F.col("members") <= PAIRWISE_LIMIT)
    pairs = (
        few.select("key", F.col("print").alias("a"))
        .join(few.select("key", F.col("print").alias("b")), "key")
        .where((F.col("a") > F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
        .select("a", "b")
    )
    many = shared.where(F.col("members") > PAIRWISE_LIMIT).select("print").distinct()
    met = (  # at most 65 fingerprints meet at one value
        many.select("print", F.explode(_meeting_points(max_bits)).alias("point"))
        .groupBy("point")
        .agg(F.collect_list("print").alias("prints"))
        .where(F.size("prints") > 1)
        .select(F.explode("prints").alias("a"), F.array_min("prints").alias("b"))
        .where("a <> b")
    )
    return pairs.union(met).distinct()


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """``doc_id, print, root, component_id`` of every row; ``root`` is the smallest fingerprint of a group."""
    prints = materialize(
        docs.select(F.col(doc_id).alias("doc_id"), fingerprint(text, shingle_words).alias("print")), "fingerprints"
    )
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(close_fingerprints(distinct.select("print"), max_bits))
    grouped = distinct.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.join(smallest, "root").select("print", "root", "component_id"), "print")


def near_duplicates(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """Fingerprint and group of every document.

    Returns ``doc_id, fingerprint`` (LONG) and ``component_id``, the smallest id
    that can be reached over links of at most ``max_bits`` differing bits, one row
    for each input row. NULL, empty and wordless texts have fingerprint 0 and form
    one group with whatever is close to it. Equal texts and repeated rows share a
    group; NULL ids never name one unless all its ids are NULL. Other columns are
    not read. Only distinct fingerprints are compared, so copies cost nothing.
    """
    groups = _grouped(docs, doc_id, text, shingle_words, max_bits)
    return groups.select("doc_id", F.col("print").alias("fingerprint"), "component_id")


def keep_one_of_each_group(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
) -> DataFrame:
    """Exactly one row of each near-duplicate group: one with the smallest id of the group.

    Groups are those of :func:`near_duplicates`, and all columns are kept. An id that
    is NULL or repeated does not tell which row to keep, so such rows are found by
    their fingerprint as well; of rows that agree in both, any one stays.
    """
    groups = materialize(_grouped(docs, doc_id, text, shingle_words, max_bits), "groups")
    id_, print_, chosen_ = (free_name(docs, name) for name in ("_id", "_print", "_chosen"))
    own = F.col("doc_id").eqNullSafe(F.col("component_id"))
    ids = groups.groupBy("doc_id").agg(F.count("*").alias("rows"), F.bool_or(own).alias("own"))
    unclear = ids.where("rows > 1 or doc_id is null").select(F.col("doc_id").alias(id_))
    elsewhere = ids.where("rows > 1 or not own").select(F.col("doc_id").alias(id_))
    kept = docs.where(F.col(doc_id).isNotNull()).join(elsewhere, F.col(doc_id) == F.col(id_), "left_anti")
    if unclear.isEmpty():
        return kept
    chosen = groups.where(own).groupBy("root").agg(F.min(F.struct("print", "doc_id")).alias("c"))
    chosen = chosen.select(F.col("c.print").alias(chosen_), F.col("c.doc_id").alias(id_))
    rows = docs.join(unclear, F.col(doc_id).eqNullSafe(F.col(id_)), "left_semi")
    rows = rows.withColumn(print_, fingerprint(text, shingle_words))
    same = F.col(doc_id).eqNullSafe(F.col(id_)) & (F.col(print_) == F.col(chosen_))
    rows = rows.join(chosen, same, "left_semi").dropDuplicates([doc_id, print_])
    return kept.unionByName(rows.select(*docs.columns))
