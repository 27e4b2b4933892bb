"""Ranked lexical search for many stored queries at once, by reversing the roles.

The items to search for are indexed instead of the corpus: for each term, which items
hold it. Documents then stream past this index. A document's term counts add to the
scores of the items they touch, and each item keeps a heap of its best documents, whose
worst score turns away nearly all later ones. The heaps of all tasks are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.common import raw_values, utf8
from keyflow.llm.decontaminate import split_words
from keyflow.session import materialize

_MERGERS = 64
_WORK = 1 << 22  # scores, and additions to them, that are held at a time


def term_counts(text: str, vocabulary) -> F.Column:
    """``struct<n, terms, counts>``: a text's number of terms, and those in a broadcast vocabulary."""
    kind = pa.struct([("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))])

    @F.arrow_udf("struct<n: bigint, terms: array<int>, counts: array<bigint>>")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get = vocabulary.value.get
        for texts in batches:
            rows = []
            for text in raw_values(texts):
                words = split_words(text)
                known = Counter(map(get, words))
                known.pop(None, None)
                rows.append({"n": len(words), "terms": list(known), "counts": list(known.values())})
            yield pa.array(rows, kind)

    return counted(utf8(text))


class ItemIndex:
    """For each term the items that hold it, with the weight it adds to each."""

    def __init__(self, items: list[list[int]], weights: np.ndarray):
        self.items = len(items)
        held = [(term, item, n) for item, terms in enumerate(items) for term, n in Counter(terms).items()]
        term, self.item, repeats = np.array(sorted(held), np.int64).reshape(-1, 3).T
        self.weight = weights[term] * repeats
        self.sizes = np.bincount(term, minlength=len(weights))
        self.starts = np.cumsum(self.sizes) - self.sizes

    def scores(self, doc: np.ndarray, term: np.ndarray, value: np.ndarray, docs: int) -> np.ndarray:
        """Score of each of ``docs`` documents for each item, from rows of document, term and term value."""
        sizes = self.sizes[term]
        row = np.repeat(np.arange(len(term)), sizes)
        at = np.arange(len(row)) + np.repeat(self.starts[term] - np.cumsum(sizes) + sizes, sizes)
        out = np.zeros(docs * self.items, np.int64)
        np.add.at(out, doc[row] * self.items + self.item[at], self.weight[at] * value[row])
        return out.reshape(docs, self.items)


def _best(found: pa.Table, top: int) -> pa.Table:
    """The ``top`` rows of each item; equal scores go by id."""
    found = found.sort_by([("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")])
    item = found["item"].to_numpy()
    first = np.searchsorted(item, item)
    return found.filter(pa.array(np.arange(len(item)) - first < top))


def _search(index, corpus: tuple[int, int], top: int):
    """A function from documents' term counts to the heaps of one task."""
    documents, terms_in_all = corpus

    def parts(batch: pa.RecordBatch, sizes: np.ndarray, items: int) -> Iterator[pa.RecordBatch]:
        """Slices of a batch that need about ``_WORK`` scores and additions each."""
        lengths = batch["terms"].value_lengths().to_numpy()
        touched = np.append(0, np.cumsum(sizes[batch["terms"].flatten().to_numpy()]))
        work = touched[np.cumsum(lengths)] + items * np.arange(1, len(lengths) + 1)
        start = 0
        while start < len(lengths):
            done = work[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(work, done + _WORK)))
            yield batch.slice(start, stop - start)
            start = stop

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, heaps = index.value, None
        worst = np.ones(own.items, np.int64)
        for whole in batches:
            for batch in parts(whole, own.sizes, own.items):
                lengths, n = batch["terms"].value_lengths().to_numpy(), batch["n"].to_numpy()
                doc = np.repeat(np.arange(len(n)), lengths)
                tf = batch["counts"].flatten().to_numpy()
                length = 25 + 75 * n * documents // terms_in_all
                value = 1_000_000_000 * tf // (1000 * tf + 8 * length[doc])
                scores = own.scores(doc, batch["terms"].flatten().to_numpy(), value, len(n))
                if len(n) > top:
                    worst = np.maximum(worst, np.partition(scores, len(n) - top, axis=0)[len(n) - top])
                row, item = np.nonzero(scores >= worst)
                columns = [pa.array(item), batch["doc_id"].take(pa.array(row)), pa.array(scores[row, item])]
                more = pa.table(columns, ["item", "doc_id", "score"])
                heaps = _best(more if heaps is None else pa.concat_tables([heaps, more]), top)
                kept, score = heaps["item"].to_numpy(), heaps["score"].to_numpy()
                last = np.flatnonzero(kept[top - 1 :] == kept[: len(kept) - top + 1]) + top - 1  # of full heaps
                worst[kept[last]] = np.maximum(worst[kept[last]], score[last])
        if heaps is not None:
            yield from heaps.combine_chunks().to_batches()

    return search


def _search_block(docs: DataFrame, items: list[list[bytes]], text: str, doc_id: str, top: int) -> DataFrame:
    """``item, doc_id, score`` of the best documents for some items, given as lists of terms."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted({t for terms in items for t in terms}))}
    shared = spark.sparkContext.broadcast(vocabulary)
    counted = docs.select(F.col(doc_id).alias("doc_id"), term_counts(text, shared).alias("t")).select("doc_id", "t.*")
    counted = materialize(counted.where("n > 0"), "term_counts")
    documents, words = counted.agg(F.count("*"), F.sum("n")).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = df
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for df in holding.tolist()]
    index = ItemIndex([[vocabulary[t] for t in terms] for terms in items], np.array(weights, np.int64))
    search = _search(spark.sparkContext.broadcast(index), (documents, words or 1), top)
    kind = docs.schema[doc_id].dataType.simpleString()
    heaps = counted.where(F.size("terms") > 0).mapInArrow(search, f"item bigint, doc_id {kind}, score bigint")
    return _ranked(_ranked(heaps, top, F.spark_partition_id() % _MERGERS), top)


def _ranked(heaps: DataFrame, top: int, *merger: F.Column) -> DataFrame:
    """The best rows of each item, within each merger where one is given."""
    order = Window.partitionBy("item", *merger).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return heaps.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def top_documents(
    docs: DataFrame,
    items: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    top: int = 10,
    block_bytes: int = 16_000_000,
) -> DataFrame:
    """The ``top`` documents for the terms of each item: ``item_id, rank, doc_id, score``.

    Terms are runs of letters and digits, every character beyond ASCII counting as a
    letter, and only A to Z are lower-cased. Rare terms weigh more, repeats in a document
    count ever less, and long documents less than short ones. Scores are whole
    numbers above 0; equal ones go by ascending id, NULL ids last. An item with no match has no rows.

    NULL, empty and termless texts match nothing. Repeated documents are ranked one by
    one. Rows of ``items`` that agree in id and text count once; different texts under
    one id are searched for one by one. Other columns are not read. Items are
    indexed in blocks of about ``block_bytes``, each compared with the whole corpus.
    """
    spark = docs.sparkSession
    wanted = items.select(F.col(item_id).alias("item_id"), utf8(item_text).alias("text")).where("text is not null").distinct()
    size = wanted.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    results = None
    for block in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = spark.createDataFrame(
            [(i, row["item_id"]) for i, row in enumerate(rows)], f"item bigint, item_id {wanted.schema['item_id'].dataType.simpleString()}"
        )
        found = _search_block(docs, [split_words(bytes(row["text"])) for row in rows], text, doc_id, top)
        found = materialize(found.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"), "found")
        results = found if results is None else results.unionByName(found)
    return results
