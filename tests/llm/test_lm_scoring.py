"""Subword likelihood against sums over all segmentations, and word counts in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import lm_scoring


def all_segmentations(text: bytes, table: dict[bytes, float]) -> float:
    if not text:
        return 1.0
    return sum(math.exp(table[text[:k]]) * all_segmentations(text[k:], table) for k in range(1, len(text) + 1) if text[:k] in table)


def test_word_probability_sums_all_segmentations():
    pieces = lm_scoring.load_pieces()
    table = dict(zip(pieces.pieces, pieces.log_chances[:-1], strict=True))
    words = [b"a", b"there", b"\xc3\xa9t\xc3\xa9", b"x7", b"of", b"zzzzzz"]
    want = [math.log10(all_segmentations(lm_scoring.WORD_START + w, table)) for w in words]
    assert pieces.log10_chances(words) == pytest.approx(want)
    counts = pieces.expected(words, np.ones(len(words)))
    covered = sum(len(p) * n for p, n in zip(pieces.pieces, counts, strict=True))
    assert covered == pytest.approx(sum(len(lm_scoring.WORD_START + w) for w in words))
    assert np.isfinite(pieces.log10_chances([b"q" * 20_000])).all()


def test_scores(spark, sf001, monkeypatch):
    monkeypatch.setattr(lm_scoring, "BUNDLE_WORDS", 20_000)
    monkeypatch.setattr(lm_scoring, "SLICE_WORDS", 7_000)
    stored = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").limit(300)
    odd = [(-1, None), (-2, ""), (-3, " \n"), (-4, "Neverseen"), (-4, "Neverseen"), (None, "the The THE"), (-5, "é" * 9000)]
    docs = stored.union(spark.createDataFrame(odd, "doc_id long, text string")).withColumn("n_tokens", F.lit("x"))
    training = F.coalesce(F.pmod("doc_id", F.lit(7)) != 2, F.lit(False))
    rows = docs.select("doc_id", "text").collect()
    got = lm_scoring.score_documents(docs, lm_scoring.load_pieces(), training).collect()
    assert len(got) == len(rows)

    def tokens(text):
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]

    counts = Counter(t for i, text in rows if i is not None and i % 7 != 2 for t in tokens(text))
    total, distinct = sum(counts.values()), len(counts)
    want = Counter()
    for i, text in rows:
        own = tokens(text)
        base = sum(math.log10((counts[t] + 1) / (total + distinct + 1)) for t in own)
        want[i, len(own), sum(counts[t] > 0 for t in own), total, round(base, 4)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 for r in got)
    unseen = {r.doc_id: r for r in got}[-4]
    assert unseen.score > -60


def test_no_rows_and_no_training(spark):
    pieces = lm_scoring.load_pieces()
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert lm_scoring.score_documents(empty, pieces, F.lit(True)).collect() == []
    one = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    row = lm_scoring.score_documents(one, pieces, F.lit(False)).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0.0)
