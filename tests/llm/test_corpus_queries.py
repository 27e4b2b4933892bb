"""Corpus queries over whole stored tables, column by column against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import test_models
import test_text_scans as scans

from keyflow.llm import mixing, queries, quality_model, secrets, simhash


def stored(folder: str, table: str, *columns: str) -> list[tuple]:
    return list(zip(*(pq.read_table(f"{folder}/{table}.parquet")[c].to_pylist() for c in columns), strict=True))


def digest(parts: list[str]) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request) -> str:
    return data_dir(request.param)


def test_secret_scan(spark, folder):
    names, want = secrets.kinds(), {}
    for doc_id, text in stored(folder, "documents", "doc_id", "text"):
        spans = scans.plain_spans(text)
        want.setdefault(doc_id, []).append(
            (*(sum(k == n for _, k, _ in spans) for n in range(3)), digest([f"{names[k]}:{a}:{b}" for a, k, b in spans]))
        )
    for r in queries.secret_scan(spark, folder).collect():
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) in want[r.doc_id]


def test_personal_data_scan(spark, folder):
    names, want = ("email", "ip", "card", "phone"), {}
    for doc_id, text in stored(folder, "documents", "doc_id", "text"):
        spans = sorted(test_models.plain_spans(text or ""))
        counts = [sum(k == n for k, _, _ in spans) for n in range(4)]
        want.setdefault(doc_id, []).append((*counts, digest([f"{names[k]}:{a}:{b}" for k, a, b in spans])))
    for r in queries.personal_data_scan(spark, folder).collect():
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone, r.base_sha256) in want[r.doc_id]


def test_quality_by_rules(spark, folder):
    want = {}
    for doc_id, text in stored(folder, "documents", "doc_id", "text"):
        n, *_, repeated = own = scans.plain_measures(text)
        want.setdefault(doc_id, []).append((*own, n < 50 or 100 * repeated > 50 * n))
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    for r in queries.quality_by_rules(spark, folder).collect():
        assert tuple(r[c] for c in columns) in want[r.doc_id] and not (r.kept and r.base_failed)


def test_benchmark_contamination(spark):
    folder = data_dir("sf0.001")
    items = stored(folder, "benchmark", "item_id", "text")
    texts = dict(stored(folder, "documents", "doc_id", "text"))
    rows = queries.benchmark_contamination(spark, folder).collect()
    assert len(rows) == len(texts) and any(r.contaminated for r in rows)
    chosen = [r for r in rows if r.contaminated][:5] + [r for r in rows if not r.contaminated and r.n_words < 200][:10]
    for r in chosen:
        n_words, n_hit, found = scans.plain_matches(texts[r.doc_id], items, 10)
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (n_words, n_hit, len(found), digest(sorted(found)))


def test_many_secrets_in_one_text(spark):
    """Made-up keys by the thousand: spans stay exact, and the time grows with their number."""
    rng, parts = random.Random(4), []
    for _ in range(12_000):
        key = "".join(rng.choices("0123456789abcdef", k=30))
        token = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=28))
        parts.append(rng.choice([key, f"token={token}", f"x{token}", f"{token}-{key}", "word é"]))
    model = secrets.train(secrets.labelled_tokens(spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")))
    seconds = []
    for size in (3_000, 12_000):
        text = " ".join(parts[:size])
        docs = spark.createDataFrame([(text,)], "text string")
        begun = time.monotonic()
        spans = docs.select(secrets.secret_spans("text", model).alias("s")).first().s
        seconds.append(time.monotonic() - begun)
        known, more = [tuple(s) for s in spans if s.kind < 3], [s for s in spans if s.kind == 3]
        assert known == scans.plain_spans(text) and len(more) > size / 10
        ends = [(s.start, s.end) for s in spans]
        assert all(a.kind < 3 and b.kind < 3 or a.end <= b.start for a, b in zip(spans, spans[1:])) and ends == sorted(ends)
        tokens = {m.span() for m in re.finditer(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}", text)}
        assert all((s.start, s.end) in tokens for s in more)
    assert seconds[1] < 8 * seconds[0] + 1


def test_columns_of_the_caller_stay(spark):
    names = ("_id", "_print", "_chosen", "_group", "_bucket", "_parts", "_clean", "_text", "_label")
    rows = [(i, f"text number {i // 2} of some words", "s") for i in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({n: F.lit(n) for n in names})
    model = secrets.train(secrets.labelled_tokens(docs))
    results = [
        secrets.mask_secrets(docs, model),
        simhash.keep_one_of_each_group(docs),
        simhash.keep_one_of_each_group(docs.union(docs)),
        mixing.mix(docs, F.array("source"), F.lit(5), {"s": 40.0}),
    ]
    for out in results:
        assert out.count() in (4, 8) and all(r[n] == n for r in out.collect() for n in names)
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int")
    assert quality_model.fit(docs, labels) is not None
