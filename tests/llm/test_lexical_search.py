"""Ranked search against scores of every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from keyflow.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_search(docs: list[tuple], items: list[tuple], top: int) -> set[tuple]:
    counts = [(i, Counter(terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    documents, words = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    out = set()
    for item_id, text in items:
        found = []
        for doc_id, c in counts:
            length = 25 + 75 * c.total() * documents // words
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * length))
                for t in terms(text)
            )
            if score > 0:
                found.append((-score, doc_id))
        out |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(found)[:top], 1)}
    return out


def invented(rng: random.Random, most: int) -> str:
    words = [f"w{i}" for i in range(80)] + ["Été", "ЖУК", "a-b", "x_y", "!!", "THE", "the"]
    return " ".join(rng.choices(words, [1] * 80 + [3] * 7, k=rng.randint(0, most)))


def test_ranks_match_all_scores(spark):
    rng = random.Random(5)
    texts = [None, "", " .. ", "the " * 3000, *(invented(rng, 60) for _ in range(500))]
    texts += [texts[20]] * 30
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    queries = [("none", "zzz"), ("empty", ""), ("null", None), *((f"q{i}", invented(rng, 25)) for i in range(30)), ("copy", texts[20])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n string, score int").repartition(7)
    items = spark.createDataFrame([*queries, queries[4]], "item_id string, text string")
    expected = plain_search([r[:2] for r in rows], queries, 10)
    assert {tuple(r) for r in lexical_search.top_documents(docs, items).collect()} == expected
    blocks = lexical_search.top_documents(docs, items, block_bytes=1500)
    assert {tuple(r) for r in blocks.collect()} == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one")], "item_id string, text string")
    assert [r.doc_id for r in lexical_search.top_documents(docs, items).collect()] == [1]
    assert lexical_search.top_documents(docs.limit(0), items).collect() == []
    assert lexical_search.top_documents(docs, items.limit(0)).collect() == []
