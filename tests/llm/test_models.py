"""Learned operators on held-out rows, and their handling of odd texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from keyflow.llm import personal_data, quality_model
from keyflow.llm.common import in_fold

ODD_TEXTS = [None, "", " \n", "word", "🎉 é\n\n", "x" * 30_000, "1" * 5_000, "@" * 300, "a@b " * 200]


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumn("score", F.lit("clash"))
    model = quality_model.fit(docs, labels.where(~in_fold("doc_id", 4, 2)))
    scored = docs.select("doc_id", quality_model.quality_score(docs, model).alias("s"))
    rows = scored.join(labels.where(in_fold("doc_id", 4, 2)), "doc_id").collect()
    right = [(r.s >= 0.7) == (r.quality == 1) for r in rows]
    assert len(rows) > 50 and sum(right) >= 0.95 * len(right)
    odd = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    assert all(0 <= r.s <= 1 for r in odd.select(quality_model.quality_score(odd, model).alias("s")).collect())
    assert quality_model.fit(docs, labels.limit(0)) is None
    assert odd.select(quality_model.quality_score(odd, None).alias("s")).distinct().collect() == [(0.5,)]


def plain_spans(text: str) -> list[tuple]:
    """The patterns as plain regular expressions; too slow for very long words."""
    out = [(0, m.start(), m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append((1, m.start(), m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        doubled = [d if i % 2 == 0 else (2 * d) // 10 + (2 * d) % 10 for i, d in enumerate(reversed(digits))]
        if 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0:
            out.append((2, m.start(), m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            out.append((3, m.start(), m.end()))
    return out


def test_patterns_match_plain_expressions():
    rng = random.Random(3)
    parts = ["a", "b.c", "@", ".", "-", "_", " ", "1", "25", "256", "0", "+", "(", ")", "é", "4539578763621486", "%"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        assert personal_data.pattern_spans(text) == plain_spans(text), text
    assert personal_data.pattern_spans("4539 5787 6362 1486") == [(2, 0, 19)]


def test_tagger_learns_the_spans(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    tagger = personal_data.fit(docs.where("doc_id % 3 <> 0"))
    found = wanted = both = extra = 0
    for (text,) in docs.where("doc_id % 3 = 0").select("text").collect():
        known = {s for s in personal_data.pattern_spans(text) if s[0] != 2}
        tagged = {s for s in tagger.spans(text) if s[0] != 2}
        found, wanted, both = found + len(tagged), wanted + len(known), both + len(known & tagged)
        extra += bool(tagged) and not re.search("[0-9@]", text)
    assert wanted > 5 and both >= 0.7 * wanted and both >= 0.7 * found and not extra
    odd = spark.createDataFrame([(t,) for t in ODD_TEXTS], "text string")
    spans = [r.s for r in odd.select(personal_data.personal_data(odd, tagger).alias("s")).collect()]
    assert spans[:5] == [[]] * 5
    nothing = personal_data.fit(docs.limit(0))
    assert nothing.spans("call 555 1234 or a@b.cd") == []


def test_tagger_finds_what_no_pattern_finds(sf001):
    """Held-out texts with their personal data in other forms, and with ordinary numbers in its place."""
    texts = [t for t in pq.read_table(f"{sf001}/documents.parquet")["text"].to_pylist() if t and re.search("[0-9@]", t)]
    tagger = personal_data.train(texts[::2])
    rng = np.random.default_rng(5)
    found = wanted = both = 0
    for text in texts[1::2]:
        for changed, spans in personal_data.rewritten(text, personal_data.pattern_spans(text), rng):
            new = {s[:3] for s in personal_data.all_spans(changed, tagger) if not s[3]}
            found, wanted, both = found + len(new), wanted + len(spans), both + len(new & set(spans))
    assert wanted > 20 and both >= 0.75 * wanted and both >= 0.8 * found


def test_tagger_gradient():
    rng = np.random.default_rng(0)
    tagger = personal_data.Tagger(hidden=3)
    x, y = rng.integers(0, 9, (2, 6)), rng.integers(0, 9, (2, 6))

    def loss():
        emit, moves = tagger.emissions(x), tagger.weights["moves"]
        every = emit[:, 0]
        for t in range(1, 6):
            every = emit[:, t] + personal_data._log_sum(every[:, :, None] + moves, 1)
        own = emit[np.arange(2)[:, None], np.arange(6), y].sum(axis=1) + moves[y[:, :-1], y[:, 1:]].sum(axis=1)
        return (personal_data._log_sum(every, 1) - own).mean()

    for name, gradient in tagger.gradients(x, y).items():
        weight = tagger.weights[name]
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        weight[at] += 1e-5
        above = loss()
        weight[at] -= 2e-5
        assert np.isclose((above - loss()) / 2e-5, gradient[at], rtol=1e-4)
        weight[at] += 1e-5
