"""Language identification on held-out documents, its gradients and odd texts."""

from __future__ import annotations

import numpy as np

from keyflow.llm import language_id
from keyflow.llm.common import in_fold


def test_held_out_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    model = language_id.fit(docs.where(~in_fold("doc_id", 3, 1)))
    held = docs.where(in_fold("doc_id", 3, 1))
    rows = held.select("lang", language_id.predict_language(held, model).alias("p")).collect()
    assert len(rows) > 200 and sum(r.lang == r.p.language for r in rows) >= 0.98 * len(rows)
    assert all(1 / 4 <= r.p.score <= 1 for r in rows)
    texts = [None, "", "123 -- !", "\n", "é", "the " * 100_000, "x" * 5, "123" * 2000 + " the"]
    odd = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r.p for r in odd.select(language_id.predict_language(odd, model).alias("p")).collect()]
    assert [tuple(p) for p in found[:4]] == [("und", 0.0)] * 4
    assert all(p.language in model.languages and 0 < p.score <= 1 for p in found[4:])


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "one", None), (2, None, "en"), (3, "12", "fr")], "doc_id long, text string, lang string")
    assert language_id.fit(docs) is None and language_id.fit(docs.limit(0)) is None
    unknown = docs.select(language_id.predict_language(docs, None).alias("p")).distinct().collect()
    assert [tuple(r.p) for r in unknown] == [("und", 0.0)]


def test_whole_text_counts():
    model = language_id.LanguageTagger(["a", "b"])
    size = language_id.WINDOW
    text = bytes(range(65, 91)) * 40
    pieces = [text[i : i + size] for i in range(0, len(text), size)]
    whole, parts = model.documents([text])[0], model.documents(pieces)
    assert np.allclose(whole, np.average(parts, axis=0, weights=[len(p) for p in pieces]), atol=1e-5)


def test_gradients():
    rng = np.random.default_rng(0)
    model = language_id.LanguageTagger(["a", "b", "c"], hidden=3)
    for side in model.sides:
        side.bytes, side.state = side.bytes.astype(float), side.state.astype(float)
    rows, labels = rng.integers(60, 128, (4, 6)).astype(np.uint8), np.array([0, 2, 1, 2])
    for weight, gradient in zip(model.weights(), model.loss_gradients(rows, labels)[1], strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        own = weight[at]
        weight[at] = own + 1e-2
        above = model.loss_gradients(rows, labels)[0]
        weight[at] = own - 1e-2
        assert np.isclose((above - model.loss_gradients(rows, labels)[0]) / 2e-2, gradient[at], rtol=2e-2)
        weight[at] = own
