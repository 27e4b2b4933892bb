"""Learned quality scores: similarity-weighted votes of labelled neighbours.

Texts are described by short sequences of character classes, which show how a text
is written rather than in which language, and by how often its words repeat. A
latent-semantic projection, fitted on the labelled texts, turns these counts into
short vectors. Every document is then compared with all labelled vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import raw_values, utf8

TERMS = 4096
REPEAT_TERMS = 16
_BLOCK = 1024

# Letters fold to one class for each case, digits to one; other ASCII characters keep their own.
_CLASSES = np.arange(256, dtype=np.uint32)
_CLASSES[[b for b in range(128) if chr(b).islower()]] = ord("a")
_CLASSES[[b for b in range(128) if chr(b).isupper()]] = ord("A")
_CLASSES[[b for b in range(128) if chr(b).isdigit()]] = ord("0")
_CLASSES[128:] = ord("a")


def term_counts(text: bytes) -> np.ndarray:
    """Share of each hashed class sequence of four, then terms for the share of repeated words."""
    terms = np.zeros(TERMS + REPEAT_TERMS, np.float32)
    codes = _CLASSES[np.frombuffer(b"  " + text + b"  ", np.uint8)]
    for start in range(0, len(codes) - 3, 1 << 20):  # very long texts in pieces
        c = codes[start : start + (1 << 20) + 3]
        mixed = ((c[:-3] * 31 + c[1:-2]) * 31 + c[2:-1]) * 31 + c[3:]
        terms[:TERMS] += np.bincount((mixed * np.uint32(2654435761)) >> np.uint32(20), minlength=TERMS)
    terms[:TERMS] /= terms[:TERMS].sum()
    if words := text.split():
        # Distinct words grow more slowly than a text does, which the exponent allows for.
        repeated = 1 - len(set(words)) / len(words) ** 0.9 if len(words) > 20 else 0.0
        terms[TERMS + min(REPEAT_TERMS - 1, int(max(0.0, repeated) * REPEAT_TERMS))] = 0.05
    return terms


class NeighbourVotes:
    """Labelled latent-semantic vectors and the projection that made them."""

    def __init__(self, texts: list[bytes], labels: list[float], *, size: int = 48, neighbours: int = 15):
        counts = np.stack([term_counts(t) for t in texts])
        self.weights = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        scaled = np.sqrt(counts) * self.weights
        size = min(size, len(texts))
        basis = np.random.default_rng(0).standard_normal((scaled.shape[1], size)).astype(np.float32)
        for _ in range(5):  # subspace iteration towards the leading singular vectors
            basis, _ = np.linalg.qr(scaled.T @ (scaled @ basis))
        self.basis = basis
        self.labels = np.array(labels, np.float32)
        self.neighbours = min(neighbours, len(texts))
        self.vectors = self.project(counts)

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors of some texts' term counts."""
        vectors = (np.sqrt(counts) * self.weights) @ self.basis
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Mean label of the nearest labelled texts, weighted by a steep power of the cosine."""
        out = np.empty(len(texts))
        for start in range(0, len(texts), _BLOCK):
            block = self.project(np.stack([term_counts(t) for t in texts[start : start + _BLOCK]]))
            cosines = block @ self.vectors.T
            near = np.argpartition(-cosines, self.neighbours - 1, axis=1)[:, : self.neighbours]
            votes = np.maximum(np.take_along_axis(cosines, near, axis=1), 1e-3).astype(np.float64) ** 8
            out[start : start + _BLOCK] = (votes * self.labels[near]).sum(axis=1) / votes.sum(axis=1)
        return np.clip(out, 0, 1)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample: int = 4000,
    sample_bytes: int = 64_000_000,
) -> NeighbourVotes | None:
    """Fit on at most ``sample`` labelled documents, the first by hash of their id.

    ``labels`` has one row or more for each labelled id; several are averaged, and
    NULL labels or ids are ignored. At most ``sample_bytes`` of text are taken, which
    bounds what reaches the driver. Returns None when nothing is labelled.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("_id")).agg(F.avg(label).alias("_label"))
    chosen = known.orderBy(F.xxhash64("_id"), "_id").limit(sample)
    rows = docs.select(F.col(doc_id).alias("_id"), utf8(text).alias("_text")).join(F.broadcast(chosen), "_id")
    texts, values, size = [], [], 0
    for row in rows.sort(F.xxhash64("_id"), "_id", "_text").toLocalIterator():
        texts.append(bytes(row["_text"] or b""))
        values.append(row["_label"])
        size += len(texts[-1])
        if size >= sample_bytes:
            break
    return NeighbourVotes(texts, values) if texts else None


def quality_score(docs: DataFrame, model: NeighbourVotes | None, *, text: str = "text") -> Column:
    """Column with the quality of each text of ``docs`` from 0 to 1.

    Only the text counts. NULL and empty texts are scored as texts without
    characters. Without a model every score is 0.5.
    """
    if model is None:
        return F.lit(0.5)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(shared.value.scores(raw_values(texts)), pa.float64())

    return score(utf8(text))
