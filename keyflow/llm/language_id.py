"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of raw UTF-8 bytes in both directions and gives every
position a probability for each language; a document's are the mean over its letters.
It is written and trained in numpy by backpropagation through time. Numbers, marks
and markup are read as context but have no vote.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.common import raw_values, utf8

UNKNOWN = "und"
WINDOW = 128
_BATCH = 2048
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def windows(texts: list[bytes], size: int = WINDOW) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Whole texts cut into windows of bytes, padded with zeros: text numbers and windows, in batches."""
    owner, parts, held = [], [], 0
    for number, text in enumerate(texts):
        for start in range(0, len(text), _BATCH * size):  # very long texts in pieces
            piece = np.frombuffer(text, np.uint8, min(_BATCH * size, len(text) - start), start)
            rows = -(-len(piece) // size)
            parts.append(np.append(piece, np.zeros(rows * size - len(piece), np.uint8)).reshape(rows, size))
            owner.append(np.full(rows, number))
            held += rows
            if held >= _BATCH:
                yield np.concatenate(owner), np.concatenate(parts)
                owner, parts, held = [], [], 0
    if parts:
        yield np.concatenate(owner), np.concatenate(parts)


class Direction:
    """One gated recurrent layer that reads windows from one end.

    Arrays hold units by windows. Gates are computed as ``(tanh + 1) / 2``, which is the
    logistic function of twice the sum.
    """

    def __init__(self, rng: np.random.Generator, hidden: int):
        self.hidden = hidden
        self.bytes = rng.normal(0, 0.3, (3 * hidden, 256)).astype(np.float32)
        self.state = rng.normal(0, 0.5 / np.sqrt(hidden), (3 * hidden, hidden)).astype(np.float32)

    def run(self, steps: np.ndarray, keep: bool = False) -> Iterator[tuple]:
        """The state after each row of ``steps``; with ``keep`` also what a backward pass needs."""
        size, h = self.hidden, np.zeros((self.hidden, steps.shape[1]), np.float32)
        for x in steps:
            a = self.state @ h
            given = self.bytes.take(x, axis=1, mode="clip")
            gates = a[: 2 * size]
            gates += given[: 2 * size]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            reset, update, recalled = a[:size], a[size : 2 * size], a[2 * size :]
            new = np.tanh(given[2 * size :] + reset * recalled)
            before, h = h, new + update * (h - new)
            yield (h, before, reset, update, recalled, new) if keep else (h,)

    def gradients(self, steps: np.ndarray, kept: list[tuple], above: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Gradients of both weights, given those of the states at each step."""
        size = self.hidden
        of_bytes, of_state = np.zeros_like(self.bytes.T), np.zeros_like(self.state)
        carried = np.zeros_like(kept[0][0])
        for x, (_, before, reset, update, recalled, new), own in zip(steps[::-1], kept[::-1], above[::-1], strict=True):
            carried = carried + own
            of_new = carried * (1 - update) * (1 - new * new)
            of_update = carried * (before - new) * update * (1 - update) * 2
            of_reset = of_new * recalled * reset * (1 - reset) * 2
            np.add.at(of_bytes, x, np.concatenate([of_reset, of_update, of_new]).T)
            sums = np.concatenate([of_reset, of_update, of_new * reset])
            of_state += sums @ before.T
            carried = carried * update + self.state.T @ sums
        return {"bytes": of_bytes.T, "state": of_state}


class LanguageTagger:
    """Labels every byte of a text with a language."""

    def __init__(self, languages: list[str], *, hidden: int = 8, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.sides = [Direction(rng, hidden), Direction(rng, hidden)]
        self.out = [rng.normal(0, 0.3, (len(languages), hidden)).astype(np.float32) for _ in self.sides]

    def _probabilities(self, steps: np.ndarray, kept: list[list] | None = None) -> np.ndarray:
        """Probability of each language: positions by languages by windows."""
        scores = np.zeros((len(steps), len(self.languages), steps.shape[1]), np.float32)
        for number, (side, out, turn) in enumerate(zip(self.sides, self.out, (1, -1), strict=True)):
            for place, state in zip(scores[::turn], side.run(steps[::turn], kept is not None), strict=True):
                place += out @ state[0]
                if kept is not None:
                    kept[number].append(state)
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def loss_gradients(self, rows: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
        """Mean cross-entropy over the letters of some windows, and its gradients in the order of :meth:`weights`."""
        steps = np.ascontiguousarray(rows.T)
        kept: list[list] = [[], []]
        wrong = self._probabilities(steps, kept)
        letters = _LETTER[steps]
        every = np.arange(len(labels))
        loss = -np.log(wrong[:, labels, every] + 1e-9)[letters].mean()
        wrong[:, labels, every] -= 1
        wrong *= (letters / max(1, letters.sum()))[:, None, :].astype(np.float32)
        found = []
        for side, out, states, turn in zip(self.sides, self.out, kept, (1, -1), strict=True):
            own = wrong[::turn]
            below = side.gradients(steps[::turn], states, [out.T @ w for w in own])
            found += [below["bytes"], below["state"], sum(w @ s[0].T for w, s in zip(own, states, strict=True))]
        return float(loss), found

    def weights(self) -> list[np.ndarray]:
        return [w for side, out in zip(self.sides, self.out, strict=True) for w in (side.bytes, side.state, out)]

    def train(self, rows: np.ndarray, labels: np.ndarray, *, steps: int = 300, batch: int = 128, rate: float = 0.02) -> None:
        """Fit to labelled windows with Adam, each language drawn equally often."""
        rng = np.random.default_rng(1)
        sizes = np.bincount(labels, minlength=len(self.languages))
        chance = 1 / sizes[labels] / np.count_nonzero(sizes)
        first, second = ([np.zeros_like(w) for w in self.weights()] for _ in range(2))
        for step in range(1, steps + 1):
            drawn = rng.choice(len(rows), batch, p=chance)
            _, found = self.loss_gradients(rows[drawn], labels[drawn])
            slower = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for weight, gradient, mean, square in zip(self.weights(), found, first, second, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient * gradient - square)
                weight -= slower * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def documents(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over the letters of each whole text."""
        pooled, letters = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for owner, rows in windows(texts):
            steps = np.ascontiguousarray(rows.T)
            own = _LETTER[steps]
            np.add.at(pooled, owner, np.einsum("tlb,tb->bl", self._probabilities(steps), own.astype(np.float32)))
            np.add.at(letters, owner, own.sum(axis=0))
        return pooled / np.maximum(letters, 1)[:, None]


def fit(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    sample: int = 100,
    sample_rows: int = 20_000,
    sample_bytes: int = 16_000_000,
    train_window: int = 48,
) -> LanguageTagger | None:
    """Train on at most ``sample`` documents of each language, the first by hash of their id.

    Rows with a NULL language or text are ignored. At most ``sample_rows`` documents and about
    ``sample_bytes`` of text are taken, which bounds what reaches the driver. Returns None when
    nothing is labelled.
    """
    own = docs.select(F.col(doc_id).alias("id"), F.col(language).cast("string").alias("name"), utf8(text).alias("text"))
    own = own.where("name is not null")
    first = Window.partitionBy("name").orderBy(F.xxhash64("id"), "id")
    chosen = own.select("id", "name", F.row_number().over(first).alias("rank")).where(F.col("rank") <= sample)
    chosen = chosen.groupBy("id", "name").agg(F.min("rank").alias("rank")).sort("rank", "name").limit(sample_rows)
    texts, labels, size = [], [], 0
    for row in own.join(F.broadcast(chosen), ["id", "name"]).sort("rank", "name", "text").toLocalIterator():
        if row["text"]:
            texts.append(bytes(row["text"]))
            labels.append(row["name"])
            size += len(texts[-1])
            if size >= sample_bytes:
                break
    if not texts:
        return None
    names = sorted(set(labels))
    tagger = LanguageTagger(names)
    owners, parts = (np.concatenate(side) for side in zip(*windows(texts, train_window), strict=True))
    useful = _LETTER[parts].any(axis=1)
    if not useful.any():
        return None
    tagger.train(parts[useful], np.array([names.index(label) for label in labels])[owners[useful]])
    return tagger


def predict_language(docs: DataFrame, tagger: LanguageTagger | None, *, text: str = "text") -> Column:
    """Column ``struct<language, score>`` with the likeliest language of each text of ``docs``.

    The score is its mean probability over the letters of the whole text. NULL and
    empty texts, texts without a letter, and all texts without a tagger give ``und``
    with score 0.
    """
    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"))
    if tagger is None:
        return unknown
    shared = docs.sparkSession.sparkContext.broadcast(tagger)
    kind = pa.struct([("language", pa.string()), ("score", pa.float64())])

    @F.arrow_udf("struct<language: string, score: double>")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for texts in batches:
            found = own.documents(raw_values(texts))
            best = found.argmax(axis=1)
            names = pa.array(own.languages).take(pa.array(best))
            scores = np.clip(found[np.arange(len(best)), best], 0, 1)
            yield pa.StructArray.from_arrays([names, pa.array(scores)], fields=list(kind))

    return F.when(F.col(text).rlike(r"\p{L}"), predicted(utf8(text))).otherwise(unknown)
