"""Document likelihood under a unigram model over subword pieces.

The pieces come from an existing tokenizer vocabulary; their probabilities are
estimated from the training documents. A word's probability is the sum over all
ways to cut it into pieces, found with a forward recursion in log space, and a
document's is the product over its words and its end.

Texts are read once. Each task packs its documents into bundles: the distinct words
of some thousand documents, and for each document which of them it holds. The words are
then counted and scored in slices of the hash range, each gathering its part of all
bundles, so a word is scored once and a very frequent one costs one entry a bundle.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import utf8
from keyflow.session import materialize

WORD_START = "▁".encode()
BUNDLE_WORDS = 500_000
SLICE_WORDS = 1_000_000


_BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _by_length(words: list[bytes], cells: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length as byte matrices, with their positions in the list."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    for n in np.unique(sizes).tolist():
        same = np.flatnonzero(sizes == n)
        step = max(1, cells // (n * min(n, 48)))
        for start in range(0, len(same), step):
            index = same[start : start + step]
            yield index, np.frombuffer(b"".join(words[i] for i in index), np.uint8).reshape(-1, n)


def _prefix_hashes(rows: np.ndarray) -> np.ndarray:
    """Rolling hashes of every prefix; those of all other parts follow by subtraction."""
    out = np.zeros((len(rows), rows.shape[1] + 1), np.uint64)
    for k in range(rows.shape[1]):
        out[:, k + 1] = out[:, k] * _BASE + _BYTE_CODES[rows[:, k]]
    return out


class Pieces:
    """Subword pieces with natural log probabilities; single bytes cover everything else."""

    def __init__(self, pieces: list[bytes], log_chances: list[float] | np.ndarray):
        self.pieces = pieces
        self.log_chances = np.append(log_chances, -np.inf)  # the last entry stands for "no piece"
        self.longest = max(map(len, pieces))
        hashes = np.empty(len(pieces), np.uint64)
        for index, rows in _by_length(pieces):
            hashes[index] = _prefix_hashes(rows)[:, -1]
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.seen = np.zeros(1 << 22, bool)  # rules out most parts of words before the search
        self.seen[hashes >> np.uint64(42)] = True

    def cuts(self, rows: np.ndarray) -> np.ndarray:
        """Number of the piece that ends after each byte with each length, -1 for none."""
        n = rows.shape[1]
        prefix = _prefix_hashes(rows)
        found = np.full((len(rows), n, min(n, self.longest)), -1, np.int32)
        power = np.ones(1, np.uint64)
        for size in range(1, found.shape[2] + 1):
            power = power * _BASE
            parts = prefix[:, size:] - prefix[:, :-size] * power
            word, end = np.nonzero(self.seen[parts >> np.uint64(42)])
            wanted = parts[word, end]
            place = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
            hit = self.hashes[place] == wanted
            found[word[hit], end[hit] + size - 1, size - 1] = self.order[place[hit]]
        return found

    @staticmethod
    def forward(edges: np.ndarray) -> np.ndarray:
        """Log of the summed probability of all segmentations up to each position."""
        total = np.zeros((edges.shape[0], edges.shape[1] + 1))
        for end in range(1, total.shape[1]):
            size = min(end, edges.shape[2])
            total[:, end] = _log_sum(total[:, end - size : end][:, ::-1] + edges[:, end - 1, :size])
        return total

    def log10_chances(self, words: list[bytes]) -> np.ndarray:
        """Log10 probability of each word over all its segmentations."""
        out = np.empty(len(words))
        for index, rows in _by_length([WORD_START + w for w in words]):
            out[index] = self.forward(self.log_chances[self.cuts(rows)])[:, -1] / math.log(10)
        return out

    def expected(self, words: list[bytes], times: np.ndarray) -> np.ndarray:
        """How often each piece is expected in all occurrences of some words."""
        counts = np.zeros(len(self.pieces) + 1)
        for index, rows in _by_length([WORD_START + w for w in words]):
            found = self.cuts(rows)
            edges = self.log_chances[found]
            before, after = self.forward(edges), np.zeros((len(rows), rows.shape[1] + 1))
            sizes = np.arange(edges.shape[2])
            for start in range(rows.shape[1] - 1, -1, -1):
                own = sizes[: rows.shape[1] - start]
                after[:, start] = _log_sum(after[:, start + 1 : start + 1 + len(own)] + edges[:, start + own, own])
            starts = np.maximum(np.arange(rows.shape[1])[:, None] - sizes, 0)
            share = np.exp(before[:, starts] + edges + after[:, 1:, None] - before[:, -1, None, None])
            counts += np.bincount(found.ravel() + 1, (share * times[index, None, None]).ravel(), len(counts))
        return counts[1:]


def _log_sum(terms: np.ndarray) -> np.ndarray:
    """Log of the sum of exponentials along the last axis."""
    top = terms.max(axis=1)
    return top + np.log(np.exp(terms - top[:, None]).sum(axis=1))


def load_pieces(path: str | None = None) -> Pieces:
    """Pieces of a SentencePiece model, by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.

    Files of this kind score pieces by rank, so a piece starts with a probability
    in inverse proportion to its rank. Bytes are always pieces.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )
    ranked = sorted(
        (-model.get_score(i), model.id_to_piece(i).encode())
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    )
    weights = {piece: 1 / (rank + 10) for rank, (_, piece) in enumerate(ranked)}
    for b in range(256):
        weights.setdefault(bytes([b]), 1 / (len(ranked) + 10))
    total = sum(weights.values())
    return Pieces(list(weights), [math.log(w / total) for w in weights.values()])


def _bundles(docs: DataFrame, doc_id: str, text: str, training: Column) -> DataFrame:
    """One row for a bundle of documents: its distinct words in hash order with their training
    counts, and for each document its id, fold, number of words and the words it holds."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), training.alias("training"), utf8(text).alias("text"))
    kind = dict(rows.dtypes)["doc_id"]
    schema = (
        f"bundle long, words array<binary>, counts array<long>, doc_id array<{kind}>, training array<boolean>, "
        "n_words array<long>, distinct array<long>, held binary, times binary"
    )

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32

        def packed(ids, folds, sizes, own, vocabulary):
            held, times = zip(*own, strict=True)
            counts = np.zeros(len(vocabulary), np.int64)
            for fold, h, t in zip(folds, held, times, strict=True):
                if fold:
                    counts[h] += t
            words = list(vocabulary)
            order = np.argsort(_hashes(words), kind="stable")
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order))
            return pa.RecordBatch.from_pydict(
                {
                    "bundle": pa.array([number], pa.int64()),
                    "words": pa.array([[words[i] for i in order]], pa.list_(pa.binary())),
                    "counts": pa.array([counts[order]]),
                    "doc_id": pa.array([ids], pa.list_(id_type)),
                    "training": pa.array([folds], pa.list_(pa.bool_())),
                    "n_words": pa.array([sizes], pa.list_(pa.int64())),
                    "distinct": pa.array([[len(h) for h in held]], pa.list_(pa.int64())),
                    "held": pa.array([place[np.concatenate(held)].tobytes()], pa.binary()),
                    "times": pa.array([np.concatenate(times).tobytes()], pa.binary()),
                }
            )

        ids, folds, sizes, own, vocabulary, held, id_type = [], [], [], [], {}, 0, None
        for batch in batches:
            id_type = batch.column(0).type
            for i, fold, raw in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = (raw or b"").lower().split()
                counted = Counter(words)
                numbers = [vocabulary.setdefault(w, len(vocabulary)) for w in counted]
                ids.append(i)
                folds.append(fold)
                sizes.append(len(words))
                own.append((np.array(numbers, np.int32), np.fromiter(counted.values(), np.int32, len(counted))))
                held += len(words)
                if held >= BUNDLE_WORDS or len(ids) >= BUNDLE_WORDS // 10:
                    yield packed(ids, folds, sizes, own, vocabulary)
                    ids, folds, sizes, own, vocabulary, held = [], [], [], [], {}, 0
                    number += 1
        if ids:
            yield packed(ids, folds, sizes, own, vocabulary)

    return materialize(rows.mapInArrow(bundle, schema), "bundles")


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64, len(words))


def _slices(bundles: DataFrame) -> DataFrame:
    """Training counts of all distinct words, one row for a slice of the hash range.

    A row lists its distinct ``words`` with their ``counts`` and, for each bundle, where its
    own part begins and which of these words it holds, in order.
    """
    entries = bundles.agg(F.sum(F.size("words"))).first()[0] or 0
    number = math.ceil(entries / SLICE_WORDS) or 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                bundle, words, counts = (c[row] for c in batch.columns)
                own = _hashes(words.values.to_pylist()) * number >> 32
                begin = np.flatnonzero(np.diff(own, prepend=-1))
                ends = np.append(begin, len(own)).astype(np.int32)
                yield pa.RecordBatch.from_pydict(
                    {
                        "slice": own[begin].astype(np.int32),
                        "bundle": pa.array([bundle.as_py()] * len(begin), pa.int64()),
                        "begin": begin.astype(np.int32),
                        "words": pa.ListArray.from_arrays(ends, words.values),
                        "counts": pa.ListArray.from_arrays(ends, counts.values),
                    }
                )

    def merge(parts: pa.Table) -> pa.Table:
        parts = parts.combine_chunks()
        words = parts.column("words").combine_chunks()
        merged = words.flatten().dictionary_encode()
        held = merged.indices.to_numpy()
        counts = np.bincount(held, parts.column("counts").combine_chunks().flatten().to_numpy(), len(merged.dictionary))
        return pa.table(
            {
                "words": pa.array([merged.dictionary.to_pylist()], pa.list_(pa.binary())),
                "counts": pa.array([counts.astype(np.int64)]),
                "bundles": pa.array([parts.column("bundle").to_numpy()]),
                "begins": pa.array([parts.column("begin").to_numpy()]),
                "sizes": pa.array([words.value_lengths().to_numpy()]),
                "held": pa.array([held.astype(np.int32).tobytes()], pa.binary()),
            }
        )

    parts = bundles.select("bundle", "words", "counts").mapInArrow(
        cut, "slice int, bundle long, begin int, words array<binary>, counts array<long>"
    )
    merged = parts.groupBy("slice").applyInArrow(
        merge,
        "words array<binary>, counts array<long>, bundles array<long>, begins array<int>, sizes array<int>, held binary",
    )
    return materialize(merged, "word_slices")


def _estimate(slices: DataFrame, prior: Pieces) -> Pieces:
    """Piece probabilities from the expected piece counts of all training words."""
    shared = slices.sparkSession.sparkContext.broadcast(prior)

    def expected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.pieces))
        for batch in batches:
            counts = batch.column(1).flatten()
            seen = pc.greater(counts, 0)
            words = batch.column(0).flatten().filter(seen).to_pylist()
            total += shared.value.expected(words, counts.filter(seen).to_numpy())
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"piece": some.astype(np.int32), "n": total[some]})

    pieces = slices.select("words", "counts").mapInArrow(expected, "piece int, n double")
    weights = np.full(len(prior.pieces), 0.1)
    for piece, n in pieces.groupBy("piece").agg(F.sum("n")).collect():  # one row a piece
        weights[piece] += n
    return Pieces(prior.pieces, np.log(weights / weights.sum()))


def _answers(slices: DataFrame, model: Pieces) -> DataFrame:
    """Count and log10 probability of the words of each bundle, in parts that follow ``begin``."""
    shared = slices.sparkSession.sparkContext.broadcast(model)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                words, counts, bundles, begins, sizes, held = (c[row] for c in batch.columns)
                held = np.frombuffer(held.as_py(), np.int32)
                n = counts.values.to_numpy()[held]
                chance = shared.value.log10_chances(words.values.to_pylist()).astype(np.float32)[held]
                ends = np.cumsum(sizes.values.to_numpy())
                yield pa.RecordBatch.from_pydict(
                    {
                        "bundle": bundles.values,
                        "begin": begins.values,
                        "n": pa.array([x.tobytes() for x in np.split(n, ends[:-1])], pa.binary()),
                        "chance": pa.array([x.tobytes() for x in np.split(chance, ends[:-1])], pa.binary()),
                    }
                )

    return slices.mapInArrow(answer, "bundle long, begin int, n binary, chance binary")


def score_documents(
    docs: DataFrame,
    pieces: Pieces,
    training: Column,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Log probability of every document under the model trained on the rows where ``training`` holds.

    Words are lower-cased (A-Z) and split at white space; every document ends with one
    more token. Returns one row for each input row: ``doc_id, training, n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens`` (their number in all), ``base_score``
    (add-one word model) and ``score`` (subword model), both log10. NULL and empty texts
    hold only the end. Without training rows all words are unknown and pieces keep
    their initial probabilities. Columns besides the id and the text are not read.
    """
    bundles = _bundles(docs, doc_id, text, F.coalesce(training, F.lit(False)))
    slices = _slices(bundles)
    ends = bundles.select(F.size(F.filter("training", lambda t: t)).alias("n")).agg(F.sum("n")).first()[0] or 0
    known = slices.select(
        F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("n"),
        F.size(F.filter("counts", lambda n: n > 0)).alias("distinct"),
    )
    known = known.agg(F.sum("n"), F.sum("distinct")).first()
    tokens, distinct = (known[0] or 0) + ends, (known[1] or 0) + (ends > 0)
    # The end of a text is one more event beside the pieces of its words.
    end_chance = math.log10((ends + 1) / (tokens + 2))
    word_chance = math.log10((tokens - ends + 1) / (tokens + 2))

    base_end, base_all = math.log10(ends + 1), math.log10(tokens + distinct + 1)

    def add_up(words: pa.Table, bundle: pa.Table) -> pa.Table:
        row = {name: bundle.column(name)[0] for name in bundle.column_names}
        parts = words.sort_by("begin")
        n = np.frombuffer(b"".join(parts.column("n").to_pylist()), np.int64)
        log_chance = np.frombuffer(b"".join(parts.column("chance").to_pylist()), np.float32).astype(np.float64)
        held = np.frombuffer(row["held"].as_py(), np.int32)
        times = np.frombuffer(row["times"].as_py(), np.int32).astype(np.int64)
        sizes = row["distinct"].values.to_numpy()
        owner = np.repeat(np.arange(len(sizes)), sizes)

        def total(values):
            return np.bincount(owner, values * times, len(sizes))

        n_tokens = row["n_words"].values.to_numpy() + 1
        return pa.table(
            {
                "doc_id": row["doc_id"].values,
                "training": row["training"].values,
                "n_tokens": n_tokens,
                "n_known": total(n[held] > 0).astype(np.int64) + (ends > 0),
                "train_tokens": np.full(len(sizes), tokens, np.int64),
                "base_score": total(np.log10(n[held] + 1)) + base_end - n_tokens * base_all,
                "score": total(log_chance[held]) + (n_tokens - 1) * word_chance + end_chance,
            }
        )

    kind = dict(docs.dtypes)[doc_id]
    return (
        _answers(slices, _estimate(slices, pieces))
        .groupBy("bundle")
        .cogroup(bundles.drop("words", "counts").withColumnRenamed("bundle", "own").groupBy("own"))
        .applyInArrow(
            add_up,
            f"doc_id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )
