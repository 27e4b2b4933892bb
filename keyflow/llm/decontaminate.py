"""Benchmark passages in a corpus, found with suffix arrays over corpus shards.

Each Arrow batch of documents is one shard. Its word positions are sorted by the
words that follow them (a suffix array), every test suffix is located in it by
binary search, and neighbouring hits are joined into the longest verbatim matches.
Nothing is shuffled: documents meet the benchmark where they are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import let, raw_values, utf8

# Words are runs of letters and digits; every character beyond ASCII counts as a letter.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def split_words(text: bytes) -> list[bytes]:
    """Lower-case words of a text."""
    return text.translate(_WORD_BYTES).split()


class BenchmarkIndex:
    """The distinct test suffixes of some items, cut to ``window`` words, ready for binary search."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        texts: dict[tuple[bytes, ...], set[str | None]] = {}
        for item_id, text in items:
            if words := tuple(split_words(text)):
                texts.setdefault(words, set()).add(item_id)
        self.window = window
        self.items = [sorted(i for i in ids if i is not None) or [None] for ids in texts.values()]
        self.vocabulary: dict[bytes, int] = {}
        suffixes: dict[tuple[int, ...], dict[int, int]] = {}
        for number, words in enumerate(texts):
            ids = [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words]
            for offset in range(max(1, len(ids) - window + 1)):
                suffixes.setdefault(tuple(ids[offset : offset + window]), {}).setdefault(number, offset)
        self.lengths = np.array([len(s) for s in suffixes], np.int64)
        self.places = [list(p.items()) for p in suffixes.values()]
        padded = np.zeros((2, len(suffixes), window), ">u4")
        padded[1] = 0xFFFFFFFF
        for row, suffix in enumerate(suffixes):
            padded[:, row, : len(suffix)] = suffix
        self.first, self.last = (_as_keys(side) for side in padded)

    def matches(self, texts: list[bytes]) -> tuple[list[int], list[list[tuple[int, int, int]]]]:
        """Word counts, and the matches ``(item, start, words)`` of each text."""
        get = self.vocabulary.get
        ids = [[get(w, 0) for w in split_words(t)] for t in texts]
        counts = [len(i) for i in ids]
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        if not len(self.lengths):
            return counts, found
        starts = np.concatenate(([0], np.cumsum(np.array(counts, np.int64) + 1)))
        words = np.zeros(starts[-1] + self.window, np.uint32)  # a zero after each text ends its suffixes
        for start, own in zip(starts, ids, strict=False):
            words[start : start + len(own)] = own
        # No match crosses a word that the benchmark lacks, so only longer runs of known words can hold one.
        stops = np.flatnonzero(words == 0)
        run = stops[np.searchsorted(stops, np.arange(len(words)))] - np.arange(len(words))
        suffixes = np.flatnonzero(run >= self.lengths.min())
        if not len(suffixes):
            return counts, found
        keys = _as_keys(np.lib.stride_tricks.sliding_window_view(words, self.window)[suffixes])
        order = np.argsort(keys, kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        low, high = np.searchsorted(keys, self.first), np.searchsorted(keys, self.last, "right")
        hits = [
            np.stack(np.broadcast_arrays(item, suffixes[low[k] : high[k]], offset, self.lengths[k]))
            for k in np.flatnonzero(high > low)
            for item, offset in self.places[k]
        ]
        if not hits:
            return counts, found
        item, at, offset, length = np.concatenate(hits, axis=1)
        order = np.lexsort((at, at - offset, item))
        item, at, offset, length = item[order], at[order], offset[order], length[order]
        text = np.searchsorted(starts, at, "right") - 1
        new = np.ones(len(at), bool)  # successive suffixes at successive places are one longer match
        new[1:] = (item[1:] != item[:-1]) | (np.diff(at) != 1) | (np.diff(offset) != 1) | (text[1:] != text[:-1])
        begin = np.flatnonzero(new)
        end = np.append(begin[1:], len(at)) - 1
        size = at[end] + length[end] - at[begin]
        for t, i, start, n in zip(text[begin], item[begin], at[begin] - starts[text[begin]], size, strict=True):
            found[t].append((int(i), int(start), int(n)))
        return counts, found


def _as_keys(rows: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort in the same order."""
    rows = np.ascontiguousarray(rows, ">u4")
    return rows.view(f"S{rows.shape[1] * 4}").ravel()


MATCHES = "struct<n_words: bigint, matches: array<struct<item_id: string, start: bigint, words: bigint>>>"


def _find(text: Column, index) -> Column:
    """Matches of one broadcast :class:`BenchmarkIndex` in each text."""
    kind = pa.struct(
        [
            ("n_words", pa.int64()),
            ("matches", pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("words", pa.int64())]))),
        ]
    )

    @F.arrow_udf(MATCHES)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = index.value
        for texts in batches:
            counts, found = own.matches(raw_values(texts))
            rows = [
                {
                    "n_words": n,
                    "matches": [
                        {"item_id": name, "start": start, "words": words}
                        for item, start, words in matches
                        for name in own.items[item]
                    ],
                }
                for n, matches in zip(counts, found, strict=True)
            ]
            yield pa.array(rows, kind)

    return find(text)


def _blocks(benchmark: DataFrame, item_id: str, text: str, window: int, block_bytes: int) -> list[BenchmarkIndex]:
    """The benchmark as indexes of bounded size; each is one pass over the corpus."""
    blocks, items, size = [], [], 0
    for row in benchmark.select(F.col(item_id).cast("string"), utf8(text)).toLocalIterator():
        items.append((row[0], bytes(row[1] or b"")))
        size += len(items[-1][1])
        if size >= block_bytes:
            blocks.append(BenchmarkIndex(items, window))
            items, size = [], 0
    return [*blocks, BenchmarkIndex(items, window)] if items or not blocks else blocks


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    block_bytes: int = 16_000_000,
) -> Column:
    """Column ``struct<n_words, matches, n_hit>`` of verbatim benchmark passages in ``docs``.

    A match is a run of at least ``window`` successive words of one item, or a whole
    item that is shorter: ``item_id``, first word and number of words. ``n_hit`` is the
    number of document words inside any match. NULL, empty and wordless texts have no
    words and no matches, and such items match nothing. Equal items are all
    reported; an item without an id is reported as NULL. The benchmark is sent to
    the executors in blocks of about ``block_bytes``, each checked against all rows.
    """
    spark = docs.sparkSession
    found = [
        _find(utf8(text), spark.sparkContext.broadcast(block))
        for block in _blocks(benchmark, item_id, item_text, window, block_bytes)
    ]

    def combined(parts: Column) -> Column:
        matches = F.flatten(F.transform(parts, lambda p: p["matches"]))
        return let(
            matches,
            lambda m: F.struct(
                F.get(parts, F.lit(0))["n_words"].alias("n_words"), m.alias("matches"), _covered(m).alias("n_hit")
            ),
        )

    return let(F.array(*found), combined)


def _covered(matches: Column) -> Column:
    """Number of words inside at least one match."""
    spans = F.array_sort(
        F.transform(matches, lambda m: F.struct(m["start"].alias("start"), (m["start"] + m["words"]).alias("end")))
    )
    zero = F.lit(0).cast("long")
    return F.aggregate(
        spans,
        F.struct(zero.alias("end"), zero.alias("n")),
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["end"]).alias("end"),
            (acc["n"] + F.greatest(zero, s["end"] - F.greatest(acc["end"], s["start"]))).alias("n"),
        ),
        lambda acc: acc["n"],
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark passage; options as in :func:`benchmark_matches`."""
    return docs.where(benchmark_matches(docs, benchmark, **options)["n_hit"] == 0)
