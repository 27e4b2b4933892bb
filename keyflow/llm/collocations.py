"""Collocations: phrases whose words occur together far more often than apart.

Texts become runs of numbers, the most frequent word of all groups being 1. Pairs of
neighbours are counted in tiles: where both numbers are small a tile is full, and one
``bincount`` addresses every cell of it directly; the sparse rest is sorted. Frequent
pairs then are numbered by frequency in turn, and the same step on their numbers counts
phrases of three words, and so on, since two overlapping frequent phrases make a longer one.

The numbers live in chunks of text. A small table of frequent words or pairs is sent to
every task. From a large one, a chunk gets the numbers of its own words or pairs
only, through a join, so neither tasks nor the driver ever hold a large vocabulary.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.common import utf8
from keyflow.session import materialize

CHUNK_WORDS = 1 << 20
TILE = 1024
_HEAD = 16  # tiles a side in which a full one may lie
_BATCH_ROWS = 1 << 17
_BLOCK_PAIRS = 1 << 21
MOST_SENT = 500_000  # words or pairs in a table that every task gets

# A chunk is a row of megabytes. Parquet's writer would hold a hundred of them before it looks at
# their size, and its reader takes whole row groups.
_CHUNK_FILES = {"compression": "zstd", "parquet.page.size.row.check.min": "1", "parquet.block.size": str(16 << 20)}

# Every mark that ends a piece becomes a full stop, which no word can hold; a tab becomes a space.
_MARKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"." * 9 + b" ")


def _packed(texts: list[np.ndarray], words: dict[str, dict[bytes, int]]) -> pa.RecordBatch:
    """One chunk: word numbers with zeros between pieces, and the words by number."""
    codes = np.concatenate(texts)
    size = sum(len(own) - 1 for own in words.values())
    names: list[bytes] = [b""] * (size + 1)
    groups: list[str] = [""] * (size + 1)
    for group, own in words.items():
        for word, slot in own.items():
            names[slot], groups[slot] = word, group
    counts = np.bincount(codes, minlength=size + 1)
    kept = np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))
    return pa.record_batch(
        {
            "codes": pa.array([codes[kept].tobytes()], pa.binary()),
            "words": pa.array([names[1:]], pa.list_(pa.binary())),
            "groups": pa.array([groups[1:]], pa.list_(pa.string())),
            "counts": pa.array([counts[1:]], pa.list_(pa.int64())),
        }
    )


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as chunks of about ``CHUNK_WORDS`` words, each with its own word numbers."""
    number, words, texts, size = count(1).__next__, {}, [], 0
    for batch in batches:
        for text, group in zip(batch[0], batch[1], strict=True):
            tokens = (text.as_py() or b"").lower().translate(_MARKS).replace(b".", b" . ").split()
            if not tokens:
                continue
            own = words.get(group.as_py())
            if own is None:
                own = words[group.as_py()] = defaultdict(number, {b".": 0})
            tokens.append(b".")
            texts.append(np.fromiter(map(own.__getitem__, tokens), np.int32, len(tokens)))
            size += len(tokens)
            if size >= CHUNK_WORDS:
                yield _packed(texts, words)
                number, words, texts, size = count(1).__next__, {}, [], 0
    if texts:
        yield _packed(texts, words)


def tile_counts(left: np.ndarray, right: np.ndarray, tile: int = TILE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of numbers and how often each occurs.

    Full tiles of ``tile`` by ``tile`` numbers are counted by direct address, all others by sorting.
    """
    row, column = left // tile, right // tile
    place = np.where(np.maximum(row, column) < _HEAD, row * _HEAD + column, _HEAD * _HEAD)
    sizes = np.bincount(place, minlength=_HEAD * _HEAD + 1)[:-1]
    found = []
    sparse = np.ones(len(left), bool)
    for full in np.flatnonzero(sizes >= tile * tile // 32):
        inside = place == full
        sparse &= ~inside
        cells = np.bincount(left[inside] % tile * tile + right[inside] % tile, minlength=tile * tile)
        cell = np.flatnonzero(cells)
        found.append((cell // tile + full // _HEAD * tile, cell % tile + full % _HEAD * tile, cells[cell]))
    pairs, counts = np.unique(left[sparse] << 32 | right[sparse], return_counts=True)
    found.append((pairs >> 32, pairs & 0xFFFFFFFF, counts))
    return tuple(np.concatenate(part) for part in zip(*found, strict=True))


def _neighbours(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where two numbers follow each other, and both of them."""
    at = np.flatnonzero((codes[:-1] != 0) & (codes[1:] != 0))
    return at, codes[at].astype(np.int64), codes[at + 1].astype(np.int64)


def _chunk_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Each chunk with its distinct neighbours, by their overall numbers, and how often they occur."""
    for batch in batches:
        for chunk, codes, ids in zip(*batch.columns, strict=True):
            ids = ids.values.to_numpy()
            _, left, right = _neighbours(np.frombuffer(codes.as_py(), np.int32))
            left, right, n = tile_counts(left - 1, right - 1)
            yield chunk.as_py(), ids[left], ids[right], n


def _list_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``chunk, left, right`` for the neighbours in each chunk."""
    for chunk, left, right, n in _chunk_pairs(batches):
        for start in range(0, len(n), _BATCH_ROWS):
            part = slice(start, start + _BATCH_ROWS)
            yield pa.record_batch([np.full(len(n[part]), chunk), left[part], right[part]], ["chunk", "left", "right"])


def _pair_blocks(slices: int, kind: type):
    """Counts of neighbours as sorted blocks, one for each of ``slices`` shares of all pairs.

    The chunks of a task are added up, about ``_BLOCK_PAIRS`` pairs at a time. A block takes a
    fraction of the room of one row for each pair.
    """

    def added(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        left, right, n = (np.concatenate(part) for part in zip(*found, strict=True))
        share = (left * 1_000_003 + right) % slices
        order = np.lexsort((right, left, share))
        left, right, n, share = left[order], right[order], n[order], share[order]
        first = np.flatnonzero(np.append(True, (left[1:] != left[:-1]) | (right[1:] != right[:-1])))
        n, share = np.add.reduceat(n, first), share[first]
        shares, starts = np.unique(share, return_index=True)
        ends = pa.array(np.append(starts, len(share)), pa.int32())
        blocks = (pa.ListArray.from_arrays(ends, pa.array(v)) for v in (left[first].astype(kind), right[first].astype(kind), n))
        return pa.record_batch([pa.array(shares, pa.int64()), *blocks], ["share", "lefts", "rights", "counts"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for _, *pairs in _chunk_pairs(batches):
            if len(pairs[0]):
                found.append(pairs)
                size += len(pairs[0])
            if size >= _BLOCK_PAIRS:
                yield added(found)
                found, size = [], 0
        if found:
            yield added(found)

    return blocks


def _pair_counts(chunks: DataFrame, numbers: int) -> DataFrame:
    """``left, right, f``: how often each pair of neighbours occurs in all chunks; ``numbers`` is the highest number.

    Blocks are shuffled by their share of the pairs and only then become rows, which are added up where they are.
    """
    slices = 4 * int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind, name = (np.int32, "int") if numbers < 1 << 31 else (np.int64, "bigint")
    schema = f"share bigint, lefts array<{name}>, rights array<{name}>, counts array<bigint>"
    blocks = chunks.mapInArrow(_pair_blocks(slices, kind), schema).repartition("share")
    rows = blocks.select("share", "rights", "counts", F.posexplode("lefts").alias("at", "left")).select(
        "share",
        F.col("left").cast("bigint").alias("left"),
        F.get("rights", F.col("at")).cast("bigint").alias("right"),
        F.get("counts", F.col("at")).alias("n"),
    )
    return rows.groupBy("share", "left", "right").agg(F.sum("n").alias("f")).drop("share")


def _renumbered(chunk: pa.Scalar, codes: np.ndarray, table: np.ndarray) -> pa.RecordBatch:
    """A chunk whose codes index ``table``, numbered anew within the chunk in the order of ``table``'s values."""
    ids, own = np.unique(np.append(0, table), return_inverse=True)
    codes = own[codes].astype(np.int32)
    kept = np.append(True, (codes[1:] != 0) | (codes[:-1] != 0)) if len(codes) else np.zeros(0, bool)
    return pa.record_batch(
        {
            "chunk": pa.array([chunk.as_py()], pa.int64()),
            "codes": pa.array([codes[kept].tobytes()], pa.binary()),
            "ids": pa.array([ids[1:]], pa.list_(pa.int64())),
        }
    )


def _words_numbered(chunk: pa.Scalar, codes: pa.Scalar, slots: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    """Replace a chunk's own word numbers by ranks of the overall ones; rare words become gaps."""
    codes = np.frombuffer(codes.as_py(), np.int32)
    table = np.zeros(codes.max(initial=0), np.int64)
    table[slots] = ids
    return _renumbered(chunk, codes, table)


def _pairs_numbered(
    chunk: pa.Scalar, codes: pa.Scalar, ids: np.ndarray, left: np.ndarray, right: np.ndarray, new: np.ndarray
) -> pa.RecordBatch:
    """Replace each number by that of the pair it begins; other places become gaps."""
    pairs = np.searchsorted(ids, left) + 1 << 32 | np.searchsorted(ids, right) + 1
    order = np.argsort(pairs)
    codes = np.frombuffer(codes.as_py(), np.int32)
    begun = np.zeros(len(codes), np.int64)
    if len(pairs):
        at, first, second = _neighbours(codes)
        own = first << 32 | second
        place = np.minimum(np.searchsorted(pairs[order], own), len(pairs) - 1)
        met = pairs[order][place] == own
        begun[at[met]] = order[place[met]] + 1
    return _renumbered(chunk, begun, new)


def _number_words(chunks: pa.Table, known: pa.Table) -> pa.Table:
    """Number the words of a chunk, given those of its words that are frequent."""
    asked = [known[c].to_numpy() for c in ("slot", "id")]
    found = [_words_numbered(*row, *asked) for row in zip(chunks["chunk"], chunks["codes"], strict=True)]
    return pa.Table.from_batches(found, _CHUNK_SCHEMA)


def _number_pairs(chunks: pa.Table, known: pa.Table) -> pa.Table:
    """Number the pairs of a chunk, given those of its pairs that are frequent."""
    asked = [known[c].to_numpy() for c in ("left", "right", "id")]
    found = [
        _pairs_numbered(chunk, codes, ids.values.to_numpy(), *asked)
        for chunk, codes, ids in zip(chunks["chunk"], chunks["codes"], chunks["ids"], strict=True)
    ]
    return pa.Table.from_batches(found, _CHUNK_SCHEMA)


def _number_sent_words(sent):
    """As :func:`_number_words`, with one table of all frequent words by group for every chunk."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, none = sent.value, {}
        for batch in batches:
            for chunk, codes, words, groups in zip(*batch.columns, strict=True):
                own = zip(groups.values.to_pylist(), words.values.to_pylist(), strict=True)
                ids = np.fromiter((known.get(group, none).get(word, 0) for group, word in own), np.int64)
                yield _words_numbered(chunk, codes, np.arange(len(ids)), ids)

    return number


def _number_sent_pairs(sent):
    """As :func:`_number_pairs`, with one table of all frequent pairs for every chunk."""

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, codes, ids in zip(*batch.columns, strict=True):
                ids = ids.values.to_numpy()
                here = np.isin(sent.value[0], ids) & np.isin(sent.value[1], ids)
                yield _pairs_numbered(chunk, codes, ids, *(column[here] for column in sent.value))

    return number


_CHUNKS = "chunk bigint, codes binary, ids array<bigint>"
_CHUNK_SCHEMA = pa.schema({"chunk": pa.int64(), "codes": pa.binary(), "ids": pa.list_(pa.int64())})


def _with_known(chunks: DataFrame, known: DataFrame, number) -> DataFrame:
    """``number`` applied to each chunk and the rows of ``known`` for it, which reach it as columns, never as one value."""
    known = known.withColumnRenamed("chunk", "of")
    return chunks.groupBy("chunk").cogroup(known.groupBy("of")).applyInArrow(number, _CHUNKS)


def _ranked(rows: DataFrame, name: str) -> DataFrame:
    """Add ``id``: 1 for the highest ``f``, and so on, numbered by sorted partition.

    The result is written, so the planner knows its size when larger tables join it.
    """
    parts = materialize(
        rows.sort(F.desc("f")).withColumns(
            {"_part": F.spark_partition_id(), "_at": F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)}
        ),
        name,
    )
    sizes = parts.groupBy("_part").agg((F.max("_at") + 1).alias("_size"))  # one row a partition
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    numbered = parts.join(F.broadcast(starts), "_part").withColumn("id", F.col("_start") + F.col("_at") + 1)
    return materialize(numbered.drop("_part", "_at", "_size", "_start"), f"numbered_{name}")


def phrase_frequencies(
    docs: DataFrame, group: str, text: str, least: int, longest: int, most_sent: int
) -> tuple[list[DataFrame], DataFrame]:
    """All phrases that occur ``least`` times, by length, and the number of words of each group.

    Each table has ``id, group, words, f``, the frequencies ``heads`` and ``tails`` of
    the first and last 1, 2, ... words, and for pairs of phrases ``left`` and ``right``.
    """
    spread = docs.select(utf8(text).alias("text"), F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("group"))
    encoded = spread.mapInArrow(_encode, "codes binary, words array<binary>, groups array<string>, counts array<bigint>")
    encoded = materialize(encoded.withColumn("chunk", F.monotonically_increasing_id()), "encoded", **_CHUNK_FILES)
    entries = encoded.select("chunk", F.posexplode(F.arrays_zip("words", "groups", "counts")).alias("slot", "w"))
    entries = entries.select("chunk", "slot", F.col("w.groups").alias("group"), F.col("w.words").alias("word"), "w.counts")
    totals = entries.groupBy("group").agg(F.sum("counts").alias("total"))
    frequent = _ranked(entries.groupBy("group", "word").agg(F.sum("counts").alias("f")).where(F.col("f") >= least), "words")
    context = docs.sparkSession.sparkContext
    numbers = frequent.count()
    if numbers <= most_sent:
        sent: dict[str, dict[bytes, int]] = {}
        for row in frequent.collect():
            sent.setdefault(row["group"], {})[bytes(row["word"])] = row["id"]
        chunks = encoded.select("chunk", "codes", "words", "groups")
        chunks = chunks.mapInArrow(_number_sent_words(context.broadcast(sent)), _CHUNKS)
    else:
        known = entries.join(frequent, ["group", "word"]).select("chunk", "slot", "id")
        chunks = _with_known(encoded.select("chunk", "codes"), known, _number_words)
    once = F.array("f")
    levels = [frequent.select("id", "group", F.array("word").alias("words"), "f", once.alias("heads"), once.alias("tails"))]
    for size in range(2, longest + 1):
        chunks = materialize(chunks, f"chunks_{size}", **_CHUNK_FILES)
        frequent = _ranked(_pair_counts(chunks, numbers).where(F.col("f") >= least), f"pairs_{size}")
        levels.append(materialize(_longer(levels[-1], frequent), f"phrases_{size}"))
        numbers = frequent.count()
        if numbers <= most_sent:
            columns = frequent.select("left", "right", "id").toArrow().columns
            sent_pairs = context.broadcast([column.to_numpy() for column in columns])
            chunks = chunks.mapInArrow(_number_sent_pairs(sent_pairs), _CHUNKS)
        else:
            pairs = chunks.mapInArrow(_list_pairs, "chunk bigint, left bigint, right bigint")
            known = pairs.join(frequent, ["left", "right"]).select("chunk", "left", "right", "id")
            chunks = _with_known(chunks, known, _number_pairs)
    return levels, totals


def _longer(phrases: DataFrame, pairs: DataFrame) -> DataFrame:
    """Pairs of overlapping phrases as phrases that are one word longer."""
    first = phrases.select(F.col("id").alias("left"), "group", F.col("words").alias("_first"), "heads")
    last = phrases.select(F.col("id").alias("right"), F.element_at("words", -1).alias("_word"), "tails")
    own = {"words": F.array_append("_first", F.col("_word"))}
    own |= {c: F.array_append(c, F.col("f")) for c in ("heads", "tails")}
    return pairs.join(first, "left").join(last, "right").withColumns(own).drop("_first", "_word")


def _weakest_cut(size: Column) -> Column:
    """``score, k, l, r`` of the lowest-scoring cut of a phrase, the first of equal ones."""

    def cut(k: Column) -> Column:
        first, rest = F.get("heads", k - 1), F.get("tails", size - k - 1)
        above = F.lit(1000).cast("decimal(4,0)") * F.col("f").cast("decimal(15,0)") * F.col("total").cast("decimal(19,0)")
        below = first.cast("decimal(19,0)") * rest.cast("decimal(19,0)")
        score = F.call_function("div", above, below)
        return F.struct(score.alias("score"), k.alias("k"), first.alias("l"), rest.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), size - 1), cut))


def collocations(
    docs: DataFrame,
    *,
    text: str = "text",
    group: str = "lang",
    least: int = 100,
    longest: int = 5,
    top: int = 2000,
    most_sent: int = MOST_SENT,
) -> DataFrame:
    """The ``top`` collocations of each group of ``docs``, such as its languages.

    A candidate has 2 to ``longest`` words within one piece of text, between punctuation
    marks or line ends, and occurs at least ``least`` times in its group; only A to Z are
    lower-cased. Its ``score`` is 1000 times the ratio of its frequency ``f`` to the one
    expected if its weakest cut joined independent parts, which occur ``l`` and ``r``
    times among the group's ``total`` words. A candidate that occurs only within a longer one is left
    out. Returns ``group, rank, phrase, f, l, r, total, score``; equal scores go by
    falling frequency, then by phrase.

    NULL groups count as ``und``; NULL, empty and wordless texts hold no phrases.
    Repeated rows count each time, and other columns are not read. ``most_sent`` bounds the
    tables that are sent to all tasks; it does not change the result.
    """
    levels, totals = phrase_frequencies(docs, group, text, least, longest, most_sent)
    best = None
    for phrases, longer in zip(levels[1:], [*levels[2:], None], strict=True):
        if longer is not None:
            ends = longer.select(F.explode(F.array("left", "right")).alias("id"), F.col("f").alias("within"))
            phrases = phrases.join(ends.groupBy("id").agg(F.max("within").alias("within")), "id", "left")
            phrases = phrases.where("within is null or within < f")
        phrases = phrases.select("group", "words", "f", "heads", "tails")
        best = phrases if best is None else best.unionByName(phrases)
    scored = best.join(totals, "group").withColumn("cut", _weakest_cut(F.size("words")))
    scored = scored.select(
        "group", F.array_join(F.col("words").cast("array<string>"), " ").alias("phrase"), "f", "cut.l", "cut.r", "total", "cut.score"
    )
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("f"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("group", F.col("rank").cast("long"), "phrase", "f", "l", "r", "total", "score")
