"""Secrets in text: credential patterns plus a character model of random strings.

Two first-order Markov models, one of random strings and one of ordinary words and
identifiers, are trained from labelled samples. A long token is a secret when its
letters are likelier under the first. Matching, scoring and masking are built-in
functions on whole texts.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import free_name, let, number_array, running, sample_texts

# Kind, pattern, the group that must be long enough, and its least length.
PATTERNS = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
        2,
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 20),
    ("hex", r"(?<![0-9a-f])([0-9a-f]{24,})", 1, 24),
)
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])([A-Za-z0-9+/_=-]{20,})"
SPAN = "array<struct<start: int, kind: int, end: int>>"


def labelled_tokens(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", sample: int = 2000) -> DataFrame:
    """Labelled training tokens ``token, random`` from ``sample`` documents picked by id hash.

    Ordinary tokens are the words of four characters or more. Random ones are digests
    of the texts, written in hexadecimal and in base 64, as generated keys are.
    """
    picked = sample_texts(docs, doc_id, text, sample)
    digest = F.sha2("text", 512)
    random = F.array(F.lower(digest), F.base64(F.unhex(digest)), F.translate(F.base64(F.unhex(digest)), "+/=", "-_"))
    words = F.filter(F.regexp_extract_all("text", F.lit(r"([A-Za-z0-9_-]{4,})")), lambda w: ~w.rlike("[0-9]{4}|[0-9a-f]{24}"))
    return picked.select(F.explode(words).alias("token"), F.lit(False).alias("random")).union(
        picked.select(F.explode(random), F.lit(True))
    )


def train(labelled: DataFrame, *, smoothing: float = 0.5) -> list[float]:
    """Log-likelihood ratio of each pair of successive ASCII characters, random against ordinary.

    ``labelled`` holds ``token`` and ``random``. The result has 128 x 128 entries;
    unseen pairs are smoothed over the 65 characters that tokens are made of.
    NULL tokens or labels are ignored. Without examples of a class it is uniform.
    """
    pairs = labelled.where("random is not null").select(
        "random",
        F.explode(
            F.transform(
                F.sequence(F.lit(1), F.greatest(F.char_length("token") - 1, F.lit(1))),
                lambda i: F.substring("token", i, F.lit(2)),
            )
        ).alias("pair"),
    )
    counts: dict[bool, dict[str, int]] = {True: {}, False: {}}
    for row in pairs.where(F.col("pair").rlike(r"^[\x21-\x7E]{2}$")).groupBy("random", "pair").count().collect():
        counts[row["random"]][row["pair"]] = row["count"]  # at most 94 x 94 pairs of each class

    def chances(seen: dict[str, int]) -> list[float]:
        totals: dict[str, int] = {}
        for pair, n in seen.items():
            totals[pair[0]] = totals.get(pair[0], 0) + n
        return [
            math.log((seen.get(chr(a) + chr(b), 0) + smoothing) / (totals.get(chr(a), 0) + smoothing * 65))
            for a in range(128)
            for b in range(128)
        ]

    return [r - o for r, o in zip(chances(counts[True]), chances(counts[False]), strict=True)]


def random_score(token: Column, model: list[float]) -> Column:
    """Mean log-likelihood ratio for each pair of characters; above 0 the token looks random."""
    codes = F.transform(F.split(token, ""), lambda c: F.ascii(c))
    steps = F.greatest(F.char_length(token) - 1, F.lit(1))

    def total(own: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), steps - 1),
            F.lit(0.0),
            lambda acc, i: acc + F.coalesce(F.get(number_array(model), F.get(own, i) * 128 + F.get(own, i + 1)), F.lit(0.0)),
        )

    return let(codes, total) / steps


def _located(text: Column, pattern: str, kind: int, keep) -> Column:
    """Spans of the pattern's matches for which ``keep(match, number)`` holds.

    Positions add up from the lengths of the matches and of the text between them.
    """

    def spans(found: Column) -> Column:
        between = F.transform(F.split(text, pattern, -1), F.char_length)
        steps = let(between, lambda gaps: F.transform(found, lambda m, i: F.get(gaps, i) + F.char_length(m)))

        def located(ends: Column) -> Column:
            def span(m: Column, i: Column) -> Column:
                end = F.get(ends, i)
                whole = F.struct((end - F.char_length(m)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
                return F.when(keep(m, i), whole)

            return F.array_compact(F.transform(found, span)).cast(SPAN)

        return let(running(steps, lambda a, b: a + b), located)

    return let(F.regexp_extract_all(text, F.lit(pattern)), spans)


def _with_untouched(known: Column, tokens: Column) -> Column:
    """Sorted spans of both arrays, without those ``tokens`` that overlap a known span.

    Tokens do not overlap each other. In order of their starts, a known span touches a token if it
    comes before and ends within or behind it, or comes next and starts within it.
    """
    own = len(PATTERNS)

    def kept(spans: Column) -> Column:
        ends = F.transform(spans, lambda s: F.when(s["kind"] < own, s["end"]).otherwise(0))

        def untouched(reached: Column) -> Column:
            def checked(s: Column, i: Column) -> Column:
                following = F.coalesce(F.get(spans, i + 1)["start"] >= s["end"], F.lit(True))
                return F.when((s["kind"] < own) | ((F.get(reached, i) <= s["start"]) & following), s)

            return F.array_compact(F.transform(spans, checked))

        return let(running(ends, F.greatest), untouched)

    return F.when(F.size(tokens) > 0, let(F.array_sort(F.concat(known, tokens)), kept)).otherwise(F.array_sort(known))


def _pattern_spans(text: Column, kind: int) -> Column:
    """Spans of one kind of :data:`PATTERNS`, without matches whose value is too short."""
    _, pattern, group, least = PATTERNS[kind]
    spans = let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
        lambda values: _located(text, pattern, kind, lambda m, i: F.char_length(F.get(values, i)) >= least),
    )
    return _if_any(text, pattern, spans)


def _if_any(text: Column, pattern: str, spans: Column) -> Column:
    """``spans``, computed only for texts in which the pattern occurs."""
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPAN))


def kinds() -> list[str]:
    """Names of the kinds, in the order of their numbers in a span; the model's own kind comes last."""
    return [*(p[0] for p in PATTERNS), "random"]


def secret_spans(text: str | Column, model: list[float], *, least_score: float = 0.3) -> Column:
    """All secrets of a text as ``array<struct<start, kind, end>>``, sorted.

    Offsets count characters, ends are exclusive and ``kind`` indexes :func:`kinds`.
    Tokens of 20 characters or more, at least 8 of them different, are secrets of kind
    ``random`` if their mean log-likelihood ratio reaches ``least_score`` and no pattern
    touches them. NULL and empty texts have none.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def by_pattern(own: Column) -> Column:
        parts = [_pattern_spans(own, kind) for kind in range(len(PATTERNS))]
        tokens = _located(
            own,
            CANDIDATE,
            len(PATTERNS),
            lambda m, i: (F.size(F.array_distinct(F.split(m, ""))) >= 8) & (random_score(m, model) >= least_score),
        )
        tokens = _if_any(own, CANDIDATE, tokens)
        return let(F.concat(*parts), lambda known: let(tokens, lambda found: _with_untouched(known, found)))

    return let(text, by_pattern)


def masked(text: str | Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span replaced by ``mask``; overlapping spans become one."""
    text = F.col(text) if isinstance(text, str) else text

    def add(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["end"] + 1, F.greatest(s["start"] - acc["end"], F.lit(0)))
        new = (s["start"] >= acc["end"]) & (s["end"] > acc["end"])
        return F.struct(
            F.greatest(acc["end"], s["end"]).alias("end"),
            F.when(new, F.concat(acc["out"], gap, F.lit(mask))).otherwise(acc["out"]).alias("out"),
        )

    whole = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("end"), F.lit("").alias("out")),
        add,
        lambda acc: F.concat(acc["out"], F.substring(text, acc["end"] + 1, F.char_length(text))),
    )
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def mask_secrets(docs: DataFrame, model: list[float], *, text: str = "text", length: str = "n_chars") -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; a column ``length`` is updated where the text changed."""
    name = free_name(docs, "_clean")
    clean = docs.withColumn(name, let(secret_spans(text, model), lambda spans: masked(text, spans)))
    changed = {text: F.col(name)}
    if length in docs.columns:
        same = F.col(name).eqNullSafe(F.col(text))
        changed[length] = F.when(same, F.col(length)).otherwise(F.char_length(name).cast(dict(docs.dtypes)[length]))
    return clean.withColumns(changed).select(*docs.columns)
