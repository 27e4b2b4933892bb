"""Rule-based quality filter, compiled into one projection of built-in functions.

Each rule bounds one ratio of a text. The ratios follow published web-corpus
filters: word length, symbols, stop words and repeated lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from keyflow.llm.common import WORD, let


@dataclass(frozen=True)
class Rule:
    """Keep texts whose ``ratio`` lies between ``least`` and ``most``, both included."""

    ratio: str
    least: float | None = None
    most: float | None = None


RULES = (
    Rule("word_length", least=2.0, most=15.0),  # characters in a word
    Rule("symbols", most=0.1),  # symbols for each word
    Rule("stop_words", least=0.02),  # share of words that are function words
    Rule("repeated_lines", most=0.5),  # share of lines that repeat an earlier one
    Rule("capitals", most=0.3),  # share of characters that are capital letters
)

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in a is that it for was on are with as be at this have from or by not but "
    "der die das und den von zu mit sich des ist im dem nicht ein eine als auch es auf für an "
    "le la les et des en un une du est que qui dans pour pas au sur ne se ce il "
    "el los las y del que en un una por con no su para es al lo como más de"
).split()

SYMBOLS = r"[#*$%&|<>]"


def text_measures(text: str | Column) -> Column:
    """Struct of counts over one whole text; NULL counts as empty.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_lines`` (lines
    with a word), ``n_dup_lines`` (those equal to an earlier one), ``n_repeat_words``
    (words inside three-word sequences that occur twice or more), ``n_stop_words`` and
    ``n_capitals`` (capital letters).
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))

    def counts(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
        return let(
            lines,
            lambda own: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
                F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                F.size(own).cast("long").alias("n_lines"),
                (F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
                _repeated_words(words).alias("n_repeat_words"),
                F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
                F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
            ),
        )

    return let(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), ""), counts)


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word sequences that occur at least twice."""
    hashes = F.slice(
        F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))),
        F.lit(1),
        F.greatest(F.size(words) - 2, F.lit(0)),
    )

    def covered(own: Column) -> Column:
        repeated = let(
            F.sort_array(own), lambda s: F.array_distinct(F.filter(s, lambda h, i: h == F.get(s, i + 1)))
        )
        return let(
            repeated,
            lambda r: F.when(F.size(r) == 0, F.lit(0))
            .when(F.size(r) <= 32, _width(F.transform(own, lambda h, i: F.when(F.array_contains(r, h), i))))
            .otherwise(_width(_repeated_places(own))),
        )

    return let(hashes, covered).cast("long")


def _repeated_places(hashes: Column) -> Column:
    """Positions of all values that occur at least twice, by sorting; for texts with many of them."""
    placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    return let(
        placed,
        lambda p: F.transform(
            p,
            lambda x, i: F.when(
                (x["hash"] == F.get(p, i + 1)["hash"]) | (x["hash"] == F.get(p, i - 1)["hash"]), x["at"]
            ),
        ),
    )


def _width(places: Column) -> Column:
    """Number of words in the three-word sequences at the given positions; NULLs are skipped."""
    own = F.filter(places, lambda p: p.isNotNull())
    return F.size(F.array_distinct(F.flatten(F.transform(own, lambda p: F.array(p, p + 1, p + 2)))))


def ratios(measures: Column) -> dict[str, Column]:
    """The ratio that each rule name stands for; a ratio over nothing is NULL."""
    m = measures
    return {
        "word_length": F.try_divide(m["word_chars"], m["n_words"]),
        "symbols": F.try_divide(m["n_symbols"], m["n_words"]),
        "stop_words": F.try_divide(m["n_stop_words"], m["n_words"]),
        "repeated_lines": F.try_divide(m["n_dup_lines"], m["n_lines"]),
        "capitals": F.try_divide(m["n_capitals"], m["word_chars"]),
    }


def passes(measures: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """True when every rule holds; a rule whose ratio is NULL holds."""
    values = ratios(measures)
    tests = [values[r.ratio] >= r.least for r in rules if r.least is not None]
    tests += [values[r.ratio] <= r.most for r in rules if r.most is not None]
    return reduce(lambda a, b: a & b, (F.coalesce(t, F.lit(True)) for t in tests), F.lit(True))
