"""URL filters: ordered site rules, and exact list membership in a cascade of Bloom filters.

The first filter of the cascade holds the listed keys. Some other keys of the corpus
pass it by chance, so the second holds those, the third holds the listed keys that
pass the second, and so on until none is left. Over the corpus's own keys the answer
is exact, and checking a page needs neither a join nor a function outside Spark.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.session import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str | Column) -> tuple[Column, Column]:
    """Lower-case host and path of a url; both are empty without ``://`` or for NULL."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER), F.regexp_extract(url, pattern, 2)


def matching_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of some rules like ``example.com/en/`` that fits, else NULL.

    A rule fits its host and all subdomains where the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda r: (len(r), r)):
        site, slash, start = rule.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


@dataclass
class Cascade:
    """Bloom filters as words of 64 bits, from the listed keys downwards."""

    levels: list[tuple[int, list[int]]] = field(default_factory=list)  # number of hashes, words

    def contains(self, key: Column) -> Column:
        """True for listed keys of the universe that the cascade was built over."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self.passes(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return answer

    def passes(self, key: Column, level: int) -> Column:
        """True when every bit of the key is set in one level."""
        hashes, words = self.levels[level]
        table = F.split(F.lit(",".join(map(str, words))), ",").cast("array<bigint>")
        result = F.lit(True)
        for bit in _bits(key, level, hashes, 64 * len(words)):
            word = F.get(table, F.shiftright(bit, 6).cast("int"))
            result &= F.expr("bigint(1)").bitwiseAND(_shifted_down(word, bit)) == 1
        return result


def _bits(key: Column, level: int, hashes: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(size)) for i in range(hashes)]


def _shifted_down(word: Column, bit: Column) -> Column:
    return F.call_function("shiftrightunsigned", word, F.pmod(bit, F.lit(64)).cast("int"))


def build_cascade(keys: DataFrame) -> Cascade:
    """Build a cascade over all keys of a corpus.

    ``keys`` holds each ``key`` once, with ``listed``. NULL keys are ignored. The first
    filter lets through about as many unlisted keys as there are listed ones, the
    others half. Their bits are combined on the executors; only finished filters
    reach the driver.
    """
    keys = keys.where("key is not null")
    counts = keys.agg(F.count_if("listed"), F.count("*")).first()
    wanted, others = counts[0], counts[1] - counts[0]
    cascade = Cascade()
    while wanted:
        level = len(cascade.levels)
        chance = min(0.5, max(wanted / others, 1e-6)) if level == 0 and others else 0.5
        size = 64 * math.ceil(wanted * -math.log(chance) / math.log(2) ** 2 / 64)
        hashes = max(1, round(-math.log2(chance)))
        earlier = F.lit(True)
        for i in range(level):
            earlier &= cascade.passes(F.col("key"), i)
        left = keys.where(earlier)
        own = left.where(F.col("listed") == F.lit(level % 2 == 0))
        bits = own.select(F.explode(F.array(*_bits(F.col("key"), level, hashes, size))).alias("bit"))
        words = bits.groupBy(F.shiftright("bit", 6).alias("word")).agg(
            F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("bit", F.lit(64)).cast("int"))).alias("bits")
        )
        table = [0] * (size // 64)
        for row in words.collect():
            table[row["word"]] = row["bits"]
        cascade.levels.append((hashes, table))
        wrong = left.where((F.col("listed") != F.lit(level % 2 == 0)) & cascade.passes(F.col("key"), level))
        wanted = wrong.count()
    return cascade


_BYTES_A_KEY = 4  # of a cascade over a million times as many keys as are listed


def mark_listed(
    pages: DataFrame, key: str, listed: DataFrame, name: str = "listed", *, most_bytes: int = 4_000_000
) -> DataFrame:
    """Add ``name``: whether the page's ``key`` is in the column ``key`` of ``listed``.

    Uses a cascade over all keys of both tables. A list whose filters would take more than
    ``most_bytes`` is cut by hash into parts with a cascade each, and every page is
    checked against the one of its key, so tasks never hold more. NULL and empty keys are not listed.
    """
    own = listed.select(F.col("key")).where("key <> ''").distinct()
    universe = pages.select(F.col(key).alias("key"), F.lit(False).alias("listed"))
    keys = universe.union(own.select("key", F.lit(True))).groupBy("key").agg(F.bool_or("listed").alias("listed"))
    keys = materialize(keys, "keys")  # read once a level
    parts = max(1, math.ceil(keys.where("listed").count() * _BYTES_A_KEY / most_bytes))

    def part(column: str) -> Column:
        return F.pmod(F.xxhash64(F.col(column), F.lit("part")), F.lit(parts))

    marked = []
    for number in range(parts):
        cascade = build_cascade(keys.where(part("key") == number))
        found = F.coalesce(cascade.contains(F.col(key)) & F.col(key).isNotNull(), F.lit(False))
        marked.append(pages.where(part(key) == number).withColumn(name, found))
    return reduce(DataFrame.unionByName, marked)


def visible_text(html: str | Column) -> Column:
    """Text of a web page without scripts, styles and tags; NULL counts as empty."""
    html = F.coalesce(F.col(html) if isinstance(html, str) else html, F.lit(""))
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*+>", " ")


def keys_that_mostly(pages: DataFrame, key: str, holds: Column, *, share: float = 0.5) -> DataFrame:
    """Column ``key`` with the keys for which ``holds`` is true on at least ``share`` of their pages."""
    counts = pages.groupBy(F.col(key).alias("key")).agg(F.count_if(holds).alias("held"), F.count("*").alias("pages"))
    return counts.where(F.col("held") >= F.lit(share) * F.col("pages")).select("key")
