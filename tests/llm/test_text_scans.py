"""Benchmark passages, quality measures and secrets against plain Python versions."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from keyflow.llm import decontaminate, quality_rules, secrets

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
# Keys, passwords and digests below are made up for these tests.
HEX = "0123456789abcdef" * 2
ODD_TEXTS = [None, "", " \n\t ", "word", "Ünïcode 🎉 text\n\ntext\n", "a " * 5000, "x" * 30000]


def lower(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def plain_matches(text: str | None, items: list[tuple], window: int) -> tuple[int, int, set]:
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = pattern.findall(lower(text or ""))
    hit, seen = set(), set()
    for item_id, item in items:
        own = pattern.findall(lower(item or ""))
        for o in range(max(1, len(own) - window + 1) if own else 0):
            part = own[o : o + window]
            for p in range(len(words) - len(part) + 1):
                if words[p : p + len(part)] == part:
                    hit |= set(range(p, p + len(part)))
                    seen.add(str(item_id))
    return len(words), len(hit), seen


def test_benchmark_matches(spark):
    rng = random.Random(1)
    vocabulary = [f"w{i}" for i in range(12)] + ["Éa", "ß9"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([3, 10, 11, 25])))) for i in range(12)]
    items += [(50, None), (51, "--"), (52, items[3][1]), (53, "q " * 30), (3, "other text of the same item id")]
    texts = list(ODD_TEXTS)
    for _ in range(40):
        words = rng.choices(vocabulary, k=rng.randint(0, 60))
        at = rng.randint(0, len(words))
        part = (rng.choice(items)[1] or "").split()
        cut = rng.randint(0, max(0, len(part) - 10))
        texts.append(rng.choice([" ", "-", "\n, "]).join(words[:at] + part[cut:] + words[at:]))
    texts += ["q " * 300, "Q-q" * 20, items[5][1] + " " + items[5][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").coalesce(2)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = {i: plain_matches(t, items, 10) for i, t in enumerate(texts)}
    for size in (16_000_000, 100):  # one block, and several
        found = decontaminate.benchmark_matches(docs, benchmark, block_bytes=size)
        got = {r.id: r.m for r in docs.select("id", found.alias("m")).collect()}
        assert {i: (m.n_words, m.n_hit, {x.item_id for x in m.matches}) for i, m in got.items()} == want
    kept = {r.id for r in decontaminate.remove_contaminated(docs, benchmark).collect()}
    assert kept == {i for i, w in want.items() if not w[1]}
    whole = spark.createDataFrame([(1, "before " + items[-2][1])], "id long, text string")
    long_item = spark.createDataFrame([("a", " ".join(f"u{i}" for i in range(40)))], "item_id string, text string")
    passage = whole.select(F.lit("x y " + " ".join(f"u{i}" for i in range(5, 30)) + " z").alias("text"))
    match = passage.select(decontaminate.benchmark_matches(passage, long_item).alias("m")).first().m.matches
    assert [tuple(m) for m in match] == [("a", 2, 25)]
    assert decontaminate.remove_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = WORDS.findall(text)
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    places: dict[tuple, list[int]] = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated = {p + k for own in places.values() if len(own) > 1 for p in own for k in range(3)}
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_quality_measures(spark, sf001):
    rng = random.Random(2)
    texts = ODD_TEXTS + ["a b c a b c", "a a a a", "x\ny\nx\n\nx ", "<p>|#1|</p> $5 & 10%"]
    texts += [" ".join(rng.choices("abcde", k=rng.randint(1, 40))) for _ in range(60)]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stored = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    for docs in (made, stored):
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        rows = docs.select("text", quality_rules.text_measures("text").alias("m")).collect()
        for text, m in rows:
            assert tuple(m[n] for n in names) == plain_measures(text), repr(text)[:200]


def test_rules_keep_prose(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    docs = spark.read.parquet(f"{sf001}/documents.parquet").join(labels, "doc_id")
    rows = docs.select("quality", quality_rules.text_measures("text").alias("m"))
    rows = rows.where("m.n_words >= 50").select("quality", quality_rules.passes(F.col("m")).alias("ok")).collect()
    good = [r.ok for r in rows if r.quality == 1]
    bad = [r.ok for r in rows if r.quality == 0]
    assert sum(good) >= 0.99 * len(good) and sum(bad) <= 0.3 * len(bad)


def plain_spans(text: str | None) -> list[tuple]:
    assign = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out = [(m.start(), 0, m.end()) for m in re.finditer(assign, text or "") if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text or "") if len(m[0]) >= 24]
    return sorted(out)


def test_secret_spans(spark, sf001):
    made_up_key = "q7Zp-X2vLk9_RtW4mB8sYc1D"
    texts = ODD_TEXTS + [
        f"🎉 é token = \"{HEX}\" and AKIA{'Q7' * 8} end",
        "password: abc token:token: abcdef SECRET='a.b=c+d/' api_key=12345 apikey=123456",
        f"key {made_up_key}, but international-identifier-name_of_things stays",
        f"{HEX} {HEX}x{HEX[:23]} ABCDEF0123456789ABCDEF01 {HEX}",
        "token=secret=password=abcdef",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    stored = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text")
    model = secrets.train(secrets.labelled_tokens(stored))
    for table in (docs, stored):
        spans = secrets.secret_spans("text", model)
        rows = table.select("text", spans.alias("s"), secrets.masked("text", spans).alias("masked")).collect()
        for text, found, masked in rows:
            assert [tuple(s) for s in found if s.kind < 3] == plain_spans(text)
            if not found:
                assert masked == text
            else:
                assert "[SECRET]" in masked and not plain_spans(masked)
        extra = {text[s.start : s.end] for text, found, _ in rows for s in found if s.kind == 3}
        assert extra == ({made_up_key, "ABCDEF0123456789ABCDEF01"} if table is docs else set())
    score = spark.range(200).select(
        secrets.random_score(F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256))), model).alias("s")
    )
    assert score.where("s < 0.3").count() <= 4
    assert len(secrets.train(spark.createDataFrame([], "token string, random boolean"))) == 128 * 128
    assert hashlib.sha256(b"").hexdigest() == spark.range(1).select(F.sha2(F.lit(""), 256)).first()[0]
