"""Web archives, url filters and source mixes against plain Python versions."""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from keyflow.llm import mixing, quality_rules, url_filter, warc
from keyflow.llm.queries import web_archive_captures


def test_archive_round_trip(spark, scratch):
    odd = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\nx"  # looks like the next record
    html = [None, "", "é🎉", odd, odd, "a\r\n\r\nWARC/", "\r\n", "same", "same", "same", "y" * 300_000]
    rows = [(i, f"http://h{i}.example/p?q\r\nx" if i % 4 else None, h) for i, h in enumerate(html)]
    rows += [(None, "http://n.example/", "same"), (20, "http://r.example/", "twice"), (20, "http://r.example/", "twice")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    path = f"file://{scratch}/made"
    warc.write_captures(pages, path, least_bytes=1)
    captures = warc.assemble_captures(warc.read_records(spark, path)).collect()
    assert len(captures) == len(rows)
    first = {}
    for i, _, h in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        first.setdefault(h or "", i)
    by_id = {c.record_id: c for c in captures}
    got = Counter()
    for c in captures:
        page = int(c.metadata[0].split(":")[1]) if c.metadata[0] else None
        whole = by_id[c.refers_to].payload if c.refers_to else c.payload
        assert c.request.startswith("GET")
        got[page, bytes(whole), c.record_type] += 1
    want = Counter()
    for i, _, h in rows:
        data = (h or "").encode()
        want[i, data, "revisit" if data and first[h or ""] != i else "response"] += 1
    assert got == want
    data = b"some bytes"
    digest = spark.range(1).select(warc.base32_sha1(F.lit(data))).first()[0]
    assert digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    warc.write_captures(pages.limit(0), f"{path}-empty")
    assert warc.assemble_captures(warc.read_records(spark, f"{path}-empty")).count() == 0


def test_repeated_pages_give_one_row_each(spark, scratch):
    rows = [(3, "http://a/", "same"), (3, "http://a/", "same"), (4, "http://b/", "same"), (5, None, None)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    got = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in web_archive_captures(spark, scratch).collect())
    assert got == [(3, 4, "response", None), (3, 4, "response", None), (4, 4, "revisit", 3), (5, 0, "response", None)]


def test_every_record_of_a_large_archive_is_read(spark, scratch):
    """Separators then lie across the reader's buffers in all positions."""
    pages = spark.range(0, 30_000, 1, 2).select(
        F.col("id").alias("page_id"),
        F.lit("http://a.example/").alias("url"),
        F.repeat(F.lit("z\r\n"), (F.col("id") % 97).cast("int")).alias("html"),
    )
    path = f"file://{scratch}/large"
    warc.write_captures(pages.withColumn("html", F.concat("html", F.col("page_id").cast("string"))), path)
    records = warc.read_records(spark, path)
    assert records.count() == 90_000
    captures = warc.assemble_captures(records).select(
        F.regexp_extract(F.col("metadata")[0], "page-id: ([0-9]+)", 1).cast("long").alias("page_id"),
        F.col("payload").cast("string").alias("got"),
    )
    joined = captures.join(pages, "page_id")
    assert joined.where(F.col("got") == F.concat("html", F.col("page_id").cast("string"))).count() == 30_000


def test_url_parts_and_rules(spark):
    rules = ["com/", "example.com/en/", "www.example.com/en/", "net/es/"]
    urls = {
        None: ("", "", None),
        "no scheme.com/": ("", "", None),
        "http://": ("", "", None),
        "HTTP://WWW.Example.COM/en/x?y#z": ("www.example.com", "/en/x", "www.example.com/en/"),
        "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/"),
        "http://example.com": ("example.com", "", None),
        "x://b.net/es/?://c.com/": ("b.net", "/es/", "net/es/"),
        "http://É.net?/es/": ("É.net", "", None),
    }
    host, path = url_filter.url_parts("url")
    pages = spark.createDataFrame([(u,) for u in urls], "url string").select("url", host.alias("h"), path.alias("p"))
    rows = pages.select("url", "h", "p", url_filter.matching_rule(F.col("h"), F.col("p"), rules).alias("r")).collect()
    assert {r.url: (r.h, r.p, r.r) for r in rows} == urls


@pytest.mark.parametrize("most_bytes", [4_000_000, 500])
def test_list_membership_is_exact(spark, most_bytes):
    keys = [f"host{i}.example" for i in range(3000)] + [None, "", "host1.example"]
    listed = {f"host{i}.example" for i in range(0, 3000, 7)} | {"elsewhere.example"}
    pages = spark.createDataFrame([(k, "clash") for k in keys], "host string, key string")
    own = spark.createDataFrame([(k,) for k in listed] + [(None,), ("",)], "key string")
    got = url_filter.mark_listed(pages, "host", own, most_bytes=most_bytes).collect()
    assert Counter((r.host, r.listed) for r in got) == Counter((k, k in listed) for k in keys)
    nothing = url_filter.mark_listed(pages, "host", own.limit(0))
    assert nothing.where("listed").count() == 0


def test_poor_hosts_are_known_by_their_pages(spark):
    """No host name tells which hosts are listed."""
    good = "<p>" + "the sea is calm and it is warm in the sun\n" + "</p>"
    bad = "<script>the and of</script><p>XX ## %% XX ## %% $$</p>"
    rows = [("a", good), ("a", good), ("a", bad), ("b", bad), ("b", good), ("c", bad), ("d", None), (None, bad)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "host string, html string, m string")
    text = url_filter.visible_text("html")
    assert pages.select(text.alias("t")).where("t like '%and of%'").count() == 0
    fails = ~quality_rules.passes(quality_rules.text_measures(text))
    assert {r.key for r in url_filter.keys_that_mostly(pages, "host", fails).collect()} == {"b", "c", None}


def test_quotas_reshare_what_full_sources_leave():
    assert mixing.quotas([100, 100, 100], [3, 1, 2], 450) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.quotas([1, 100], [1, 1], 1000) == [2, 200]
    assert mixing.quotas([], [], 0) == [] and mixing.quotas([0, 0], [1, 1], 0) == [0, 0]


def test_flow_uses_fewest_repeats():
    groups = [(frozenset("ab"), 4), (frozenset("b"), 3), (frozenset("ac"), 2)]
    for wanted in product(range(0, 8, 2), repeat=3):
        targets = dict(zip("abc", wanted, strict=True))
        flow = mixing.route(groups, targets, 2)
        best = None  # by trying every split
        for a1, a3 in product(range(9), range(5)):
            for b1, b2, c3 in product(range(9 - a1), range(7), range(5 - a3)):
                used = (a1 + b1, b2, a3 + c3)
                if a1 + a3 <= wanted[0] and b1 + b2 <= wanted[1] and c3 <= wanted[2]:
                    repeats = sum(max(0, u - size) for u, (_, size) in zip(used, groups, strict=True))
                    best = max(best or (0, 0), (sum(used), -repeats))
        totals = [sum(f.values()) for f in flow]
        assert all(v >= 0 and s in sources for f, (sources, _) in zip(flow, groups, strict=True) for s, v in f.items() if v)
        assert (sum(totals), -sum(max(0, t - size) for t, (_, size) in zip(totals, groups, strict=True))) == best


def test_mix_meets_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "a", "b", "c", None]), rng.randint(0, 50)) for i in range(3000)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, n long, copies string")
    targets = {s: t for s, (_, t) in mixing.source_targets(docs, F.col("n")).items()}
    got = mixing.mix(docs, F.array("source"), F.col("n"), targets).collect()
    assert sorted(r.doc_id for r in got) == list(range(3000)) and max(len(r.copies) for r in got) <= 2
    assert all(set(r.copies) <= {r.source} for r in got)
    for source, target in targets.items():
        assert abs(sum(len(r.copies) * r.n for r in got if r.source == source) - target) <= 50
    again = mixing.mix(docs.repartition(5), F.array("source"), F.col("n"), targets).collect()
    assert {r.doc_id: r.copies for r in again} == {r.doc_id: r.copies for r in got}
    both = mixing.mix(docs, F.array(F.lit("x"), F.lit("y")), F.col("n"), {"x": 9000, "y": 3000}, most_copies=1).collect()
    used = Counter(s for r in both for s in r.copies for _ in range(r.n))
    assert abs(used["x"] - 9000) <= 100 and abs(used["y"] - 3000) <= 100
    assert mixing.mix(docs.limit(0), F.array("source"), F.col("n"), {}).count() == 0
