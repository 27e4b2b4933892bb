"""SimHash groups against a brute-force comparison of all pairs."""

from __future__ import annotations

import random

import xxhash

from keyflow.llm import simhash
from keyflow.llm.components import connected_components


def plain_fingerprint(text: str | None, width: int = 3) -> int:
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in lower).split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(nodes: dict[int, int], max_bits: int) -> dict[int, int]:
    """Group of each id by comparing all pairs of fingerprints."""
    root = {i: i for i in nodes}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(nodes)
    for i in ids:
        for j in ids:
            if j < i and (nodes[i] ^ nodes[j]).bit_count() <= max_bits:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def test_groups_match_all_pairs(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(60)] + ["Été", "ЖУК", "a b"]
    texts = [None, "", " \t\n", "One", "one", "two words", "Two  WORDS", "x " * 4000]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(3, 300))]
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            copy = list(base)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append("\n".join(copy))
    rows = [(i + 10, t, "clash", "clash") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id string")
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    assert {i: p for i, (p, _) in got.items()} == prints
    assert {i: c for i, (_, c) in got.items()} == smallest_reachable(prints, 2)
    kept = {r.doc_id for r in simhash.keep_one_of_each_group(docs).collect()}
    assert kept == {c for _, c in got.values()}


def test_crowded_blocks_lose_no_link(spark):
    rng = random.Random(5)
    prints = {0, -1, 1 << 62}
    for _ in range(3):  # many fingerprints around a few centres share most blocks
        centre = rng.getrandbits(64)
        for _ in range(200):
            value = centre
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                value ^= 1 << bit
            prints.add(value - (1 << 64) if value >> 63 else value)
    table = spark.createDataFrame([(p,) for p in prints], "print long")
    unsigned = {p: p % (1 << 64) for p in prints}
    for max_bits in (1, 2):
        links = simhash.close_fingerprints(table, max_bits)
        assert all((unsigned[a] ^ unsigned[b]).bit_count() <= max_bits for a, b in links.collect())
        roots = {r.node: r.root for r in connected_components(links).collect()}
        got = {p: roots.get(p, p) for p in prints}
        assert got == smallest_reachable(unsigned | {}, max_bits)


def test_chain_and_empty_edges(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 100), (7, 7), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {100: 90}
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).collect() == []


def test_one_row_of_each_group_stays(spark):
    """Ids may be repeated or missing; no group is lost and none keeps two rows."""
    first, second, third = (" ".join(f"{c}{i}" for i in range(50)) for c in "abc")
    rows = [
        (1, first), (1, first), (5, first),  # a repeated row and a copy
        (5, second), (7, second),  # the smallest id also names another text
        (None, third), (None, third),
        (None, "alone here"), (9, "alone here"),
        (11, None), (12, ""),
    ]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, root string")
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    got = sorted(((r.doc_id, r.text) for r in kept.collect()), key=str)
    assert got == sorted([(1, first), (5, second), (None, third), (9, "alone here"), (11, None)], key=str)
