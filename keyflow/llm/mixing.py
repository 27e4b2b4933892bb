"""Mix overlapping sources to target sizes.

Documents are grouped by the set of sources that hold them. A minimum-cost flow
carries tokens from these groups to the sources' quotas; repeating a document costs
more with every copy, so repeats are used only where nothing else is left. Documents
are then picked in an order given by a seeded hash of their id.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.llm.common import free_name

BUCKETS = 4096
# The plan of up to this many source sets, a few hundred bytes each, is sent to every task.
BROADCAST_GROUPS = 50_000


def quotas(sizes: list[int], weights: list[float], total: float, most_copies: int = 2) -> list[float]:
    """Share ``total`` by weight, with no source above ``most_copies`` times its size.

    What a full source cannot take is shared again among the others by weight.
    """
    limits = [float(most_copies * s) for s in sizes]
    targets, free = [0.0] * len(sizes), set(range(len(sizes)))
    while free:
        left = max(0.0, total - sum(t for i, t in enumerate(targets) if i not in free))
        weight = sum(weights[i] for i in free)
        for i in free:
            targets[i] = left * weights[i] / weight if weight else 0.0
        full = {i for i in free if targets[i] > limits[i]}
        if not full:
            break
        for i in full:
            targets[i] = limits[i]
        free -= full
    return targets


def route(groups: list[tuple[frozenset, int]], targets: dict, most_copies: int) -> list[dict]:
    """Tokens that each group gives to each source, at the least cost of repeats.

    ``groups`` are sets of sources with their size in tokens. Capacity is opened copy by
    copy, cheapest first, and paths through earlier assignments free a group's tokens
    for a source that has no other; this greedy order is optimal because only the
    copies have a cost.
    """
    flow: list[dict] = [{} for _ in groups]
    unmet = {s: round(t) for s, t in targets.items()}
    members: dict = {}
    for g, (sources, _) in enumerate(groups):
        for s in sources:
            members.setdefault(s, []).append(g)
    spare = [0] * len(groups)
    for _ in range(most_copies):
        spare = [left + size for left, (_, size) in zip(spare, groups, strict=True)]
        while path := _augmenting_path(groups, members, flow, spare, unmet):
            amount = min(spare[path[0][0]], unmet[path[-1][1]])
            for (_, taken), (giver, _) in zip(path, path[1:], strict=False):
                amount = min(amount, flow[giver][taken])
            for at, (group, source) in enumerate(path):
                flow[group][source] = flow[group].get(source, 0) + amount
                if at:
                    flow[group][path[at - 1][1]] -= amount
            spare[path[0][0]] -= amount
            unmet[path[-1][1]] -= amount
    return flow


def _augmenting_path(groups, members, flow, spare, unmet) -> list[tuple] | None:
    """Steps ``(group, source)`` from a group with spare tokens to a source that lacks some."""
    queue = deque(g for g, left in enumerate(spare) if left > 0)
    reached: dict = dict.fromkeys(queue)  # group -> step before it
    tried: dict = {}  # source -> group before it
    while queue:
        group = queue.popleft()
        for source in groups[group][0]:
            if source in tried:
                continue
            tried[source] = group
            if unmet.get(source, 0) > 0:
                path = [(group, source)]
                while (before := reached[path[0][0]]) is not None:
                    path.insert(0, before)
                return path
            for other in members[source]:
                if other not in reached and flow[other].get(source, 0) > 0:
                    reached[other] = (group, source)
                    queue.append(other)
    return None


def mix(
    docs: DataFrame,
    sources: Column,
    size: Column,
    targets: dict[str | None, float],
    *,
    doc_id: str = "doc_id",
    most_copies: int = 2,
    seed: int = 0,
    name: str = "copies",
) -> DataFrame:
    """Add ``name``: the sources that use the document, once for each copy (ARRAY<STRING>).

    ``sources`` is the array of sources that hold a document, NULL being a source of its
    own, and ``size`` its tokens. The tokens used for each source come near its
    target, within about half a document or 1/4096 of its largest group. Documents of no
    source, and those without tokens, are used no more than chance decides; NULL sizes count as 0.
    An existing column ``name`` is replaced. The same seed gives the same mix.

    The driver sees one row for each distinct set of sources. Documents are read in
    place; only sums over hash buckets are shuffled, so a large source is no burden.
    """
    spark = docs.sparkSession
    key = F.to_json(F.struct(F.array_sort(F.array_distinct(sources)).alias("s")), {"ignoreNullFields": "false"})
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(BUCKETS)).cast("int")
    group_, bucket_, parts_ = (free_name(docs, own) for own in ("_group", "_bucket", "_parts"))
    rows = docs.withColumns({group_: F.coalesce(key, F.lit("")), bucket_: bucket})
    sums = (
        rows.select(F.col(group_).alias("_group"), F.col(bucket_).alias("_bucket"), sources.alias("s"), F.coalesce(size, F.lit(0)).cast("long").alias("n"))
        .groupBy("_group", "_bucket")
        .agg(F.first("s").alias("s"), F.sum("n").alias("n"))
    )
    found = sums.groupBy("_group").agg(F.first("s").alias("s"), F.sum("n").alias("n")).sort("_group").collect()
    flow = route([(frozenset(r.s or ()), r.n) for r in found], targets, most_copies)

    # Copies of a group lie on a line; each source takes a stretch of it.
    stretches = []
    for row, given in zip(found, flow, strict=True):
        at = 0
        for source in sorted(given, key=lambda s: (s is None, s or "")):
            stretches.append((row["_group"], row.n, source, at, at + given[source]))
            at += given[source]
    line = spark.createDataFrame(stretches, "_group string, all long, source string, begin long, end long")
    before = "sum(n) over (partition by _group order by _bucket rows unbounded preceding) - n / 2"
    middles = sums.where("n > 0").select("_group", "_bucket", F.expr(before).alias("middle"))
    copies = middles.join(line, "_group").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(most_copies - 1))).alias("copy")
    )
    place = F.col("middle") + F.col("copy") * F.col("all")
    parts = (
        copies.where((place >= F.col("begin")) & (place < F.col("end")))
        .groupBy("_group", "source", "copy")
        .agg(F.min("_bucket").alias("low"), F.max("_bucket").alias("high"))
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list(F.struct("copy", "source", "low", "high"))).alias("_parts"))
    )
    parts = parts.select(F.col("_group").alias(group_), F.col("_parts").alias(parts_))
    parts = F.broadcast(parts) if len(found) <= BROADCAST_GROUPS else parts
    used = F.filter(parts_, lambda p: F.col(bucket_).between(p["low"], p["high"]))
    return rows.join(parts, group_, "left").select(
        *(c for c in docs.columns if c != name),
        F.coalesce(F.transform(used, lambda p: p["source"]), F.array().cast("array<string>")).alias(name),
    )


def source_targets(
    docs: DataFrame, size: Column, *, source: str = "source", share: float = 1.5, weights: tuple[float, ...] = (3, 1, 2)
) -> dict[str | None, tuple[int, float]]:
    """Size and target of each source: a ``share`` of all tokens, by weights that repeat in source order.

    Sources are ordered by name, NULL last.
    """
    rows = docs.groupBy(source).agg(F.sum(size).alias("n")).collect()
    rows.sort(key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r.n or 0 for r in rows]
    own = [weights[i % len(weights)] for i in range(len(rows))]
    return {r[0]: (n, t) for r, n, t in zip(rows, sizes, quotas(sizes, own, share * sum(sizes)), strict=True)}
