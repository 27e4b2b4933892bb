"""Connected components of an edge table, as repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(a, b)`` to the smallest node it can reach.

    Alternates two rewrites until nothing changes: each node hands its larger
    neighbours to its smallest one, then its smaller neighbours to the smallest
    among them. Every round writes the edges, so a lost executor costs one round
    and the plan never grows. Aggregations combine before they shuffle, and a hub
    node only meets its own neighbours in a join that adaptive execution can split.
    Returns ``node, root``; nodes without edges are absent. Rows with a NULL end
    and loops are ignored; an empty table gives an empty result.
    """
    edges = materialize(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "edges",
    )
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(
            F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b")
        )
        edges = materialize(small.distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = state
