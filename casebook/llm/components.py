"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casebook.session import durable


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node in `edges` (a, b); a component is named by
    its smallest node.

    Large-star and small-star steps alternate: every node ties its larger, then
    its smaller neighbours to the smallest node it knows, until only stars are
    left. That takes about log(n) rounds even for long chains, edges never
    multiply, and each step aggregates before it joins, so a hub needs no task
    of its own. The edges of each round are kept in the checkpoint folder."""
    edges = durable(edges.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        large = large.filter("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("root"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = durable(small.filter("a != b").union(least.select("a", F.col("root").alias("b"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
