"""Connected components of a graph that is too large for one machine.

Alternates two steps until nothing changes: every node links its larger
neighbours to its smallest one, then its smaller neighbours likewise. The
number of rounds grows with the logarithm of the longest path. Each round is
two aggregates and two joins, so a node with millions of links is reduced
before it is shuffled and its join partition can be split; links are never
collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendora.llm.shared import store


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links (a > b) after one step; ``larger`` moves the larger neighbours."""
    if larger:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    near = both.where("b > a") if larger else links
    moved = near.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.union(least.select("a", F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of longs, one row per link in either direction;
    repeated links, nulls and links of a node to itself are ignored. Returns
    (node, component) for nodes that reach a smaller one; every other node is
    its own component. An empty input gives an empty result.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    current = store(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                    .where("a > b").distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        current = store(_star(_star(current, True), False), "links")
