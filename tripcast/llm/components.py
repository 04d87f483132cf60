"""Connected components of a graph given as pairs of node ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripcast.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in links (a, b); component is its smallest reachable node.

    Alternates two steps until nothing changes: every node ties its larger neighbours to
    the smallest node next to it, then its smaller ones. Trees become flat in a number
    of rounds that grows with the logarithm of the longest path, and the number of
    links never grows. Each round's links are stored, so a lost executor costs one round.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                   .where("node <> to").distinct(), "component_links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("low", "node").alias("low"))
        # larger neighbours move to the smallest node around
        large = (both.where("to > node").join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to")))
        large = large.where("node <> to").distinct()
        # the node itself and its smaller neighbours move to the smallest of them
        lowest = large.groupBy("node").agg(F.min("to").alias("low"))
        small = (large.join(lowest, "node").where("to <> low").select(F.col("to").alias("node"), F.col("low").alias("to"))
                 .unionByName(lowest.select("node", F.col("low").alias("to"))).distinct())
        edges = stored(small, "component_links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.groupBy("node").agg(F.min("to").alias("component"))
    return roots.unionByName(roots.select(F.col("component").alias("node"), "component").distinct())
