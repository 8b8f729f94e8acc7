"""Connected components of a graph given by its links, by alternating stars.

Each round points every node at the smallest node it can see, first from the
larger side and then from the smaller side, until all links of a component
lead to its smallest node.  The number of rounds grows with the logarithm of
a component's size, and a node with very many links is only ever aggregated
to its minimum, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curtailwatch.llm.storage import checkpointed


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
    return (both.join(smallest, "u").filter("v > u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("low"))
    moved = down.join(smallest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(smallest.select("u", F.col("low").alias("v"))).filter("u != v").distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node in ``links``, whose two columns hold linked nodes.

    ``component`` is the smallest node reachable.  Repeated and reversed
    links count once; a link from a node to itself or to null adds nothing.
    """
    a, b = links.columns[:2]
    links = checkpointed(links.select(F.col(a).alias("u"), F.col(b).alias("v")).filter("u != v").distinct())
    before, after = None, _state(links)
    while before != after:
        links = checkpointed(_small_star(_large_star(links)))
        before, after = after, _state(links)
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
