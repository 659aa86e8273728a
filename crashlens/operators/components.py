"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links handled by one task, at least.
LINKS_PER_TASK = 100_000


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every end of the links ``(a, b)``; a component is named by its smallest node.

    Alternating star contraction: every node's larger neighbours, then its smaller ones, are linked to the
    smallest neighbour instead, until each node has one link, to a node that has none. The number of rounds grows
    with the logarithm of a component's size, also for long chains. Each step is kept with a reliable
    ``checkpoint()``, so work is not repeated and adaptive execution can split the joins on nodes with many links.
    Links from a node to itself make it a component of its own; links with a NULL end are left out.
    """
    ends = links.where("a is not null and b is not null").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    ends = ends.distinct().checkpoint()
    tasks = 1 + ends.count() // LINKS_PER_TASK

    def kept(rows: DataFrame) -> DataFrame:
        return rows.coalesce(tasks).checkpoint()

    stars = ends.where("high != low")
    while not _are_stars(stars):
        both = stars.union(stars.select("low", "high")).toDF("node", "other")
        least = kept(both.groupBy("node").agg(F.min("other").alias("least")))
        larger = both.where("other > node").join(least, "node")
        stars = kept(larger.select(F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct())
        least = kept(stars.groupBy("high").agg(F.min("low").alias("least")))
        moved = stars.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        stars = kept(moved.union(least.toDF("high", "low")).distinct())
    alone = ends.where("high = low").select("high", "low")
    found = stars.union(stars.select("low", "low")).union(alone).toDF("node", "component")
    return found.groupBy("node").agg(F.min("component").alias("component"))


def _are_stars(links: DataFrame) -> bool:
    """Whether every larger end has one link and is no smaller end."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(links.select("low", F.lit(0), F.lit(1)))
    sums = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return sums.where("up + down > 1").isEmpty()
