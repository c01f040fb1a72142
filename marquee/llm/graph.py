"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import saved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _hang_on_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node ``a`` to the smallest node among them and itself."""
    low = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    near = links.join(low, "a")
    moved = near.where("b > a") if larger_only else near
    moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved if larger_only else moved.union(low.select("a", F.col("low").alias("b")))


def components(edges: DataFrame) -> DataFrame:
    """The component of each linked node, named by its smallest node: columns ``node``, ``component``.

    ``edges`` has two columns of comparable nodes, in any direction and with
    repeats; links of a node with itself are ignored, and nodes without other
    links don't appear.  Each step hangs all neighbours of a node on the
    smallest one, which turns every component into a star after about as many
    steps as its diameter has binary digits.  No step collects nodes.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    links = saved(links, "links")
    before, now = None, _state(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        up = _hang_on_smallest(both, larger_only=True).where("a > b").distinct()
        links = saved(_hang_on_smallest(up, larger_only=False).where("a > b").distinct(), "links")
        before, now = now, _state(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.toDF("node", "component").union(roots)
