"""Connected components of a graph that need not fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.session import checkpoint_root


def _linked_to_smallest(pairs: DataFrame, kept) -> DataFrame:
    """Every neighbour that ``kept`` selects, linked to the smallest node around ``node`` (itself included)."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return pairs.join(smallest, "node").filter(kept).select(F.col("other").alias("node"), F.col("low").alias("other"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for every node of ``edges``
    (``node``, ``other``: numbers, in any direction, repeats allowed) that has a neighbour.

    Nodes are linked in turn to the smallest of their neighbours above and below them (large-star and
    small-star steps), until every component is a star around its smallest node.  That takes a number of
    steps that grows with the logarithm of the largest component; no step gathers a node's neighbours.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.filter("node != other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct().checkpoint()
    while True:
        both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _linked_to_smallest(both, F.col("other") > F.col("node")).distinct()
        # a node's own link to the smallest one below it is kept beside those of its neighbours
        lowest = large.groupBy("node").agg(F.min("other").alias("other"))
        small = _linked_to_smallest(large, F.col("other") != F.col("low")).union(lowest).distinct().checkpoint()
        # links never grow in number, so they are the same once none is gone
        if links.exceptAll(small).isEmpty():
            break
        links = small
    return links.select("node", F.col("other").alias("component")).union(
        links.select("other").distinct().select("other", F.col("other").alias("component")))
