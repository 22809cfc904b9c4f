"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from binsight.llm.shared import stored


def _with_lowest(edges: DataFrame) -> DataFrame:
    """(node, other, lowest): each edge with the lowest of the node and its others."""
    lowest = edges.groupBy(F.col("node").alias("_node")).agg(F.min("other").alias("lowest"))
    return edges.join(lowest, F.col("node") == F.col("_node")).select("node", "other", F.least("node", "lowest").alias("lowest"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(20,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component): the lowest node that each node of ``edges`` reaches.

    ``edges`` has two columns of one type. Two steps alternate: every node links
    its larger neighbours to its lowest one, then its smaller neighbours, until
    each component is a star around its lowest node. Chains shorten by half or
    more each time. A node's neighbours are only ever reduced to their minimum,
    so a node with very many is no problem. Every turn is written to the shared
    folder. Loops and repeated edges do not matter; nodes without edges are not
    in the result.
    """
    a, b = edges.columns
    edges = edges.filter(F.col(a) != F.col(b))
    edges = stored(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "components")
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("other", "node"))
        larger = _with_lowest(both).filter("other > node").select(F.col("other").alias("node"), F.col("lowest").alias("other")).distinct()
        smaller = _with_lowest(larger)
        linked = smaller.filter("other <> lowest").select(F.col("other").alias("node"), F.col("lowest").alias("other"))
        edges = stored(linked.union(smaller.select("node", F.col("lowest").alias("other"))).distinct(), "components")
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges.select("node", F.col("other").alias("component")).union(
                edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
