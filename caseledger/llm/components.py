"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each round first links every node's larger neighbours to its smallest neighbour, then every
    node's smaller neighbours, until only stars remain; the number of rounds grows with the
    logarithm of the graph.  Only minima per node are aggregated, so a node may have any number of
    edges.  Edges with a null end, and from a node to itself, are left out.
    """
    links = (edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a > b").distinct().checkpoint())
    while True:
        both = links.select(_rows(("a", "b"), ("b", "a")))
        larger = _to_smallest(both).where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
        links = (_to_smallest(larger.where("a > b")).select(_rows(("other", "low"), ("node", "low")))
                 .where("a > b").distinct().checkpoint())
        if _only_stars(links):
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())


def _rows(*pairs: tuple[str, str]) -> Column:
    """A row (a, b) for each pair of columns, so that what they come from is computed once."""
    return F.inline(F.array(*[F.struct(F.col(one).alias("a"), F.col(two).alias("b")) for one, two in pairs]))


def _to_smallest(links: DataFrame) -> DataFrame:
    """(node, other, low) for every link: ``low`` is the smallest of the node and its neighbours."""
    low = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    return (links.select(F.col("a").alias("_node"), F.col("b").alias("other"))
            .join(low, F.col("_node") == F.col("node"))
            .select("node", "other", F.least("node", "low").alias("low")))


def _only_stars(links: DataFrame) -> bool:
    """Whether every node is linked to one smaller node, which has no smaller one itself, or to none."""
    ends = links.select(F.inline(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                         F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .where("up > 1 OR up = 1 AND down = 1").isEmpty())
