"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemark.session import cut_lineage


def _both(first: tuple[str, str], second: tuple[str, str]) -> Column:
    """Two rows ``node, root`` for each link, from one read of it."""
    return F.inline(F.array(*(F.struct(F.col(n).alias("node"), F.col(r).alias("root")) for n, r in (first, second))))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node hangs on one root, and no root on another."""
    roots = edges.select(_both(("a", "b"), ("b", "b"))).groupBy("node").agg((F.min("root") < F.max("root")).alias("open"))
    return not roots.agg(F.max("open")).head()[0]


def _hang(edges: DataFrame) -> DataFrame:
    """``edges`` (``a > b``) after one round."""
    least = edges.select(_both(("a", "b"), ("b", "a"))).groupBy("node").agg(F.least(F.min("root"), "node").alias("least"))
    larger = edges.join(least, edges["b"] == least["node"]).select("a", F.col("least").alias("b"))
    least = larger.groupBy("a").agg(F.min("b").alias("least"))
    smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return smaller.where(F.col("a") > F.col("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a, b``): its component's smallest node.

    Each round hangs every node's neighbours on its smallest neighbour, first
    the larger ones, then the smaller ones, until only stars are left.  Rounds
    grow with the logarithm of the longest path; each aggregates before it
    shuffles, and no node's neighbours are gathered in one place.  A round has
    few shuffles, because Spark's driver keeps a record of every task and plan.
    """
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(F.col("a") > F.col("b")).distinct())
    while not _all_stars(edges):
        edges = cut_lineage(_hang(edges))
    return edges.unionAll(edges.select("b", "b").distinct()).toDF("node", "component")
