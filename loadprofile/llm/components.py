"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadprofile.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component): each id that is linked to another, with the smallest id reachable from it.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and links to oneself don't matter.  In each step every
    id hands its larger neighbours, then its smaller ones, to the smallest, until only stars around the smallest ids
    are left.  The number of steps grows with the logarithm of the longest chain.  Each step is saved, so a lost
    executor costs one step at most.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = reliable_checkpoint(edges), None
    while True:
        edges = reliable_checkpoint(_small_star(_large_star(edges)))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            roots = edges.select("b", F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
        before = now


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    others = edges.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least).distinct()
