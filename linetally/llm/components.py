"""Connected components of links held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.sources.storage import clearing, stored


def _lowest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``m``, the smallest of u and all its neighbours."""
    lowest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(lowest, "u").withColumn("m", F.least("u", "m"))


@clearing
def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it can reach.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest node around it.  Each
    step is a sum-like aggregate and a join, so a node with very many links
    is pre-aggregated and its join partition can be split.  Rounds grow with
    the logarithm of the longest chain.  Null ends and self links are ignored.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        smaller = _lowest(larger.where("u != v").distinct())
        edges = stored(
            smaller.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")), F.struct("u", F.col("m").alias("v")))).alias("e"))
            .select("e.*")
            .where("u != v")
            .distinct(),
            "links",
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.union(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
