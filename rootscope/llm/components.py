"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rootscope.session import cut_lineage


def _hook(edges: DataFrame, pairs: DataFrame, keep) -> DataFrame:
    """Point the neighbours of each vertex that keep selects at the smallest of them all."""
    least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("root"))
    moved = edges.where(keep).join(least, "u").select(F.col("v").alias("u"), F.col("root").alias("v"))
    return moved.unionByName(least.select("u", F.col("root").alias("v"))).where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (vertex, root) for every vertex of the links (a, b); root is its component's smallest.

    Each pass replaces links by links to smaller vertices until every component is a star around its
    smallest vertex. Only counts and checksums reach the driver. A link of a vertex to itself or
    with a null end says nothing and is left out; an empty table gives an empty one.
    """
    state = None
    edges = cut_lineage(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hook(both, both, F.col("v") > F.col("u"))
        down = large.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        edges = cut_lineage(_hook(down, down, F.lit(True)))
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
    stars = edges.select(F.col("u").alias("vertex"), F.col("v").alias("root"))
    return stars.unionByName(stars.select(F.col("root").alias("vertex"), "root").distinct())
