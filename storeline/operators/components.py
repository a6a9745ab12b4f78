"""Connected components of a graph given as pairs of linked nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeline.session import stored


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())


def _settled(edges: DataFrame) -> tuple[DataFrame, tuple]:
    kept = stored(edges.distinct(), "components")
    return kept, _signature(kept)


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Return ``(node, component)``: each linked node with the smallest node it reaches.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours to the smallest node it knows, then its smaller neighbours.  The
    number of steps grows with the logarithm of the longest chain.  Each step is
    a combinable minimum and a join, so a node with very many neighbours is never
    gathered in one place.  Links with a NULL end or from a node to itself are
    ignored; nodes without any link are not returned.
    """
    u, v = F.col(left), F.col(right)
    edges, now = _settled(links.where(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")))
    while now[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(lowest.select("u", F.col("m").alias("v"))))
        before = now
        edges, now = _settled(small)
        if now == before:
            break
    roots = edges.select("v").distinct().select(F.col("v").alias("node"), F.col("v").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
