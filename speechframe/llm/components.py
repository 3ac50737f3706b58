"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechframe.session import cut_lineage


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node with a link.

    Links to the node itself and null ends are ignored. Each round points the neighbours of a
    node at the smallest of them, first the larger ones and then the smaller ones, until every
    component is a star around its smallest node. Only minima are gathered per node, so a node
    with very many links stays a sum over partitions.
    """
    one, other = F.col(a), F.col(b)
    stars = cut_lineage(
        links.where(one != other).select(F.greatest(one, other).alias("x"), F.least(one, other).alias("y")).distinct()
    )
    before = None
    while (now := _state(stars)) != before:
        before = now
        both = stars.union(stars.select("y", "x"))
        least = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        larger = both.where("y > x").join(least, "x").select(F.col("y").alias("x"), F.col("m").alias("y")).distinct()
        least = larger.groupBy("x").agg(F.min("y").alias("m"))
        smaller = larger.join(least, "x").select(F.explode(F.array(
            F.struct(F.col("x"), F.col("m").alias("y")), F.struct(F.col("y").alias("x"), F.col("m").alias("y"))
        )).alias("link"))
        stars = cut_lineage(smaller.select("link.*").where("x != y").distinct())
    return stars.select(F.col("x").alias("node"), F.col("y").alias("component")).union(stars.select("y", "y").distinct())


def _state(stars: DataFrame) -> tuple:
    """Equal for equal tables of links."""
    return tuple(stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first())
