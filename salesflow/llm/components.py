"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.session import stored


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Links each neighbour of a node to the smallest node among them and itself.

    ``larger``: only neighbours above the node move; otherwise only those below it,
    and the node itself.
    """
    around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = around.join(least, "a")
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; a component is named by its smallest node.

    Alternates between hanging the larger and the smaller neighbours of each node on
    its smallest one, which ends in one star per component after a number of rounds
    that grows with the logarithm of its size. Every round is written to the shared
    work folder. The smallest neighbour is found by a combined minimum, so a node with
    very many links is not gathered in one place.
    """
    def down(df: DataFrame) -> DataFrame:
        return df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()

    now, before = stored(down(links), "links"), None
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        before = mark
        now = stored(_stars(down(_stars(now, larger=True)), larger=False), "links")
