"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreboard.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """``root``, the smallest node it can reach, for each ``node`` of the edges (a, b).

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. Each round is written to the shared folder. What the
    edges were worked out from is let go after the first, so that Spark can remove its shuffle files.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    del edges
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        moved = larger.join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = moved.union(least).distinct().checkpoint()
