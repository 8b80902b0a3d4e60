"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtiming.llm.storage import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Tie every node to the smallest node next to it: ``high, low`` pairs with high > low.

    Each node's smallest neighbour is found by an aggregation and joined back,
    so a node with very many neighbours is not gathered in one place.
    """
    both = edges.union(edges.select(F.col("low"), F.col("high"))).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("m")).select(
        F.col("node").alias("at"), F.least("node", "m").alias("least"))
    large = (both.join(least, F.col("node") == F.col("at")).where(F.col("other") > F.col("node"))
             .select(F.col("other").alias("high"), F.col("least").alias("low")).distinct())
    lowest = large.groupBy("high").agg(F.min("low").alias("lowest")).withColumnRenamed("high", "at")
    joined = large.join(lowest, F.col("high") == F.col("at"))
    return (joined.select("high", F.col("lowest").alias("low"))
            .union(joined.where("low > lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low")))
            .distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge; the component is its smallest node.

    ``edges`` has two columns of one orderable type. Alternating large-star and
    small-star steps shrink every component to a star in a number of rounds that
    grows with the logarithm of its size. Each round is stored in the shared
    folder, so a lost executor repeats one round at most.
    """
    a, b = edges.columns
    now = stored(edges.where(F.col(a) != F.col(b))
                 .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "components")
    mark = None
    while True:
        before, mark = mark, now.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        now = stored(_to_smallest(now), "components")
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
