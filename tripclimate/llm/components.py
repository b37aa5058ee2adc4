"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripclimate.llm.tables import checkpoint


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (``a``, ``b``): root is its component's least node.

    Alternates two steps until nothing changes: every node ties its greater neighbours to
    its least one, then its lesser neighbours. Both keep the components, and long chains
    shorten by half each time. No step gathers a component in one place.
    """
    def least_star(edges: DataFrame, greater: bool) -> DataFrame:
        both = edges if not greater else edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        tied = both.join(least, "a")
        if greater:
            tied = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            tied = (tied.select(F.col("b").alias("a"), F.col("least").alias("b"))
                    .union(least.select("a", F.col("least").alias("b"))))
        return tied.where(F.col("a") != F.col("b")).distinct()

    edges = checkpoint(spark, links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                       .where(F.col("a") != F.col("b")).distinct())
    state = None
    while True:
        edges = checkpoint(spark, least_star(least_star(edges, greater=True), greater=False))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(roots.select(F.col("root").alias("node"), "root").distinct())
