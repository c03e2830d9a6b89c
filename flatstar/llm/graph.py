"""Connected components of an edge table, by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatstar.llm.storage import store


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """The smallest node that each node reaches, as (node, component).

    ``edges`` has long columns a and b; rows with a null, and edges from a node
    to itself, are ignored. Every round links the neighbours of a node to the
    smallest among them, first for larger, then for smaller neighbours, until
    each component is a star. The number of rounds grows with the logarithm of
    the longest path. Each round is written to the shared folder.
    """
    links = store(spark, edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.filter("b > a").join(low, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a > b").distinct())
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(low, "a")
        links = store(spark, joined.select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"),
                                           F.col("low").alias("b")).filter("a > b").distinct(), "links")
        # Equal tables give equal sums; a star graph is mapped to itself.
        after = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(links.select("b", "b").distinct()))
