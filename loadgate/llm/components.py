"""Connected components of a table of links, computed on the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadgate.session import remove_scratch, scratch_path


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for each node
    of the links ``a``-``b`` (long).

    Every round points each node at the smallest node known near it, and its
    other neighbours too, so paths shrink to stars in about as many rounds
    as the logarithm of the longest path. Rounds are written to the shared
    scratch folder. A node with very many links only meets aggregations and
    joins whose large partitions can be split.
    """
    spark = links.sparkSession
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    last, path, before = None, scratch_path(spark, "components"), ""
    edges.write.parquet(path)
    while True:
        edges = spark.read.parquet(path)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if before:
            remove_scratch(spark, before)
        if state == last:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        last, before = state, path
        # Larger neighbours of a node move to its smallest neighbour, then all of them do.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        path = scratch_path(spark, "components")
        small.where("a != b").distinct().write.parquet(path)
