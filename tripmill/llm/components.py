"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.sources.storage import fresh_location


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of (a, b) can reach: node, component.

    Each round points every node's neighbours at the smallest of them, first
    the larger neighbours, then the smaller ones, until nothing changes. This
    takes about as many rounds as the logarithm of the longest path. The edges
    of each round are stored in the shared folder. Nodes that occur only in
    edges to themselves, and NULL nodes, are left out.
    """
    spark, folder = edges.sparkSession, fresh_location(edges.sparkSession, "components")
    edges.toDF("a", "b").where("a != b").distinct().write.parquet(f"{folder}/given")
    edges, before = spark.read.schema("a long, b long").parquet(f"{folder}/given"), None
    for step in range(100):
        both = edges.select("a", "b").unionAll(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        pointed = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = pointed.groupBy("a").agg(F.min("b").alias("least"))
        ends = F.explode(F.array("a", "b")).alias("node")
        pointed.join(least, "a").select("least", ends).where("node != least").select(
            F.col("node").alias("a"), F.col("least").alias("b")).distinct().write.parquet(f"{folder}/{step}")
        edges = spark.read.schema("a long, b long").parquet(f"{folder}/{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError("the components did not settle in 100 rounds")
    return edges.groupBy("a").agg(F.min("b").alias("component")).select(F.col("a").alias("node"), "component").unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
