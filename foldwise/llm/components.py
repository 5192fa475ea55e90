"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, functions as F


def components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each node reaches: columns node and component.

    edges has columns a and b; a node without edges is not returned. Every round hangs each node's larger
    neighbours, then its smaller ones, onto its smallest neighbour, until only stars are left; the rounds grow
    with the logarithm of the longest path. Each round is written to its own place under a new shared folder,
    which cuts the lineage.
    """
    spark, seen, step = edges.sparkSession, None, 0
    edges = edges.where("a != b")
    while True:
        both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                            .alias("edge")).select("edge.*")
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        large = both.join(least, F.col("a") == F.col("node")).where("b > a").select(
            F.col("b").alias("a"), F.least("low", "a").alias("b")).distinct()
        low = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        small = large.join(low, F.col("a") == F.col("node")).select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("edge"))
        state = Observation()
        small.select("edge.*").where("a != b").distinct().observe(
            state, F.count("*").alias("edges"), F.bit_xor(F.xxhash64("a", "b")).alias("digest")).write.parquet(
            f"{folder}/{step}")
        edges, state = spark.read.parquet(f"{folder}/{step}"), state.get
        if state == seen or not state["edges"]:
            break
        seen, step = state, step + 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
