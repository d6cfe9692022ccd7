"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookprep.session import new_run_dir


def _least(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b``; a component is named by its
    least node.

    Edges are moved to smaller neighbours, in turn for the larger and the smaller ends, until
    each component is a star. Every round is stored in the shared checkpoint folder.
    """
    spark, folder = edges.sparkSession, new_run_dir(edges.sparkSession, "components")
    edges = edges.select("a", "b").where("a <> b")
    state, number = None, 0
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_least(both), "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        down = larger.join(_least(larger), "a")
        smaller = down.select("a", F.col("least").alias("b")).unionAll(
            down.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        )
        path = f"{folder}/{number}"
        smaller.distinct().write.parquet(path)
        edges, number = spark.read.parquet(path), number + 1
        before, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            ends = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return ends.unionAll(ends.select(F.col("component").alias("node"), "component").distinct())
