"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revcycle.session import new_workspace


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root`` (the smallest id of its component) of every node that has an edge.

    ``edges`` has the long columns ``a`` and ``b``.  Each round links a node's
    neighbours to their smallest one, first the larger neighbours of each node,
    then the smaller ones, until every node hangs on its root.  Rounds grow with
    the logarithm of the longest path.  Neighbours are reduced to their minimum
    before they meet, so a node may have any number of them.
    """
    spark = edges.sparkSession
    folder = new_workspace(spark, "components")
    edges = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where("node <> to").distinct()
    size = None
    for number in range(1 << 30):
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        larger = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").select(F.when(F.col("to") == F.col("least"), F.col("node")).otherwise(F.col("to")).alias("node"), F.col("least").alias("to"))
        smaller.distinct().write.parquet(f"{folder}/{number}")
        edges = spark.read.parquet(f"{folder}/{number}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == size:
            break
        size = now
    roots = edges.select(F.col("to").alias("id"), F.col("to").alias("root")).distinct()
    return edges.select(F.col("node").alias("id"), F.col("to").alias("root")).unionByName(roots)
