"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, path: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for edges ``a``, ``b``.

    Each round takes the smallest label among a node and its neighbours and
    then the label of that label, so long chains shrink by half. Rounds are
    written below ``path``: a lost executor costs no earlier round. Nodes with
    many neighbours are merged before the shuffle or split by the join.
    """
    spark = edges.sparkSession
    edges.select("a", "b").union(edges.select("b", "a")).distinct().write.parquet(f"{path}/edges")
    both = spark.read.parquet(f"{path}/edges")
    both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")).write.parquet(f"{path}/round-0")
    done = 0
    while True:
        labels = spark.read.parquet(f"{path}/round-{done}")
        near = (both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("lower"))
        above = labels.select(F.col("node").alias("lower"), F.col("component").alias("above"))
        (lower.join(above, "lower").select("node", F.least("lower", "above").alias("component"), "before")
         .withColumn("changed", F.col("component") != F.col("before")).drop("before").write.parquet(f"{path}/round-{done + 1}"))
        done += 1
        after = spark.read.parquet(f"{path}/round-{done}")
        if not after.where("changed").take(1):
            return after.select("node", "component")
