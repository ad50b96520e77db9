"""Tree walks over adjacency lists with a recursive CTE."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATH_SEPARATOR = " → "


def walk_tree(spark: SparkSession, nodes: DataFrame, node_id: str, parent_id: str, name: str) -> DataFrame:
    """Walk from the roots (NULL parent) down: each reachable node with its
    level (roots are 1) and the path of names from its root joined by
    ' → '. Orphans and cycles are never reached from a root, so they drop
    out and the recursion ends.

    Runs as ``WITH RECURSIVE``; each level is one join of the frontier with
    the node table. The session's limits on recursion are lifted: a tree ends
    by itself, however deep or large.
    """
    for limit in ("Level", "Row"):
        spark.conf.set(f"spark.sql.cteRecursion{limit}Limit", "-1")
    query = f"""
        WITH RECURSIVE walk (node, lvl, path) AS (
            SELECT {node_id}, 1, CAST({name} AS STRING) FROM {{nodes}} WHERE {parent_id} IS NULL
            UNION ALL
            SELECT n.{node_id}, w.lvl + 1, concat(w.path, '{PATH_SEPARATOR}', n.{name})
            FROM {{nodes}} n JOIN walk w ON n.{parent_id} = w.node
        )
        SELECT node AS {node_id}, lvl AS level, path FROM walk
    """
    return spark.sql(query, nodes=nodes)


def subtree_sums(spark: SparkSession, nodes: DataFrame, node_id: str, parent_id: str, own: DataFrame, value: str) -> DataFrame:
    """For each node that a root leads to: ``level`` (roots are 1), ``root``,
    ``own`` and ``total``, the sum of ``value`` at the node and below it.

    ``own`` has a row per node with a value. A node's value is added to each node
    on its way up, so the work grows with nodes times depth.
    """
    for limit in ("Level", "Row"):
        spark.conf.set(f"spark.sql.cteRecursion{limit}Limit", "-1")
    query = f"""
        WITH RECURSIVE walk (node, above) AS (
            SELECT {node_id}, array({node_id}) FROM {{nodes}} WHERE {parent_id} IS NULL
            UNION ALL
            SELECT n.{node_id}, array_append(w.above, n.{node_id}) FROM {{nodes}} n JOIN walk w ON n.{parent_id} = w.node
        )
        SELECT node, above FROM walk
    """
    valued = (spark.sql(query, nodes=nodes).join(own.select(F.col(node_id).alias("node"), F.col(value).alias("own")), "node", "left")
              .withColumn("own", F.coalesce("own", F.lit(0))))
    upward = valued.select("node", "own", F.size("above").alias("level"), F.element_at("above", 1).alias("root"), F.explode("above").alias("up"))
    itself = F.col("node") == F.col("up")
    return upward.groupBy(F.col("up").alias(node_id)).agg(
        F.max(F.when(itself, F.col("level"))).alias("level"), F.max("root").alias("root"),
        F.max(F.when(itself, F.col("own"))).alias("own"), F.sum("own").alias("total"))
