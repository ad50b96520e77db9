"""Location hierarchy: mines, shafts, levels and blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelytics.functions import shape
from orelytics.operators.hierarchy import subtree_sums, walk_tree
from orelytics.sources.tables import Warehouse


def location_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every location reachable from a root with level, full path and a
    name indented by two spaces per level, sorted by path."""
    wh = Warehouse(spark, base_dir)
    nodes = wh.dim_location
    walked = walk_tree(spark, nodes, "location_id", "parent_id", "location_name")
    out = (nodes.join(walked, "location_id")
           .withColumn("indented_name", F.concat(F.repeat(F.lit(" "), F.col("level") * 2), F.col("location_name")))
           .orderBy("path", "location_id"))
    return shape(out, "location_id int, parent_id int, location_name string, location_type string, level int, "
                      "path string, indented_name string")


LOCATION_TREE_SQL = """
WITH RECURSIVE walk(location_id, lvl, path) AS (
  SELECT location_id, 1, location_name FROM dim_location WHERE parent_id IS NULL
  UNION ALL
  SELECT n.location_id, w.lvl + 1, w.path || ' → ' || n.location_name FROM dim_location n JOIN walk w ON n.parent_id = w.location_id)
SELECT d.location_id, d.parent_id, d.location_name, d.location_type, w.lvl AS level, w.path,
       repeat(' ', 2 * w.lvl) || d.location_name AS indented_name
FROM dim_location d JOIN walk w ON w.location_id = d.location_id
"""


def location_tons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tons mined at every location that a root leads to: its own, those of
    everything below it included, and the share of its root's total."""
    wh = Warehouse(spark, base_dir)
    own = wh.fact_production.groupBy("location_id").agg(F.sum("tons_mined").alias("tons"))
    sums = subtree_sums(spark, wh.dim_location, "location_id", "parent_id", own, "tons")
    roots = sums.where("level = 1").select("root", F.col("total").alias("root_total"))
    share = F.try_divide(F.col("total").cast("double") * 100, F.col("root_total").cast("double"))
    out = sums.join(roots, "root").select("location_id", "level", F.col("own").alias("own_tons"), F.col("total").alias("total_tons"),
                                          share.alias("root_pct"))
    return shape(out, "location_id int, level int, own_tons decimal(22,2), total_tons decimal(32,2), root_pct double")


LOCATION_TONS_SQL = """
WITH RECURSIVE o AS (SELECT location_id, sum(tons_mined) AS tons FROM fact_production GROUP BY 1),
walk(location_id, lvl, root) AS (
  SELECT location_id, 1, location_id FROM dim_location WHERE parent_id IS NULL
  UNION ALL
  SELECT n.location_id, w.lvl + 1, w.root FROM dim_location n JOIN walk w ON n.parent_id = w.location_id),
below(top, location_id) AS (
  SELECT location_id, location_id FROM walk
  UNION ALL
  SELECT b.top, n.location_id FROM dim_location n JOIN below b ON n.parent_id = b.location_id),
t AS (SELECT top, coalesce(sum(o.tons), 0) AS total FROM below LEFT JOIN o USING (location_id) GROUP BY top)
SELECT w.location_id, w.lvl AS level, coalesce(o.tons, 0) AS own_tons, t.total AS total_tons,
       CASE WHEN r.total <> 0 THEN 100.0 * t.total::DOUBLE / r.total::DOUBLE END AS root_pct
FROM walk w JOIN t ON t.top = w.location_id JOIN t r ON r.top = w.root LEFT JOIN o ON o.location_id = w.location_id
"""
