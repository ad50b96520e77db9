"""Table writers: clustered layouts, narrow extracts and typed tables.

Parquet has no indexes. A table laid out by a partition column and sorted
within files gives readers partition pruning plus row-group min/max
skipping, which is what range and point lookups need. Every writer targets a
new path or an explicit overwrite of its own output, never a path the same
plan reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_clustered(df: DataFrame, path: str, partition_by: list[str], sort_by: list[str],
                    mode: str = "overwrite") -> None:
    """Write ``df`` partitioned by ``partition_by`` and sorted by
    ``sort_by`` inside each file.

    Rows are rebalanced on the partition columns first (the ``rebalance``
    hint), so each task writes few partition folders while adaptive
    execution splits an oversized partition value over several tasks (one
    sorted file each) and merges small ones.
    """
    (df.hint("rebalance", *partition_by)
     .sortWithinPartitions(*partition_by, *sort_by)
     .write.mode(mode).partitionBy(*partition_by).parquet(path))


def write_extract(df: DataFrame, predicate: Column, columns: list[str], path: str,
                  cluster_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Store a narrow subset (rows matching ``predicate``, only ``columns``)
    as its own table, optionally sorted for row-group skipping."""
    out = df.where(predicate).select(*columns)
    if cluster_by:
        out = out.repartitionByRange(*[F.col(c) for c in cluster_by]).sortWithinPartitions(*cluster_by)
    out.write.mode(mode).parquet(path)


def create_table(spark: SparkSession, schema: StructType | str, path: str) -> DataFrame:
    """Create an empty typed table at ``path`` and return it."""
    empty = spark.createDataFrame([], schema)
    empty.write.mode("overwrite").parquet(path)
    return spark.read.schema(empty.schema).parquet(path)


def create_table_like(df: DataFrame, path: str) -> DataFrame:
    """Create an empty table with the same schema as ``df``."""
    df.limit(0).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_rows(rows: DataFrame, path: str, defaults: dict[str, Column] | None = None,
                schema: StructType | None = None) -> None:
    """Append rows matched by column name; missing columns take their
    default expression or NULL."""
    target_schema = schema or rows.sparkSession.read.parquet(path).schema
    defaults = defaults or {}
    cols = []
    for field in target_schema.fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(defaults.get(field.name, F.lit(None)).cast(field.dataType).alias(field.name))
    rows.select(*cols).write.mode("append").parquet(path)
