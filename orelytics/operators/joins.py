"""Join helpers.

Broadcast policy: a fixed dimension (a few rows whatever the data size) is
hinted for broadcast when it is read. Growing dimensions are never hinted:
Catalyst broadcasts them only while their estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution switches a
sort-merge join to a broadcast join at run time when the measured side is
small. Beyond those limits the join stays a shuffled join.

Fact tables are aggregated to the join key before they meet a dimension
wherever the result allows it, so joins see one row per key, not per fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def semi(df: DataFrame, keys_df: DataFrame, on) -> DataFrame:
    """Rows of ``df`` with a match in ``keys_df`` (``IN`` / ``EXISTS``)."""
    return df.join(keys_df, on, "left_semi")


def anti(df: DataFrame, keys_df: DataFrame, on) -> DataFrame:
    """Rows of ``df`` without a match (``NOT EXISTS``; ``NOT IN`` on non-null keys)."""
    return df.join(keys_df, on, "left_anti")


def not_in(df: DataFrame, col: str, values_df: DataFrame, values_col: str) -> DataFrame:
    """SQL ``NOT IN`` semantics: NULLs are removed from the subquery first and a
    NULL probe never qualifies."""
    keys = values_df.where(F.col(values_col).isNotNull()).select(F.col(values_col).alias(col)).distinct()
    return df.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def distinct_id_pairs(df: DataFrame, group_cols: list[str], id_col: str) -> DataFrame:
    """Per group, rows, distinct ids and the number of row pairs (a, b) with
    ``a.id < b.id`` -- computed from per-id counts, never by emitting pairs.

    With ``c_i`` rows per id, the pair count is ``((sum c_i)^2 - sum c_i^2) / 2``.
    """
    per_id = df.groupBy(*group_cols, id_col).agg(F.count(F.lit(1)).alias("_c"))
    return (per_id.groupBy(*group_cols)
            .agg(F.sum("_c").alias("row_count"),
                 F.count(F.lit(1)).alias("distinct_ids"),
                 F.sum(F.col("_c") * F.col("_c")).alias("_sq"))
            .withColumn("pairs", ((F.col("row_count") * F.col("row_count") - F.col("_sq")) / 2).cast("bigint"))
            .drop("_sq"))
