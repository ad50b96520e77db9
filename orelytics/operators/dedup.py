"""Keep-latest deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_latest(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    A ``max_by`` aggregate rather than a ``row_number`` window: it merges
    partial results inside each task before the shuffle, so a key with very
    many copies costs one row per task, not a sort of all its copies.
    """
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(order_col)).alias("_r"))
    return best.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in others]).select(*df.columns)


def dedup_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows before and after, rows removed and percent removed (1 dp)."""
    b = before.agg(F.count(F.lit(1))).scalar()
    a = after.agg(F.count(F.lit(1))).scalar()
    return (before.sparkSession.range(1)
            .select(b.alias("before"), a.alias("after"), (b - a).alias("removed"))
            .withColumn("pct_removed", F.round(F.try_divide(F.col("removed").cast("decimal(38,10)") * 100,
                                                            F.col("before")), 1).cast("double")))
