"""Transfers of tons between machines' accounts, posted in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelytics.functions import shape
from orelytics.operators.changes import signed_legs
from orelytics.session import run_dir
from orelytics.sources.tables import read_table

BATCH_COLUMNS = "batch_id int, transfers bigint, tons decimal(24,2), unknown_machines bigint, overdrawn_machines bigint, applied boolean"


def settle_batches(spark: SparkSession, balances: DataFrame, transfers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decide batches of transfers in the order of ``batch_id``. A batch is
    applied whole, or refused whole if it names an unknown machine or would leave
    a machine with a negative balance after all batches applied before it.
    Repeated rows of a ``transfer_id`` count once.

    Returns the final balances and a row per batch. Batches depend on each
    other, so each is a job of its own; a job reads one row per batch and machine,
    however many transfers there are.
    """
    once = transfers.dropDuplicates(["transfer_id"])
    path = run_dir(spark, "transfer-legs")
    (signed_legs(once, "from_equipment_id", "to_equipment_id", "tons", "equipment_id", ["batch_id"])
     .groupBy("batch_id", "equipment_id").agg(F.sum("delta").alias("delta")).write.parquet(path))
    legs = spark.read.parquet(path)
    sizes = once.groupBy("batch_id").agg(F.count(F.lit(1)).alias("transfers"), F.sum("tons").alias("tons")).orderBy("batch_id").collect()

    applied: list[int] = []
    decided = []
    for batch in sizes:
        after = (legs.where(F.col("batch_id").isin([*applied, batch.batch_id])).groupBy("equipment_id")
                 .agg(F.sum("delta").alias("delta"), F.max(F.col("batch_id") == batch.batch_id).alias("named")).where("named")
                 .join(balances, "equipment_id", "left"))
        unknown, overdrawn = after.agg(F.count_if(F.col("balance_tons").isNull()), F.count_if(F.col("balance_tons") + F.col("delta") < 0)).first()
        if not unknown and not overdrawn:
            applied.append(batch.batch_id)
        decided.append((batch.batch_id, batch.transfers, batch.tons, unknown, overdrawn, not unknown and not overdrawn))
    moved = legs.where(F.col("batch_id").isin(applied)).groupBy("equipment_id").agg(F.sum("delta").alias("delta"))
    final = (balances.join(moved, "equipment_id", "left")
             .withColumn("balance_tons", F.col("balance_tons") + F.coalesce("delta", F.lit(0))).drop("delta"))
    return final, spark.createDataFrame(decided, BATCH_COLUMNS)


def _settled(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return settle_batches(spark, read_table(spark, base_dir, "equipment_balance"), read_table(spark, base_dir, "equipment_transfer"))


def machine_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every machine's balance after all posted batches."""
    return shape(_settled(spark, base_dir)[0], "equipment_id bigint, balance_tons decimal(22,2)")


def batch_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which posted batches were applied, and what spoke against the others."""
    return _settled(spark, base_dir)[1]
