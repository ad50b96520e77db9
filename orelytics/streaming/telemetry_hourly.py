"""Per machine and hour reading counts from a telemetry stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orelytics.functions import shape
from orelytics.streaming.incremental import file_stream, merged_partials, run_partials

HOURLY_COLUMNS = "equipment_id bigint, date_id int, hour int, readings bigint, alarms bigint, mean_value double"
PARTIAL_COLUMNS = ("equipment_id bigint, date_id int, hour int, readings bigint, alarms bigint, "
                   "value_sum decimal(30,2), value_n bigint")
KEYS = ["equipment_id", "date_id", "hour"]


def hourly_partials(rows: DataFrame) -> DataFrame:
    """Mergeable partial counts of one batch: readings, alarms, sum and count
    of non-null values per machine, date and hour."""
    out = (rows.withColumn("hour", (F.col("time_id") / 100).cast("int"))
           .groupBy(*KEYS)
           .agg(F.count(F.lit(1)).alias("readings"), F.count_if(F.col("is_alarm")).alias("alarms"),
                F.sum("sensor_value").alias("value_sum"), F.count("sensor_value").alias("value_n")))
    return shape(out, PARTIAL_COLUMNS)


def start_hourly(spark: SparkSession, source_dir: str, schema: StructType, output_dir: str, checkpoint_dir: str,
                 files_per_batch: int = 1, available_now: bool = True):
    """Start the stream; a late reading lands in its own hour's partial."""
    stream = file_stream(spark, source_dir, schema, files_per_batch)
    return run_partials(stream, hourly_partials, output_dir, checkpoint_dir, available_now)


def merge_hourly(partials: DataFrame) -> DataFrame:
    """Sum partial counts per machine, date and hour, keeping the partials'
    schema so merged and fresh partials read back as one table."""
    out = (partials.groupBy(*KEYS)
           .agg(F.sum("readings").alias("readings"), F.sum("alarms").alias("alarms"),
                F.sum("value_sum").alias("value_sum"), F.sum("value_n").alias("value_n")))
    return shape(out, PARTIAL_COLUMNS)


def hourly_table(spark: SparkSession, output_dir: str, compacted_dir: str | None = None) -> DataFrame:
    """Merge the partials of all micro-batches (after the newest compaction
    in ``compacted_dir``, if given) into final hourly counts."""
    merged = merged_partials(spark, output_dir, merge_hourly, compacted_dir)
    out = merged.withColumn("mean_value", F.try_divide(F.col("value_sum"), F.col("value_n").cast("decimal(20,0)")))
    return shape(out, HOURLY_COLUMNS)


def hourly_batch(rows: DataFrame) -> DataFrame:
    """The same counts computed in one batch over a whole table."""
    p = hourly_partials(rows)
    return shape(p.withColumn("mean_value", F.try_divide(F.col("value_sum"), F.col("value_n").cast("decimal(20,0)"))),
                 HOURLY_COLUMNS)
