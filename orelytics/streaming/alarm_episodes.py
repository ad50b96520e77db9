"""Alarm episodes per machine from a telemetry stream.

Alarms of a machine belong to one episode while each comes at most a shift
after the one before. Every micro-batch stores the episodes of its own alarms.
Episodes join in any order, so a late alarm counts at its own time, and one that
falls between two stored episodes makes them one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orelytics.functions import shape
from orelytics.operators.intervals import join_long_stretches
from orelytics.plans.stoppages import reading_time
from orelytics.streaming.incremental import file_stream, merged_partials, run_partials

SHIFT_MINUTES = 8 * 60
PARTIAL_COLUMNS = "equipment_id bigint, started timestamp_ntz, ended timestamp_ntz, alarms bigint, sensors array<bigint>"
EPISODE_COLUMNS = "equipment_id bigint, started timestamp_ntz, ended timestamp_ntz, alarms bigint, sensors bigint"


def join_episodes(episodes: DataFrame, gap_minutes: int = SHIFT_MINUTES) -> DataFrame:
    """Join episodes that are at most ``gap_minutes`` apart. ``sensors`` holds
    the sensors of one machine, which are few."""
    combine = {"alarms": F.sum, "sensors": lambda name: F.array_distinct(F.flatten(F.collect_set(name)))}
    return shape(join_long_stretches(episodes, ["equipment_id"], "started", "ended", combine, gap_minutes), PARTIAL_COLUMNS)


def alarm_episodes(readings: DataFrame, gap_minutes: int = SHIFT_MINUTES) -> DataFrame:
    """Episodes of the alarms among some readings."""
    moments = (readings.where("is_alarm").groupBy("equipment_id", reading_time().alias("started"))
               .agg(F.count(F.lit(1)).alias("alarms"), F.collect_set("sensor_id").alias("sensors")))
    return join_episodes(moments.withColumn("ended", F.col("started")), gap_minutes)


def start_episodes(spark: SparkSession, source_dir: str, schema: StructType, output_dir: str, checkpoint_dir: str,
                   files_per_batch: int = 1, available_now: bool = True):
    """Start the stream, or go on after a stop: a batch that is run again
    replaces its own episodes."""
    stream = file_stream(spark, source_dir, schema, files_per_batch)
    return run_partials(stream, alarm_episodes, output_dir, checkpoint_dir, available_now)


def episode_table(spark: SparkSession, output_dir: str, compacted_dir: str | None = None) -> DataFrame:
    """Final episodes from all micro-batches: first and last alarm, alarms
    (re-sent ones included) and distinct sensors."""
    merged = merged_partials(spark, output_dir, join_episodes, compacted_dir)
    return shape(merged.withColumn("sensors", F.size("sensors")), EPISODE_COLUMNS)
