"""Keep the latest staged version of each production record from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orelytics.functions import shape
from orelytics.streaming.incremental import file_stream, merged_partials, run_partials

RELOAD_COLUMNS = ("production_id bigint, date_id int, shift_id int, equipment_id bigint, operator_id bigint, "
                  "tons_mined decimal(12,2), loaded_at timestamp_ntz")
VALUE_COLUMNS = ["date_id", "shift_id", "equipment_id", "operator_id", "tons_mined", "loaded_at"]


def latest_per_record(rows: DataFrame) -> DataFrame:
    """The version with the latest ``loaded_at`` of each ``production_id``."""
    best = rows.groupBy("production_id").agg(
        F.max_by(F.struct(*VALUE_COLUMNS), F.col("loaded_at")).alias("r"))
    return best.select("production_id", *[F.col(f"r.{c}").alias(c) for c in VALUE_COLUMNS])


def start_reload(spark: SparkSession, source_dir: str, schema: StructType, output_dir: str, checkpoint_dir: str,
                 files_per_batch: int = 1, available_now: bool = True):
    """Start the stream: each micro-batch stores its latest version per record."""
    stream = file_stream(spark, source_dir, schema, files_per_batch).select("production_id", *VALUE_COLUMNS)
    return run_partials(stream, latest_per_record, output_dir, checkpoint_dir, available_now)


def reloaded_table(spark: SparkSession, output_dir: str, compacted_dir: str | None = None) -> DataFrame:
    """The keyed result: latest version per record across all micro-batches
    (after the newest compaction in ``compacted_dir``, if given), so a row
    arriving late for an earlier day still replaces older versions."""
    return shape(merged_partials(spark, output_dir, latest_per_record, compacted_dir), RELOAD_COLUMNS)
