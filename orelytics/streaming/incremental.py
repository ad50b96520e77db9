"""Micro-batch plumbing shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """Arriving Parquet files as a stream, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(source_dir))


def run_partials(stream: DataFrame, partial: Callable[[DataFrame], DataFrame], output_dir: str,
                 checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Write ``partial(batch)`` of every micro-batch to
    ``output_dir/batch_id=<n>``; a replayed batch overwrites its own folder."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{output_dir}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest_compaction(spark: SparkSession, compacted_dir: str | None) -> tuple[DataFrame | None, int]:
    """The newest compacted partial and the last batch it covers (-1 if none)."""
    if not compacted_dir:
        return None, -1
    try:
        snapshots = spark.read.parquet(compacted_dir)
    except AnalysisException:
        return None, -1
    upto = snapshots.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    return snapshots.where(F.col("upto") == upto).drop("upto"), int(upto)


def merged_partials(spark: SparkSession, output_dir: str, merge: Callable[[DataFrame], DataFrame],
                    compacted_dir: str | None = None) -> DataFrame:
    """All micro-batch partials merged with ``merge``: the newest compaction
    plus the batches written after it. ``batch_id`` folders are partitions, so
    the batches a compaction covers are pruned from the listing."""
    base, upto = _latest_compaction(spark, compacted_dir)
    partials = spark.read.parquet(output_dir).where(F.col("batch_id") > upto).drop("batch_id")
    return merge(partials if base is None else base.unionByName(partials))


def compact_partials(spark: SparkSession, output_dir: str, compacted_dir: str,
                     merge: Callable[[DataFrame], DataFrame], through_batch: int) -> int:
    """Fold the partials of batches up to ``through_batch`` into one merged
    partial stored as ``compacted_dir/upto=<through_batch>``.

    ``merge`` must give the partial's own schema (it is associative: sums, or
    the latest version per key). Only batches the stream has committed may be
    compacted; pass the last committed batch id. Nothing is deleted: readers
    take the newest compaction and skip the batches it covers. Returns the
    batch id the newest compaction covers; a compaction that would not cover
    anything new writes nothing.
    """
    base, upto = _latest_compaction(spark, compacted_dir)
    if through_batch <= upto:
        return upto
    fresh = (spark.read.parquet(output_dir)
             .where((F.col("batch_id") > upto) & (F.col("batch_id") <= through_batch)).drop("batch_id"))
    merged = merge(fresh if base is None else base.unionByName(fresh))
    merged.write.mode("overwrite").parquet(f"{compacted_dir}/upto={through_batch}")
    return through_batch


def store_result(result: DataFrame, path: str) -> DataFrame:
    """Write a merged result as a table of its own at ``path``, a new folder,
    and return the stored rows."""
    result.write.parquet(path)
    return result.sparkSession.read.schema(result.schema).parquet(path)
