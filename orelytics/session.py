"""Spark session defaults and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Checkpoints this session writes (see operators.windows) are removed once
    # nothing refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "orelytics",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    ANSI mode stays on (Spark's default), so overflow and bad casts fail
    loudly; the jobs use ``try_*`` functions where a NULL is the answer.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder set on the SparkContext; a Spark Connect client
    has no context, and the server's ``spark.checkpoint.dir`` applies."""
    try:
        context = spark.sparkContext
    except PySparkNotImplementedError:
        return None
    return context.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    It is the folder named by ``spark.checkpoint.dir``. When that is unset, a
    relative path is used, which resolves on the cluster's default file system
    (on one machine: in the working folder).
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = _context_checkpoint_dir(spark)
    if not base:
        base = "spark-shared"
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under :func:`shared_dir` for one run of a job."""
    return f"{shared_dir(spark)}/orelytics/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` usable; keep a folder that is already
    set, else use ``spark.checkpoint.dir`` or a folder under :func:`shared_dir`."""
    current = _context_checkpoint_dir(spark)
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None) or f"{shared_dir(spark)}/orelytics/checkpoints"
    try:
        spark.sparkContext.setCheckpointDir(folder)
    except PySparkNotImplementedError:
        return folder  # a Spark Connect client: the server's checkpoint setting applies
    return folder
