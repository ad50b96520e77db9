"""Access to the warehouse tables stored as one Parquet dataset per table.

Every job takes ``base_dir``, the folder that holds ``<table>.parquet``.
Readers return lazy DataFrames; Catalyst prunes columns and pushes the
date filters of each job into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Tables of the star schema. Dimensions marked fixed keep a small, constant
# row count however large the facts grow; the rest grow with the data.
FIXED_DIMENSIONS = ("dim_mine", "dim_downtime_reason", "dim_ore_grade", "dim_location")
GROWING_DIMENSIONS = ("dim_equipment", "dim_operator", "dim_sensor")
FACTS = ("fact_production", "fact_telemetry", "fact_downtime", "fact_ore_quality")
STAGING = ("staging_lab_results",)
ALL_TABLES = FIXED_DIMENSIONS + GROWING_DIMENSIONS + FACTS + STAGING


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table. Spark broadcasts small ones by itself, after a look at
    their size."""
    return spark.read.parquet(table_path(base_dir, name))


class Warehouse:
    """Attribute access to the tables of one folder: ``wh.fact_production``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in ALL_TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)

    def facts_in_range(self, name: str, date_from: int, date_to: int) -> DataFrame:
        """Rows of a fact whose ``date_id`` lies in the inclusive range."""
        return getattr(self, name).where(F.col("date_id").between(date_from, date_to))


def register_views(spark: SparkSession, base_dir: str, names=ALL_TABLES) -> None:
    """Expose the tables as temporary views for SQL users."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
