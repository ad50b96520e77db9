"""Profiles of the fact tables: distributions of measures, and keys in the data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelytics.functions import shape
from orelytics.operators.profiling import determining_sets, exact_percentiles
from orelytics.sources.tables import Warehouse

MEASURES = {
    "fact_production": ["tons_mined", "tons_transported", "trips_count", "distance_km", "fuel_consumed_l", "operating_hours"],
    "fact_telemetry": ["sensor_value"],
    "fact_downtime": ["duration_min"],
    "fact_ore_quality": ["fe_content", "sio2_content", "al2o3_content", "moisture", "density", "sample_weight_kg"],
}
PERCENTILES = {"p01": 0.01, "q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}


def measure_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distribution of every measured quantity in the facts: filled
    values, smallest, 1st, 25th, 50th, 75th and 99th percentile, and largest.
    A column without values has 0 filled and no percentiles."""
    wh = Warehouse(spark, base_dir)
    values = reduce(DataFrame.union, [
        getattr(wh, fact).select(F.explode(F.array(*[F.struct(F.lit(f"{fact}.{column}").alias("measure"), F.col(column).cast("double").alias("value"))
                                                     for column in columns])).alias("v")).select("v.*")
        for fact, columns in MEASURES.items()])
    names = spark.createDataFrame([(f"{fact}.{column}", fact, column) for fact, columns in MEASURES.items() for column in columns],
                                  "measure string, table_name string, column_name string")
    found = names.join(exact_percentiles(values, "measure", "value", PERCENTILES), "measure", "left").fillna(0, ["filled"])
    return shape(found, "table_name string, column_name string, filled bigint, min_value double, p01 double, q1 double, median double, "
                        "q3 double, p99 double, max_value double")


MEASURE_PERCENTILES_SQL = """
WITH v AS (
  SELECT 'fact_production' AS table_name, column_name, value FROM (SELECT tons_mined::DOUBLE AS tons_mined, tons_transported::DOUBLE AS tons_transported,
    trips_count::DOUBLE AS trips_count, distance_km::DOUBLE AS distance_km, fuel_consumed_l::DOUBLE AS fuel_consumed_l,
    operating_hours::DOUBLE AS operating_hours FROM fact_production) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
  UNION ALL SELECT 'fact_telemetry', 'sensor_value', sensor_value::DOUBLE FROM fact_telemetry
  UNION ALL SELECT 'fact_downtime', 'duration_min', duration_min::DOUBLE FROM fact_downtime
  UNION ALL SELECT 'fact_ore_quality', column_name, value FROM (SELECT fe_content::DOUBLE AS fe_content, sio2_content::DOUBLE AS sio2_content,
    al2o3_content::DOUBLE AS al2o3_content, moisture::DOUBLE AS moisture, density::DOUBLE AS density,
    sample_weight_kg::DOUBLE AS sample_weight_kg FROM fact_ore_quality) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*)))
SELECT table_name, column_name, count(value) AS filled, min(value) AS min_value, quantile_cont(value, 0.01) AS p01, quantile_cont(value, 0.25) AS q1,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3, quantile_cont(value, 0.99) AS p99, max(value) AS max_value
FROM v GROUP BY ALL
"""


def production_determinants(spark: SparkSession, base_dir: str, target: str = "mine_id",
                            candidates: tuple[str, ...] = ("date_id", "shift_id", "shaft_id", "location_id", "equipment_id", "operator_id")) -> DataFrame:
    """Smallest sets of production columns that fix ``target``: no two rows agree
    in all of them and differ in it. No row if no set does."""
    found = determining_sets(Warehouse(spark, base_dir).fact_production, target, list(candidates))
    return spark.createDataFrame([(",".join(columns), len(columns), count) for columns, count in found],
                                 "column_set string, columns_used int, combinations bigint")
