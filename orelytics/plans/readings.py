"""Even time series from sensors' irregular readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orelytics.functions import shape
from orelytics.functions.dates import date_of
from orelytics.sources.tables import Warehouse

MINUTES_PER_DAY = 1440


def daily_means(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sensor's time-weighted mean for each day from its first reading to
    its last. A value holds until the next reading, over days without any.

    Of readings re-sent for the same minute the one with the greatest id counts.
    Readings are put in order within a sensor's day only; what a day hands on
    to the next is one value, so a busy sensor is worked on by many tasks.
    """
    readings = (Warehouse(spark, base_dir).fact_telemetry.where("sensor_value IS NOT NULL")
                .select("sensor_id", date_of("date_id").alias("day"), "time_id", "telemetry_id", F.col("sensor_value").alias("value"),
                        (F.floor(F.col("time_id") / 100) * 60 + F.col("time_id") % 100).cast("int").alias("minute")))
    in_order = W.partitionBy("sensor_id", "day").orderBy("minute", "time_id", "telemetry_id", "value")
    sent_again = F.col("next_minute").eqNullSafe(F.col("minute")) & F.col("next_time").eqNullSafe(F.col("time_id"))
    days = (readings.withColumn("next_minute", F.lead("minute", 1, MINUTES_PER_DAY).over(in_order))
            .withColumn("next_time", F.lead("time_id").over(in_order)).where(~sent_again)
            .withColumn("held", F.col("value") * (F.col("next_minute") - F.col("minute")))
            .groupBy("sensor_id", "day").agg(F.count(F.lit(1)).alias("readings"), F.min("minute").alias("from_minute"), F.sum("held").alias("held"),
                                             F.max_by("value", "minute").alias("last_value")))
    by_day = W.partitionBy("sensor_id").orderBy("day")
    days = days.withColumn("before", F.lag("last_value").over(by_day)).withColumn("next_day", F.lead("day").over(by_day))
    # Each day is followed by the days without readings up to the next one.
    silent_days = F.coalesce(F.date_diff("next_day", "day") - 1, F.lit(0))
    days = days.withColumn("later", F.explode(F.sequence(F.lit(0), silent_days)))
    own = F.col("later") == 0
    held = F.when(own, F.col("held") + F.coalesce(F.col("before") * F.col("from_minute"), F.lit(0))).otherwise(F.col("last_value") * MINUTES_PER_DAY)
    covered = F.when(own & F.col("before").isNull(), MINUTES_PER_DAY - F.col("from_minute")).otherwise(MINUTES_PER_DAY)
    days = days.select("sensor_id", F.date_add("day", F.col("later")).alias("day"), F.when(own, F.col("readings")).otherwise(0).alias("readings"),
                       covered.alias("covered_min"), held.alias("held"))
    # Divided as decimals, the mean of equal values is that value.
    mean = F.col("held").cast("decimal(30,12)") / F.col("covered_min")
    return shape(days.withColumn("mean_value", mean), "sensor_id bigint, day date, readings bigint, covered_min int, mean_value double")


# Cuts each value's whole time, to the next reading or the end of the last day, at midnight.
DAILY_MEANS_SQL = """
WITH r AS (SELECT sensor_id, strptime(date_id::VARCHAR || lpad(time_id::VARCHAR, 4, '0'), '%Y%m%d%H%M') AS t, arg_max(sensor_value, telemetry_id) AS v
           FROM fact_telemetry WHERE sensor_value IS NOT NULL GROUP BY ALL),
h AS (SELECT *, coalesce(lead(t) OVER (PARTITION BY sensor_id ORDER BY t), date_trunc('day', t) + INTERVAL 1 DAY) AS until FROM r),
c AS (SELECT *, unnest(generate_series(date_trunc('day', t), until - INTERVAL 1 MINUTE, INTERVAL 1 DAY)) AS d FROM h),
m AS (SELECT sensor_id, d::DATE AS day, v, date_trunc('day', t) = d AS own, date_diff('minute', greatest(t, d), least(until, d + INTERVAL 1 DAY)) AS n FROM c)
SELECT sensor_id, day, count(*) FILTER (WHERE own) AS readings, sum(n)::INT AS covered_min, (sum(v * n) / sum(n))::DOUBLE AS mean_value
FROM m GROUP BY sensor_id, day
"""
