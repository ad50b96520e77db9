"""Machine time and tons lost to stoppages, and the alarms that announce them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orelytics.functions import shape
from orelytics.operators.intervals import join_stretches, latest_before, minutes_between, split_at_midnight
from orelytics.sources.tables import Warehouse


def reading_time(date_id: str = "date_id", time_id: str = "time_id") -> Column:
    """When a reading was taken: 20240315 and 905 are 2024-03-15 09:05."""
    date, time = F.col(date_id), F.col(time_id)
    return F.make_timestamp_ntz(F.floor(date / 10000).cast("int"), F.floor(date / 100).cast("int") % 100, date % 100,
                                F.floor(time / 100).cast("int"), time % 100, F.lit(0))


def stopped_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per machine and calendar day: minutes stopped, stoppages with time on
    that day, and the longest unbroken stretch.

    A stoppage without an end lasts ``duration_min``. Time that several
    stoppages of a machine share counts once, and stoppages that touch are one
    stretch. A stoppage over midnight counts on each of its days.
    """
    end = F.coalesce("end_time", F.timestamp_add("MINUTE", F.col("duration_min"), F.col("start_time")))
    stoppages = Warehouse(spark, base_dir).fact_downtime.select("equipment_id", "start_time", end.alias("end_time"), F.lit(1).alias("stoppages"))
    stretches = join_stretches(split_at_midnight(stoppages, "start_time", "end_time"), ["equipment_id", "day"], "start_time", "end_time",
                               {"stoppages": F.sum})
    minutes = minutes_between("start_time", "end_time")
    out = stretches.groupBy("equipment_id", "day").agg(F.sum(minutes).alias("stopped_min"), F.sum("stoppages").alias("stoppages"),
                                                       F.max(minutes).alias("longest_min"))
    return shape(out, "equipment_id bigint, day date, stopped_min double, stoppages bigint, longest_min double")


# Counts in each minute's own right: a stretch starts where the running number of open stoppages leaves 0.
STOPPED_TIME_SQL = """
WITH s AS (SELECT downtime_id, equipment_id, start_time, coalesce(end_time, start_time + to_minutes(duration_min)) AS end_time FROM fact_downtime),
p AS (SELECT equipment_id, downtime_id, d::DATE AS day, greatest(start_time, d) AS a, least(end_time, d + INTERVAL 1 DAY) AS b
      FROM (SELECT *, unnest(generate_series(date_trunc('day', start_time), end_time - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS d
            FROM s WHERE end_time > start_time)),
edge AS (SELECT equipment_id, day, t, sum(open) AS open FROM
           (SELECT equipment_id, day, a AS t, 1 AS open FROM p UNION ALL SELECT equipment_id, day, b, -1 FROM p) GROUP BY ALL),
run AS (SELECT *, sum(open) OVER (PARTITION BY equipment_id, day ORDER BY t) AS active FROM edge),
cut AS (SELECT *, coalesce(lag(active) OVER w, 0) AS before FROM run WINDOW w AS (PARTITION BY equipment_id, day ORDER BY t)),
stretch AS (SELECT equipment_id, day, t AS a, lead(t) OVER (PARTITION BY equipment_id, day ORDER BY t) AS b, active
            FROM cut WHERE (before = 0) <> (active = 0))
SELECT equipment_id, day, sum(epoch_us(b) - epoch_us(a)) / 60e6 AS stopped_min,
       (SELECT count(*) FROM p WHERE p.equipment_id = stretch.equipment_id AND p.day = stretch.day) AS stoppages,
       max(epoch_us(b) - epoch_us(a)) / 60e6 AS longest_min
FROM stretch WHERE active > 0 GROUP BY equipment_id, day
"""


def failure_warnings(spark: SparkSession, base_dir: str, window_hours: int = 24) -> DataFrame:
    """Per stoppage reason: failures (unplanned stoppages), how many of them an
    alarm on the same machine announced within ``window_hours`` before, and the
    mean lead of the latest such alarm."""
    wh = Warehouse(spark, base_dir)
    failures = wh.fact_downtime.where(~F.col("is_planned")).select("equipment_id", "reason_id", "start_time")
    alarms = wh.fact_telemetry.where("is_alarm").select("equipment_id", reading_time().alias("alarm_time"))
    warned = latest_before(failures, alarms, "equipment_id", "start_time", "alarm_time", window_hours * 60)
    counts = warned.groupBy("reason_id").agg(F.count(F.lit(1)).alias("failures"), F.count("alarm_time").alias("warned"),
                                             F.avg(minutes_between("alarm_time", "start_time")).alias("mean_lead_min"))
    out = (counts.join(wh.dim_downtime_reason.select("reason_id", "reason_name"), "reason_id", "left")
           .withColumn("warned_pct", F.col("warned") * 100 / F.col("failures")))
    return shape(out, "reason_id int, reason_name string, failures bigint, warned bigint, warned_pct double, mean_lead_min double")


FAILURE_WARNINGS_SQL = """
WITH a AS (SELECT DISTINCT equipment_id, strptime(date_id::VARCHAR || lpad(time_id::VARCHAR, 4, '0'), '%Y%m%d%H%M') AS rung
           FROM fact_telemetry WHERE is_alarm),
f AS (SELECT d.reason_id, d.start_time, a.rung FROM fact_downtime d
      ASOF LEFT JOIN a ON a.equipment_id = d.equipment_id AND d.start_time > a.rung WHERE NOT d.is_planned),
w AS (SELECT reason_id, CASE WHEN start_time - rung <= INTERVAL 24 HOURS THEN (epoch_us(start_time) - epoch_us(rung)) / 60e6 END AS lead_min FROM f)
SELECT w.reason_id, any_value(r.reason_name) AS reason_name, count(*) AS failures, count(lead_min) AS warned,
       100.0 * count(lead_min) / count(*) AS warned_pct, avg(lead_min) AS mean_lead_min
FROM w LEFT JOIN dim_downtime_reason r ON r.reason_id = w.reason_id GROUP BY w.reason_id
"""


def lost_tons(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tons lost to unplanned stoppages by mine and reason: a machine's usual
    tons per operating hour for each hour that it stood still."""
    wh = Warehouse(spark, base_dir)
    worked = wh.fact_production.where("tons_mined >= 0 AND operating_hours > 0").dropDuplicates(["production_id"])
    rates = worked.groupBy("equipment_id").agg((F.sum("tons_mined").cast("double") / F.sum("operating_hours").cast("double")).alias("rate"))
    stopped = (wh.fact_downtime.where(~F.col("is_planned")).groupBy("equipment_id", "reason_id")
               .agg(F.count(F.lit(1)).alias("stoppages"), (F.coalesce(F.sum("duration_min"), F.lit(0)) / 60).alias("hours")))
    lost = (stopped.join(wh.dim_equipment.select("equipment_id", "mine_id"), "equipment_id").join(rates, "equipment_id", "left")
            .groupBy("mine_id", "reason_id").agg(F.sum("stoppages").alias("stoppages"), F.sum("hours").alias("hours"),
                                                 F.coalesce(F.sum(F.col("hours") * F.col("rate")), F.lit(0)).alias("lost_tons")))
    of_mine = F.sum("lost_tons").over(W.partitionBy("mine_id"))  # a row per reason
    out = (lost.withColumn("lost_pct", F.when(of_mine != 0, F.col("lost_tons") * 100 / of_mine))
           .join(wh.dim_downtime_reason.select("reason_id", "reason_name"), "reason_id", "left"))
    return shape(out, "mine_id int, reason_id int, reason_name string, stoppages bigint, hours double, lost_tons double, lost_pct double")


LOST_TONS_SQL = """
WITH r AS (SELECT equipment_id, sum(tons_mined)::DOUBLE / sum(operating_hours)::DOUBLE AS rate
           FROM (SELECT DISTINCT production_id, equipment_id, tons_mined, operating_hours FROM fact_production WHERE tons_mined >= 0 AND operating_hours > 0)
           GROUP BY 1),
l AS (SELECT e.mine_id, d.reason_id, count(*) AS stoppages, coalesce(sum(d.duration_min), 0) / 60 AS hours,
             coalesce(sum(d.duration_min / 60 * r.rate), 0) AS lost_tons
      FROM fact_downtime d JOIN dim_equipment e ON e.equipment_id = d.equipment_id LEFT JOIN r ON r.equipment_id = d.equipment_id
      WHERE NOT d.is_planned GROUP BY 1, 2)
SELECT l.mine_id, l.reason_id, n.reason_name, l.stoppages, l.hours, l.lost_tons,
       100 * l.lost_tons / nullif(sum(l.lost_tons) OVER (PARTITION BY l.mine_id), 0) AS lost_pct
FROM l LEFT JOIN dim_downtime_reason n ON n.reason_id = l.reason_id
"""
