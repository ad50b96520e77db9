"""Downtime reports: stoppage classes, reasons, timing and per-machine gaps.

Stoppages are first reduced to (machine, reason) or (date) keys; reason and
machine labels join afterwards. Windows run over those small aggregates, or
are filtered to a top-n, which Catalyst turns into a per-task group limit
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orelytics.functions import pct, ratio, round_half, round_half_double, shape
from orelytics.functions.bands import band
from orelytics.functions.dates import date_of, iso_weekday
from orelytics.sources.tables import Warehouse

MINUTES = "decimal(20,0)"


def hours_of(minutes) -> F.Column:
    """Minutes to exact decimal hours."""
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    return m.cast(MINUTES) / 60


def stoppage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per machine: all, planned and unplanned stoppages (a NULL planned flag
    counts only in the total)."""
    wh = Warehouse(spark, base_dir)
    out = wh.fact_downtime.groupBy("equipment_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_planned") == F.lit(True)).alias("planned"),
        F.count_if(F.col("is_planned") == F.lit(False)).alias("unplanned"))
    return shape(out, "equipment_id bigint, total bigint, planned bigint, unplanned bigint")


STOPPAGE_COUNTS_SQL = """
SELECT equipment_id, count(*) AS total, count(*) FILTER (WHERE is_planned) AS planned,
       count(*) FILTER (WHERE NOT is_planned) AS unplanned
FROM fact_downtime GROUP BY equipment_id
"""


def machine_reasons(spark: SparkSession, base_dir: str, date_from: int = 20240301,
                    date_to: int = 20240331) -> DataFrame:
    """Per machine name: its distinct reasons sorted and joined by '; ',
    minutes and incidents."""
    wh = Warehouse(spark, base_dir)
    keys = (wh.facts_in_range("fact_downtime", date_from, date_to).groupBy("equipment_id", "reason_id")
            .agg(F.sum("duration_min").alias("minutes"), F.count(F.lit(1)).alias("incidents")))
    joined = (keys.join(wh.dim_equipment.select("equipment_id", "equipment_name"), "equipment_id")
              .join(wh.dim_downtime_reason.select("reason_id", "reason_name"), "reason_id"))
    out = joined.groupBy("equipment_name").agg(
        F.array_join(F.array_sort(F.collect_set("reason_name")), "; ").alias("reasons"),
        F.sum("minutes").alias("minutes"), F.sum("incidents").alias("incidents"))
    return shape(out, "equipment_name string, reasons string, minutes bigint, incidents bigint")


MACHINE_REASONS_SQL = """
SELECT e.equipment_name, string_agg(DISTINCT r.reason_name, '; ' ORDER BY r.reason_name COLLATE C) AS reasons,
       sum(d.duration_min)::BIGINT AS minutes, count(*) AS incidents
FROM fact_downtime d JOIN dim_equipment e ON e.equipment_id = d.equipment_id
JOIN dim_downtime_reason r ON r.reason_id = d.reason_id
WHERE d.date_id BETWEEN 20240301 AND 20240331
GROUP BY e.equipment_name
"""


def weekday_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stoppages and mean minutes by ISO weekday (1 Monday .. 7 Sunday)."""
    wh = Warehouse(spark, base_dir)
    per_day = wh.fact_downtime.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("duration_min").alias("m"), F.count("duration_min").alias("k"))
    out = (per_day.groupBy(iso_weekday(date_of("date_id")).alias("weekday"))
           .agg(F.sum("n").alias("stoppages"), F.sum("m").alias("m"), F.sum("k").alias("k"))
           .withColumn("avg_min", round_half_double(ratio(F.col("m").cast(MINUTES), F.col("k").cast(MINUTES)), 2)))
    return shape(out, "weekday int, stoppages bigint, avg_min double")


WEEKDAY_PROFILE_SQL = """
SELECT isodow(strptime(date_id::VARCHAR, '%Y%m%d')) AS weekday, count(*) AS stoppages,
       round(avg(duration_min)::DECIMAL(38,12), 2)::DOUBLE AS avg_min
FROM fact_downtime GROUP BY 1
"""


def hourly_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stoppage starts per hour bucket of ``start_time``."""
    wh = Warehouse(spark, base_dir)
    start = F.col("start_time")  # has no time zone, so the bucket is built from its parts
    hour = F.make_timestamp_ntz(F.year(start), F.month(start), F.day(start), F.hour(start), F.lit(0), F.lit(0))
    out = (wh.fact_downtime.groupBy(hour.alias("bucket"))
           .agg(F.count(F.lit(1)).alias("stoppages")))
    return shape(out, "bucket timestamp_ntz, stoppages bigint")


HOURLY_STARTS_SQL = """
SELECT date_trunc('hour', start_time) AS bucket, count(*) AS stoppages FROM fact_downtime GROUP BY 1
"""


def busiest_start_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hour of day with most stoppage starts; the earliest hour on a tie."""
    wh = Warehouse(spark, base_dir)
    out = (wh.fact_downtime.groupBy(F.hour("start_time").alias("hour"))
           .agg(F.count(F.lit(1)).alias("stoppages"))
           .orderBy(F.col("stoppages").desc(), F.col("hour").asc()).limit(1))
    return shape(out, "hour int, stoppages bigint")


BUSIEST_START_HOUR_SQL = """
SELECT hour(start_time) AS hour, count(*) AS stoppages FROM fact_downtime
GROUP BY 1 ORDER BY stoppages DESC, hour LIMIT 1
"""


def downtime_class(minutes) -> F.Column:
    """<15 micro, <=60 short, <=240 medium, <=480 long, else (and NULL) critical."""
    m = F.col(minutes) if isinstance(minutes, str) else minutes
    return band(m, [(lambda v: v < 15, "micro"), (lambda v: v <= 60, "short"),
                    (lambda v: v <= 240, "medium"), (lambda v: v <= 480, "long")], "critical")


def downtime_classes(spark: SparkSession, base_dir: str, date_from: int = 20240101,
                     date_to: int = 20240131) -> DataFrame:
    """Per duration class: incidents, mean minutes and share of all stoppages."""
    wh = Warehouse(spark, base_dir)
    per_class = (wh.facts_in_range("fact_downtime", date_from, date_to)
                 .groupBy(downtime_class("duration_min").alias("downtime_class"))
                 .agg(F.count(F.lit(1)).alias("incidents"), F.sum("duration_min").alias("m"),
                      F.count("duration_min").alias("k")))
    total = F.sum("incidents").over(W.partitionBy())
    out = per_class.select(
        "downtime_class", "incidents",
        round_half(ratio(F.col("m").cast(MINUTES), F.col("k").cast(MINUTES)), 1).alias("avg_min"),
        pct("incidents", total, 1).alias("pct"))
    return shape(out, "downtime_class string, incidents bigint, avg_min decimal(10,1), pct decimal(4,1)")


DOWNTIME_CLASSES_SQL = """
WITH c AS (SELECT CASE WHEN duration_min < 15 THEN 'micro' WHEN duration_min <= 60 THEN 'short'
                       WHEN duration_min <= 240 THEN 'medium' WHEN duration_min <= 480 THEN 'long'
                       ELSE 'critical' END AS downtime_class, duration_min
           FROM fact_downtime WHERE date_id BETWEEN 20240101 AND 20240131)
SELECT downtime_class, count(*) AS incidents, round(avg(duration_min)::DECIMAL(38,12), 1) AS avg_min,
       round((100.0 * count(*) / sum(count(*)) OVER ())::DECIMAL(38,12), 1) AS pct
FROM c GROUP BY 1
"""


def length_bands(spark: SparkSession, base_dir: str, date_from: int = 20240301,
                 date_to: int = 20240331) -> DataFrame:
    """Stoppages by length (NULL minutes as 0): >480 critical, >120 long,
    >30 medium, else short, with incidents, hours and share of minutes."""
    wh = Warehouse(spark, base_dir)
    m = F.coalesce(F.col("duration_min"), F.lit(0))
    per_band = (wh.facts_in_range("fact_downtime", date_from, date_to)
                .groupBy(band(m, [(lambda v: v > 480, "critical"), (lambda v: v > 120, "long"),
                                  (lambda v: v > 30, "medium")], "short").alias("band"))
                .agg(F.count(F.lit(1)).alias("incidents"), F.sum(m).alias("minutes")))
    total = F.sum("minutes").over(W.partitionBy())
    out = per_band.select("band", "incidents", round_half(hours_of("minutes"), 1).alias("hours"),
                          pct("minutes", F.when(total != 0, total), 1).alias("pct_minutes"))
    return shape(out, "band string, incidents bigint, hours decimal(20,1), pct_minutes decimal(4,1)")


LENGTH_BANDS_SQL = """
WITH c AS (SELECT coalesce(duration_min, 0) AS m FROM fact_downtime WHERE date_id BETWEEN 20240301 AND 20240331),
b AS (SELECT CASE WHEN m > 480 THEN 'critical' WHEN m > 120 THEN 'long' WHEN m > 30 THEN 'medium' ELSE 'short' END AS band, m FROM c)
SELECT band, count(*) AS incidents, round(sum(m) / 60.0, 1) AS hours,
       round((100.0 * sum(m) / nullif(sum(sum(m)) OVER (), 0))::DECIMAL(38,12), 1) AS pct_minutes
FROM b GROUP BY band
"""


def reason_pareto(spark: SparkSession, base_dir: str, date_from: int = 20240101,
                  date_to: int = 20240630) -> DataFrame:
    """Pareto of downtime reasons: hours, share, cumulative share over all
    reasons with at least these hours (ties share one value), class A (<=80),
    B (<=95) or C from the unrounded cumulative share."""
    wh = Warehouse(spark, base_dir)
    per_reason = (wh.facts_in_range("fact_downtime", date_from, date_to).groupBy("reason_id")
                  .agg(F.sum("duration_min").alias("minutes"))
                  .join(wh.dim_downtime_reason.select("reason_id", "reason_name"), "reason_id")
                  .groupBy("reason_name").agg(F.sum("minutes").alias("minutes")))
    # The reason list is a fixed dimension, so these windows see at most a few rows.
    total = F.sum("minutes").over(W.partitionBy())
    running = F.sum("minutes").over(W.orderBy(F.col("minutes").desc())
                                    .rangeBetween(W.unboundedPreceding, W.currentRow))
    share = ratio(F.col("minutes").cast("decimal(38,10)") * 100, total)
    cum = ratio(running.cast("decimal(38,10)") * 100, total)
    out = per_reason.select(
        "reason_name", (F.col("minutes") / 60.0).alias("hours"),
        round_half(share, 1).alias("share"), round_half(cum, 1).alias("cum_share"),
        F.when(cum <= 80, "A").when(cum <= 95, "B").otherwise("C").alias("pareto_class"))
    return shape(out, "reason_name string, hours double, share decimal(4,1), cum_share decimal(4,1), "
                      "pareto_class string")


REASON_PARETO_SQL = """
WITH r AS (SELECT rr.reason_name, sum(d.duration_min) AS minutes
           FROM fact_downtime d JOIN dim_downtime_reason rr ON rr.reason_id = d.reason_id
           WHERE d.date_id BETWEEN 20240101 AND 20240630 GROUP BY 1),
s AS (SELECT reason_name, minutes, 100.0 * minutes / sum(minutes) OVER () AS share,
             100.0 * sum(minutes) OVER (ORDER BY minutes DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
               / sum(minutes) OVER () AS cum
      FROM r)
SELECT reason_name, minutes / 60.0 AS hours, round(share::DECIMAL(38,12), 1) AS share,
       round(cum::DECIMAL(38,12), 1) AS cum_share,
       CASE WHEN cum <= 80 THEN 'A' WHEN cum <= 95 THEN 'B' ELSE 'C' END AS pareto_class
FROM s
"""


def threshold_day(spark: SparkSession, base_dir: str, date_from: int = 20250101, date_to: int = 20250131,
                  hours: int = 500) -> DataFrame:
    """The first day on which cumulative downtime reaches ``hours``."""
    wh = Warehouse(spark, base_dir)
    daily = (wh.facts_in_range("fact_downtime", date_from, date_to).groupBy("date_id")
             .agg(F.sum("duration_min").alias("minutes")))
    # One row per calendar day of the range: a bounded window.
    running = daily.withColumn("cum", F.sum("minutes").over(
        W.orderBy("date_id").rowsBetween(W.unboundedPreceding, W.currentRow)))
    hit = running.where(F.col("cum") >= hours * 60).agg(F.min_by(F.struct("date_id", "cum"), "date_id").alias("h"))
    out = hit.select(F.col("h.date_id").alias("threshold_day"),
                     (F.col("h.cum") / 60.0).alias("cumulative_hours"),
                     F.col("h").isNotNull().alias("reached"))
    return shape(out, "threshold_day int, cumulative_hours double, reached boolean")


THRESHOLD_DAY_SQL = """
WITH d AS (SELECT date_id, sum(duration_min) AS minutes FROM fact_downtime
           WHERE date_id BETWEEN 20250101 AND 20250131 GROUP BY date_id),
c AS (SELECT date_id, sum(minutes) OVER (ORDER BY date_id) AS cum FROM d)
SELECT (SELECT min(date_id) FROM c WHERE cum >= 30000) AS threshold_day,
       (SELECT cum / 60.0 FROM c WHERE cum >= 30000 ORDER BY date_id LIMIT 1) AS cumulative_hours,
       EXISTS (SELECT 1 FROM c WHERE cum >= 30000) AS reached
"""


def longest_unplanned(spark: SparkSession, base_dir: str, date_from: int = 20240101, date_to: int = 20240331,
                      n: int = 5) -> DataFrame:
    """The ``n`` longest unplanned stoppages of each active mine (mine of
    the machine), with hours at 1 dp."""
    wh = Warehouse(spark, base_dir)
    active = wh.dim_mine.where(F.col("status") == "active").select("mine_id", "mine_name")
    machines = wh.dim_equipment.select("equipment_id", "equipment_name", "mine_id")
    rows = (wh.facts_in_range("fact_downtime", date_from, date_to)
            .where((F.col("is_planned") == F.lit(False)) & F.col("duration_min").isNotNull())
            .select("downtime_id", "equipment_id", "duration_min")
            .join(machines, "equipment_id").join(active, "mine_id"))
    w = W.partitionBy("mine_name").orderBy(F.col("duration_min").desc(), "downtime_id")
    out = (rows.withColumn("rank_in_mine", F.row_number().over(w)).where(F.col("rank_in_mine") <= n)
           .withColumn("hours", round_half(hours_of("duration_min"), 1)))
    return shape(out, "mine_name string, rank_in_mine int, downtime_id bigint, equipment_name string, "
                      "duration_min int, hours decimal(8,1)")


LONGEST_UNPLANNED_SQL = """
SELECT mine_name, rank_in_mine, downtime_id, equipment_name, duration_min, hours FROM (
  SELECT m.mine_name, row_number() OVER (PARTITION BY m.mine_name ORDER BY d.duration_min DESC, d.downtime_id) AS rank_in_mine,
         d.downtime_id, e.equipment_name, d.duration_min, round(d.duration_min / 60.0, 1)::DECIMAL(8,1) AS hours
  FROM fact_downtime d JOIN dim_equipment e ON e.equipment_id = d.equipment_id
  JOIN dim_mine m ON m.mine_id = e.mine_id
  WHERE d.date_id BETWEEN 20240101 AND 20240331 AND d.is_planned = false AND d.duration_min IS NOT NULL
    AND m.status = 'active')
WHERE rank_in_mine <= 5
"""


def top_reason_crosstab(spark: SparkSession, base_dir: str, date_from: int = 20240101, date_to: int = 20240331,
                        k: int = 5) -> DataFrame:
    """Stoppage hours by machine name for the ``k`` reasons with most hours,
    as columns r1..rk; machines with only other reasons keep all NULLs."""
    wh = Warehouse(spark, base_dir)
    keys = (wh.facts_in_range("fact_downtime", date_from, date_to).groupBy("equipment_id", "reason_id")
            .agg(F.sum("duration_min").alias("minutes"))
            .join(wh.dim_equipment.select("equipment_id", "equipment_name"), "equipment_id")
            .join(wh.dim_downtime_reason.select("reason_id"), "reason_id"))
    # Reasons are a fixed dimension: the ranking window sees a handful of rows.
    ranks = (keys.groupBy("reason_id").agg(F.sum("minutes").alias("total"))
             .withColumn("rank", F.row_number().over(W.orderBy(F.col("total").desc_nulls_last(), "reason_id")))
             .where(F.col("rank") <= k).select("reason_id", "rank"))
    ranked = keys.join(F.broadcast(ranks), "reason_id", "left")
    out = (ranked.groupBy("equipment_name").pivot("rank", list(range(1, k + 1)))
           .agg(F.sum("minutes")))
    out = out.select("equipment_name", *[
        round_half_double(hours_of(F.col(str(i))), 1).alias(f"r{i}") for i in range(1, k + 1)])
    return shape(out, "equipment_name string, " + ", ".join(f"r{i} double" for i in range(1, k + 1)))


TOP_REASON_CROSSTAB_SQL = """
WITH j AS (SELECT e.equipment_name, d.reason_id, d.duration_min
           FROM fact_downtime d JOIN dim_equipment e ON e.equipment_id = d.equipment_id
           JOIN dim_downtime_reason r ON r.reason_id = d.reason_id
           WHERE d.date_id BETWEEN 20240101 AND 20240331),
rk AS (SELECT reason_id, row_number() OVER (ORDER BY sum(duration_min) DESC NULLS LAST, reason_id) AS rnk
       FROM j GROUP BY reason_id)
SELECT j.equipment_name,
       round((sum(duration_min) FILTER (WHERE rnk = 1) / 60.0)::DECIMAL(38,12), 1)::DOUBLE AS r1,
       round((sum(duration_min) FILTER (WHERE rnk = 2) / 60.0)::DECIMAL(38,12), 1)::DOUBLE AS r2,
       round((sum(duration_min) FILTER (WHERE rnk = 3) / 60.0)::DECIMAL(38,12), 1)::DOUBLE AS r3,
       round((sum(duration_min) FILTER (WHERE rnk = 4) / 60.0)::DECIMAL(38,12), 1)::DOUBLE AS r4,
       round((sum(duration_min) FILTER (WHERE rnk = 5) / 60.0)::DECIMAL(38,12), 1)::DOUBLE AS r5
FROM j JOIN rk ON rk.reason_id = j.reason_id GROUP BY j.equipment_name
"""


def machine_downtime_report(spark: SparkSession, base_dir: str, machine: int = 1, date_from: int = 20240101,
                            date_to: int = 20240331) -> DataFrame:
    """Stoppages of one machine with reason, category and hours; also
    registered as the SQL table function ``equipment_downtime_report``."""
    wh = Warehouse(spark, base_dir)
    out = (wh.facts_in_range("fact_downtime", date_from, date_to).where(F.col("equipment_id") == machine)
           .join(wh.dim_downtime_reason.select("reason_id", "reason_name", "category"), "reason_id")
           .withColumn("hours", round_half(hours_of("duration_min"), 1)))
    return shape(out, "downtime_id bigint, date_id int, reason_name string, category string, duration_min int, "
                      "hours decimal(8,1), is_planned boolean, comment string")


MACHINE_DOWNTIME_REPORT_SQL = """
SELECT d.downtime_id, d.date_id, r.reason_name, r.category, d.duration_min,
       round(d.duration_min / 60.0, 1)::DECIMAL(8,1) AS hours, d.is_planned, d.comment
FROM fact_downtime d JOIN dim_downtime_reason r ON r.reason_id = d.reason_id
WHERE d.equipment_id = 1 AND d.date_id BETWEEN 20240101 AND 20240331
"""


def register_downtime_report_function(spark: SparkSession) -> None:
    """SQL table function over the ``fact_downtime`` and
    ``dim_downtime_reason`` views: ``equipment_downtime_report(machine, from, to)``."""
    spark.sql("""
        CREATE OR REPLACE TEMPORARY FUNCTION equipment_downtime_report(machine BIGINT, date_from INT, date_to INT)
        RETURNS TABLE (downtime_id BIGINT, date_id INT, reason_name STRING, category STRING,
                       duration_min INT, hours DECIMAL(8,1), is_planned BOOLEAN, comment STRING)
        RETURN SELECT d.downtime_id, d.date_id, r.reason_name, r.category, d.duration_min,
                      CAST(round(CAST(d.duration_min AS DECIMAL(20,0)) / 60, 1) AS DECIMAL(8,1)),
                      d.is_planned, d.comment
               FROM fact_downtime d JOIN dim_downtime_reason r ON r.reason_id = d.reason_id
               WHERE d.equipment_id = machine AND d.date_id BETWEEN date_from AND date_to
    """)


def unplanned_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unplanned stoppage: the machine's previous and next stoppage
    dates, days since the previous, and the machine's mean gap.

    The per-machine window runs over machine-days, not stoppages, so its
    partitions are bounded by the calendar even for a machine holding most
    rows. Within a day, neighbours share the day's date. The mean of the
    non-null gaps telescopes to ``(last day - first day) / (stoppages - 1)``,
    a grouped aggregate.
    """
    wh = Warehouse(spark, base_dir)
    rows = (wh.fact_downtime.where(F.col("is_planned") == F.lit(False))
            .select("downtime_id", "equipment_id", "date_id", date_of("date_id").alias("day")))
    days = rows.groupBy("equipment_id", "date_id").agg(F.count(F.lit(1)).alias("n"), F.first("day").alias("d"))
    by_day = W.partitionBy("equipment_id").orderBy("date_id")
    days = days.select("equipment_id", "date_id", "n", F.lag("d").over(by_day).alias("prev_day"),
                       F.lead("d").over(by_day).alias("next_day"))
    machines = rows.groupBy("equipment_id").agg(
        F.try_divide(F.datediff(F.max("day"), F.min("day")).cast("double"),
                     (F.count(F.lit(1)) - 1).cast("double")).alias("avg_gap"))
    pos = F.row_number().over(W.partitionBy("equipment_id", "date_id").orderBy("downtime_id"))
    out = (rows.withColumn("pos", pos).join(days, ["equipment_id", "date_id"]).join(machines, "equipment_id")
           .withColumn("prev_date", F.when(F.col("pos") > 1, F.col("day")).otherwise(F.col("prev_day")))
           .withColumn("next_date", F.when(F.col("pos") < F.col("n"), F.col("day")).otherwise(F.col("next_day")))
           .withColumn("gap_days", F.datediff("day", "prev_date")))
    return shape(out, "downtime_id bigint, equipment_id bigint, day date, prev_date date, next_date date, "
                      "gap_days int, avg_gap double")


UNPLANNED_GAPS_SQL = """
WITH r AS (SELECT downtime_id, equipment_id, strptime(date_id::VARCHAR, '%Y%m%d')::DATE AS day, date_id
           FROM fact_downtime WHERE is_planned = false),
g AS (SELECT downtime_id, equipment_id, day,
             lag(day) OVER (PARTITION BY equipment_id ORDER BY date_id, downtime_id) AS prev_date,
             lead(day) OVER (PARTITION BY equipment_id ORDER BY date_id, downtime_id) AS next_date
      FROM r)
SELECT downtime_id, equipment_id, day, prev_date, next_date, (day - prev_date)::INT AS gap_days,
       avg((day - prev_date)::INT) OVER (PARTITION BY equipment_id) AS avg_gap
FROM g
"""


def machine_reliability(spark: SparkSession, base_dir: str, date_from: int = 20240101,
                        date_to: int = 20241231) -> DataFrame:
    """Reliability per machine and month: operating hours from production,
    failures (unplanned stoppages) and their repair hours, mean time between
    failures (operating hours per failure), mean time to repair (repair hours
    per failure) and availability ``100 * operating / (operating + repair)``.

    Each fact is reduced to (machine, month) before the two meet in one full
    outer join, so machines that only worked or only broke down keep a row.
    Ratios are NULL without failures (or without any hours); MTBF and MTTR are
    rounded to 2 decimals and availability to 1, half away from zero.
    """
    wh = Warehouse(spark, base_dir)
    month = (F.col("date_id") / 100).cast("int").alias("month")
    worked = (wh.facts_in_range("fact_production", date_from, date_to)
              .groupBy("equipment_id", month).agg(F.sum("operating_hours").alias("operating_hours")))
    failed = (wh.facts_in_range("fact_downtime", date_from, date_to).where(F.col("is_planned") == F.lit(False))
              .groupBy("equipment_id", month)
              .agg(F.count(F.lit(1)).alias("failures"), F.sum("duration_min").alias("repair_min")))
    both = worked.join(failed, ["equipment_id", "month"], "full")
    hours = F.coalesce(F.col("operating_hours"), F.lit(0).cast("decimal(22,2)"))
    repair = F.coalesce(hours_of("repair_min"), F.lit(0))
    failures = F.coalesce(F.col("failures"), F.lit(0))
    out = both.select(
        "equipment_id", "month", hours.alias("operating_hours"), failures.alias("failures"),
        round_half_double(repair, 2).alias("repair_hours"),
        round_half_double(ratio(hours, F.nullif(failures, F.lit(0))), 2).alias("mtbf_hours"),
        round_half_double(ratio(repair, F.nullif(failures, F.lit(0))), 2).alias("mttr_hours"),
        pct(hours, hours + repair).cast("double").alias("availability_pct"))
    return shape(out, "equipment_id bigint, month int, operating_hours decimal(22,2), failures bigint, "
                      "repair_hours double, mtbf_hours double, mttr_hours double, availability_pct double")


MACHINE_RELIABILITY_SQL = """
WITH w AS (SELECT equipment_id, date_id // 100 AS month, sum(operating_hours) AS h FROM fact_production
           WHERE date_id BETWEEN 20240101 AND 20241231 GROUP BY 1, 2),
f AS (SELECT equipment_id, date_id // 100 AS month, count(*) AS n, sum(duration_min) AS m FROM fact_downtime
      WHERE date_id BETWEEN 20240101 AND 20241231 AND is_planned = false GROUP BY 1, 2),
j AS (SELECT coalesce(w.equipment_id, f.equipment_id) AS equipment_id, coalesce(w.month, f.month)::INT AS month,
             coalesce(w.h, 0) AS h, coalesce(f.n, 0) AS n, coalesce(f.m, 0) / 60 AS r
      FROM w FULL JOIN f ON f.equipment_id = w.equipment_id AND f.month = w.month)
SELECT equipment_id, month, h AS operating_hours, n AS failures, round(r::DECIMAL(38,12), 2)::DOUBLE AS repair_hours,
       round((h / nullif(n, 0))::DECIMAL(38,12), 2)::DOUBLE AS mtbf_hours,
       round((r / nullif(n, 0))::DECIMAL(38,12), 2)::DOUBLE AS mttr_hours,
       round((100 * h / nullif(h + r, 0))::DECIMAL(38,12), 1)::DOUBLE AS availability_pct
FROM j
"""
