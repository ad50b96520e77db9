"""Everyday building blocks over the mining tables: scans, projections,
filters, joins, aggregates, windows, sorts and scalar functions.

Each function is a small, complete query a report author starts from. Scans
name their columns and push their predicates to Parquet; joins follow the
broadcast policy in :mod:`orelytics.operators.joins`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orelytics.functions import dec_mean, ratio, round_half, round_half_double, shape
from orelytics.functions.dates import as_date_id, date_of, date_id_of
from orelytics.operators.windows import ntile_of, rolling_rows, with_position
from orelytics.sources.calendar import date_spine
from orelytics.sources.sinks import append_rows, create_table, create_table_like
from orelytics.session import run_dir
from orelytics.sources.tables import Warehouse

# ---------------------------------------------------------------- scans and sources


def scan_table(spark: SparkSession, base_dir: str, day: int = 20240315) -> DataFrame:
    """One day's date, machine and tons: three columns read, the date
    predicate pushed into the Parquet scan."""
    wh = Warehouse(spark, base_dir)
    return wh.fact_production.where(F.col("date_id") == day).select("date_id", "equipment_id", "tons_mined")


SCAN_TABLE_SQL = "SELECT date_id, equipment_id, tons_mined FROM fact_production WHERE date_id = 20240315"


def shift_labels_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Literal rows as a relation (shift id and name) joined to production
    row counts per shift."""
    wh = Warehouse(spark, base_dir)
    shifts = spark.createDataFrame([(1, "morning"), (2, "day"), (3, "night")], "shift_id int, shift_name string")
    counts = wh.fact_production.groupBy("shift_id").agg(F.count(F.lit(1)).alias("records"))
    return shape(F.broadcast(shifts).join(counts, "shift_id", "left").fillna(0, ["records"]),
                 "shift_id int, shift_name string, records bigint")


SHIFT_LABELS_SOURCE_SQL = """
SELECT v.shift_id, v.shift_name, coalesce(c.records, 0) AS records
FROM (VALUES (1, 'morning'), (2, 'day'), (3, 'night')) v(shift_id, shift_name)
LEFT JOIN (SELECT shift_id, count(*) AS records FROM fact_production GROUP BY 1) c ON c.shift_id = v.shift_id
"""


def production_calendar(spark: SparkSession, base_dir: str, date_from="2024-01-01", date_to="2025-03-31") -> DataFrame:
    """A dense daily spine of the range with the production rows of each
    day, zero on idle days (real dates are stepped, so month ends roll over)."""
    wh = Warehouse(spark, base_dir)
    per_day = (wh.facts_in_range("fact_production", as_date_id(date_from), as_date_id(date_to))
               .groupBy("date_id").agg(F.count(F.lit(1)).alias("records")))
    spine = date_spine(spark, date_from, date_to).withColumn("date_id", date_id_of("day"))
    out = spine.join(F.broadcast(per_day), "date_id", "left").fillna(0, ["records"])
    return shape(out, "day date, date_id int, records bigint")


PRODUCTION_CALENDAR_SQL = """
SELECT d::DATE AS day, strftime(d, '%Y%m%d')::INT AS date_id, coalesce(c.records, 0) AS records
FROM generate_series(DATE '2024-01-01', DATE '2025-03-31', INTERVAL 1 DAY) g(d)
LEFT JOIN (SELECT date_id, count(*) AS records FROM fact_production GROUP BY 1) c ON c.date_id = strftime(d, '%Y%m%d')::INT
"""

DAILY_STAGING_SCHEMA = ("date_id int, equipment_id bigint, shift_id int, operator_id bigint, tons_mined decimal(12,2), "
                        "trips_count int, operating_hours decimal(12,2), fuel_consumed_l decimal(12,2), "
                        "loaded_at timestamp_ntz")


def typed_staging_table(spark: SparkSession, base_dir: str, day: int = 20240315,
                        target_dir: str | None = None) -> DataFrame:
    """Create the typed daily staging table and append one day's production
    by column name; the load time defaults to the load's clock when absent."""
    wh = Warehouse(spark, base_dir)
    path = target_dir or run_dir(spark, "staging_daily_production")
    create_table(spark, DAILY_STAGING_SCHEMA, path)
    rows = wh.fact_production.where(F.col("date_id") == day).select(
        "date_id", "equipment_id", "shift_id", "operator_id", "tons_mined", "trips_count", "operating_hours",
        "fuel_consumed_l")
    append_rows(rows, path, defaults={"loaded_at": F.current_timestamp()})
    return shape(spark.read.parquet(path), "date_id int, equipment_id bigint, shift_id int, operator_id bigint, "
                                           "tons_mined decimal(12,2)")


TYPED_STAGING_TABLE_SQL = """
SELECT date_id, equipment_id, shift_id, operator_id, tons_mined FROM fact_production WHERE date_id = 20240315
"""


def mixed_batches(spark: SparkSession, base_dir: str, day: int = 20240315, next_day: int = 20240316,
                  target_dir: str | None = None) -> DataFrame:
    """Append a day's production to a table that holds the day before. The new
    rows come in another column order, without operators and fuel (NULL) and
    without trips (0 by default)."""
    production = Warehouse(spark, base_dir).fact_production
    path = target_dir or run_dir(spark, "mixed_batches")
    columns = ["date_id", "equipment_id", "shift_id", "operator_id", "tons_mined", "trips_count", "fuel_consumed_l"]
    production.where(F.col("date_id") == day).select(*columns).write.mode("overwrite").parquet(path)
    append_rows(production.where(F.col("date_id") == next_day).select("tons_mined", "shift_id", "equipment_id", "date_id"), path,
                defaults={"trips_count": F.lit(0)})
    return spark.read.parquet(path)


MIXED_BATCHES_SQL = """
SELECT date_id, equipment_id, shift_id, operator_id, tons_mined, trips_count, fuel_consumed_l FROM fact_production WHERE date_id = 20240315
UNION ALL SELECT date_id, equipment_id, shift_id, NULL, tons_mined, 0, NULL FROM fact_production WHERE date_id = 20240316
"""


def telemetry_clone(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """An empty table with the telemetry schema, then one day's alarms appended."""
    wh = Warehouse(spark, base_dir)
    path = target_dir or run_dir(spark, "archive_telemetry")
    create_table_like(wh.fact_telemetry, path)
    append_rows(wh.fact_telemetry.where((F.col("date_id") == 20240315) & F.col("is_alarm")), path)
    return shape(spark.read.parquet(path), "telemetry_id bigint, sensor_id bigint, sensor_value decimal(10,2)")


TELEMETRY_CLONE_SQL = """
SELECT telemetry_id, sensor_id, sensor_value FROM fact_telemetry WHERE date_id = 20240315 AND is_alarm
"""

# ---------------------------------------------------------------- projections and filters


def project_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns, aliases, a literal and arithmetic: tons per trip of each row."""
    wh = Warehouse(spark, base_dir)
    out = wh.fact_production.select("production_id", F.col("tons_mined").alias("tons"), F.lit("t").alias("unit"),
                                    (F.col("tons_mined") - F.col("tons_transported")).alias("loss"),
                                    ratio("tons_mined", F.col("trips_count").cast("decimal(10,0)")).alias("per_trip"))
    return shape(out, "production_id bigint, tons decimal(12,2), unit string, loss decimal(13,2), per_trip double")


PROJECT_COLUMNS_SQL = """
SELECT production_id, tons_mined AS tons, 't' AS unit, tons_mined - tons_transported AS loss,
       (tons_mined / nullif(trips_count, 0))::DOUBLE AS per_trip FROM fact_production
"""


def filter_compare(spark: SparkSession, base_dir: str, mine: int = 1, shaft: int = 1, month: int = 202403) -> DataFrame:
    """Mine, shaft and month filter under three-valued logic (a NULL
    comparison keeps nothing)."""
    wh = Warehouse(spark, base_dir)
    out = wh.fact_production.where((F.col("mine_id") == mine) & (F.col("shaft_id") == shaft)
                                   & F.col("date_id").between(month * 100 + 1, month * 100 + 31)
                                   & ((F.col("tons_mined") > 100) | (F.col("fuel_consumed_l") < 50)))
    return shape(out, "production_id bigint, date_id int, equipment_id bigint, tons_mined decimal(12,2)")


FILTER_COMPARE_SQL = """
SELECT production_id, date_id, equipment_id, tons_mined FROM fact_production
WHERE mine_id = 1 AND shaft_id = 1 AND date_id BETWEEN 20240301 AND 20240331 AND (tons_mined > 100 OR fuel_consumed_l < 50)
"""


def filter_between(spark: SparkSession, base_dir: str, lo: int = 55, hi: int = 65) -> DataFrame:
    """Samples inside and outside an inclusive Fe range (NULL is neither)."""
    wh = Warehouse(spark, base_dir)
    fe = F.col("fe_content")
    return shape(wh.fact_ore_quality.agg(F.count_if(fe.between(lo, hi)).alias("inside"),
                                         F.count_if(~fe.between(lo, hi)).alias("outside")),
                 "inside bigint, outside bigint")


FILTER_BETWEEN_SQL = """
SELECT count(*) FILTER (WHERE fe_content BETWEEN 55 AND 65) AS inside,
       count(*) FILTER (WHERE NOT (fe_content BETWEEN 55 AND 65)) AS outside FROM fact_ore_quality
"""


def filter_in_list(spark: SparkSession, base_dir: str, reasons=(2, 3, 9)) -> DataFrame:
    """Stoppages whose reason is in a literal list."""
    wh = Warehouse(spark, base_dir)
    return shape(wh.fact_downtime.where(F.col("reason_id").isin(list(reasons))),
                 "downtime_id bigint, reason_id int, duration_min int")


FILTER_IN_LIST_SQL = "SELECT downtime_id, reason_id, duration_min FROM fact_downtime WHERE reason_id IN (2, 3, 9)"


def filter_null(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stoppages with and without an end time and a comment."""
    wh = Warehouse(spark, base_dir)
    d = wh.fact_downtime
    return shape(d.agg(F.count_if(F.col("end_time").isNull()).alias("open"),
                       F.count_if(F.col("end_time").isNotNull()).alias("closed"),
                       F.count_if(F.col("comment").isNotNull()).alias("commented")),
                 "open bigint, closed bigint, commented bigint")


FILTER_NULL_SQL = """
SELECT count(*) FILTER (WHERE end_time IS NULL) AS open, count(*) FILTER (WHERE end_time IS NOT NULL) AS closed,
       count(*) FILTER (WHERE comment IS NOT NULL) AS commented FROM fact_downtime
"""


def case_searched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stoppage kind (first true branch wins): open, planned, unplanned or
    unknown, counted."""
    wh = Warehouse(spark, base_dir)
    kind = (F.when(F.col("end_time").isNull(), "open").when(F.col("is_planned"), "planned")
            .when(~F.col("is_planned"), "unplanned").otherwise("unknown"))
    return shape(wh.fact_downtime.groupBy(kind.alias("kind")).agg(F.count(F.lit(1)).alias("stoppages")),
                 "kind string, stoppages bigint")


CASE_SEARCHED_SQL = """
SELECT CASE WHEN end_time IS NULL THEN 'open' WHEN is_planned THEN 'planned' WHEN NOT is_planned THEN 'unplanned'
            ELSE 'unknown' END AS kind, count(*) AS stoppages FROM fact_downtime GROUP BY 1
"""


def select_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (mine, shift) pairs that produced."""
    wh = Warehouse(spark, base_dir)
    return shape(wh.fact_production.select("mine_id", "shift_id").distinct(), "mine_id int, shift_id int")


SELECT_DISTINCT_SQL = "SELECT DISTINCT mine_id, shift_id FROM fact_production"

# ---------------------------------------------------------------- joins


def join_star(spark: SparkSession, base_dir: str, date_from: int = 20240301, date_to: int = 20240331) -> DataFrame:
    """Production joined to machine, mine and grade dimensions (inner),
    aggregated by mine, machine type and grade."""
    wh = Warehouse(spark, base_dir)
    keys = (wh.facts_in_range("fact_production", date_from, date_to)
            .groupBy("mine_id", "equipment_id", "ore_grade_id").agg(F.sum("tons_mined").alias("tons")))
    out = (keys.join(wh.dim_equipment.select("equipment_id", "type_name"), "equipment_id")
           .join(wh.dim_mine.select("mine_id", "mine_name"), "mine_id")
           .join(wh.dim_ore_grade.select("ore_grade_id", "grade_name"), "ore_grade_id")
           .groupBy("mine_name", "type_name", "grade_name").agg(F.sum("tons").alias("tons")))
    return shape(out, "mine_name string, type_name string, grade_name string, tons decimal(22,2)")


JOIN_STAR_SQL = """
SELECT m.mine_name, e.type_name, g.grade_name, sum(p.tons_mined) AS tons FROM fact_production p
JOIN dim_equipment e ON e.equipment_id = p.equipment_id JOIN dim_mine m ON m.mine_id = p.mine_id
JOIN dim_ore_grade g ON g.ore_grade_id = p.ore_grade_id WHERE p.date_id BETWEEN 20240301 AND 20240331 GROUP BY 1, 2, 3
"""


def join_left(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensors with their machine and its mine (chained left joins; unknown
    machines keep NULLs)."""
    wh = Warehouse(spark, base_dir)
    out = (wh.dim_sensor.join(wh.dim_equipment.select("equipment_id", "equipment_name", "mine_id"), "equipment_id", "left")
           .join(wh.dim_mine.select("mine_id", "mine_name"), "mine_id", "left"))
    return shape(out, "sensor_id bigint, sensor_code string, equipment_name string, mine_name string")


JOIN_LEFT_SQL = """
SELECT s.sensor_id, s.sensor_code, e.equipment_name, m.mine_name FROM dim_sensor s
LEFT JOIN dim_equipment e ON e.equipment_id = s.equipment_id LEFT JOIN dim_mine m ON m.mine_id = e.mine_id
"""


def join_global_aggregate(spark: SparkSession, base_dir: str, day: int = 20240315) -> DataFrame:
    """Every row of a day beside the day's mean tons (a global aggregate
    attached as a scalar subquery rather than a cross join)."""
    wh = Warehouse(spark, base_dir)
    rows = wh.fact_production.where(F.col("date_id") == day)
    mean = rows.agg(dec_mean("tons_mined")).scalar()
    out = rows.select("production_id", "tons_mined", round_half_double(mean, 2).alias("day_mean"),
                      round_half_double(F.col("tons_mined") - mean, 2).alias("diff"))
    return shape(out, "production_id bigint, tons_mined decimal(12,2), day_mean double, diff double")


JOIN_GLOBAL_AGGREGATE_SQL = """
SELECT production_id, tons_mined, round(a::DECIMAL(38,12), 2)::DOUBLE AS day_mean,
       round((tons_mined - a)::DECIMAL(38,12), 2)::DOUBLE AS diff
FROM fact_production, (SELECT avg(tons_mined) AS a FROM fact_production WHERE date_id = 20240315) g WHERE date_id = 20240315
"""


def lateral_machine_summary(spark: SparkSession, base_dir: str, mine: int = 1, date_from: int = 20240101,
                            date_to: int = 20240331) -> DataFrame:
    """A per-machine table function applied to every machine of a mine: one
    grouped aggregate joined to the machines (machines without rows give none)."""
    wh = Warehouse(spark, base_dir)
    machines = wh.dim_equipment.where(F.col("mine_id") == mine).select("equipment_id", "equipment_name")
    per = (wh.facts_in_range("fact_production", date_from, date_to).groupBy("equipment_id", "date_id")
           .agg(F.sum("tons_mined").alias("tons")))
    return shape(machines.join(per, "equipment_id"), "equipment_name string, date_id int, tons decimal(22,2)")


LATERAL_MACHINE_SUMMARY_SQL = """
SELECT e.equipment_name, p.date_id, sum(p.tons_mined) AS tons FROM dim_equipment e
JOIN fact_production p ON p.equipment_id = e.equipment_id
WHERE e.mine_id = 1 AND p.date_id BETWEEN 20240101 AND 20240331 GROUP BY e.equipment_id, e.equipment_name, p.date_id
"""

# ---------------------------------------------------------------- aggregates


def agg_global(spark: SparkSession, base_dir: str, date_from: int = 20250101, date_to: int = 20250131) -> DataFrame:
    """Count, sum, mean, min and max of a range; one row even when empty."""
    wh = Warehouse(spark, base_dir)
    t = F.col("tons_mined")
    out = wh.facts_in_range("fact_production", date_from, date_to).agg(
        F.count(F.lit(1)).alias("records"), F.sum(t).alias("tons"), round_half(dec_mean(t), 2).alias("avg_tons"),
        F.min(t).alias("min_tons"), F.max(t).alias("max_tons"))
    return shape(out, "records bigint, tons decimal(22,2), avg_tons decimal(16,2), min_tons decimal(12,2), "
                      "max_tons decimal(12,2)")


AGG_GLOBAL_SQL = """
SELECT count(*) AS records, sum(tons_mined) AS tons, round(avg(tons_mined)::DECIMAL(38,12), 2) AS avg_tons,
       min(tons_mined) AS min_tons, max(tons_mined) AS max_tons
FROM fact_production WHERE date_id BETWEEN 20250101 AND 20250131
"""


def agg_grouped(spark: SparkSession, base_dir: str, date_from: int = 20240301, date_to: int = 20240331) -> DataFrame:
    """A month's tons, fuel and hours by machine name."""
    wh = Warehouse(spark, base_dir)
    per = (wh.facts_in_range("fact_production", date_from, date_to).groupBy("equipment_id")
           .agg(F.sum("tons_mined").alias("tons"), F.sum("fuel_consumed_l").alias("fuel"),
                F.sum("operating_hours").alias("hours")))
    out = (per.join(wh.dim_equipment.select("equipment_id", "equipment_name"), "equipment_id")
           .groupBy("equipment_name").agg(F.sum("tons").alias("tons"), F.sum("fuel").alias("fuel"),
                                          F.sum("hours").alias("hours")))
    return shape(out, "equipment_name string, tons decimal(22,2), fuel decimal(22,2), hours decimal(22,2)")


AGG_GROUPED_SQL = """
SELECT e.equipment_name, sum(p.tons_mined) AS tons, sum(p.fuel_consumed_l) AS fuel, sum(p.operating_hours) AS hours
FROM fact_production p JOIN dim_equipment e ON e.equipment_id = p.equipment_id
WHERE p.date_id BETWEEN 20240301 AND 20240331 GROUP BY 1
"""


def agg_by_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Samples by mine and 'YYYY-MM' (a grouping expression): count, Fe
    mean, min, max and mean SiO2."""
    wh = Warehouse(spark, base_dir)
    ym = F.date_format(date_of("date_id"), "yyyy-MM")
    out = (wh.fact_ore_quality.groupBy("mine_id", ym.alias("year_month"))
           .agg(F.count(F.lit(1)).alias("samples"), round_half(dec_mean("fe_content"), 2).alias("avg_fe"),
                F.min("fe_content").alias("min_fe"), F.max("fe_content").alias("max_fe"),
                round_half(dec_mean("sio2_content"), 2).alias("avg_sio2")))
    return shape(out, "mine_id int, year_month string, samples bigint, avg_fe decimal(7,2), min_fe decimal(5,2), "
                      "max_fe decimal(5,2), avg_sio2 decimal(7,2)")


AGG_BY_EXPRESSION_SQL = """
SELECT mine_id, strftime(strptime(date_id::VARCHAR, '%Y%m%d'), '%Y-%m') AS year_month, count(*) AS samples,
       round(avg(fe_content)::DECIMAL(38,12), 2) AS avg_fe, min(fe_content) AS min_fe, max(fe_content) AS max_fe,
       round(avg(sio2_content)::DECIMAL(38,12), 2) AS avg_sio2 FROM fact_ore_quality GROUP BY 1, 2
"""


def agg_filter_clause(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sensor: readings, alarms (``COUNT(*) FILTER``) and bad-quality readings."""
    wh = Warehouse(spark, base_dir)
    q = F.upper(F.trim("quality_flag"))
    out = wh.fact_telemetry.groupBy("sensor_id").agg(
        F.count(F.lit(1)).alias("readings"), F.count_if(F.col("is_alarm")).alias("alarms"),
        F.count_if(q == "BAD").alias("bad_quality"))
    return shape(out, "sensor_id bigint, readings bigint, alarms bigint, bad_quality bigint")


AGG_FILTER_CLAUSE_SQL = """
SELECT sensor_id, count(*) AS readings, count(*) FILTER (WHERE is_alarm) AS alarms,
       count(*) FILTER (WHERE upper(trim(quality_flag)) = 'BAD') AS bad_quality FROM fact_telemetry GROUP BY 1
"""


def agg_stddev(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample standard deviation of Fe per mine and month (NULL for one sample)."""
    wh = Warehouse(spark, base_dir)
    out = (wh.fact_ore_quality.groupBy("mine_id", (F.col("date_id") / 100).cast("int").alias("month"))
           .agg(F.stddev_samp(F.col("fe_content").cast("double")).alias("std_fe")))
    return shape(out, "mine_id int, month int, std_fe double")


AGG_STDDEV_SQL = """
SELECT mine_id, (date_id // 100)::INT AS month, stddev_samp(fe_content::DOUBLE) AS std_fe FROM fact_ore_quality GROUP BY 1, 2
"""

# ---------------------------------------------------------------- windows


def win_over_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each mine's share of all tons: ``sum(sum(x)) over ()`` on the grouped
    result (a handful of rows), never on fact rows."""
    wh = Warehouse(spark, base_dir)
    per = wh.fact_production.groupBy("mine_id").agg(F.sum("tons_mined").alias("tons"))
    out = per.withColumn("share", round_half_double(ratio(F.col("tons") * 100, F.sum("tons").over(W.partitionBy())), 1))
    return shape(out, "mine_id int, tons decimal(22,2), share double")


WIN_OVER_AGGREGATE_SQL = """
SELECT mine_id, sum(tons_mined) AS tons,
       round((100 * sum(tons_mined) / sum(sum(tons_mined)) OVER ())::DECIMAL(38,12), 1)::DOUBLE AS share
FROM fact_production GROUP BY 1
"""


def win_moving_stddev(spark: SparkSession, base_dir: str, machine: int = 1, n: int = 8) -> DataFrame:
    """Rolling mean and sample deviation of one machine's readings per sensor
    over ``n`` rows. The frames run per sensor and hour with the preceding
    rows carried in, so a sensor with most of the readings is not one task."""
    wh = Warehouse(spark, base_dir)
    v = F.col("sensor_value").cast("double")
    rows = (wh.fact_telemetry.where(F.col("equipment_id") == machine)
            .select("telemetry_id", "sensor_id", "date_id", "time_id", "sensor_value"))
    out = rolling_rows(rows, ["sensor_id"], ["date_id", "time_id", "telemetry_id"],
                       [F.col("date_id"), F.floor(F.col("time_id") / 100)], n - 1,
                       {"avg_n": lambda w: F.avg(v).over(w.rowsBetween(-(n - 1), 0)),
                        "std_n": lambda w: F.stddev_samp(v).over(w.rowsBetween(-(n - 1), 0))})
    return shape(out, "telemetry_id bigint, sensor_id bigint, avg_n double, std_n double")


WIN_MOVING_STDDEV_SQL = """
SELECT telemetry_id, sensor_id,
       avg(sensor_value::DOUBLE) OVER (PARTITION BY sensor_id ORDER BY date_id, time_id, telemetry_id ROWS 7 PRECEDING) AS avg_n,
       stddev_samp(sensor_value::DOUBLE) OVER (PARTITION BY sensor_id ORDER BY date_id, time_id, telemetry_id ROWS 7 PRECEDING) AS std_n
FROM fact_telemetry WHERE equipment_id = 1
"""


def win_ntile(spark: SparkSession, base_dir: str, buckets: int = 4) -> DataFrame:
    """Machines in equal-count buckets by total tons (ties by id). The
    bucket follows from each machine's position in a distributed sort and the
    machine count, so the fleet is never ordered in one task."""
    wh = Warehouse(spark, base_dir)
    per = wh.fact_production.groupBy("equipment_id").agg(F.sum("tons_mined").alias("tons"))
    ranked = with_position(per, [F.col("tons").desc(), F.col("equipment_id")], "pos", count_name="n")
    out = ranked.withColumn("bucket", ntile_of(F.col("pos"), F.col("n"), buckets))
    return shape(out, "equipment_id bigint, tons decimal(22,2), bucket int")


WIN_NTILE_SQL = """
SELECT equipment_id, sum(tons_mined) AS tons, ntile(4) OVER (ORDER BY sum(tons_mined) DESC, equipment_id) AS bucket
FROM fact_production GROUP BY 1
"""


def win_percent_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent rank of each machine's daily tons within the machine."""
    wh = Warehouse(spark, base_dir)
    daily = wh.fact_production.groupBy("equipment_id", "date_id").agg(F.sum("tons_mined").alias("tons"))
    out = daily.withColumn("pct_rank", F.percent_rank().over(W.partitionBy("equipment_id").orderBy("tons")))
    return shape(out, "equipment_id bigint, date_id int, tons decimal(22,2), pct_rank double")


WIN_PERCENT_RANK_SQL = """
SELECT equipment_id, date_id, sum(tons_mined) AS tons,
       percent_rank() OVER (PARTITION BY equipment_id ORDER BY sum(tons_mined)) AS pct_rank FROM fact_production GROUP BY 1, 2
"""

# ---------------------------------------------------------------- sorts and top-k


def sort_multi_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Machines by type ascending, year descending with NULLs first, then
    name; the position column records the order."""
    wh = Warehouse(spark, base_dir)
    order = [F.col("type_name").asc_nulls_last(), F.col("year_manufactured").desc_nulls_first(),
             F.col("equipment_name").asc(), F.col("equipment_id").asc()]
    out = with_position(wh.dim_equipment, order)
    return shape(out, "position int, equipment_id bigint, type_name string, year_manufactured int")


SORT_MULTI_KEY_SQL = """
SELECT row_number() OVER (ORDER BY type_name ASC NULLS LAST, year_manufactured DESC NULLS FIRST, equipment_name, equipment_id)
       AS position, equipment_id, type_name, year_manufactured FROM dim_equipment
"""


def sort_by_expression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sensors ordered by a status priority that is not an output column."""
    wh = Warehouse(spark, base_dir)
    s = F.lower("status")
    prio = F.when(s == "faulty", 1).when(s == "active", 2).otherwise(3)
    out = with_position(wh.dim_sensor, [prio, F.col("sensor_id")])
    return shape(out, "position int, sensor_id bigint, status string")


SORT_BY_EXPRESSION_SQL = """
SELECT row_number() OVER (ORDER BY CASE lower(status) WHEN 'faulty' THEN 1 WHEN 'active' THEN 2 ELSE 3 END, sensor_id)
       AS position, sensor_id, status FROM dim_sensor
"""


def top_k(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` longest stoppages, ties by id (sort and limit; Spark keeps
    only the top ``k`` per task)."""
    wh = Warehouse(spark, base_dir)
    order = [F.col("duration_min").desc_nulls_last(), F.col("downtime_id")]
    top = wh.fact_downtime.orderBy(*order).limit(k)
    return shape(top.withColumn("position", F.row_number().over(W.orderBy(*order))),
                 "position int, downtime_id bigint, duration_min int")


TOP_K_SQL = """
SELECT row_number() OVER (ORDER BY duration_min DESC NULLS LAST, downtime_id) AS position, downtime_id, duration_min
FROM fact_downtime ORDER BY duration_min DESC NULLS LAST, downtime_id LIMIT 10
"""

# ---------------------------------------------------------------- scalar functions


def str_pad_repeat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Machine ids padded to six characters (longer ids stay whole) and a bar
    of '#' per 10,000 tons of each machine."""
    wh = Warehouse(spark, base_dir)
    per = wh.fact_production.groupBy("equipment_id").agg(F.sum("tons_mined").alias("tons"))
    text = F.col("equipment_id").cast("string")
    out = per.select("equipment_id", F.lpad(text, F.greatest(F.length(text), F.lit(6)), F.lit("0")).alias("padded"),
                     F.repeat(F.lit("#"), F.greatest(F.floor(F.col("tons") / 10000), F.lit(0)).cast("int")).alias("bar"))
    return shape(out, "equipment_id bigint, padded string, bar string")


STR_PAD_REPEAT_SQL = """
SELECT equipment_id, lpad(equipment_id::VARCHAR, greatest(length(equipment_id::VARCHAR), 6)::INT, '0') AS padded,
       repeat('#', greatest(floor(sum(tons_mined) / 10000), 0)::INT) AS bar FROM fact_production GROUP BY 1
"""


def date_arithmetic(spark: SparkSession, base_dir: str, as_of="2025-03-31") -> DataFrame:
    """Date differences and offsets: days since hire, hire date plus 90
    days and minus 1 day, per operator."""
    wh = Warehouse(spark, base_dir)
    from orelytics.functions.dates import as_date
    d = F.lit(as_date(as_of))
    out = wh.dim_operator.select("operator_id", F.datediff(d, "hire_date").alias("days_employed"),
                                 F.date_add("hire_date", 90).alias("probation_end"),
                                 F.date_sub("hire_date", 1).alias("day_before"))
    return shape(out, "operator_id bigint, days_employed int, probation_end date, day_before date")


DATE_ARITHMETIC_SQL = """
SELECT operator_id, (DATE '2025-03-31' - hire_date)::INT AS days_employed, (hire_date + 90)::DATE AS probation_end,
       (hire_date - 1)::DATE AS day_before FROM dim_operator
"""


DAY_FIRST = r"^(\d{2})-(\d{2})-(\d{4})$"


def date_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates from an integer key, from day-first text (NULL when invalid)
    and from its day, month and year taken apart."""
    wh = Warehouse(spark, base_dir)
    out = wh.staging_lab_results.select(
        "row_id", F.try_to_date("sample_date", "dd-MM-yyyy").alias("from_text"),
        F.when(F.try_to_date("sample_date", "dd-MM-yyyy").isNotNull(), F.make_date(
            *(F.regexp_extract("sample_date", DAY_FIRST, part).try_cast("int") for part in (3, 2, 1)))).alias("from_parts"))
    first_day = wh.fact_production.agg(F.min(date_of("date_id"))).scalar()
    return shape(out.withColumn("first_day", first_day), "row_id bigint, from_text date, from_parts date, first_day date")


DATE_PARSE_SQL = """
SELECT row_id, CASE WHEN regexp_matches(sample_date, '^\\d{2}-\\d{2}-\\d{4}$') THEN try_strptime(sample_date, '%d-%m-%Y')::DATE END AS from_text,
       CASE WHEN regexp_matches(sample_date, '^\\d{2}-\\d{2}-\\d{4}$') THEN try_strptime(sample_date, '%d-%m-%Y')::DATE END AS from_parts,
       (SELECT min(strptime(date_id::VARCHAR, '%Y%m%d'))::DATE FROM fact_production) AS first_day
FROM staging_lab_results
"""


def null_handling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Defaults with ``coalesce`` and division guarded by ``nullif``."""
    wh = Warehouse(spark, base_dir)
    out = wh.fact_production.select(
        "production_id", F.coalesce("fuel_consumed_l", F.lit(0)).alias("fuel"),
        F.coalesce(F.col("operator_id").cast("string"), F.lit("unassigned")).alias("operator"),
        ratio("fuel_consumed_l", F.nullif(F.col("tons_mined"), F.lit(0))).alias("fuel_per_ton"))
    return shape(out, "production_id bigint, fuel decimal(12,2), operator string, fuel_per_ton double")


NULL_HANDLING_SQL = """
SELECT production_id, coalesce(fuel_consumed_l, 0) AS fuel, coalesce(operator_id::VARCHAR, 'unassigned') AS operator,
       (fuel_consumed_l / nullif(tons_mined, 0))::DOUBLE AS fuel_per_ton FROM fact_production
"""


def type_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Casts between text, integers, decimals and dates; bad text gives NULL."""
    wh = Warehouse(spark, base_dir)
    out = wh.staging_lab_results.select(
        "row_id", F.col("fe_content").try_cast("decimal(10,2)").alias("fe"),
        F.col("row_id").cast("string").alias("row_text"), F.col("moisture").try_cast("double").alias("moisture"))
    return shape(out, "row_id bigint, fe decimal(10,2), row_text string, moisture double")


TYPE_CAST_SQL = """
SELECT row_id, try_cast(fe_content AS DECIMAL(10,2)) AS fe, row_id::VARCHAR AS row_text,
       try_cast(moisture AS DOUBLE) AS moisture FROM staging_lab_results
"""
