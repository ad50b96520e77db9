"""Production reports: per machine, operator, shift, mine and day.

Every job reads ``fact_production`` from ``base_dir`` and filters on the
stored ``date_id`` so the range reaches the Parquet scan. Facts are grouped
to the dimension key first (partial aggregation before the shuffle), then
joined to the dimension, then regrouped by its labels, so the join sees one
row per key rather than one per fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orelytics.functions import dec_mean, ratio, round_half, round_half_double, shape
from orelytics.functions.bands import band
from orelytics.functions.dates import DAY_NAME_PATTERN, MONTH_NAME_PATTERN, date_of, whole_years
from orelytics.sources.tables import Warehouse

SHIFT_NAMES = {1: "morning", 2: "day", 3: "night"}


def shift_name(col: str = "shift_id"):
    """Shift label: 1 morning, 2 day, 3 night; NULL otherwise."""
    expr = None
    for sid, name in SHIFT_NAMES.items():
        expr = F.when(F.col(col) == sid, name) if expr is None else expr.when(F.col(col) == sid, name)
    return expr


# --------------------------------------------------------------------------
# Machine KPIs (the flagship report)
# --------------------------------------------------------------------------

EQUIPMENT_KPI_COLUMNS = ("equipment_name string, type_name string, shifts bigint, tons decimal(23,1), "
                         "hours decimal(23,1), tons_per_hour decimal(38,2), utilization decimal(38,1), "
                         "fuel_per_ton decimal(38,3), band string")


def equipment_kpi(spark: SparkSession, base_dir: str, date_from: int = 20240301,
                  date_to: int = 20240331) -> DataFrame:
    """Per machine name and type: shifts, tons, hours, tons per hour,
    utilisation against an 8-hour shift, fuel per ton and an efficiency band
    (tons per hour above 20 high, above 12 medium, else low)."""
    wh = Warehouse(spark, base_dir)
    per_machine = (wh.facts_in_range("fact_production", date_from, date_to)
                   .groupBy("equipment_id")
                   .agg(F.count(F.lit(1)).alias("shifts"),
                        F.sum("tons_mined").alias("tons"),
                        F.sum("operating_hours").alias("hours"),
                        F.sum("fuel_consumed_l").alias("fuel")))
    machines = wh.dim_equipment.select("equipment_id", "equipment_name", "type_name")
    totals = (per_machine.join(machines, "equipment_id")
              .groupBy("equipment_name", "type_name")
              .agg(F.sum("shifts").alias("shifts"), F.sum("tons").alias("tons"),
                   F.sum("hours").alias("hours"), F.sum("fuel").alias("fuel")))
    rate = ratio("tons", "hours")
    out = totals.select(
        "equipment_name", "type_name", "shifts",
        round_half("tons", 1).alias("tons"),
        round_half("hours", 1).alias("hours"),
        round_half(rate, 2).alias("tons_per_hour"),
        round_half(ratio(F.col("hours") * 100, F.col("shifts") * 8), 1).alias("utilization"),
        round_half(ratio("fuel", "tons"), 3).alias("fuel_per_ton"),
        band(rate, [(lambda v: v > 20, "high"), (lambda v: v > 12, "medium")], "low").alias("band"),
    )
    return shape(out, EQUIPMENT_KPI_COLUMNS)


EQUIPMENT_KPI_SQL = """
SELECT e.equipment_name, e.type_name, count(*) AS shifts,
       round(sum(p.tons_mined), 1) AS tons,
       round(sum(p.operating_hours), 1) AS hours,
       round((sum(p.tons_mined) / nullif(sum(p.operating_hours), 0))::DECIMAL(38,12), 2) AS tons_per_hour,
       round((100 * sum(p.operating_hours) / nullif(8 * count(*), 0))::DECIMAL(38,12), 1) AS utilization,
       round((sum(p.fuel_consumed_l) / nullif(sum(p.tons_mined), 0))::DECIMAL(38,12), 3) AS fuel_per_ton,
       CASE WHEN sum(p.tons_mined) / nullif(sum(p.operating_hours), 0) > 20 THEN 'high'
            WHEN sum(p.tons_mined) / nullif(sum(p.operating_hours), 0) > 12 THEN 'medium'
            ELSE 'low' END AS band
FROM fact_production p JOIN dim_equipment e ON e.equipment_id = p.equipment_id
WHERE p.date_id BETWEEN 20240301 AND 20240331
GROUP BY e.equipment_name, e.type_name
"""


def operator_kpi(spark: SparkSession, base_dir: str, date_from: int = 20240301,
                 date_to: int = 20240331) -> DataFrame:
    """Per operator name (namesakes merge): tons, fuel with NULL as 0, tons
    per trip and fuel per ton."""
    wh = Warehouse(spark, base_dir)
    per_op = (wh.facts_in_range("fact_production", date_from, date_to)
              .groupBy("operator_id")
              .agg(F.sum("tons_mined").alias("tons"),
                   F.sum(F.coalesce("fuel_consumed_l", F.lit(0))).alias("fuel"),
                   F.sum("trips_count").alias("trips")))
    ops = wh.dim_operator.select("operator_id", F.concat_ws(" ", "last_name", "first_name").alias("operator_name"))
    named = (per_op.join(ops, "operator_id").groupBy("operator_name")
             .agg(F.sum("tons").alias("tons"), F.sum("fuel").alias("fuel"), F.sum("trips").alias("trips")))
    out = named.select("operator_name", "tons", "fuel",
                       round_half(ratio("tons", F.col("trips").cast("decimal(20,0)")), 2).alias("tons_per_trip"),
                       round_half(ratio("fuel", "tons"), 3).alias("fuel_per_ton"))
    return shape(out, "operator_name string, tons decimal(22,2), fuel decimal(22,2), "
                      "tons_per_trip decimal(38,2), fuel_per_ton decimal(38,3)")


OPERATOR_KPI_SQL = """
SELECT o.last_name || ' ' || o.first_name AS operator_name,
       sum(p.tons_mined) AS tons,
       sum(coalesce(p.fuel_consumed_l, 0)) AS fuel,
       round((sum(p.tons_mined) / nullif(sum(p.trips_count), 0))::DECIMAL(38,12), 2) AS tons_per_trip,
       round((sum(coalesce(p.fuel_consumed_l, 0)) / nullif(sum(p.tons_mined), 0))::DECIMAL(38,12), 3) AS fuel_per_ton
FROM fact_production p JOIN dim_operator o ON o.operator_id = p.operator_id
WHERE p.date_id BETWEEN 20240301 AND 20240331
GROUP BY 1
"""


def daily_production_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily production by date, mine and shift: rows, tons, fuel, mean trips.
    Also registered as the temporary view ``v_daily_production``."""
    wh = Warehouse(spark, base_dir)
    out = (wh.fact_production.join(wh.dim_mine.select("mine_id", "mine_name"), "mine_id")
           .groupBy("date_id", "mine_name", "shift_id")
           .agg(F.count(F.lit(1)).alias("records"), F.sum("tons_mined").alias("tons"),
                F.sum("fuel_consumed_l").alias("fuel"), F.avg("trips_count").alias("avg_trips")))
    out = shape(out, "date_id int, mine_name string, shift_id int, records bigint, tons decimal(22,2), "
                     "fuel decimal(22,2), avg_trips double")
    out.createOrReplaceTempView("v_daily_production")
    return out


DAILY_PRODUCTION_VIEW_SQL = """
SELECT p.date_id, m.mine_name, p.shift_id, count(*) AS records, sum(p.tons_mined) AS tons,
       sum(p.fuel_consumed_l) AS fuel, avg(p.trips_count) AS avg_trips
FROM fact_production p JOIN dim_mine m ON m.mine_id = p.mine_id
GROUP BY 1, 2, 3
"""


def shift_totals(spark: SparkSession, base_dir: str, date_from: int = 20240301,
                 date_to: int = 20240331) -> DataFrame:
    """Per shift: rows, tons, mean tons and distinct operators."""
    wh = Warehouse(spark, base_dir)
    out = (wh.facts_in_range("fact_production", date_from, date_to).groupBy("shift_id")
           .agg(F.count(F.lit(1)).alias("records"), F.sum("tons_mined").alias("tons"),
                round_half(dec_mean("tons_mined"), 2).alias("avg_tons"),
                F.countDistinct("operator_id").alias("operators"))
           .withColumn("shift_name", shift_name()))
    return shape(out, "shift_id int, shift_name string, records bigint, tons decimal(22,2), "
                      "avg_tons decimal(16,2), operators bigint")


SHIFT_TOTALS_SQL = """
SELECT shift_id,
       CASE shift_id WHEN 1 THEN 'morning' WHEN 2 THEN 'day' WHEN 3 THEN 'night' END AS shift_name,
       count(*) AS records, sum(tons_mined) AS tons,
       round(avg(tons_mined)::DECIMAL(38,12), 2) AS avg_tons,
       count(DISTINCT operator_id) AS operators
FROM fact_production WHERE date_id BETWEEN 20240301 AND 20240331
GROUP BY shift_id
"""


def daily_tons(df: DataFrame, keys: list[str]) -> DataFrame:
    """Sum of tons per key list (usually a machine or mine and a date)."""
    return df.groupBy(*keys).agg(F.sum("tons_mined").alias("tons"))


def top_days_array(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Per machine: number of production days and its ``k`` highest daily
    tons, descending. Only the top ``k`` values per machine are collected."""
    wh = Warehouse(spark, base_dir)
    daily = daily_tons(wh.fact_production, ["equipment_id", "date_id"])
    w = W.partitionBy("equipment_id").orderBy(F.col("tons").desc(), "date_id")
    ranked = daily.withColumn("rn", F.row_number().over(w))
    out = (ranked.groupBy("equipment_id")
           .agg(F.count(F.lit(1)).alias("days"),
                F.sort_array(F.collect_list(F.when(F.col("rn") <= k, F.col("tons"))), asc=False).alias("top3")))
    return shape(out, "equipment_id bigint, days bigint, top3 array<decimal(22,2)>")


def calendar_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every production date in day-first, ISO, year-quarter, year-month,
    weekday and month-name forms (English, unpadded)."""
    wh = Warehouse(spark, base_dir)
    d = date_of("date_id")
    out = (wh.fact_production.select("date_id").distinct()
           .select("date_id",
                   F.date_format(d, "dd.MM.yyyy").alias("day_first"),
                   F.date_format(d, "yyyy-MM-dd").alias("iso"),
                   F.date_format(d, "yyyy-'q'Q").alias("year_quarter"),
                   F.date_format(d, "yyyy-MM").alias("year_month"),
                   F.date_format(d, DAY_NAME_PATTERN).alias("day_name"),
                   F.date_format(d, MONTH_NAME_PATTERN).alias("month_name")))
    return shape(out, "date_id int, day_first string, iso string, year_quarter string, year_month string, "
                      "day_name string, month_name string")


CALENDAR_LABELS_SQL = """
SELECT date_id, strftime(d, '%d.%m.%Y') AS day_first, strftime(d, '%Y-%m-%d') AS iso,
       strftime(d, '%Y') || '-q' || quarter(d) AS year_quarter, strftime(d, '%Y-%m') AS year_month,
       dayname(d) AS day_name, monthname(d) AS month_name
FROM (SELECT DISTINCT date_id, strptime(date_id::VARCHAR, '%Y%m%d')::DATE AS d FROM fact_production)
"""


def daily_tons_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily tons as text with thousands separators and two decimals."""
    wh = Warehouse(spark, base_dir)
    out = (daily_tons(wh.fact_production, ["date_id"])
           .select("date_id", F.date_format(date_of("date_id"), "dd.MM.yyyy").alias("day"), "tons",
                   F.format_number("tons", 2).alias("tons_text")))
    return shape(out, "date_id int, day string, tons decimal(22,2), tons_text string")


DAILY_TONS_TEXT_SQL = """
SELECT date_id, strftime(strptime(date_id::VARCHAR, '%Y%m%d'), '%d.%m.%Y') AS day, sum(tons_mined) AS tons,
       format('{:,.2f}', sum(tons_mined)) AS tons_text
FROM fact_production GROUP BY date_id
"""


# --------------------------------------------------------------------------
# Table functions over production
# --------------------------------------------------------------------------

def equipment_summary(spark: SparkSession, base_dir: str, machine: int = 1, date_from: int = 20240101,
                      date_to: int = 20240331) -> DataFrame:
    """Daily summary of one machine: tons, trips, hours, fuel, tons per hour."""
    wh = Warehouse(spark, base_dir)
    out = (wh.facts_in_range("fact_production", date_from, date_to)
           .where(F.col("equipment_id") == machine)
           .groupBy("date_id")
           .agg(F.sum("tons_mined").alias("tons"), F.sum("trips_count").alias("trips"),
                F.sum("operating_hours").alias("hours"), F.sum("fuel_consumed_l").alias("fuel"))
           .withColumn("tons_per_hour", round_half(ratio("tons", "hours"), 2)))
    return shape(out, "date_id int, tons decimal(22,2), trips bigint, hours decimal(22,2), fuel decimal(22,2), "
                      "tons_per_hour decimal(38,2)")


EQUIPMENT_SUMMARY_SQL = """
SELECT date_id, sum(tons_mined) AS tons, sum(trips_count) AS trips, sum(operating_hours) AS hours,
       sum(fuel_consumed_l) AS fuel,
       round((sum(tons_mined) / nullif(sum(operating_hours), 0))::DECIMAL(38,12), 2) AS tons_per_hour
FROM fact_production WHERE equipment_id = 1 AND date_id BETWEEN 20240101 AND 20240331
GROUP BY date_id
"""


def production_filtered(spark: SparkSession, base_dir: str, date_from: int = 20240101, date_to: int = 20240331,
                        mine: int | None = None, shift: int | None = None,
                        type_name: str | None = None) -> DataFrame:
    """Tons, trips and distinct machines by mine, shift and machine type. A
    filter argument left as None adds no predicate at all."""
    wh = Warehouse(spark, base_dir)
    prod = wh.facts_in_range("fact_production", date_from, date_to)
    if mine is not None:
        prod = prod.where(F.col("mine_id") == mine)
    if shift is not None:
        prod = prod.where(F.col("shift_id") == shift)
    machines = wh.dim_equipment.select("equipment_id", "type_name")
    if type_name is not None:
        machines = machines.where(F.col("type_name") == type_name)
    per_key = (prod.groupBy("mine_id", "shift_id", "equipment_id")
               .agg(F.sum("tons_mined").alias("tons"), F.sum("trips_count").alias("trips")))
    out = (per_key.join(machines, "equipment_id")
           .groupBy("mine_id", "shift_id", "type_name")
           .agg(F.sum("tons").alias("tons"), F.sum("trips").alias("trips"),
                F.count(F.lit(1)).alias("machines")))
    return shape(out, "mine_id int, shift_id int, type_name string, tons decimal(22,2), trips bigint, "
                      "machines bigint")


PRODUCTION_FILTERED_SQL = """
SELECT p.mine_id, p.shift_id, e.type_name, sum(p.tons_mined) AS tons, sum(p.trips_count) AS trips,
       count(DISTINCT p.equipment_id) AS machines
FROM fact_production p JOIN dim_equipment e ON e.equipment_id = p.equipment_id
WHERE p.date_id BETWEEN 20240101 AND 20240331
GROUP BY 1, 2, 3
"""

FACT_TABLES = ("fact_production", "fact_telemetry", "fact_downtime", "fact_ore_quality")


def count_fact_rows(spark: SparkSession, base_dir: str, table: str, date_from: int, date_to: int) -> DataFrame:
    """Rows of one allow-listed fact table in a date range; other names raise."""
    if table not in FACT_TABLES:
        raise ValueError(f"unknown fact table {table!r}; allowed: {', '.join(FACT_TABLES)}")
    wh = Warehouse(spark, base_dir)
    return (wh.facts_in_range(table, date_from, date_to)
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(table).alias("table_name"), "row_count"))


def fact_counts(spark: SparkSession, base_dir: str, date_from: int = 20240101,
                date_to: int = 20240331) -> DataFrame:
    """Row counts of every fact table over a date range, one row per table."""
    parts = [count_fact_rows(spark, base_dir, t, date_from, date_to) for t in FACT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return shape(out, "table_name string, row_count bigint")


FACT_COUNTS_SQL = """
SELECT 'fact_production' AS table_name, count(*) AS row_count FROM fact_production WHERE date_id BETWEEN 20240101 AND 20240331
UNION ALL SELECT 'fact_telemetry', count(*) FROM fact_telemetry WHERE date_id BETWEEN 20240101 AND 20240331
UNION ALL SELECT 'fact_downtime', count(*) FROM fact_downtime WHERE date_id BETWEEN 20240101 AND 20240331
UNION ALL SELECT 'fact_ore_quality', count(*) FROM fact_ore_quality WHERE date_id BETWEEN 20240101 AND 20240331
"""

REPORT_GROUPS = ("mine", "shift", "operator", "equipment", "type")
REPORT_COLUMNS = ("group_value", "tons", "trips", "tons_per_hour")


def production_by(spark: SparkSession, base_dir: str, group_by: str = "mine", date_from: int = 20240301,
                  date_to: int = 20240331, order_by: str = "tons", descending: bool = True) -> DataFrame:
    """Production report grouped by a caller-chosen dimension.

    The group and the sort column come from allow-lists; anything else raises
    instead of reaching the plan.
    """
    if group_by not in REPORT_GROUPS:
        raise ValueError(f"unknown group {group_by!r}; allowed: {', '.join(REPORT_GROUPS)}")
    if order_by not in REPORT_COLUMNS:
        raise ValueError(f"unknown sort column {order_by!r}; allowed: {', '.join(REPORT_COLUMNS)}")
    wh = Warehouse(spark, base_dir)
    key = {"mine": "mine_id", "shift": "shift_id", "operator": "operator_id",
           "equipment": "equipment_id", "type": "equipment_id"}[group_by]
    per_key = (wh.facts_in_range("fact_production", date_from, date_to).groupBy(key)
               .agg(F.sum("tons_mined").alias("tons"), F.sum("trips_count").alias("trips"),
                    F.sum("operating_hours").alias("hours")))
    if group_by == "shift":
        labelled = per_key.where(F.col(key).isNotNull()).withColumn("group_value", F.col(key).cast("string"))
    else:
        dim, label = {"mine": (wh.dim_mine, "mine_name"), "operator": (wh.dim_operator, "last_name"),
                      "equipment": (wh.dim_equipment, "equipment_name"),
                      "type": (wh.dim_equipment, "type_name")}[group_by]
        labelled = per_key.join(dim.select(key, F.col(label).alias("group_value")), key)
    out = (labelled.groupBy("group_value")
           .agg(F.sum("tons").alias("tons"), F.sum("trips").alias("trips"), F.sum("hours").alias("hours"))
           .withColumn("tons_per_hour", round_half(ratio("tons", "hours"), 2)))
    out = shape(out, "group_value string, tons decimal(22,2), trips bigint, tons_per_hour decimal(38,2)")
    sort_col = F.col(order_by).desc_nulls_first() if descending else F.col(order_by).asc_nulls_last()
    return out.orderBy(sort_col, F.col("group_value"))


PRODUCTION_BY_MINE_SQL = """
SELECT m.mine_name AS group_value, sum(p.tons_mined) AS tons, sum(p.trips_count) AS trips,
       round((sum(p.tons_mined) / nullif(sum(p.operating_hours), 0))::DECIMAL(38,12), 2) AS tons_per_hour
FROM fact_production p JOIN dim_mine m ON m.mine_id = p.mine_id
WHERE p.date_id BETWEEN 20240301 AND 20240331
GROUP BY 1
"""


# --------------------------------------------------------------------------
# Scalar routines applied to production
# --------------------------------------------------------------------------

def oee_expr(hours, planned, tons, target):
    """Equipment effectiveness ``100 * (hours/planned) * (tons/target)``, 1 dp;
    NULL for a zero divisor, not capped at 100. Planned hours and target keep
    four decimals."""
    h = F.col(hours) if isinstance(hours, str) else hours
    t = F.col(tons) if isinstance(tons, str) else tons
    p = planned if not isinstance(planned, (int, float)) else F.lit(planned)
    g = target if not isinstance(target, (int, float)) else F.lit(target)
    return round_half(F.lit(100) * ratio(h, p.cast("decimal(12,4)")) * ratio(t, g.cast("decimal(12,4)")), 1)


def equipment_oee(spark: SparkSession, base_dir: str, planned: int = 12, target: int = 100) -> DataFrame:
    """Effectiveness per machine over all production."""
    wh = Warehouse(spark, base_dir)
    out = (wh.fact_production.groupBy("equipment_id")
           .agg(F.sum("operating_hours").alias("hours"), F.sum("tons_mined").alias("tons"))
           .withColumn("oee", oee_expr("hours", planned, "tons", target)))
    return shape(out, "equipment_id bigint, hours decimal(22,2), tons decimal(22,2), oee decimal(38,1)")


EQUIPMENT_OEE_SQL = """
SELECT equipment_id, sum(operating_hours) AS hours, sum(tons_mined) AS tons,
       round((100 * (sum(operating_hours) / 12) * (sum(tons_mined) / 100))::DECIMAL(38,12), 1) AS oee
FROM fact_production GROUP BY equipment_id
"""


def safe_rate_expr(tons, hours):
    """Tons per hour: NULL when either input is NULL, 0 for zero hours."""
    t = F.col(tons) if isinstance(tons, str) else tons
    h = F.col(hours) if isinstance(hours, str) else hours
    return (F.when(t.isNull() | h.isNull(), F.lit(None))
            .when(h == 0, F.lit(0).cast("double"))
            .otherwise((t / h).cast("double")))


def top_safe_rate(spark: SparkSession, base_dir: str, day: int = 20250115, k: int = 10) -> DataFrame:
    """The ``k`` production rows of a day with the highest safe rate; NULL
    rates first, then by id."""
    wh = Warehouse(spark, base_dir)
    rows = (wh.fact_production.where(F.col("date_id") == day)
            .withColumn("rate", safe_rate_expr("tons_mined", "operating_hours")))
    top = rows.orderBy(F.col("rate").desc_nulls_first(), "production_id").limit(k)
    w = W.orderBy(F.col("rate").desc_nulls_first(), "production_id")
    out = top.withColumn("position", F.row_number().over(w))
    return shape(out, "position int, production_id bigint, equipment_id bigint, tons_mined decimal(12,2), "
                      "operating_hours decimal(12,2), rate double")


TOP_SAFE_RATE_SQL = """
SELECT row_number() OVER (ORDER BY rate DESC NULLS FIRST, production_id) AS position, *
FROM (SELECT production_id, equipment_id, tons_mined, operating_hours,
             CASE WHEN tons_mined IS NULL OR operating_hours IS NULL THEN NULL
                  WHEN operating_hours = 0 THEN 0.0
                  ELSE (tons_mined / operating_hours)::DOUBLE END AS rate
      FROM fact_production WHERE date_id = 20250115)
ORDER BY rate DESC NULLS FIRST, production_id LIMIT 10
"""


# Tenure bands in whole years since hire at the production date; production
# dated before the hire date is its own band.
TENURE_BANDS = [(lambda y: y < 1, "under 1 year"), (lambda y: y < 3, "1-3 years"), (lambda y: y < 10, "3-10 years")]


def tenure_productivity(spark: SparkSession, base_dir: str, date_from: int = 20240101,
                        date_to: int = 20241231) -> DataFrame:
    """Productivity by operator experience: each production row is put in a
    tenure band by the operator's whole years since hire on the row's date,
    and per band come the operators (an operator crossing an anniversary
    counts in both bands), shifts, tons, hours, tons per hour and tons per
    shift (2 decimals). Rows without a known operator are left out.

    Production is first reduced to operator-days, so the join to operators
    sees one row per operator and day.
    """
    wh = Warehouse(spark, base_dir)
    days = (wh.facts_in_range("fact_production", date_from, date_to).where(F.col("operator_id").isNotNull())
            .groupBy("operator_id", "date_id")
            .agg(F.count(F.lit(1)).alias("shifts"), F.sum("tons_mined").alias("tons"),
                 F.sum("operating_hours").alias("hours")))
    j = days.join(wh.dim_operator.select("operator_id", "hire_date"), "operator_id")
    day = date_of("date_id")
    tenure = F.when(day < F.col("hire_date"), F.lit("before hire")).otherwise(
        band(whole_years("hire_date", day), TENURE_BANDS, "10+ years"))
    out = (j.withColumn("tenure_band", tenure).groupBy("tenure_band")
           .agg(F.count_distinct("operator_id").alias("operators"), F.sum("shifts").alias("shifts"),
                F.sum("tons").alias("tons"), F.sum("hours").alias("hours"))
           .withColumn("tons_per_hour", round_half_double(ratio("tons", "hours"), 2))
           .withColumn("tons_per_shift", round_half_double(ratio("tons", "shifts"), 2)))
    return shape(out, "tenure_band string, operators bigint, shifts bigint, tons decimal(22,2), "
                      "hours decimal(22,2), tons_per_hour double, tons_per_shift double")


TENURE_PRODUCTIVITY_SQL = """
WITH r AS (SELECT p.operator_id, p.tons_mined, p.operating_hours, o.hire_date,
                  strptime(p.date_id::VARCHAR, '%Y%m%d')::DATE AS d
           FROM fact_production p JOIN dim_operator o ON o.operator_id = p.operator_id
           WHERE p.date_id BETWEEN 20240101 AND 20241231),
b AS (SELECT *, CASE WHEN d < hire_date THEN 'before hire'
                     WHEN date_part('year', age(d, hire_date)) < 1 THEN 'under 1 year'
                     WHEN date_part('year', age(d, hire_date)) < 3 THEN '1-3 years'
                     WHEN date_part('year', age(d, hire_date)) < 10 THEN '3-10 years' ELSE '10+ years' END AS tenure_band
      FROM r)
SELECT tenure_band, count(DISTINCT operator_id) AS operators, count(*) AS shifts, sum(tons_mined) AS tons,
       sum(operating_hours) AS hours,
       round((sum(tons_mined) / nullif(sum(operating_hours), 0))::DECIMAL(38,12), 2)::DOUBLE AS tons_per_hour,
       round((sum(tons_mined) / count(*))::DECIMAL(38,12), 2)::DOUBLE AS tons_per_shift
FROM b GROUP BY 1
"""


def named_mine_shifts(spark: SparkSession, base_dir: str, name_part: str = "ая", date_from: int = 20240301,
                      date_to: int = 20240331, min_records: int = 0) -> DataFrame:
    """Totals by day and shift of the mines whose name contains ``name_part``,
    for days and shifts with more than ``min_records`` records."""
    wh = Warehouse(spark, base_dir)
    mines = wh.dim_mine.where(F.col("mine_name").contains(name_part)).select("mine_id", "mine_name")
    shift = F.col("shift_id")
    out = (wh.facts_in_range("fact_production", date_from, date_to).join(mines, "mine_id").groupBy("date_id", "mine_name", "shift_id")
           .agg(F.count(F.lit(1)).alias("records"), F.sum("tons_mined").alias("tons"), F.sum("fuel_consumed_l").alias("fuel"),
                F.sum("trips_count").alias("_trips"), F.count("trips_count").alias("_n"))
           .where(F.col("records") > min_records)
           .withColumn("day", F.to_date(F.col("date_id").cast("string"), "yyyyMMdd"))
           .withColumn("shift_name", F.when(shift == 1, "morning").when(shift == 2, "day").when(shift == 3, "night"))
           .withColumn("avg_trips", round_half(ratio(F.col("_trips").cast("decimal(20,0)"), F.col("_n").cast("decimal(20,0)")), 1)))
    return shape(out, "day date, mine_name string, shift_name string, records bigint, tons decimal(22,2), fuel decimal(22,2), "
                      "avg_trips decimal(12,1)")


NAMED_MINE_SHIFTS_SQL = """
SELECT strptime(p.date_id::VARCHAR, '%Y%m%d')::DATE AS day, m.mine_name,
       CASE p.shift_id WHEN 1 THEN 'morning' WHEN 2 THEN 'day' WHEN 3 THEN 'night' END AS shift_name, count(*) AS records,
       sum(p.tons_mined) AS tons, sum(p.fuel_consumed_l) AS fuel, round(avg(p.trips_count)::DECIMAL(38,12), 1) AS avg_trips
FROM fact_production p JOIN dim_mine m ON m.mine_id = p.mine_id
WHERE contains(m.mine_name, 'ая') AND p.date_id BETWEEN 20240301 AND 20240331 GROUP BY p.date_id, m.mine_name, p.shift_id
"""
