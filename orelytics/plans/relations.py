"""Set operations, subqueries, semi/anti joins and many-to-many joins.

``IN``/``EXISTS`` become semi joins against distinct keys, ``NOT IN`` drops
NULL keys first, quantified comparisons become one-row aggregates used as
scalar subqueries, and many-to-many joins are aggregated per join key on
each side first so no pair of rows is ever materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orelytics.functions import ratio, round_half_double, shape
from orelytics.functions.dates import DAY_NAME_PATTERN, as_date, date_id_of, iso_weekday
from orelytics.operators.joins import distinct_id_pairs, not_in
from orelytics.sources.calendar import date_spine
from orelytics.sources.tables import Warehouse


def day_event_log(spark: SparkSession, base_dir: str, day: int = 20240315) -> DataFrame:
    """One day's production and downtime as one log of (type, machine,
    value, unit), duplicates kept."""
    wh = Warehouse(spark, base_dir)
    prod = wh.fact_production.where(F.col("date_id") == day).select(
        F.lit("production").alias("record_type"), "equipment_id",
        F.col("tons_mined").cast("double").alias("value"), F.lit("t").alias("unit"))
    down = wh.fact_downtime.where(F.col("date_id") == day).select(
        F.lit("downtime").alias("record_type"), "equipment_id",
        F.col("duration_min").cast("double").alias("value"), F.lit("min").alias("unit"))
    return shape(prod.unionByName(down), "record_type string, equipment_id bigint, value double, unit string")


DAY_EVENT_LOG_SQL = """
SELECT 'production' AS record_type, equipment_id, tons_mined::DOUBLE AS value, 't' AS unit FROM fact_production WHERE date_id = 20240315
UNION ALL SELECT 'downtime', equipment_id, duration_min::DOUBLE, 'min' FROM fact_downtime WHERE date_id = 20240315
"""


def active_mines(spark: SparkSession, base_dir: str, date_from: int = 20240101, date_to: int = 20240331) -> DataFrame:
    """Distinct mines with production (row's mine) or downtime (machine's
    mine) in the range."""
    wh = Warehouse(spark, base_dir)
    prod = wh.facts_in_range("fact_production", date_from, date_to).select("mine_id")
    down = (wh.facts_in_range("fact_downtime", date_from, date_to).select("equipment_id").distinct()
            .join(wh.dim_equipment.select("equipment_id", "mine_id"), "equipment_id").select("mine_id"))
    return shape(prod.union(down).distinct(), "mine_id int")


ACTIVE_MINES_SQL = """
SELECT mine_id FROM fact_production WHERE date_id BETWEEN 20240101 AND 20240331
UNION SELECT e.mine_id FROM fact_downtime d JOIN dim_equipment e ON e.equipment_id = d.equipment_id
WHERE d.date_id BETWEEN 20240101 AND 20240331
"""


def _sample_keys(wh: Warehouse) -> DataFrame:
    # Distinct (date, mine, shaft) keys: bounded by the calendar, not by sample count.
    return wh.fact_ore_quality.select("date_id", "mine_id", "shaft_id").distinct()


def machines_without_sample_match(spark: SparkSession, base_dir: str, date_from: int = 20240101,
                                  date_to: int = 20240331) -> DataFrame:
    """Machines that produced in the range minus machines whose production
    (any date) ever matches a sample by date, mine and shaft."""
    wh = Warehouse(spark, base_dir)
    a = wh.facts_in_range("fact_production", date_from, date_to).select("equipment_id").distinct()
    b = (wh.fact_production.select("equipment_id", "date_id", "mine_id", "shaft_id")
         .join(_sample_keys(wh), ["date_id", "mine_id", "shaft_id"], "left_semi").select("equipment_id"))
    return shape(a.subtract(b), "equipment_id bigint")


MACHINES_WITHOUT_SAMPLE_MATCH_SQL = """
SELECT equipment_id FROM fact_production WHERE date_id BETWEEN 20240101 AND 20240331
EXCEPT
SELECT p.equipment_id FROM fact_production p JOIN fact_ore_quality q
  ON q.date_id = p.date_id AND q.mine_id = p.mine_id AND q.shaft_id = p.shaft_id
"""


def _operator_type_flags(wh: Warehouse, a: str, b: str) -> DataFrame:
    pairs = (wh.fact_production.where(F.col("operator_id").isNotNull())
             .select("operator_id", "equipment_id").distinct()
             .join(wh.dim_equipment.select("equipment_id", "type_name"), "equipment_id"))
    return pairs.groupBy("operator_id").agg(F.bool_or(F.col("type_name") == a).alias("has_a"),
                                            F.bool_or(F.col("type_name") == b).alias("has_b"))


def operators_on_both_types(spark: SparkSession, base_dir: str, a: str = "LHD", b: str = "TRUCK") -> DataFrame:
    """Operators with production on machines of type ``a`` and of type ``b``."""
    wh = Warehouse(spark, base_dir)
    flags = _operator_type_flags(wh, a, b)
    return shape(flags.where(F.col("has_a") & F.col("has_b")), "operator_id bigint")


OPERATORS_ON_BOTH_TYPES_SQL = """
SELECT p.operator_id FROM fact_production p JOIN dim_equipment e ON e.equipment_id = p.equipment_id WHERE e.type_name = 'LHD' AND p.operator_id IS NOT NULL
INTERSECT
SELECT p.operator_id FROM fact_production p JOIN dim_equipment e ON e.equipment_id = p.equipment_id WHERE e.type_name = 'TRUCK'
"""


def operator_type_overlap(spark: SparkSession, base_dir: str, a: str = "LHD", b: str = "TRUCK") -> DataFrame:
    """Producing operators who worked both types, only ``a`` or only ``b``,
    as counts and percent of all producing operators on known machines."""
    wh = Warehouse(spark, base_dir)
    flags = _operator_type_flags(wh, a, b)
    counts = flags.agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col("has_a") & F.col("has_b")).alias("both"),
                       F.count_if(F.col("has_a") & ~F.col("has_b")).alias("only_a"),
                       F.count_if(~F.col("has_a") & F.col("has_b")).alias("only_b"))
    long = counts.select("n", F.explode(F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(c).alias("operators")) for c in ("both", "only_a", "only_b")]))
        .alias("c")).select("c.category", "c.operators", "n")
    out = long.withColumn("pct", round_half_double(ratio(F.col("operators").cast("decimal(20,0)") * 100,
                                                         F.col("n").cast("decimal(20,0)")), 1))
    return shape(out, "category string, operators bigint, pct double")


OPERATOR_TYPE_OVERLAP_SQL = """
WITH f AS (SELECT p.operator_id, bool_or(e.type_name = 'LHD') AS a, bool_or(e.type_name = 'TRUCK') AS b
           FROM fact_production p JOIN dim_equipment e ON e.equipment_id = p.equipment_id
           WHERE p.operator_id IS NOT NULL GROUP BY 1),
c AS (SELECT count(*) AS n, count(*) FILTER (WHERE a AND b) AS both_, count(*) FILTER (WHERE a AND NOT b) AS oa,
             count(*) FILTER (WHERE b AND NOT a) AS ob FROM f)
SELECT 'both' AS category, both_ AS operators, round((100.0 * both_ / n)::DECIMAL(38,12), 1)::DOUBLE AS pct FROM c
UNION ALL SELECT 'only_a', oa, round((100.0 * oa / n)::DECIMAL(38,12), 1)::DOUBLE FROM c
UNION ALL SELECT 'only_b', ob, round((100.0 * ob / n)::DECIMAL(38,12), 1)::DOUBLE FROM c
"""


def operators_above_mean(spark: SparkSession, base_dir: str, date_from: int = 20240301,
                         date_to: int = 20240331) -> DataFrame:
    """Operators whose total tons exceed the mean operator total, shown beside it."""
    wh = Warehouse(spark, base_dir)
    totals = (wh.facts_in_range("fact_production", date_from, date_to).groupBy("operator_id")
              .agg(F.sum("tons_mined").alias("total"))
              .join(wh.dim_operator.select("operator_id", "last_name", "first_name"), "operator_id"))
    mean = totals.agg(F.try_divide(F.sum("total"), F.count("total").cast("decimal(20,0)"))).scalar()
    out = totals.where(F.col("total") > mean).withColumn("mean_total", round_half_double(mean, 2))
    return shape(out, "operator_id bigint, last_name string, first_name string, total decimal(22,2), mean_total double")


OPERATORS_ABOVE_MEAN_SQL = """
WITH t AS (SELECT p.operator_id, o.last_name, o.first_name, sum(p.tons_mined) AS total FROM fact_production p
           JOIN dim_operator o ON o.operator_id = p.operator_id WHERE p.date_id BETWEEN 20240301 AND 20240331 GROUP BY 1, 2, 3)
SELECT operator_id, last_name, first_name, total, round((SELECT avg(total) FROM t)::DECIMAL(38,12), 2)::DOUBLE AS mean_total
FROM t WHERE total > (SELECT avg(total) FROM t)
"""


def furthest_below_mine_mean(spark: SparkSession, base_dir: str, date_from: int = 20240101, date_to: int = 20240331,
                             n: int = 15) -> DataFrame:
    """The ``n`` rows of the range furthest below their mine's mean for the
    range, among rows below the mine's all-time mean. Both means come from
    one aggregate over the fact."""
    wh = Warehouse(spark, base_dir)
    in_range = F.col("date_id").between(date_from, date_to)
    means = (wh.fact_production.groupBy("mine_id")
             .agg(F.try_divide(F.sum("tons_mined"), F.count("tons_mined").cast("decimal(20,0)")).alias("all_avg"),
                  F.try_divide(F.sum(F.when(in_range, F.col("tons_mined"))),
                               F.count(F.when(in_range, F.col("tons_mined"))).cast("decimal(20,0)")).alias("q_avg"))
             .join(wh.dim_mine.select("mine_id", "mine_name"), "mine_id"))
    # One row per mine of a fixed dimension: a bounded broadcast.
    rows = (wh.facts_in_range("fact_production", date_from, date_to)
            .select("production_id", "mine_id", "equipment_id", "tons_mined")
            .join(F.broadcast(means), "mine_id")
            .join(wh.dim_equipment.select("equipment_id", "equipment_name"), "equipment_id")
            .where(F.col("tons_mined") < F.col("all_avg")))
    order = [(F.col("tons_mined") - F.col("q_avg")).asc(), F.col("production_id").asc()]
    top = rows.orderBy(*order).limit(n)
    out = top.select(F.row_number().over(W.orderBy(*order)).alias("position"), "production_id", "mine_name",
                     "equipment_name", "tons_mined", round_half_double("q_avg", 0).alias("mine_avg"))
    return shape(out, "position int, production_id bigint, mine_name string, equipment_name string, "
                      "tons_mined decimal(12,2), mine_avg double")


FURTHEST_BELOW_MINE_MEAN_SQL = """
WITH a AS (SELECT mine_id, avg(tons_mined) AS all_avg,
                  avg(tons_mined) FILTER (WHERE date_id BETWEEN 20240101 AND 20240331) AS q_avg
           FROM fact_production GROUP BY mine_id)
SELECT row_number() OVER (ORDER BY p.tons_mined - a.q_avg, p.production_id) AS position, p.production_id, m.mine_name,
       e.equipment_name, p.tons_mined, round(a.q_avg::DECIMAL(38,12), 0)::DOUBLE AS mine_avg
FROM fact_production p JOIN a ON a.mine_id = p.mine_id JOIN dim_mine m ON m.mine_id = p.mine_id
JOIN dim_equipment e ON e.equipment_id = p.equipment_id
WHERE p.date_id BETWEEN 20240101 AND 20240331 AND p.tons_mined < a.all_avg
ORDER BY p.tons_mined - a.q_avg, p.production_id LIMIT 15
"""


def above_all_of_type(spark: SparkSession, base_dir: str, type_name: str = "TRUCK") -> DataFrame:
    """Rows with more tons than ALL rows of machines of ``type_name``. An
    empty comparison set passes every non-null row; a NULL in the set passes
    none. Rewritten as max, row count and non-null count of the set."""
    wh = Warehouse(spark, base_dir)
    of_type = wh.fact_production.join(
        wh.dim_equipment.where(F.col("type_name") == type_name).select("equipment_id"), "equipment_id", "left_semi")
    stats = of_type.agg(F.max("tons_mined").alias("mx"), F.count(F.lit(1)).alias("n"),
                        F.count("tons_mined").alias("k"))
    mx, n, k = (stats.select(c).scalar() for c in ("mx", "n", "k"))
    t = F.col("tons_mined")
    keep = F.when(n == 0, t.isNotNull()).when(n != k, F.lit(False)).otherwise(t > mx)
    out = wh.fact_production.where(keep)
    return shape(out, "production_id bigint, equipment_id bigint, tons_mined decimal(12,2)")


ABOVE_ALL_OF_TYPE_SQL = """
SELECT production_id, equipment_id, tons_mined FROM fact_production
WHERE tons_mined > ALL (SELECT p.tons_mined FROM fact_production p JOIN dim_equipment e ON e.equipment_id = p.equipment_id
                        WHERE e.type_name = 'TRUCK')
"""


def production_sample_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Production rows paired with samples of the same date, mine and shaft,
    summarised per mine and month: pairs, tons over pairs and mean Fe over
    pairs. Each side is aggregated per join key first, so a key with many
    rows on both sides costs one row, not their product."""
    wh = Warehouse(spark, base_dir)
    keys = ["date_id", "mine_id", "shaft_id"]
    prod = wh.fact_production.groupBy(*keys).agg(F.count(F.lit(1)).alias("np"), F.sum("tons_mined").alias("st"))
    samp = wh.fact_ore_quality.groupBy(*keys).agg(F.count(F.lit(1)).alias("ns"), F.sum("fe_content").alias("sf"),
                                                  F.count("fe_content").alias("nf"))
    j = prod.join(samp, keys)
    out = (j.groupBy("mine_id", (F.col("date_id") / 100).cast("int").alias("month"))
           .agg(F.sum(F.col("np") * F.col("ns")).alias("pairs"),
                F.sum(F.col("st") * F.col("ns")).alias("tons"),
                F.sum(F.col("sf") * F.col("np")).alias("fe_sum"), F.sum(F.col("nf") * F.col("np")).alias("fe_n"))
           .withColumn("avg_fe", ratio("fe_sum", F.col("fe_n").cast("decimal(20,0)"))))
    return shape(out, "mine_id int, month int, pairs bigint, tons decimal(32,2), avg_fe double")


PRODUCTION_SAMPLE_PAIRS_SQL = """
SELECT p.mine_id, (p.date_id // 100)::INT AS month, count(*) AS pairs, sum(p.tons_mined) AS tons, avg(q.fe_content::DOUBLE) AS avg_fe
FROM fact_production p JOIN fact_ore_quality q ON q.date_id = p.date_id AND q.mine_id = p.mine_id AND q.shaft_id = p.shaft_id
GROUP BY 1, 2
"""


def double_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of production rows sharing machine, shift and date with at
    least one pair of rows of different ids; pairs counted, not listed."""
    wh = Warehouse(spark, base_dir)
    out = distinct_id_pairs(wh.fact_production, ["equipment_id", "shift_id", "date_id"], "production_id") \
        .where(F.col("pairs") > 0)
    return shape(out, "equipment_id bigint, shift_id int, date_id int, row_count bigint, distinct_ids bigint, "
                      "pairs bigint")


DOUBLE_ENTRIES_SQL = """
WITH g AS (SELECT equipment_id, shift_id, date_id, count(*) AS row_count, count(DISTINCT production_id) AS distinct_ids
           FROM fact_production GROUP BY 1, 2, 3),
p AS (SELECT a.equipment_id, a.shift_id, a.date_id, count(*) AS pairs FROM fact_production a JOIN fact_production b
      ON a.equipment_id = b.equipment_id AND a.shift_id = b.shift_id AND a.date_id = b.date_id AND a.production_id < b.production_id
      GROUP BY 1, 2, 3)
SELECT g.equipment_id, g.shift_id, g.date_id, g.row_count, g.distinct_ids, p.pairs FROM g
JOIN p ON p.equipment_id = g.equipment_id AND p.shift_id = g.shift_id AND p.date_id = g.date_id
"""


def idle_machines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Machines that never appear in production (``NOT IN`` semantics)."""
    wh = Warehouse(spark, base_dir)
    out = not_in(wh.dim_equipment, "equipment_id", wh.fact_production, "equipment_id")
    return shape(out, "equipment_id bigint, equipment_name string, type_name string, status string")


IDLE_MACHINES_SQL = """
SELECT equipment_id, equipment_name, type_name, status FROM dim_equipment
WHERE equipment_id NOT IN (SELECT equipment_id FROM fact_production WHERE equipment_id IS NOT NULL)
"""


def machine_idle_days(spark: SparkSession, base_dir: str, machine: int = 1, date_from="2024-03-01",
                      date_to="2024-03-31") -> DataFrame:
    """Calendar days of the range on which one machine produced nothing."""
    wh = Warehouse(spark, base_dir)
    lo, hi = as_date(date_from), as_date(date_to)
    worked = (wh.fact_production.where(F.col("equipment_id") == machine)
              .where(F.col("date_id").between(lo.year * 10000 + lo.month * 100 + lo.day,
                                              hi.year * 10000 + hi.month * 100 + hi.day))
              .select("date_id").distinct())
    days = date_spine(spark, lo, hi).withColumn("date_id", date_id_of("day"))
    out = days.join(worked, "date_id", "left_anti").withColumn("day_name", F.date_format("day", DAY_NAME_PATTERN))
    return shape(out, "day date, day_name string")


MACHINE_IDLE_DAYS_SQL = """
SELECT d::DATE AS day, dayname(d) AS day_name FROM generate_series(DATE '2024-03-01', DATE '2024-03-31', INTERVAL 1 DAY) g(d)
WHERE NOT EXISTS (SELECT 1 FROM fact_production p WHERE p.equipment_id = 1 AND p.date_id = strftime(d, '%Y%m%d')::INT)
"""


def mine_idle_weekdays(spark: SparkSession, base_dir: str, mine: int = 1, date_from="2024-02-01",
                       date_to="2024-02-29") -> DataFrame:
    """Monday-to-Friday days of the range with no production at one mine.
    The fact is filtered by mine before the anti join."""
    wh = Warehouse(spark, base_dir)
    lo, hi = as_date(date_from), as_date(date_to)
    worked = (wh.fact_production.where(F.col("mine_id") == mine)
              .where(F.col("date_id").between(lo.year * 10000 + lo.month * 100 + lo.day,
                                              hi.year * 10000 + hi.month * 100 + hi.day))
              .select("date_id").distinct())
    days = (date_spine(spark, lo, hi).where(iso_weekday("day") <= 5).withColumn("date_id", date_id_of("day")))
    return shape(days.join(worked, "date_id", "left_anti"), "day date")


MINE_IDLE_WEEKDAYS_SQL = """
SELECT d::DATE AS day FROM generate_series(DATE '2024-02-01', DATE '2024-02-29', INTERVAL 1 DAY) g(d)
WHERE isodow(d) <= 5 AND NOT EXISTS (SELECT 1 FROM fact_production p WHERE p.mine_id = 1 AND p.date_id = strftime(d, '%Y%m%d')::INT)
"""


def sensors_on_producing_machines(spark: SparkSession, base_dir: str, date_from: int = 20240101,
                                  date_to: int = 20240331) -> DataFrame:
    """Sensors on machines that produced in the range (``IN`` subquery as a
    semi join), with sensor type and machine status."""
    wh = Warehouse(spark, base_dir)
    producing = wh.facts_in_range("fact_production", date_from, date_to).select("equipment_id").distinct()
    out = (wh.dim_sensor.join(producing, "equipment_id", "left_semi")
           .join(wh.dim_equipment.select("equipment_id", "equipment_name", F.col("status").alias("machine_status")),
                 "equipment_id"))
    return shape(out, "sensor_code string, sensor_type string, equipment_name string, machine_status string")


SENSORS_ON_PRODUCING_MACHINES_SQL = """
SELECT s.sensor_code, s.sensor_type, e.equipment_name, e.status AS machine_status FROM dim_sensor s
JOIN dim_equipment e ON e.equipment_id = s.equipment_id
WHERE s.equipment_id IN (SELECT equipment_id FROM fact_production WHERE date_id BETWEEN 20240101 AND 20240331)
"""
