"""Window reports: shares, running totals, moving statistics, rankings and
daily dashboards.

Windows run over aggregates (per day, per machine-day, per operator), never
over raw fact rows without a partition. Top-n filters on ``row_number`` or
``rank`` let Catalyst insert a per-task group limit before the shuffle, and
per-group counts come from a grouped aggregate instead of a whole-partition
window, so a group holding a third of all rows is never sorted in one task
just to keep its first few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orelytics.functions import ratio, round_half_double, shape
from orelytics.functions.dates import as_date, date_id_of
from orelytics.operators.windows import ntile_of
from orelytics.plans.production import daily_tons
from orelytics.sources.calendar import date_spine
from orelytics.sources.tables import Warehouse


def rows_frame(w, n: int):
    """This row and up to ``n - 1`` preceding rows."""
    return w.rowsBetween(-(n - 1), W.currentRow)


def share_of_shift(spark: SparkSession, base_dir: str, day: int = 20240115, shift: int = 1) -> DataFrame:
    """Each production row's percent of all tons of one day and shift."""
    wh = Warehouse(spark, base_dir)
    rows = wh.fact_production.where((F.col("date_id") == day) & (F.col("shift_id") == shift))
    total = rows.agg(F.sum("tons_mined")).scalar()
    out = rows.select("production_id", "equipment_id", "tons_mined",
                      round_half_double(ratio(F.col("tons_mined") * 100, total), 1).alias("pct"))
    return shape(out, "production_id bigint, equipment_id bigint, tons_mined decimal(12,2), pct double")


SHARE_OF_SHIFT_SQL = """
SELECT production_id, equipment_id, tons_mined,
       round((100 * tons_mined / nullif(sum(tons_mined) OVER (), 0))::DECIMAL(38,12), 1)::DOUBLE AS pct
FROM fact_production WHERE date_id = 20240115 AND shift_id = 1
"""


def mine_running_tons(spark: SparkSession, base_dir: str, date_from: int = 20240101,
                      date_to: int = 20240131) -> DataFrame:
    """Cumulative daily tons per mine through the range."""
    wh = Warehouse(spark, base_dir)
    daily = (daily_tons(wh.facts_in_range("fact_production", date_from, date_to), ["mine_id", "date_id"])
             .join(wh.dim_mine.select("mine_id", "mine_name"), "mine_id")
             .groupBy("mine_name", "date_id").agg(F.sum("tons").alias("tons")))
    w = W.partitionBy("mine_name").orderBy("date_id").rowsBetween(W.unboundedPreceding, W.currentRow)
    out = daily.withColumn("running", F.sum("tons").over(w))
    return shape(out, "mine_name string, date_id int, tons decimal(22,2), running decimal(32,2)")


MINE_RUNNING_TONS_SQL = """
SELECT mine_name, date_id, tons, sum(tons) OVER (PARTITION BY mine_name ORDER BY date_id) AS running
FROM (SELECT m.mine_name, p.date_id, sum(p.tons_mined) AS tons FROM fact_production p
      JOIN dim_mine m ON m.mine_id = p.mine_id WHERE p.date_id BETWEEN 20240101 AND 20240131 GROUP BY 1, 2)
"""


def _mine_daily(wh: Warehouse, mine: int, date_from: int, date_to: int, measure: str, name: str) -> DataFrame:
    return (wh.facts_in_range("fact_production", date_from, date_to).where(F.col("mine_id") == mine)
            .groupBy("date_id").agg(F.sum(measure).alias(name)))


def fuel_moving_means(spark: SparkSession, base_dir: str, mine: int = 1, date_from: int = 20240101,
                      date_to: int = 20240331) -> DataFrame:
    """One mine's daily fuel with 7-row and 14-row moving means (rows, not
    calendar days)."""
    wh = Warehouse(spark, base_dir)
    daily = _mine_daily(wh, mine, date_from, date_to, "fuel_consumed_l", "fuel")
    # One row per production day of one mine: a bounded window.
    w = W.orderBy("date_id")
    out = daily.select("date_id", "fuel",
                       round_half_double(F.avg("fuel").over(rows_frame(w, 7)), 2).alias("avg7"),
                       round_half_double(F.avg("fuel").over(rows_frame(w, 14)), 2).alias("avg14"))
    return shape(out, "date_id int, fuel decimal(22,2), avg7 double, avg14 double")


FUEL_MOVING_MEANS_SQL = """
SELECT date_id, fuel,
       round(avg(fuel) OVER (ORDER BY date_id ROWS 6 PRECEDING)::DECIMAL(38,12), 2)::DOUBLE AS avg7,
       round(avg(fuel) OVER (ORDER BY date_id ROWS 13 PRECEDING)::DECIMAL(38,12), 2)::DOUBLE AS avg14
FROM (SELECT date_id, sum(fuel_consumed_l) AS fuel FROM fact_production
      WHERE mine_id = 1 AND date_id BETWEEN 20240101 AND 20240331 GROUP BY date_id)
"""


def tons_moving_max(spark: SparkSession, base_dir: str, mine: int = 1, date_from: int = 20240101,
                    date_to: int = 20240331) -> DataFrame:
    """One mine's daily tons with 7-row mean and max and each day's percent
    deviation from that mean."""
    wh = Warehouse(spark, base_dir)
    daily = _mine_daily(wh, mine, date_from, date_to, "tons_mined", "tons")
    w = rows_frame(W.orderBy("date_id"), 7)
    mean = F.sum("tons").over(w) / F.count("tons").over(w).cast("decimal(20,0)")
    out = daily.select("date_id", "tons", mean.alias("m"), F.max("tons").over(w).alias("max7"))
    out = out.select("date_id", "tons", F.col("m").cast("double").alias("avg7"), "max7",
                     round_half_double(ratio((F.col("tons") - F.col("m")) * 100, F.col("m")), 1).alias("dev_pct"))
    return shape(out, "date_id int, tons decimal(22,2), avg7 double, max7 decimal(22,2), dev_pct double")


TONS_MOVING_MAX_SQL = """
SELECT date_id, tons, a AS avg7, mx AS max7, round((100 * (tons - a) / nullif(a, 0))::DECIMAL(38,12), 1)::DOUBLE AS dev_pct
FROM (SELECT date_id, tons, avg(tons) OVER (ORDER BY date_id ROWS 6 PRECEDING) AS a,
             max(tons) OVER (ORDER BY date_id ROWS 6 PRECEDING) AS mx
      FROM (SELECT date_id, sum(tons_mined) AS tons FROM fact_production
            WHERE mine_id = 1 AND date_id BETWEEN 20240101 AND 20240331 GROUP BY date_id))
"""


def shift_day_specs(spark: SparkSession, base_dir: str, mine: int = 1, date_from: int = 20240101,
                    date_to: int = 20240131) -> DataFrame:
    """Per day and shift of one mine: the shift's previous tons, its share of
    the day and its 7-row mean, from reusable window specs."""
    wh = Warehouse(spark, base_dir)
    t = (wh.facts_in_range("fact_production", date_from, date_to).where(F.col("mine_id") == mine)
         .groupBy("date_id", "shift_id").agg(F.sum("tons_mined").alias("tons")))
    by_shift = W.partitionBy("shift_id").orderBy("date_id")
    by_day = W.partitionBy("date_id")
    out = t.select("date_id", "shift_id", "tons", F.lag("tons").over(by_shift).alias("prev_tons"),
                   round_half_double(ratio(F.col("tons") * 100, F.sum("tons").over(by_day)), 1).alias("day_share"),
                   F.avg("tons").over(rows_frame(by_shift, 7)).cast("double").alias("avg7"))
    return shape(out, "date_id int, shift_id int, tons decimal(22,2), prev_tons decimal(22,2), day_share double, "
                      "avg7 double")


SHIFT_DAY_SPECS_SQL = """
SELECT date_id, shift_id, tons, lag(tons) OVER (PARTITION BY shift_id ORDER BY date_id) AS prev_tons,
       round((100 * tons / nullif(sum(tons) OVER (PARTITION BY date_id), 0))::DECIMAL(38,12), 1)::DOUBLE AS day_share,
       avg(tons) OVER (PARTITION BY shift_id ORDER BY date_id ROWS 6 PRECEDING)::DOUBLE AS avg7
FROM (SELECT date_id, shift_id, sum(tons_mined) AS tons FROM fact_production
      WHERE mine_id = 1 AND date_id BETWEEN 20240101 AND 20240131 GROUP BY 1, 2)
"""


def _operator_tons(wh: Warehouse, date_from: int, date_to: int, keys: list[str]) -> DataFrame:
    return (wh.facts_in_range("fact_production", date_from, date_to).where(F.col("operator_id").isNotNull())
            .groupBy(*keys, "operator_id").agg(F.sum("tons_mined").alias("tons")))


def best_operator_per_shift(spark: SparkSession, base_dir: str, date_from: int = 20240101,
                            date_to: int = 20240331) -> DataFrame:
    """Per shift, the operator with most tons (smaller id on a tie). A
    ``max_by`` aggregate, so it merges partial results per task."""
    wh = Warehouse(spark, base_dir)
    ops = wh.dim_operator.select("operator_id", "last_name")
    per_op = _operator_tons(wh, date_from, date_to, ["shift_id"]).join(ops, "operator_id")
    best = per_op.groupBy("shift_id").agg(
        F.max_by(F.struct("operator_id", "last_name", "tons"),
                 F.struct(F.col("tons"), (-F.col("operator_id")).alias("o"))).alias("b"))
    out = best.select("shift_id", "b.operator_id", "b.last_name", "b.tons")
    return shape(out, "shift_id int, operator_id bigint, last_name string, tons decimal(22,2)")


BEST_OPERATOR_PER_SHIFT_SQL = """
SELECT shift_id, operator_id, last_name, tons FROM (
  SELECT p.shift_id, p.operator_id, o.last_name, sum(p.tons_mined) AS tons,
         row_number() OVER (PARTITION BY p.shift_id ORDER BY sum(p.tons_mined) DESC, p.operator_id) AS rn
  FROM fact_production p JOIN dim_operator o ON o.operator_id = p.operator_id
  WHERE p.date_id BETWEEN 20240101 AND 20240331 GROUP BY 1, 2, 3)
WHERE rn = 1
"""


def operator_type_ranks(spark: SparkSession, base_dir: str, date_from: int = 20240101, date_to: int = 20240630,
                        top: int = 5) -> DataFrame:
    """Top operators by tons within each machine type, ties kept: rank,
    dense rank and the quartile of the whole type (assigned before the
    filter). The quartile comes from the row position and the type's operator
    count, so only the leading rows of each type are ever ordered."""
    wh = Warehouse(spark, base_dir)
    per_op = (_operator_tons(wh, date_from, date_to, ["equipment_id"])
              .join(wh.dim_equipment.select("equipment_id", "type_name"), "equipment_id")
              .groupBy("type_name", "operator_id").agg(F.sum("tons").alias("tons"))
              .join(wh.dim_operator.select("operator_id"), "operator_id", "left_semi"))
    counts = per_op.groupBy("type_name").agg(F.count(F.lit(1)).alias("n"))
    w = W.partitionBy("type_name").orderBy(F.col("tons").desc())
    leading = (per_op.withColumn("rnk", F.rank().over(w)).where(F.col("rnk") <= top)
               .withColumn("drnk", F.dense_rank().over(w))
               .withColumn("pos", F.row_number().over(W.partitionBy("type_name")
                                                      .orderBy(F.col("tons").desc(), "operator_id"))))
    out = leading.join(counts, "type_name").withColumn("quartile", ntile_of(F.col("pos"), F.col("n"), 4))
    return shape(out, "type_name string, operator_id bigint, tons decimal(22,2), rnk int, drnk int, quartile int")


OPERATOR_TYPE_RANKS_SQL = """
SELECT type_name, operator_id, tons, rnk, drnk, quartile FROM (
  SELECT type_name, operator_id, tons,
         rank() OVER (PARTITION BY type_name ORDER BY tons DESC) AS rnk,
         dense_rank() OVER (PARTITION BY type_name ORDER BY tons DESC) AS drnk,
         ntile(4) OVER (PARTITION BY type_name ORDER BY tons DESC, operator_id) AS quartile
  FROM (SELECT e.type_name, p.operator_id, sum(p.tons_mined) AS tons FROM fact_production p
        JOIN dim_equipment e ON e.equipment_id = p.equipment_id JOIN dim_operator o ON o.operator_id = p.operator_id
        WHERE p.date_id BETWEEN 20240101 AND 20240630 GROUP BY 1, 2))
WHERE rnk <= 5
"""


def best_days_per_machine(spark: SparkSession, base_dir: str, year: int = 2024, k: int = 3) -> DataFrame:
    """Each machine's ``k`` best days of the year and the gap to its record."""
    wh = Warehouse(spark, base_dir)
    daily = daily_tons(wh.facts_in_range("fact_production", year * 10000 + 101, year * 10000 + 1231),
                       ["equipment_id", "date_id"])
    w = W.partitionBy("equipment_id").orderBy(F.col("tons").desc(), "date_id")
    record = daily.groupBy("equipment_id").agg(F.max("tons").alias("record"))
    out = (daily.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
           .join(record, "equipment_id").withColumn("gap", F.col("record") - F.col("tons")))
    return shape(out, "equipment_id bigint, position int, date_id int, tons decimal(22,2), gap decimal(23,2)")


BEST_DAYS_PER_MACHINE_SQL = """
SELECT equipment_id, position, date_id, tons, rec - tons AS gap FROM (
  SELECT equipment_id, date_id, tons, row_number() OVER (PARTITION BY equipment_id ORDER BY tons DESC, date_id) AS position,
         max(tons) OVER (PARTITION BY equipment_id) AS rec
  FROM (SELECT equipment_id, date_id, sum(tons_mined) AS tons FROM fact_production
        WHERE date_id BETWEEN 20240101 AND 20241231 GROUP BY 1, 2))
WHERE position <= 3
"""


def daily_dashboard(spark: SparkSession, base_dir: str, mine: int = 1, date_from: int = 20240101,
                    date_to: int = 20240131, rank_by: str = "date") -> DataFrame:
    """One mine's daily tons with change, 7-row mean, running total, rank and
    tertile by date, the month's median and distance from it, and a trend
    (change under 5% stable, else up or down; no change reads down).

    By default days are ranked by date; ``rank_by="tons"`` ranks them by
    tons, highest first (ties share a rank; tertiles break ties by date)."""
    if rank_by not in ("date", "tons"):
        raise ValueError(f"rank_by must be 'date' or 'tons', not {rank_by!r}")
    wh = Warehouse(spark, base_dir)
    daily = _mine_daily(wh, mine, date_from, date_to, "tons_mined", "tons")
    median = daily.agg(F.percentile(F.col("tons").cast("double"), 0.5)).scalar()
    # One row per production day of one mine: bounded windows.
    w = W.orderBy("date_id")
    prev = F.lag("tons").over(w)
    change = ratio((F.col("tons") - prev) * 100, prev)
    out = daily.select(
        "date_id", "tons", prev.alias("prev_tons"), round_half_double(change, 1).alias("pct_change"),
        F.avg("tons").over(rows_frame(w, 7)).cast("double").alias("avg7"),
        F.sum("tons").over(w.rowsBetween(W.unboundedPreceding, W.currentRow)).alias("running"),
        F.rank().over(w if rank_by == "date" else W.orderBy(F.col("tons").desc())).alias("day_rank"),
        F.ntile(3).over(w if rank_by == "date" else W.orderBy(F.col("tons").desc(), "date_id")).alias("tertile"),
        median.alias("median"),
        round_half_double(ratio((F.col("tons").cast("double") - median) * 100, median), 1).alias("pct_from_median"),
        F.when(F.abs(change) < 5, "stable").when(change > 0, "up").otherwise("down").alias("trend"))
    return shape(out, "date_id int, tons decimal(22,2), prev_tons decimal(22,2), pct_change double, avg7 double, "
                      "running decimal(32,2), day_rank int, tertile int, median double, pct_from_median double, "
                      "trend string")


DAILY_DASHBOARD_SQL = """
WITH d AS (SELECT date_id, sum(tons_mined) AS tons FROM fact_production
           WHERE mine_id = 1 AND date_id BETWEEN 20240101 AND 20240131 GROUP BY date_id),
med AS (SELECT quantile_cont(tons::DOUBLE, 0.5) AS median FROM d),
x AS (SELECT d.*, lag(tons) OVER (ORDER BY date_id) AS prev_tons FROM d)
SELECT date_id, tons, prev_tons,
       round((100 * (tons - prev_tons) / nullif(prev_tons, 0))::DECIMAL(38,12), 1)::DOUBLE AS pct_change,
       avg(tons) OVER (ORDER BY date_id ROWS 6 PRECEDING)::DOUBLE AS avg7,
       sum(tons) OVER (ORDER BY date_id) AS running,
       rank() OVER (ORDER BY date_id) AS day_rank, ntile(3) OVER (ORDER BY date_id) AS tertile,
       median, round((100 * (tons::DOUBLE - median) / nullif(median, 0))::DECIMAL(38,12), 1)::DOUBLE AS pct_from_median,
       CASE WHEN abs(100 * (tons - prev_tons) / nullif(prev_tons, 0)) < 5 THEN 'stable'
            WHEN 100 * (tons - prev_tons) / nullif(prev_tons, 0) > 0 THEN 'up' ELSE 'down' END AS trend
FROM x, med
"""


def daily_progress(spark: SparkSession, base_dir: str, date_from="2025-01-01", date_to="2025-01-14") -> DataFrame:
    """Every calendar day of the range with tons (0 when idle), running total,
    running mean per day and whether the day beat that mean."""
    wh = Warehouse(spark, base_dir)
    lo, hi = as_date(date_from), as_date(date_to)
    daily = daily_tons(wh.facts_in_range("fact_production", date_id_of(F.lit(lo)).cast("int"),
                                         date_id_of(F.lit(hi)).cast("int")), ["date_id"])
    spine = date_spine(spark, lo, hi).withColumn("date_id", date_id_of("day"))
    # One row per calendar day of the range: bounded windows.
    w = W.orderBy("day").rowsBetween(W.unboundedPreceding, W.currentRow)
    filled = spine.join(F.broadcast(daily), "date_id", "left").withColumn("tons", F.coalesce("tons", F.lit(0)))
    running = F.sum("tons").over(w)
    out = filled.select("day", "tons", running.alias("running"),
                        (running / F.count(F.lit(1)).over(w)).cast("double").alias("running_avg"))
    out = out.withColumn("above", F.col("tons") > F.col("running_avg"))
    return shape(out, "day date, tons decimal(22,2), running decimal(32,2), running_avg double, above boolean")


def daily_progress_summary(progress: DataFrame) -> DataFrame:
    """Period total, mean per day and the best day (first maximum; NULL if
    no day is positive) of a :func:`daily_progress` result."""
    best = F.min_by("day", F.struct((-F.col("tons")).alias("t"), F.col("day")))
    return progress.agg(F.sum("tons").alias("total"), F.avg("tons").cast("double").alias("mean_per_day"),
                        F.when(F.max("tons") > 0, best).alias("best_day"))


def daily_progress_totals(spark: SparkSession, base_dir: str, date_from="2025-01-01",
                          date_to="2025-01-14") -> DataFrame:
    """The closing lines of the daily progress report: period total, mean per
    calendar day (idle days count as 0) and the first best day."""
    return shape(daily_progress_summary(daily_progress(spark, base_dir, date_from, date_to)),
                 "total decimal(32,2), mean_per_day double, best_day date")


DAILY_PROGRESS_TOTALS_SQL = """
WITH s AS (SELECT d::DATE AS day FROM generate_series(DATE '2025-01-01', DATE '2025-01-14', INTERVAL 1 DAY) g(d)),
p AS (SELECT strptime(date_id::VARCHAR, '%Y%m%d')::DATE AS day, sum(tons_mined) AS tons FROM fact_production
      WHERE date_id BETWEEN 20250101 AND 20250114 GROUP BY 1),
f AS (SELECT s.day, coalesce(p.tons, 0) AS tons FROM s LEFT JOIN p ON p.day = s.day)
SELECT sum(tons) AS total, avg(tons)::DOUBLE AS mean_per_day,
       CASE WHEN max(tons) > 0 THEN arg_min(day, (-tons, day)) END AS best_day
FROM f
"""


DAILY_PROGRESS_SQL = """
WITH s AS (SELECT d::DATE AS day FROM generate_series(DATE '2025-01-01', DATE '2025-01-14', INTERVAL 1 DAY) g(d)),
p AS (SELECT strptime(date_id::VARCHAR, '%Y%m%d')::DATE AS day, sum(tons_mined) AS tons FROM fact_production
      WHERE date_id BETWEEN 20250101 AND 20250114 GROUP BY 1),
f AS (SELECT s.day, coalesce(p.tons, 0) AS tons FROM s LEFT JOIN p ON p.day = s.day)
SELECT day, tons, sum(tons) OVER (ORDER BY day) AS running,
       (sum(tons) OVER (ORDER BY day) / count(*) OVER (ORDER BY day))::DOUBLE AS running_avg,
       tons > sum(tons) OVER (ORDER BY day) / count(*) OVER (ORDER BY day) AS above
FROM f
"""
