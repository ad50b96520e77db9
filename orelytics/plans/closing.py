"""Month-end closing of production, the calendar table, and totals that late
rows have changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelytics.functions import shape
from orelytics.functions.dates import date_id_of
from orelytics.session import run_dir
from orelytics.sources.tables import FACTS, Warehouse

CLOSING_COLUMNS = ("mine_id int, rejected bigint, superseded bigint, tons decimal(22,2), hours decimal(22,2), "
                   "stop_hours double, mean_fe double")
TOTAL_COLUMNS = "date_id int, mine_id int, tons decimal(22,2)"


def judged_production(rows: DataFrame, machines: DataFrame, operators: DataFrame) -> DataFrame:
    """Production rows, one per ``production_id``, with ``reason``, why a row is
    rejected (NULL if it isn't), and ``superseded``, whether the same machine,
    operator, date and shift were entered again later."""
    known = (rows.dropDuplicates(["production_id"])
             .join(machines.select("equipment_id").distinct().withColumn("_machine", F.lit(True)), "equipment_id", "left")
             .join(operators.select("operator_id").distinct().withColumn("_operator", F.lit(True)), "operator_id", "left"))
    reason = (F.when(F.col("tons_mined") < 0, "negative tons")
              .when((F.col("operating_hours") == 0) & (F.col("tons_mined") > 0), "tons without hours")
              .when(F.col("_machine").isNull(), "unknown machine")
              .when(F.col("_operator").isNull(), "unknown operator"))
    judged = known.withColumn("reason", reason).drop("_machine", "_operator")
    entry = ["date_id", "shift_id", "equipment_id", "operator_id"]
    latest = judged.where("reason IS NULL").groupBy(*entry).agg(F.max("production_id").alias("_latest"))
    return (judged.join(latest, entry, "left")
            .withColumn("superseded", F.col("reason").isNull() & (F.col("production_id") < F.col("_latest"))).drop("_latest"))


def close_month(spark: SparkSession, base_dir: str, month: int = 202403, closing_dir: str | None = None,
                quarantine_dir: str | None = None) -> DataFrame:
    """Close a month (``YYYYMM``): one row per mine with its rejected and
    superseded production rows, the output of the others, the hours its
    machines stood still and the mean Fe of its valid samples.

    Rejected rows go to ``quarantine_dir`` with their reason, closing rows to
    ``closing_dir``. Closing a month again replaces its part of both tables.
    """
    wh = Warehouse(spark, base_dir)
    first, last = month * 100 + 1, month * 100 + 31
    judged_path = run_dir(spark, "judged-production")
    judged_production(wh.facts_in_range("fact_production", first, last), wh.dim_equipment, wh.dim_operator).write.parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    quarantine = f"{quarantine_dir or run_dir(spark, 'quarantine')}/month={month}"
    judged.where("reason IS NOT NULL").drop("superseded").write.mode("overwrite").parquet(quarantine)

    kept = F.col("reason").isNull() & ~F.col("superseded")
    output = judged.groupBy("mine_id").agg(
        F.count("reason").alias("rejected"), F.count_if("superseded").alias("superseded"),
        F.sum(F.when(kept, F.col("tons_mined"))).alias("tons"), F.sum(F.when(kept, F.col("operating_hours"))).alias("hours"))
    stopped = (wh.facts_in_range("fact_downtime", first, last).groupBy("equipment_id").agg(F.sum("duration_min").alias("minutes"))
               .join(wh.dim_equipment.select("equipment_id", "mine_id"), "equipment_id")
               .groupBy("mine_id").agg((F.sum("minutes") / 60).alias("stop_hours")))
    quality = (wh.facts_in_range("fact_ore_quality", first, last).where(F.col("fe_content").between(0, 100))
               .groupBy("mine_id").agg(F.avg("fe_content").alias("mean_fe")))
    closing = wh.dim_mine.select("mine_id").join(output, "mine_id", "left").join(stopped, "mine_id", "left").join(quality, "mine_id", "left")
    closing_path = f"{closing_dir or run_dir(spark, 'closing')}/month={month}"
    (shape(closing.fillna(0, ["rejected", "superseded", "tons", "hours", "stop_hours"]), CLOSING_COLUMNS)
     .write.mode("overwrite").parquet(closing_path))
    return shape(spark.read.parquet(closing_path), CLOSING_COLUMNS)


CLOSE_MONTH_SQL = """
WITH p AS (SELECT DISTINCT ON (production_id) * FROM fact_production WHERE date_id BETWEEN 20240301 AND 20240331),
j AS (SELECT *, tons_mined < 0 OR (operating_hours = 0 AND tons_mined > 0) OR equipment_id NOT IN (SELECT equipment_id FROM dim_equipment)
             OR operator_id IS NULL OR operator_id NOT IN (SELECT operator_id FROM dim_operator) AS bad FROM p),
r AS (SELECT *, row_number() OVER (PARTITION BY bad, date_id, shift_id, equipment_id, operator_id ORDER BY production_id DESC) AS n FROM j)
SELECT m.mine_id,
  (SELECT count(*) FROM r WHERE r.mine_id = m.mine_id AND bad) AS rejected,
  (SELECT count(*) FROM r WHERE r.mine_id = m.mine_id AND NOT bad AND n > 1) AS superseded,
  (SELECT coalesce(sum(tons_mined), 0) FROM r WHERE r.mine_id = m.mine_id AND NOT bad AND n = 1) AS tons,
  (SELECT coalesce(sum(operating_hours), 0) FROM r WHERE r.mine_id = m.mine_id AND NOT bad AND n = 1) AS hours,
  (SELECT coalesce(sum(d.duration_min), 0) / 60 FROM fact_downtime d JOIN dim_equipment e ON e.equipment_id = d.equipment_id
    WHERE e.mine_id = m.mine_id AND d.date_id BETWEEN 20240301 AND 20240331) AS stop_hours,
  (SELECT avg(q.fe_content) FROM fact_ore_quality q WHERE q.mine_id = m.mine_id AND q.date_id BETWEEN 20240301 AND 20240331
    AND q.fe_content BETWEEN 0 AND 100) AS mean_fe
FROM dim_mine m
"""


def date_dimension(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the calendar table: every day from the earliest to the latest date
    in the facts. A date key that is no real date (20240231) is ignored."""
    wh = Warehouse(spark, base_dir)
    keys = reduce(DataFrame.union, [getattr(wh, fact).select("date_id").distinct() for fact in FACTS])
    real = F.try_to_timestamp(F.col("date_id").cast("string"), F.lit("yyyyMMdd")).cast("date")
    days = (keys.select(real.alias("day")).agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL")
            .select(F.explode(F.sequence("first", "last")).alias("full_date")))
    calendar = shape(
        days.select("full_date", date_id_of("full_date").alias("date_id"), F.year("full_date").alias("year"), F.quarter("full_date").alias("quarter"),
                    F.month("full_date").alias("month"), F.date_format("full_date", "yyyy-MM").alias("year_month"),
                    F.date_format("full_date", "EEEE").alias("day_of_week_name"), (F.weekday("full_date") >= 5).alias("is_weekend")),
        "date_id int, full_date date, year int, quarter int, month int, year_month string, day_of_week_name string, is_weekend boolean")
    path = target_dir or run_dir(spark, "dim_date")
    calendar.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


DATE_DIMENSION_SQL = """
WITH k AS (SELECT date_id FROM fact_production UNION SELECT date_id FROM fact_telemetry
           UNION SELECT date_id FROM fact_downtime UNION SELECT date_id FROM fact_ore_quality),
r AS (SELECT try_strptime(date_id::VARCHAR, '%Y%m%d')::DATE AS d FROM k),
s AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM r)
SELECT strftime(d, '%Y%m%d')::INT AS date_id, d AS full_date, year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month,
       strftime(d, '%Y-%m') AS year_month, dayname(d) AS day_of_week_name, isodow(d) > 5 AS is_weekend FROM s
"""


def day_totals(production: DataFrame) -> DataFrame:
    """Tons per date and mine; repeated rows of a ``production_id`` count once."""
    totals = production.dropDuplicates(["production_id"]).groupBy("date_id", "mine_id").agg(F.sum("tons_mined").alias("tons"))
    return shape(totals, TOTAL_COLUMNS)


def restate_totals(spark: SparkSession, production: DataFrame, late: DataFrame, totals_dir: str) -> DataFrame:
    """Bring the totals stored in ``totals_dir`` (a folder per ``date_id``) up to
    date with the production table after ``late`` rows were added to it.

    Only dates and mines of ``late`` are summed again, and only folders of their
    dates are written. Returns the old and new total of each; running it again
    stores the same totals.
    """
    touched = late.select("date_id", "mine_id").distinct()
    stored = spark.read.schema(TOTAL_COLUMNS).parquet(totals_dir)
    new = day_totals(production.join(touched, ["date_id", "mine_id"], "left_semi"))
    of_dates = stored.join(touched.select("date_id").distinct(), "date_id", "left_semi")
    path = run_dir(spark, "restated-totals")
    (of_dates.withColumnRenamed("tons", "old_tons").join(new.withColumnRenamed("tons", "new_tons"), ["date_id", "mine_id"], "full")
     .write.parquet(path))
    restated = spark.read.parquet(path)
    totals = restated.select("date_id", "mine_id", F.coalesce("new_tons", "old_tons").alias("tons"))
    (totals.repartition("date_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date_id").parquet(totals_dir))
    kind = F.when(F.col("old_tons").isNull(), "new").otherwise("restated")
    return shape(restated.where("new_tons IS NOT NULL").withColumn("kind", kind),
                 "date_id int, mine_id int, old_tons decimal(22,2), new_tons decimal(22,2), kind string")
