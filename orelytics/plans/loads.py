"""Batch load jobs: validated appends, daily replacement, summaries,
tolerant loads, upserts and table rewrites.

Parquet has no transactions, so each job validates first and then writes:
a Spark write job commits all of its files or none, rejects are written
before the accepted rows replace anything, archives before deletions, and a
new table state goes to a new path rather than over the path being read.
Validation is data: every rule gives a reason column, never an exception in
the middle of a load.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelytics.functions import round_half, shape
from orelytics.functions.dates import as_date, as_date_id
from orelytics.operators.changes import is_true, upsert
from orelytics.plans.production import shift_name
from orelytics.session import ensure_checkpoint_dir, run_dir
from orelytics.sources.calendar import date_spine
from orelytics.sources.sinks import create_table, write_clustered
from orelytics.sources.tables import Warehouse

PRODUCTION_COLUMNS = ("production_id bigint, date_id int, shift_id int, mine_id int, shaft_id int, "
                      "equipment_id bigint, operator_id bigint, location_id int, ore_grade_id int, "
                      "tons_mined decimal(12,2), tons_transported decimal(12,2), trips_count int, "
                      "distance_km decimal(12,2), fuel_consumed_l decimal(12,2), operating_hours decimal(12,2), "
                      "loaded_at timestamp_ntz")


def _known(df: DataFrame, keys: DataFrame, col: str, flag: str) -> DataFrame:
    """Left join a presence flag for ``col`` against the distinct keys."""
    return df.join(keys.select(col).distinct().withColumn(flag, F.lit(True)), col, "left")


def _now() -> _dt.datetime:
    return _dt.datetime.now().replace(microsecond=0)


def _write_day(rows: DataFrame, path: str, day: int) -> None:
    """Add one day to a table partitioned by ``date_id``. Loading the day again
    replaces it, so a rerun leaves one copy of each row."""
    rows.drop("date_id").write.mode("overwrite").parquet(f"{path}/date_id={day}")


# --------------------------------------------------------------------------
# All-or-nothing and ordered batches
# --------------------------------------------------------------------------

def batch_violation(wh: Warehouse, rows: DataFrame) -> DataFrame:
    """Flag production rows with negative tons, an unknown or NULL machine
    or an unknown or NULL operator."""
    flagged = _known(_known(rows, wh.dim_equipment, "equipment_id", "_eq"), wh.dim_operator, "operator_id", "_op")
    bad = (F.col("tons_mined") < 0) | F.col("_eq").isNull() | F.col("_op").isNull()
    return flagged.withColumn("_bad", F.coalesce(bad, F.lit(True))).drop("_eq", "_op")


def load_all_or_nothing(spark: SparkSession, base_dir: str, day: int = 20240315, dry_run: bool = False,
                        target_dir: str | None = None) -> DataFrame:
    """Append one day's production batch to the target table only if every
    row passes validation; otherwise (or on a dry run) append nothing.
    Returns batch rows, violating rows and appended rows."""
    wh = Warehouse(spark, base_dir)
    # The batch is pinned first, so the rows appended are the rows validated.
    ensure_checkpoint_dir(spark)
    batch = wh.fact_production.where(F.col("date_id") == day).checkpoint()
    counts = batch_violation(wh, batch).agg(F.count(F.lit(1)).alias("n"), F.count_if("_bad").alias("bad")).first()
    appended = 0
    if counts["bad"] == 0 and not dry_run and counts["n"] > 0:
        _write_day(shape(batch, PRODUCTION_COLUMNS), target_dir or run_dir(spark, "fact_production"), day)
        appended = counts["n"]
    return spark.createDataFrame([(counts["n"], counts["bad"], appended)],
                                 "batch_rows bigint, violations bigint, appended bigint")


def load_until_failure(spark: SparkSession, base_dir: str, day: int = 20240315,
                       target_dir: str | None = None) -> DataFrame:
    """Load a day's production, sample and telemetry batches in order,
    keeping every batch before the first invalid one; one validation
    aggregate per batch."""
    wh = Warehouse(spark, base_dir)
    target = target_dir or run_dir(spark, "ordered_load")
    # Each batch is pinned before its check, so the rows appended are the rows validated.
    ensure_checkpoint_dir(spark)
    prod = wh.fact_production.where(F.col("date_id") == day).checkpoint()
    checks = []
    p = _known(prod, wh.dim_equipment, "equipment_id", "_eq")
    checks.append(("production", prod, p.agg(F.count(F.lit(1)).alias("n"), F.count_if(
        is_true(F.col("tons_mined") < 0) | F.col("_eq").isNull()).alias("bad"))))
    samples = wh.fact_ore_quality.where(F.col("date_id") == day).checkpoint()
    fe = F.col("fe_content")
    s = _known(samples, wh.dim_mine, "mine_id", "_mine")
    checks.append(("samples", samples, s.agg(F.count(F.lit(1)).alias("n"), F.count_if(
        is_true(fe.isNotNull() & ((fe < 0) | (fe > 100))) | F.col("_mine").isNull()).alias("bad"))))
    readings = wh.fact_telemetry.where(F.col("date_id") == day).checkpoint()
    t = _known(readings, wh.dim_sensor, "sensor_id", "_sensor")
    checks.append(("telemetry", readings, t.agg(F.count(F.lit(1)).alias("n"),
                                                F.count_if(F.col("_sensor").isNull()).alias("bad"))))
    results, ok_so_far = [], True
    for no, (name, rows, agg) in enumerate(checks, 1):
        r = agg.first()
        valid = r["bad"] == 0
        ok_so_far = ok_so_far and valid
        if ok_so_far:
            _write_day(rows, f"{target}/{name}", day)
        results.append((no, name, r["n"], valid, ok_so_far))
    return spark.createDataFrame(results, "batch_no int, batch_name string, batch_rows bigint, valid boolean, "
                                          "loaded boolean")


# --------------------------------------------------------------------------
# Daily replacement with quarantine
# --------------------------------------------------------------------------

def daily_production_checks(wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Status of each staged row: the first failing reason ('negative tons',
    'unknown equipment', 'unknown operator'); other rows of a machine with a
    rejected row that day are 'blocked'; the rest 'loaded'."""
    flagged = _known(_known(staged, wh.dim_equipment, "equipment_id", "_eq"), wh.dim_operator, "operator_id", "_op")
    reason = (F.when(is_true(F.col("tons_mined") < 0), "negative tons")
              .when(F.col("_eq").isNull(), "unknown equipment")
              .when(F.col("_op").isNull(), "unknown operator"))
    checked = flagged.withColumn("reject_reason", reason).drop("_eq", "_op")
    blocked = (checked.where(F.col("reject_reason").isNotNull() & F.col("equipment_id").isNotNull())
               .select("equipment_id").distinct().withColumn("_blocked", F.lit(True)))
    out = checked.join(blocked, "equipment_id", "left")
    status = (F.when(F.col("reject_reason").isNotNull(), "rejected")
              .when(F.col("_blocked").isNotNull(), "blocked").otherwise("loaded"))
    return (out.withColumn("status", status)
            .withColumn("reject_reason", F.when(F.col("status") == "blocked", "machine blocked")
                        .otherwise(F.col("reject_reason")))
            .drop("_blocked"))


def load_daily_production(spark: SparkSession, base_dir: str, day: int = 20240315,
                          target_dir: str | None = None) -> DataFrame:
    """Validate one day's staged production rows, write rejects with their
    reason to that day's partition of the reject table (``<target>_rejected``),
    then replace that day's partition of the date-partitioned production
    table at ``target_dir`` with the loaded rows only (an all-rejected day ends
    up empty). Both writes replace the day, so rerunning a day after a failure
    leaves one copy of each row. Fails when nothing is staged."""
    wh = Warehouse(spark, base_dir)
    staged = wh.fact_production.where(F.col("date_id") == day)
    if staged.isEmpty():
        raise ValueError(f"no staged production rows for {day}")
    target = target_dir or run_dir(spark, "fact_production_by_date")
    checked = daily_production_checks(wh, staged)
    ensure_checkpoint_dir(spark)
    work = checked.checkpoint()
    (work.where(F.col("status") != "loaded")
     .select(*[c.split()[0] for c in PRODUCTION_COLUMNS.split(", ") if not c.startswith("date_id ")],
             "status", "reject_reason", F.lit(_now()).cast("timestamp_ntz").alias("rejected_at"))
     .write.mode("overwrite").parquet(f"{target}_rejected/date_id={day}"))
    _write_day(shape(work.where(F.col("status") == "loaded"), PRODUCTION_COLUMNS), target, day)
    out = work.select("production_id", "equipment_id", "operator_id", "tons_mined", "status", "reject_reason")
    return shape(out, "production_id bigint, equipment_id bigint, operator_id bigint, tons_mined decimal(12,2), "
                      "status string, reject_reason string")


def daily_load_counts(result: DataFrame) -> DataFrame:
    """Validated, rejected and loaded counts of a daily production load."""
    return result.agg(F.count(F.lit(1)).alias("validated"),
                      F.count_if(F.col("status") != "loaded").alias("rejected"),
                      F.count_if(F.col("status") == "loaded").alias("loaded"))


def load_daily_production_counts(spark: SparkSession, base_dir: str, day: int = 20240315,
                                 target_dir: str | None = None) -> DataFrame:
    """Run the daily production load for ``day`` and report its validated,
    rejected (rejected or blocked) and loaded row counts."""
    return daily_load_counts(load_daily_production(spark, base_dir, day, target_dir))


LOAD_DAILY_PRODUCTION_COUNTS_SQL = """
WITH s AS (SELECT p.*, e.equipment_id IS NOT NULL AS eq, o.operator_id IS NOT NULL AS op FROM fact_production p
           LEFT JOIN (SELECT DISTINCT equipment_id FROM dim_equipment) e ON e.equipment_id = p.equipment_id
           LEFT JOIN (SELECT DISTINCT operator_id FROM dim_operator) o ON o.operator_id = p.operator_id
           WHERE p.date_id = 20240315),
r AS (SELECT *, (tons_mined < 0) IS TRUE OR NOT eq OR NOT op AS bad FROM s),
b AS (SELECT DISTINCT equipment_id FROM r WHERE bad)
SELECT count(*) AS validated,
       count(*) FILTER (WHERE bad OR equipment_id IN (SELECT equipment_id FROM b)) AS rejected,
       count(*) FILTER (WHERE NOT bad AND equipment_id NOT IN (SELECT equipment_id FROM b)) AS loaded
FROM r
"""


# --------------------------------------------------------------------------
# Summaries appended to report tables
# --------------------------------------------------------------------------

SHIFT_SUMMARY_COLUMNS = ("report_date date, shift_name string, mine_name string, total_tons decimal(12,2), "
                         "equipment_used int, efficiency decimal(5,1)")


def shift_summary(spark: SparkSession, base_dir: str, date_from="2025-01-01", date_to="2025-01-15") -> DataFrame:
    """Per date, shift and mine: tons, distinct machines and efficiency
    ``100 * hours / (8 * machines)``. One grouped plan replaces a loop over days."""
    wh = Warehouse(spark, base_dir)
    lo, hi = as_date(date_from), as_date(date_to)
    rows = wh.facts_in_range("fact_production", lo.year * 10000 + lo.month * 100 + lo.day,
                             hi.year * 10000 + hi.month * 100 + hi.day)
    out = (rows.join(wh.dim_mine.select("mine_id", "mine_name"), "mine_id")
           .groupBy("date_id", "shift_id", "mine_name")
           .agg(F.sum("tons_mined").alias("total_tons"), F.countDistinct("equipment_id").alias("equipment_used"),
                F.sum("operating_hours").alias("hours"))
           .select(F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("report_date"),
                   shift_name().alias("shift_name"), "mine_name", "total_tons", "equipment_used",
                   round_half(F.try_divide(F.col("hours") * 100, F.col("equipment_used") * 8), 1).alias("efficiency")))
    return shape(out, SHIFT_SUMMARY_COLUMNS)


def load_shift_summary(spark: SparkSession, base_dir: str, date_from="2025-01-01", date_to="2025-01-15",
                       target_dir: str | None = None) -> DataFrame:
    """Store the shift summary of a date range in the report table with a
    creation time; returns the rows of that range. The table is parted by date
    and a run replaces the dates that it has rows for, so ranges may overlap."""
    path = target_dir or run_dir(spark, "report_shift_summary")
    (shift_summary(spark, base_dir, date_from, date_to).withColumn("created_at", F.lit(_now()).cast("timestamp_ntz"))
     .hint("rebalance", "report_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_date").parquet(path))
    stored = spark.read.schema(f"{SHIFT_SUMMARY_COLUMNS}, created_at timestamp_ntz").parquet(path)
    return shape(stored.where(F.col("report_date").between(as_date(date_from), as_date(date_to))), SHIFT_SUMMARY_COLUMNS)


def rows_per_date(spark: SparkSession, summary: DataFrame, date_from, date_to) -> DataFrame:
    """Rows written per calendar date of the range, zero for idle dates."""
    spine = date_spine(spark, date_from, date_to, name="report_date")
    per_day = summary.groupBy("report_date").agg(F.count(F.lit(1)).alias("rows"))
    return spine.join(per_day, "report_date", "left").select("report_date", F.coalesce("rows", F.lit(0)).alias("rows"))


def shift_summary_report(spark: SparkSession, base_dir: str, date_from="2025-01-01", date_to="2025-01-15",
                         target_dir: str | None = None) -> DataFrame:
    """Run the shift summary load and report the rows it wrote for each date,
    idle dates included."""
    written = load_shift_summary(spark, base_dir, date_from, date_to, target_dir)
    return shape(rows_per_date(spark, written, date_from, date_to).withColumnRenamed("rows", "rows_written"),
                 "report_date date, rows_written bigint")


SHIFT_SUMMARY_REPORT_SQL = """
SELECT g.day::DATE AS report_date, count(DISTINCT (p.shift_id, p.mine_id)) FILTER (WHERE m.mine_id IS NOT NULL) AS rows_written
FROM range(DATE '2025-01-01', DATE '2025-01-16', INTERVAL 1 DAY) g(day)
LEFT JOIN fact_production p ON p.date_id = strftime(g.day, '%Y%m%d')::INT LEFT JOIN dim_mine m ON m.mine_id = p.mine_id GROUP BY 1
"""

SHIFT_SUMMARY_SQL = """
SELECT strptime(p.date_id::VARCHAR, '%Y%m%d')::DATE AS report_date,
       CASE p.shift_id WHEN 1 THEN 'morning' WHEN 2 THEN 'day' WHEN 3 THEN 'night' END AS shift_name,
       m.mine_name, sum(p.tons_mined)::DECIMAL(12,2) AS total_tons, count(DISTINCT p.equipment_id)::INT AS equipment_used,
       round((100 * sum(p.operating_hours) / (8 * count(DISTINCT p.equipment_id)))::DECIMAL(38,12), 1)::DECIMAL(5,1) AS efficiency
FROM fact_production p JOIN dim_mine m ON m.mine_id = p.mine_id
WHERE p.date_id BETWEEN 20250101 AND 20250115 GROUP BY p.date_id, p.shift_id, m.mine_name
"""


# --------------------------------------------------------------------------
# Error-tolerant load and checked writes
# --------------------------------------------------------------------------

def _write_parted(rows: DataFrame, part: str, path: str) -> DataFrame:
    """Write ``rows`` in one pass, one folder per value of ``part``, in place of
    what an earlier run left there; returns the stored rows."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(part).parquet(path))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def tolerant_downtime_load(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Check every stoppage in order (unknown equipment, unknown reason,
    missing duration), store the passing rows apart from the failing ones
    (``fact_downtime/status=loaded`` and ``status=error``), log one error row
    (source, key, message) per failing row, and return each row's status."""
    wh = Warehouse(spark, base_dir)
    rows = _known(_known(wh.fact_downtime, wh.dim_equipment, "equipment_id", "_eq"),
                  wh.dim_downtime_reason, "reason_id", "_rs")
    reason = (F.when(F.col("_eq").isNull(), "unknown equipment").when(F.col("_rs").isNull(), "unknown reason")
              .when(F.col("duration_min").isNull(), "missing duration"))
    checked = (rows.withColumn("error_reason", reason).drop("_eq", "_rs")
               .withColumn("status", F.when(F.col("error_reason").isNull(), "loaded").otherwise("error")))
    path = target_dir or run_dir(spark, "downtime_load")
    # The log and the result come from the stored rows, even if new files land
    # in the source while the job runs.
    stored = _write_parted(checked, "status", f"{path}/fact_downtime")
    (stored.where(F.col("status") == "error")
     .select(F.lit("fact_downtime").alias("source"), F.col("downtime_id").cast("string").alias("record_key"),
             F.col("error_reason").alias("message"), F.lit(_now()).cast("timestamp_ntz").alias("logged_at"))
     .write.mode("overwrite").parquet(f"{path}/error_log"))
    return shape(stored, "downtime_id bigint, status string, error_reason string")


TOLERANT_DOWNTIME_LOAD_SQL = """
SELECT d.downtime_id,
       CASE WHEN e.equipment_id IS NULL OR r.reason_id IS NULL OR d.duration_min IS NULL THEN 'error' ELSE 'loaded' END AS status,
       CASE WHEN e.equipment_id IS NULL THEN 'unknown equipment' WHEN r.reason_id IS NULL THEN 'unknown reason'
            WHEN d.duration_min IS NULL THEN 'missing duration' END AS error_reason
FROM fact_downtime d LEFT JOIN dim_equipment e ON e.equipment_id = d.equipment_id
LEFT JOIN dim_downtime_reason r ON r.reason_id = d.reason_id
"""


def tolerant_downtime_report(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Run the error-tolerant downtime load and report loaded and error counts."""
    result = tolerant_downtime_load(spark, base_dir, target_dir)
    return shape(result.agg(F.count_if(F.col("status") == "loaded").alias("loaded"),
                            F.count_if(F.col("status") == "error").alias("errors")), "loaded bigint, errors bigint")


TOLERANT_DOWNTIME_REPORT_SQL = ("SELECT count(*) FILTER (WHERE status = 'loaded') AS loaded, "
                                "count(*) FILTER (WHERE status = 'error') AS errors FROM ("
                                + TOLERANT_DOWNTIME_LOAD_SQL + ")")


def checked_view_write(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write stoppages through an unplanned-only view: rows whose condition is
    true are stored under ``outcome=accepted``, the rest (false or NULL) under
    ``outcome=refused`` with a reason."""
    outcome = F.when(is_true(F.col("is_planned") == F.lit(False)), "accepted").otherwise("refused")
    rows = Warehouse(spark, base_dir).fact_downtime.withColumn("outcome", outcome).withColumn(
        "refusal", F.when(F.col("outcome") == "refused", "view condition is_planned = false not met"))
    stored = _write_parted(rows, "outcome", target_dir or run_dir(spark, "unplanned_downtime"))
    return shape(stored.withColumn("accepted", F.col("outcome") == "accepted"), "downtime_id bigint, accepted boolean")


CHECKED_VIEW_WRITE_SQL = "SELECT downtime_id, coalesce(is_planned = false, false) AS accepted FROM fact_downtime"


# --------------------------------------------------------------------------
# KPI upsert
# --------------------------------------------------------------------------

KPI_COLUMNS = ("mine_id int, date_id int, tons_mined decimal(22,2), oee_percent double, downtime_hours double, "
               "quality_score double, status string, error_detail string")


def daily_kpi_rows(spark: SparkSession, base_dir: str, day: int, per_mine_downtime: bool = False) -> DataFrame:
    """One KPI row per mine for a day: tons, ``100 * hours / 8`` (uncapped),
    downtime hours of every stoppage that day (by default not split by mine;
    ``per_mine_downtime`` counts only stoppages of the mine's own machines),
    mean Fe. A mine whose arithmetic fails is kept with
    status ERROR and a detail."""
    wh = Warehouse(spark, base_dir)
    prod = (wh.fact_production.where(F.col("date_id") == day).groupBy("mine_id")
            .agg(F.try_sum("tons_mined").alias("tons_mined"), F.try_sum("operating_hours").alias("hours"),
                 F.count("tons_mined").alias("_n_tons"), F.count("operating_hours").alias("_n_hours")))
    fe = (wh.fact_ore_quality.where(F.col("date_id") == day).groupBy("mine_id")
          .agg(F.avg(F.col("fe_content").cast("double")).alias("quality_score")))
    stoppages = wh.fact_downtime.where(F.col("date_id") == day)
    mines = wh.dim_mine.select("mine_id")
    if per_mine_downtime:
        down = (stoppages.join(wh.dim_equipment.select("equipment_id", "mine_id"), "equipment_id")
                .groupBy("mine_id").agg(F.sum("duration_min").alias("_down_min")))
        mines = mines.join(down, "mine_id", "left")
        down_min = F.col("_down_min")
    else:
        down_min = stoppages.agg(F.sum("duration_min")).scalar()
    oee = F.try_divide(F.try_multiply(F.col("hours"), F.lit(100)), F.lit(8))
    # A sum that overflows is NULL although it had values.
    failed = ((F.col("_n_hours") > 0) & oee.isNull()) | ((F.col("_n_tons") > 0) & F.col("tons_mined").isNull())
    failed = F.coalesce(failed, F.lit(False))
    out = (mines.join(prod, "mine_id", "left").join(fe, "mine_id", "left")
           .select("mine_id", F.lit(day).alias("date_id"), "tons_mined", oee.cast("double").alias("oee_percent"),
                   (down_min / 60.0).alias("downtime_hours"), "quality_score",
                   F.when(failed, "ERROR").otherwise("OK").alias("status"),
                   F.when(failed, "tons or oee_percent could not be computed").alias("error_detail")))
    return shape(out, KPI_COLUMNS)


def load_daily_kpi(spark: SparkSession, base_dir: str, day: int = 20240315, current_path: str | None = None,
                   new_path: str | None = None, full_refresh: bool = False,
                   per_mine_downtime: bool = False) -> DataFrame:
    """Upsert one day's KPI rows into the KPI table on (mine, date): an
    existing key gets only its tons refreshed (by default; with
    ``full_refresh`` every KPI column and the status are refreshed), a new key
    is inserted whole. Reads the table at ``current_path`` (none means an
    empty table), writes the new state to ``new_path`` and returns that day's
    rows from it."""
    fresh = daily_kpi_rows(spark, base_dir, day, per_mine_downtime) \
        .withColumn("calculated_at", F.lit(_now()).cast("timestamp_ntz"))
    current = spark.read.parquet(current_path) if current_path else spark.createDataFrame([], fresh.schema)
    refreshed = ([c for c in fresh.columns if c not in ("mine_id", "date_id")] if full_refresh else ["tons_mined"])
    state = upsert(current, fresh, ["mine_id", "date_id"], refreshed)
    path = new_path or run_dir(spark, "daily_kpi")
    state.write.mode("overwrite").parquet(path)
    return shape(spark.read.parquet(path).where(F.col("date_id") == day), KPI_COLUMNS)


def kpi_counts(rows: DataFrame) -> DataFrame:
    """Processed, ok and error counts of a KPI run."""
    return rows.agg(F.count(F.lit(1)).alias("processed"), F.count_if(F.col("status") == "OK").alias("ok"),
                    F.count_if(F.col("status") == "ERROR").alias("error"))


def load_daily_kpi_report(spark: SparkSession, base_dir: str, day: int = 20240315,
                          new_path: str | None = None) -> DataFrame:
    """Run the daily KPI load into an empty table and report processed, ok
    and error counts."""
    return shape(kpi_counts(load_daily_kpi(spark, base_dir, day, new_path=new_path)),
                 "processed bigint, ok bigint, error bigint")


DAILY_KPI_REPORT_SQL = "SELECT count(*) AS processed, count(*) AS ok, 0::BIGINT AS error FROM dim_mine"

DAILY_KPI_SQL = """
SELECT m.mine_id, 20240315 AS date_id, p.tons_mined, (100 * p.hours / 8)::DOUBLE AS oee_percent,
       (SELECT sum(duration_min) FROM fact_downtime WHERE date_id = 20240315) / 60.0 AS downtime_hours,
       q.fe AS quality_score, 'OK' AS status, NULL::VARCHAR AS error_detail
FROM dim_mine m
LEFT JOIN (SELECT mine_id, sum(tons_mined) AS tons_mined, sum(operating_hours) AS hours FROM fact_production
           WHERE date_id = 20240315 GROUP BY 1) p ON p.mine_id = m.mine_id
LEFT JOIN (SELECT mine_id, avg(fe_content::DOUBLE) AS fe FROM fact_ore_quality WHERE date_id = 20240315 GROUP BY 1) q
  ON q.mine_id = m.mine_id
"""


# --------------------------------------------------------------------------
# Deletes and layout rewrites
# --------------------------------------------------------------------------

def delete_day(spark: SparkSession, base_dir: str, day: int = 20240401, target_dir: str | None = None) -> DataFrame:
    """Delete one day's production rows from the table partitioned by date at
    ``target_dir``, which is first laid out from the production table if it
    isn't there. Only that day's folder is rewritten. Returns deleted and
    remaining counts."""
    facts = Warehouse(spark, base_dir).fact_production
    path = target_dir or run_dir(spark, "fact_production_by_date")
    reader = spark.read.schema(facts.schema)
    try:
        table = reader.parquet(path)
    except AnalysisException:  # not laid out yet
        write_clustered(facts, path, ["date_id"], ["equipment_id"], mode="append")
        table = reader.parquet(path)
    deleted = table.where(F.col("date_id") == day).count()
    if deleted:
        create_table(spark, facts.drop("date_id").schema, f"{path}/date_id={day}")
    return spark.createDataFrame([(deleted, reader.parquet(path).count())], "deleted bigint, remaining bigint")


DELETE_DAY_SQL = """
SELECT count(*) FILTER (WHERE date_id = 20240401) AS deleted, count(*) FILTER (WHERE date_id IS DISTINCT FROM 20240401) AS remaining
FROM fact_production
"""


def production_by_date(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Rewrite the production table partitioned by ``date_id`` and sorted
    by machine within each partition, so date-range reads prune folders and
    machine lookups skip row groups; returns the rows read back."""
    wh = Warehouse(spark, base_dir)
    path = target_dir or run_dir(spark, "fact_production_by_date")
    write_clustered(wh.fact_production, path, ["date_id"], ["equipment_id"])
    return shape(spark.read.parquet(path), "production_id bigint, date_id int, equipment_id bigint, "
                                           "tons_mined decimal(12,2)")


PRODUCTION_BY_DATE_SQL = "SELECT production_id, date_id, equipment_id, tons_mined FROM fact_production"


# --------------------------------------------------------------------------
# Dimension loads driven by a batch DataFrame
# --------------------------------------------------------------------------

def insert_with_audit(spark: SparkSession, batch: DataFrame, equipment_path: str, log_path: str) -> DataFrame:
    """Append a batch of machines to the equipment table and one log row per
    inserted machine (``INSERT`` with 'name / inventory number'), both
    derived from the same batch; returns the log rows of this batch."""
    stamp = _now()
    batch.write.mode("append").parquet(equipment_path)
    log = batch.select("equipment_id", F.lit("INSERT").alias("action"),
                       F.concat(F.col("equipment_name"), F.lit(" / "), F.col("inventory_number")).alias("details"),
                       F.lit(stamp).cast("timestamp_ntz").alias("logged_at"))
    log.write.mode("append").parquet(log_path)
    written = spark.read.parquet(log_path).where(F.col("logged_at") == F.lit(stamp).cast("timestamp_ntz"))
    return shape(written.join(batch.select("equipment_id"), "equipment_id", "left_semi"),
                 "equipment_id bigint, action string, details string")


OPERATOR_COLUMNS = ("operator_id bigint, tab_number string, last_name string, first_name string, "
                    "middle_name string, position string, qualification string, hire_date date, mine_id int")


def upsert_operators(spark: SparkSession, current: DataFrame, batch: DataFrame, new_path: str) -> DataFrame:
    """Insert-or-update operators on ``tab_number``: an existing operator
    changes only position and qualification, a new tab number is inserted
    whole. Writes the new table to ``new_path`` and returns it."""
    state = upsert(shape(current, OPERATOR_COLUMNS), shape(batch, OPERATOR_COLUMNS), ["tab_number"],
                   ["position", "qualification"])
    state.write.mode("overwrite").parquet(new_path)
    return shape(spark.read.parquet(new_path), OPERATOR_COLUMNS)


REASON_COLUMNS = "reason_id int, reason_code string, reason_name string, category string, description string"


def merge_reasons(spark: SparkSession, current: DataFrame, source: DataFrame, new_path: str) -> DataFrame:
    """Merge staged downtime reasons on ``reason_code``: matched codes take
    the source's name, category and description (NULLs too); new codes get
    fresh ids after the current maximum. Fails on a repeated source code."""
    from orelytics.operators.changes import merge_dimension
    state = merge_dimension(shape(current, REASON_COLUMNS), source, "reason_code", "reason_id",
                            ["reason_name", "category", "description"])
    state.write.mode("overwrite").parquet(new_path)
    return shape(spark.read.parquet(new_path), REASON_COLUMNS)


NATURAL_KEY = ["date_id", "shift_id", "equipment_id", "operator_id"]


def new_production_rows(target: DataFrame, staged: DataFrame, keys=NATURAL_KEY) -> DataFrame:
    """Valid staged rows (tons >= 0, hours > 0) whose natural key is not in
    the target. A NULL key part never matches, so such rows are new; copies
    inside the batch are all kept."""
    valid = staged.where(is_true((F.col("tons_mined") >= 0) & (F.col("operating_hours") > 0)))
    return valid.join(target.select(*keys).distinct(), list(keys), "left_anti").select(*staged.columns)


def append_new_rows(spark: SparkSession, target_path: str, staged: DataFrame, keys=NATURAL_KEY) -> DataFrame:
    """Append the new staged rows to the production table at
    ``target_path``; returns the added rows and leaves the counts before and
    after to :func:`table_rows`."""
    target = spark.read.parquet(target_path)
    added = new_production_rows(target, staged, keys)
    batch_path = f"{target_path}_batch_{_dt.datetime.now().strftime('%Y%m%d%H%M%S%f')}"
    shape(added, PRODUCTION_COLUMNS).write.mode("overwrite").parquet(batch_path)
    spark.read.parquet(batch_path).write.mode("append").parquet(target_path)
    return shape(spark.read.parquet(batch_path), "production_id bigint, date_id int, shift_id int, "
                                                 "equipment_id bigint, operator_id bigint, tons_mined decimal(12,2)")


def append_counts(spark: SparkSession, target_path: str, staged: DataFrame) -> DataFrame:
    """Append the new staged rows and report the table's row counts before and
    after, and how many were added."""
    before = table_rows(spark, target_path)
    added = append_new_rows(spark, target_path, staged).count()
    return spark.createDataFrame([(before, added, table_rows(spark, target_path))],
                                 "before_count bigint, added_count bigint, after_count bigint")


def table_rows(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).count()
