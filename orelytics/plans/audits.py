"""Data-quality audits, constraint checks, profiles and lab-import
validation.

Errors become data: every rule yields rows with a code and a reason rather
than an exception in the middle of a load. Checks over one table share a
single aggregate pass (``count_if`` per rule).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orelytics.functions import shape
from orelytics.functions.dates import as_date
from orelytics.operators.changes import is_true
from orelytics.operators.profiling import dependency, profile_columns
from orelytics.session import run_dir
from orelytics.sources.tables import Warehouse

AUDIT_CHECKS = [
    (1, "negative tons", "error"),
    (2, "tons above 500", "warning"),
    (3, "zero hours with tons", "error"),
    (4, "days without production", "info"),
    (5, "Fe outside 0..100", "error"),
    (6, "stoppage over 1440 minutes", "warning"),
    (7, "machines without telemetry", "info"),
    (8, "duplicate machine-shift-date groups", "error"),
]


def _counts(df: DataFrame, checks: dict[int, object]) -> DataFrame:
    """One aggregate pass over ``df`` giving a (check_id, affected_rows) row per check."""
    agg = df.agg(*[F.count_if(cond).alias(f"c{i}") for i, cond in checks.items()])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("check_id"), F.col(f"c{i}").alias("affected_rows")) for i in checks])).alias("r")
    ).select("r.*")


def _row_count(df: DataFrame, check_id: int) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("affected_rows")).select(F.lit(check_id).alias("check_id"), "affected_rows")


def warehouse_audit(spark: SparkSession, base_dir: str, date_from: int = 20240101,
                    date_to: int = 20241231) -> DataFrame:
    """The eight warehouse checks, one row each with its affected row count.
    Checks 3, 5, 6 and 8 look at all dates; the others at the range.

    Each table is read once. Production is grouped by machine, shift and
    date (partially, before the shuffle) with a counter per row rule; the
    groups then give checks 1-3 as sums, duplicate groups (8) as a count, and
    idle days (4) as the range's calendar days less the distinct dates that
    produced."""
    wh = Warehouse(spark, base_dir)
    in_range = F.col("date_id").between(date_from, date_to)
    tons, hours, fe = F.col("tons_mined"), F.col("operating_hours"), F.col("fe_content")
    lo, hi = as_date(date_from), as_date(date_to)
    groups = (wh.fact_production.groupBy("equipment_id", "shift_id", "date_id")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(in_range & (tons < 0)).alias("c1"),
                   F.count_if(in_range & (tons > 500)).alias("c2"),
                   F.count_if((hours == 0) & (tons > 0)).alias("c3")))
    calendar_days = (hi - lo).days + 1
    real_day = F.try_to_date(F.col("date_id").cast("string"), "yyyyMMdd").isNotNull()
    totals = groups.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("c1", "c2", "c3")),
                        (F.lit(calendar_days) - F.count_distinct(F.when(in_range & real_day, F.col("date_id"))))
                        .alias("c4"),
                        F.count_if(F.col("n") > 1).alias("c8"))
    prod = totals.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("check_id"), F.col(f"c{i}").cast("bigint").alias("affected_rows"))
        for i in (1, 2, 3, 4, 8)])).alias("r")).select("r.*")
    samples = _counts(wh.fact_ore_quality, {5: fe.isNotNull() & ((fe < 0) | (fe > 100))})
    stops = _counts(wh.fact_downtime, {6: F.col("duration_min") > 1440})
    reporting = wh.facts_in_range("fact_telemetry", date_from, date_to).select("equipment_id").distinct()
    silent = _row_count(wh.dim_equipment.join(reporting, "equipment_id", "left_anti"), 7)
    counts = prod.unionByName(samples).unionByName(stops).unionByName(silent)
    meta = spark.createDataFrame(AUDIT_CHECKS, "check_id int, check_name string, severity string")
    out = F.broadcast(meta).join(counts, "check_id")
    return shape(out, "check_id int, check_name string, severity string, affected_rows bigint")


WAREHOUSE_AUDIT_SQL = """
SELECT 1 AS check_id, 'negative tons' AS check_name, 'error' AS severity,
       (SELECT count(*) FROM fact_production WHERE date_id BETWEEN 20240101 AND 20241231 AND tons_mined < 0) AS affected_rows
UNION ALL SELECT 2, 'tons above 500', 'warning', (SELECT count(*) FROM fact_production WHERE date_id BETWEEN 20240101 AND 20241231 AND tons_mined > 500)
UNION ALL SELECT 3, 'zero hours with tons', 'error', (SELECT count(*) FROM fact_production WHERE operating_hours = 0 AND tons_mined > 0)
UNION ALL SELECT 4, 'days without production', 'info', (SELECT count(*) FROM generate_series(DATE '2024-01-01', DATE '2024-12-31', INTERVAL 1 DAY) g(d)
   WHERE strftime(d, '%Y%m%d')::INT NOT IN (SELECT date_id FROM fact_production))
UNION ALL SELECT 5, 'Fe outside 0..100', 'error', (SELECT count(*) FROM fact_ore_quality WHERE fe_content < 0 OR fe_content > 100)
UNION ALL SELECT 6, 'stoppage over 1440 minutes', 'warning', (SELECT count(*) FROM fact_downtime WHERE duration_min > 1440)
UNION ALL SELECT 7, 'machines without telemetry', 'info', (SELECT count(*) FROM dim_equipment e WHERE NOT EXISTS
   (SELECT 1 FROM fact_telemetry t WHERE t.equipment_id = e.equipment_id AND t.date_id BETWEEN 20240101 AND 20241231))
UNION ALL SELECT 8, 'duplicate machine-shift-date groups', 'error', (SELECT count(*) FROM
   (SELECT 1 FROM fact_production GROUP BY equipment_id, shift_id, date_id HAVING count(*) > 1))
"""


def production_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every constraint violation of the production table, one row per
    broken rule and row: not-null operator, foreign keys to machines and
    operators, non-negative tons and trips, unique id (one row per id) and a
    zero divisor (zero hours with tons)."""
    wh = Warehouse(spark, base_dir)
    p = wh.fact_production

    def rule(cond, code, column):
        return F.when(cond, F.struct(F.lit(code).alias("code"), F.lit(column).alias("column_name")))

    row_rules = p.select("production_id", F.explode(F.filter(F.array(
        rule(F.col("operator_id").isNull(), "not_null", "operator_id"),
        rule(F.col("tons_mined") < 0, "check", "tons_mined"),
        rule(F.col("trips_count") < 0, "check", "trips_count"),
        rule((F.col("operating_hours") == 0) & (F.col("tons_mined") > 0), "zero_divisor", "operating_hours")),
        lambda x: x.isNotNull())).alias("v")).select("v.code", "v.column_name", "production_id")
    fk_machine = (p.select("production_id", "equipment_id")
                  .join(wh.dim_equipment.select("equipment_id"), "equipment_id", "left_anti")
                  .select(F.lit("foreign_key").alias("code"), F.lit("equipment_id").alias("column_name"),
                          "production_id"))
    fk_operator = (p.where(F.col("operator_id").isNotNull()).select("production_id", "operator_id")
                   .join(wh.dim_operator.select("operator_id"), "operator_id", "left_anti")
                   .select(F.lit("foreign_key").alias("code"), F.lit("operator_id").alias("column_name"),
                           "production_id"))
    unique = (p.groupBy("production_id").count().where(F.col("count") > 1)
              .select(F.lit("unique").alias("code"), F.lit("production_id").alias("column_name"), "production_id"))
    out = row_rules.unionByName(fk_machine).unionByName(fk_operator).unionByName(unique)
    return shape(out, "code string, column_name string, production_id bigint")


PRODUCTION_VIOLATIONS_SQL = """
SELECT 'not_null' AS code, 'operator_id' AS column_name, production_id FROM fact_production WHERE operator_id IS NULL
UNION ALL SELECT 'foreign_key', 'equipment_id', production_id FROM fact_production p
  WHERE NOT EXISTS (SELECT 1 FROM dim_equipment e WHERE e.equipment_id = p.equipment_id)
UNION ALL SELECT 'foreign_key', 'operator_id', production_id FROM fact_production p
  WHERE operator_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_operator o WHERE o.operator_id = p.operator_id)
UNION ALL SELECT 'check', 'tons_mined', production_id FROM fact_production WHERE tons_mined < 0
UNION ALL SELECT 'check', 'trips_count', production_id FROM fact_production WHERE trips_count < 0
UNION ALL SELECT 'unique', 'production_id', production_id FROM fact_production GROUP BY production_id HAVING count(*) > 1
UNION ALL SELECT 'zero_divisor', 'operating_hours', production_id FROM fact_production WHERE operating_hours = 0 AND tons_mined > 0
"""

PROFILED_COLUMNS = ("mine_id", "shift_id", "equipment_id", "date_id")


def production_profile(spark: SparkSession, base_dir: str, columns=PROFILED_COLUMNS) -> DataFrame:
    """Distinct count, NULL share, five commonest values and correlation with
    load order (``production_id``) of chosen production columns."""
    wh = Warehouse(spark, base_dir)
    out = profile_columns(wh.fact_production, list(columns), "production_id")
    return shape(out, "column_name string, distinct_values bigint, null_frac double, top_values array<string>, "
                      "order_corr double")


PRODUCTION_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, (SELECT count(DISTINCT {c}) FROM fact_production) AS distinct_values,
       (SELECT (count(*) - count({c}))::DOUBLE / count(*) FROM fact_production) AS null_frac,
       (SELECT list(v::VARCHAR ORDER BY n DESC, v) FROM (SELECT {c} AS v, count(*) AS n FROM fact_production
          WHERE {c} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 5)) AS top_values,
       (SELECT corr({c}::DOUBLE, production_id::DOUBLE) FROM fact_production) AS order_corr""" for c in PROFILED_COLUMNS)


def mine_shaft_dependency(spark: SparkSession, base_dir: str, a: str = "mine_id", b: str = "shaft_id") -> DataFrame:
    """How far column ``a`` determines column ``b`` in production."""
    wh = Warehouse(spark, base_dir)
    return shape(dependency(wh.fact_production, a, b), "distinct_pairs bigint, dependency double")


MINE_SHAFT_DEPENDENCY_SQL = """
WITH p AS (SELECT mine_id, shaft_id, count(*) AS n FROM fact_production WHERE mine_id IS NOT NULL AND shaft_id IS NOT NULL GROUP BY 1, 2),
a AS (SELECT mine_id, count(*) AS bs, sum(n) AS rows FROM p GROUP BY 1)
SELECT sum(bs)::BIGINT AS distinct_pairs, (sum(CASE WHEN bs = 1 THEN rows ELSE 0 END) / sum(rows))::DOUBLE AS dependency FROM a
"""

# --------------------------------------------------------------------------
# Raw laboratory import
# --------------------------------------------------------------------------

LAB_COLUMNS = ("row_id bigint, mine_name string, sample_date string, fe_content string, moisture string, "
               "status string, error_msg string")
DATE_TEXT = r"^\d{2}-\d{2}-\d{4}$"
DECIMAL_TEXT = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$"


def lab_checks(rows: DataFrame, mine_names: DataFrame) -> DataFrame:
    """Add ``new_status`` and ``new_error`` to rows in status 'NEW': checks
    run in order (bad date, fe not numeric, fe out of range, unknown mine)
    and the first failure is the message. A NULL date or Fe passes its
    checks; a NULL mine fails."""
    names = mine_names.select(F.col("mine_name").alias("_known")).distinct().withColumn("_hit", F.lit(True))
    j = rows.join(names, rows["mine_name"] == names["_known"], "left")
    d, fe = F.col("sample_date"), F.col("fe_content")
    bad_date = d.isNotNull() & (~d.rlike(DATE_TEXT) | F.try_to_date(d, "dd-MM-yyyy").isNull())
    numeric = fe.rlike(DECIMAL_TEXT)
    value = F.regexp_extract(fe, DECIMAL_TEXT, 1).try_cast("decimal(38,10)")
    error = (F.when(bad_date, "bad date")
             .when(fe.isNotNull() & ~numeric, "fe not numeric")
             .when(fe.isNotNull() & (value.isNull() | (value < 0) | (value > 100)), "fe out of range")  # NULL: too long for the type
             .when(F.col("_hit").isNull(), "unknown mine"))
    return (j.withColumn("new_error", error).drop("_known", "_hit")
            .withColumn("new_status", F.when(F.col("new_error").isNull(), "VALID").otherwise("ERROR")))


def lab_import(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Validate the raw lab rows in status 'NEW' (exactly), write the
    staging table back with their new status and message (other rows
    unchanged) and return the processed rows."""
    wh = Warehouse(spark, base_dir)
    staging = wh.staging_lab_results
    is_new = is_true(F.col("status") == "NEW")
    checked = lab_checks(staging.where(is_new), wh.dim_mine)
    updated = checked.select(*[F.col(c) for c in staging.columns if c not in ("status", "error_msg")],
                             F.col("new_status").alias("status"), F.col("new_error").alias("error_msg"))
    path = target_dir or run_dir(spark, "staging_lab_results")
    state = shape(updated, LAB_COLUMNS).unionByName(shape(staging.where(~is_new), LAB_COLUMNS))
    state.write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    processed = written.join(staging.where(is_new).select("row_id"), "row_id", "left_semi")
    return shape(processed, "row_id bigint, status string, error_msg string")


def lab_import_counts(processed: DataFrame) -> DataFrame:
    """Total, valid and error counts of a lab import."""
    return processed.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col("status") == "VALID").alias("valid"),
                         F.count_if(F.col("status") == "ERROR").alias("errors"))


def lab_import_report(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Run the lab import and report its total, valid and error counts."""
    return shape(lab_import_counts(lab_import(spark, base_dir, target_dir)), "total bigint, valid bigint, errors bigint")


LAB_IMPORT_SQL = r"""
WITH r AS (SELECT s.*, m.mine_name AS known FROM staging_lab_results s LEFT JOIN dim_mine m ON m.mine_name = s.mine_name
           WHERE s.status = 'NEW'),
c AS (SELECT row_id,
        CASE WHEN sample_date IS NOT NULL AND (NOT regexp_matches(sample_date, '^\d{2}-\d{2}-\d{4}$')
                  OR try_strptime(sample_date, '%d-%m-%Y') IS NULL) THEN 'bad date'
             WHEN fe_content IS NOT NULL AND NOT regexp_matches(fe_content, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN 'fe not numeric'
             WHEN fe_content IS NOT NULL AND (regexp_extract(fe_content, '^\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*$', 1)::DECIMAL(38,10) NOT BETWEEN 0 AND 100) THEN 'fe out of range'
             WHEN known IS NULL THEN 'unknown mine' END AS error_msg
      FROM r)
SELECT row_id, CASE WHEN error_msg IS NULL THEN 'VALID' ELSE 'ERROR' END AS status, error_msg FROM c
"""


LOADED_FACTS = ("fact_production", "fact_telemetry")


def load_latency(spark: SparkSession, base_dir: str, date_from: int = 20240101, date_to: int = 20250331,
                 late_days: int = 7) -> DataFrame:
    """How late rows reach the warehouse: per loaded fact and month of the
    event date, rows, rows loaded more than ``late_days`` days after their
    date, rows stamped before their own date, the longest delay and the
    median delay in days (interpolated).

    The delay is a whole number of days, so the exact median keeps one
    counter per distinct delay per month, merged across tasks.
    """
    wh = Warehouse(spark, base_dir)
    parts = []
    for name in LOADED_FACTS:
        rows = wh.facts_in_range(name, date_from, date_to)
        delay = F.datediff(F.to_date("loaded_at"), F.to_date(F.col("date_id").cast("string"), "yyyyMMdd"))
        parts.append(rows.select(F.lit(name).alias("table_name"),
                                 (F.col("date_id") / 100).cast("int").alias("month"), delay.alias("delay")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.groupBy("table_name", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("delay") > late_days).alias("late_rows"),
        F.count_if(F.col("delay") < 0).alias("early_rows"), F.max("delay").alias("max_delay_days"),
        F.percentile(F.col("delay"), 0.5).alias("median_delay_days"))
    return shape(out, "table_name string, month int, rows bigint, late_rows bigint, early_rows bigint, "
                      "max_delay_days int, median_delay_days double")


LOAD_LATENCY_SQL = " UNION ALL ".join(f"""
SELECT '{t}' AS table_name, (date_id // 100)::INT AS month, count(*) AS rows,
       count(*) FILTER (WHERE d > 7) AS late_rows, count(*) FILTER (WHERE d < 0) AS early_rows,
       max(d)::INT AS max_delay_days, quantile_cont(d, 0.5)::DOUBLE AS median_delay_days
FROM (SELECT date_id, date_diff('day', strptime(date_id::VARCHAR, '%Y%m%d')::DATE, loaded_at::DATE) AS d FROM {t}
      WHERE date_id BETWEEN 20240101 AND 20250331)
GROUP BY 1, 2""" for t in LOADED_FACTS)


LAB_IMPORT_REPORT_SQL = ("SELECT count(*) AS total, count(*) FILTER (WHERE error_msg IS NULL) AS valid, "
                         "count(*) FILTER (WHERE error_msg IS NOT NULL) AS errors FROM (" + LAB_IMPORT_SQL + ")")
