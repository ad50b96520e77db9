"""Loading of raw laboratory rows as typed ore samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orelytics.functions import shape
from orelytics.functions.dates import date_id_of
from orelytics.operators.changes import is_true
from orelytics.session import run_dir
from orelytics.sources.tables import Warehouse

DATE_FORMATS = {r"^\d{2}-\d{2}-\d{4}$": "dd-MM-yyyy", r"^\d{4}-\d{2}-\d{2}$": "yyyy-MM-dd"}
NUMBER = r"^[0-9]+([.,][0-9]+)?$"


def bare(text: str) -> Column:
    """A text without the white space around it."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def number_in(text: str) -> Column:
    """The number that a text holds, with a decimal point or comma, or NULL."""
    return F.when(bare(text).rlike(NUMBER), F.replace(bare(text), F.lit(","), F.lit(".")).cast("double"))


def read_samples(rows: DataFrame, mines: DataFrame) -> DataFrame:
    """Raw rows with typed ``date_id``, ``mine_id``, ``fe`` and ``water``, and
    ``reason``, why a row is rejected (NULL if it isn't)."""
    date = F.coalesce(*(F.when(bare("sample_date").rlike(pattern), F.try_to_date(bare("sample_date"), form)) for pattern, form in DATE_FORMATS.items()))
    known = mines.groupBy(F.lower(bare("mine_name")).alias("_name")).agg(F.min("mine_id").alias("mine_id"))
    typed = (rows.withColumn("_name", F.lower(bare("mine_name"))).join(known, "_name", "left").drop("_name")
             .withColumns({"date_id": date_id_of(date), "fe": number_in("fe_content"), "water": number_in("moisture")}))
    return typed.withColumn("reason", F.when(F.col("date_id").isNull(), "no date")
                            .when(F.col("fe_content").isNotNull() & ~F.coalesce(F.col("fe").between(0, 100), F.lit(False)), "fe is no number from 0 to 100")
                            .when(F.col("mine_id").isNull(), "unknown mine"))


def load_lab_results(spark: SparkSession, base_dir: str, batch: str = "1", samples_dir: str | None = None,
                     quarantine_dir: str | None = None, staging_dir: str | None = None) -> DataFrame:
    """Load the raw rows in status 'NEW', whichever usual date format, decimal
    mark or spelling of the mine they use; returns the loaded rows.

    Typed rows join the ore samples at ``samples_dir`` and rejected ones, with
    their reason, the quarantine, each under the name of the ``batch``, so a
    rerun replaces its own rows. ``staging_dir`` gets the staging table with the
    rows' new status.
    """
    wh = Warehouse(spark, base_dir)
    staging, is_new = wh.staging_lab_results, is_true(F.col("status") == "NEW")
    judged_path = run_dir(spark, "judged-samples")
    read_samples(staging.where(is_new), wh.dim_mine).write.parquet(judged_path)
    judged = spark.read.parquet(judged_path)
    loaded, rejected = judged.where("reason IS NULL"), judged.where("reason IS NOT NULL")

    sample = {"sample_number": F.concat(F.lit("LAB-"), "row_id"), "date_id": F.col("date_id"), "mine_id": F.col("mine_id"),
              "fe_content": F.col("fe"), "moisture": F.col("water")}
    columns = [sample.get(field.name, F.lit(None)).try_cast(field.dataType).alias(field.name) for field in wh.fact_ore_quality.schema]
    loaded.select(*columns).write.mode("overwrite").parquet(f"{samples_dir or run_dir(spark, 'ore-samples')}/batch={batch}")
    (rejected.select(*(c for c in staging.columns if c != "error_msg"), "reason")
     .write.mode("overwrite").parquet(f"{quarantine_dir or run_dir(spark, 'lab-quarantine')}/batch={batch}"))
    processed = judged.withColumns({"status": F.when(F.col("reason").isNull(), "VALID").otherwise("ERROR"), "error_msg": F.col("reason")})
    (processed.select(*staging.columns).unionByName(staging.where(~is_new))
     .write.mode("overwrite").parquet(staging_dir or run_dir(spark, "staging-after-load")))
    return shape(loaded.select("row_id", "date_id", "mine_id", F.col("fe").alias("fe_content"), F.col("water").alias("moisture")),
                 "row_id bigint, date_id int, mine_id int, fe_content double, moisture double")


LOAD_LAB_RESULTS_SQL = r"""
WITH s AS (SELECT row_id, fe_content IS NULL AS no_fe, regexp_replace(sample_date, '^\s+|\s+$', '', 'g') AS d, regexp_replace(fe_content, '^\s+|\s+$', '', 'g') AS fe,
                  regexp_replace(moisture, '^\s+|\s+$', '', 'g') AS w, lower(regexp_replace(mine_name, '^\s+|\s+$', '', 'g')) AS mine
           FROM staging_lab_results WHERE status = 'NEW'),
t AS (SELECT row_id, no_fe, CASE WHEN regexp_matches(d, '^\d{2}-\d{2}-\d{4}$') THEN try_strptime(d, '%d-%m-%Y')
                                 WHEN regexp_matches(d, '^\d{4}-\d{2}-\d{2}$') THEN try_strptime(d, '%Y-%m-%d') END AS day,
             CASE WHEN regexp_matches(fe, '^[0-9]+([.,][0-9]+)?$') THEN replace(fe, ',', '.')::DOUBLE END AS fe,
             CASE WHEN regexp_matches(w, '^[0-9]+([.,][0-9]+)?$') THEN replace(w, ',', '.')::DOUBLE END AS w,
             (SELECT min(mine_id) FROM dim_mine m WHERE lower(regexp_replace(m.mine_name, '^\s+|\s+$', '', 'g')) = s.mine) AS mine_id
      FROM s)
SELECT row_id, strftime(day, '%Y%m%d')::INT AS date_id, mine_id, fe AS fe_content, w AS moisture
FROM t WHERE day IS NOT NULL AND mine_id IS NOT NULL AND (no_fe OR fe BETWEEN 0 AND 100)
"""
