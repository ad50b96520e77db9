"""Operators' shifts worked without a break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orelytics.functions import shape
from orelytics.functions.dates import date_of
from orelytics.sources.tables import Warehouse

SHIFTS_PER_DAY = 3


def unbroken_duties(spark: SparkSession, base_dir: str, at_least: int = 2) -> DataFrame:
    """Runs of ``at_least`` shifts that an operator worked without a free shift
    between: the first shift, how many, on how many machines, and the hours.

    Shifts are numbered through: shift 1 of a day follows shift 3 of the day
    before. Runs are found on one row per operator and shift, so an operator id
    that stands on very many records costs no more than the calendar. Only records
    of the runs that are kept are worked on further. Records with the same
    ``production_id`` are copies and count once.
    """
    rows = (Warehouse(spark, base_dir).fact_production
            .where(F.col("operator_id").isNotNull() & F.col("shift_id").between(1, SHIFTS_PER_DAY))
            .select("production_id", "operator_id", "equipment_id", "operating_hours",
                    (F.unix_date(date_of("date_id")) * SHIFTS_PER_DAY + F.col("shift_id") - 1).alias("slot")))
    of_operator = W.partitionBy("operator_id")
    # A run starts after a gap, and ends with the shift before the next start or with the operator's last one.
    runs = (rows.select("operator_id", F.col("slot").alias("first")).distinct()
            .withColumn("before", F.lag("first").over(of_operator.orderBy("first"))).withColumn("latest", F.max("first").over(of_operator))
            .where(F.col("before").isNull() | (F.col("before") < F.col("first") - 1))
            .withColumn("last", F.coalesce(F.lead("before").over(of_operator.orderBy("first")), "latest"))
            .where(F.col("last") - F.col("first") + 1 >= at_least))
    slots = runs.select("operator_id", "first", "last", F.explode(F.sequence("first", "last")).alias("slot"))
    duties = (rows.join(slots, ["operator_id", "slot"]).dropDuplicates(["production_id"])
              .groupBy("operator_id", "first", "last").agg(F.countDistinct("equipment_id").alias("machines"), F.sum("operating_hours").alias("hours"))
              .withColumn("shifts", F.col("last") - F.col("first") + 1)
              .withColumn("first_day", F.date_from_unix_date(F.floor(F.col("first") / SHIFTS_PER_DAY).cast("int")))
              .withColumn("first_shift", F.pmod("first", F.lit(SHIFTS_PER_DAY)) + 1))
    return shape(duties, "operator_id bigint, first_day date, first_shift int, shifts bigint, machines bigint, hours decimal(22,2)")


# A duty starts at a shift whose predecessor wasn't worked; later shifts belong to the latest start.
UNBROKEN_DUTIES_SQL = """
WITH p AS (SELECT DISTINCT production_id, operator_id, equipment_id, operating_hours, shift_id, strptime(date_id::VARCHAR, '%Y%m%d')::DATE AS day
           FROM fact_production WHERE operator_id IS NOT NULL AND shift_id IN (1, 2, 3)),
s AS (SELECT DISTINCT operator_id, day, shift_id FROM p),
b AS (SELECT operator_id, day, shift_id FROM s WHERE NOT EXISTS (SELECT 1 FROM s q WHERE q.operator_id = s.operator_id AND
        CASE s.shift_id WHEN 1 THEN q.day = s.day - 1 AND q.shift_id = 3 ELSE q.day = s.day AND q.shift_id = s.shift_id - 1 END)),
d AS (SELECT p.*, (SELECT max((b.day, b.shift_id)) FROM b WHERE b.operator_id = p.operator_id AND (b.day, b.shift_id) <= (p.day, p.shift_id)) AS first FROM p)
SELECT operator_id, first[1] AS first_day, first[2] AS first_shift, count(DISTINCT (day, shift_id)) AS shifts,
       count(DISTINCT equipment_id) AS machines, sum(operating_hours) AS hours
FROM d GROUP BY operator_id, first HAVING count(DISTINCT (day, shift_id)) >= 2
"""
