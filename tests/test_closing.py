import os

from pyspark.sql import functions as F

from orelytics.operators.hierarchy import subtree_sums
from orelytics.plans import closing as c
from orelytics.plans import locations
from tests.oracle import assert_same_rows


def test_closing_matches_sql_and_replaces_itself(spark, sf001, scratch_dir):
    closing, quarantine = f"{scratch_dir}/closing", f"{scratch_dir}/quarantine"
    for _ in range(2):
        assert_same_rows(c.close_month(spark, sf001, closing_dir=closing, quarantine_dir=quarantine), sf001, c.CLOSE_MONTH_SQL)
    c.close_month(spark, sf001, 202404, closing, quarantine)
    stored, rejected = spark.read.parquet(closing), spark.read.parquet(quarantine)
    assert {r.month: r["count"] for r in stored.groupBy("month").count().collect()} == {202403: 6, 202404: 6}
    assert rejected.where("month = 202403").count() == stored.where("month = 202403").agg(F.sum("rejected")).first()[0]
    assert rejected.where("reason IS NULL").count() == 0


def test_rejected_superseded_and_kept_rows_add_up(spark, sf001):
    production = spark.read.parquet(f"{sf001}/fact_production.parquet")
    judged = c.judged_production(production, spark.read.parquet(f"{sf001}/dim_equipment.parquet"), spark.read.parquet(f"{sf001}/dim_operator.parquet"))
    assert judged.count() == production.select("production_id").distinct().count()
    assert judged.where("superseded AND reason IS NOT NULL").count() == 0


def test_calendar_matches_sql(spark, sf001):
    assert_same_rows(c.date_dimension(spark, sf001), sf001, c.DATE_DIMENSION_SQL)


def test_calendar_ignores_impossible_dates(spark, scratch_dir):
    # Made-up keys: 31 February and 0 are no dates.
    for fact, days in (("production", [20240228, 20240231]), ("telemetry", [20240302]), ("downtime", [0]), ("ore_quality", [])):
        spark.createDataFrame([(day,) for day in days], "date_id int").write.parquet(f"{scratch_dir}/fact_{fact}.parquet")
    days = c.date_dimension(spark, scratch_dir).orderBy("date_id").collect()
    assert [d.date_id for d in days] == [20240228, 20240229, 20240301, 20240302]
    assert [d.is_weekend for d in days] == [False, False, False, True]


def test_restated_totals_equal_a_full_count(spark, sf001, scratch_dir):
    production = spark.read.parquet(f"{sf001}/fact_production.parquet")
    earlier = F.col("loaded_at") < F.lit("2025-01-01").cast("timestamp_ntz")
    path = f"{scratch_dir}/totals"
    c.day_totals(production.where(earlier)).repartition("date_id").write.partitionBy("date_id").parquet(path)
    late = production.where(~earlier)
    files = lambda: {(day, name) for day in os.listdir(path) if day.startswith("date_id=") for name in os.listdir(f"{path}/{day}")}
    before, touched = files(), {f"date_id={r.date_id}" for r in late.select("date_id").distinct().collect()}
    first = c.restate_totals(spark, production, late, path).collect()
    stored = lambda: {tuple(r) for r in spark.read.parquet(path).select("date_id", "mine_id", "tons").collect()}
    whole = {tuple(r) for r in c.day_totals(production).collect()}
    assert stored() == whole
    assert {f for f in before if f[0] not in touched} == {f for f in files() if f[0] not in touched}
    again = c.restate_totals(spark, production, late, path).collect()
    assert stored() == whole
    assert {(r.date_id, r.mine_id, r.new_tons) for r in first} == {(r.date_id, r.mine_id, r.old_tons) for r in again}


def test_location_tons_match_sql(spark, sf001):
    assert_same_rows(locations.location_tons(spark, sf001), sf001, locations.LOCATION_TONS_SQL)


def test_subtree_sums(spark):
    # Made-up tree of four levels, an orphan and a cycle; every node has its id as value but node 3.
    nodes = spark.createDataFrame([(1, None), (2, 1), (3, 1), (4, 3), (5, 4), (6, 99), (7, 8), (8, 7), (9, None)], "id int, parent int")
    own = spark.createDataFrame([(i, i) for i in (1, 2, 4, 5, 6, 7, 8)], "id int, v bigint")
    got = {r.id: (r.level, r.root, r.own, r.total) for r in subtree_sums(spark, nodes, "id", "parent", own, "v").collect()}
    assert got == {1: (1, 1, 1, 12), 2: (2, 1, 2, 2), 3: (2, 1, 0, 9), 4: (3, 1, 4, 9), 5: (4, 1, 5, 5), 9: (1, 9, 0, 0)}
