"""Values past the usual sizes, constant and empty inputs, and repeated runs."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orelytics.operators.hierarchy import walk_tree
from orelytics.operators.profiling import dependency, profile_columns
from orelytics.plans import audits, basics, loads, production


def test_long_machine_ids_stay_whole(spark, scratch_dir):
    spark.createDataFrame([(5000000001, Decimal(1)), (7, Decimal(2))], "equipment_id long, tons_mined decimal(12,2)").write.parquet(
        f"{scratch_dir}/fact_production.parquet")
    assert {row["padded"] for row in basics.str_pad_repeat(spark, scratch_dir).collect()} == {"5000000001", "000007"}


def test_long_assay_text_is_out_of_range(spark):
    # Made-up lab text: thirty digits don't fit a decimal column.
    rows = spark.createDataFrame([(1, "m", "01-02-2024", "9" * 30), (2, "m", "01-02-2024", "55.5")],
                                 "row_id long, mine_name string, sample_date string, fe_content string")
    found = audits.lab_checks(rows, spark.createDataFrame([("m",)], "mine_name string")).orderBy("row_id").collect()
    assert [row["new_error"] for row in found] == ["fe out of range", None]


def test_planned_hours_keep_decimals(spark):
    row = spark.createDataFrame([(Decimal("7.5"), Decimal(100))], "h decimal(12,2), t decimal(12,2)").select(
        production.oee_expr("h", 7.5, "t", 100)).first()
    assert row[0] == 100


def test_deep_tree(spark):
    nodes = spark.range(130).select("id", F.when(F.col("id") > 0, F.col("id") - 1).alias("parent"), F.lit("n").alias("name"))
    assert walk_tree(spark, nodes, "id", "parent", "name").agg(F.max("level")).first()[0] == 130


def test_constant_and_empty_columns(spark):
    constant = spark.range(5).select("id", F.lit(3).alias("c"))
    assert profile_columns(constant, ["c"], "id").first()["order_corr"] is None
    assert dependency(constant.limit(0), "id", "c").first()["distinct_pairs"] == 0


@pytest.mark.parametrize("column", ["operating_hours", "tons_mined"])
def test_one_failing_mine_leaves_the_others(spark, sf0001, scratch_dir, column):
    for name in ("dim_mine", "fact_ore_quality", "fact_downtime", "dim_equipment"):
        os.symlink(f"{sf0001}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    large, small = Decimal("9" * 36), Decimal(8)
    rows = [(1, 20240315, large, small), (1, 20240315, large, small), (2, 20240315, small, small)] * 6
    spark.createDataFrame(rows, f"mine_id int, date_id int, {column} decimal(38,2), other decimal(12,2)").withColumnRenamed(
        "other", "tons_mined" if column == "operating_hours" else "operating_hours").write.parquet(f"{scratch_dir}/fact_production.parquet")
    found = {row["mine_id"]: row["status"] for row in loads.daily_kpi_rows(spark, scratch_dir, 20240315).collect()}
    assert found.pop(1) == "ERROR" and set(found.values()) == {"OK"}
