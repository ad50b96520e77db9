import pytest

from orelytics.plans import audits as a
from tests.oracle import assert_same_rows

CASES = [
    (a.warehouse_audit, a.WAREHOUSE_AUDIT_SQL),
    (a.production_violations, a.PRODUCTION_VIOLATIONS_SQL),
    (a.production_profile, a.PRODUCTION_PROFILE_SQL),
    (a.mine_shaft_dependency, a.MINE_SHAFT_DEPENDENCY_SQL),
    (a.lab_import, a.LAB_IMPORT_SQL),
    (a.load_latency, a.LOAD_LATENCY_SQL),
    (a.lab_import_report, a.LAB_IMPORT_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), sf001, sql)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_lab_import_on_other_tables(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same_rows(a.lab_import(spark, base), base, a.LAB_IMPORT_SQL)


def test_lab_rules_in_order(spark):
    # Made-up lab rows covering each rule and its order.
    rows = spark.createDataFrame([
        (1, "Mine A", "31-02-2024", "abc", None, "NEW", None),
        (2, "Mine A", "15-03-2024", "101", None, "NEW", None),
        (3, "Nowhere", "15-03-2024", "60.5", None, "NEW", None),
        (4, "Mine A", "15-03-2024", None, None, "NEW", None),
        (5, "Mine A", "", " 55.1 ", None, "NEW", None),
        (6, "Mine A", "2024-03-15", "55", None, "NEW", None),
        (7, "Mine A", None, "55,1", None, "NEW", None),
        (8, None, "01-01-2024", "0", None, "NEW", None),
    ], a.LAB_COLUMNS)
    mines = spark.createDataFrame([("Mine A",)], "mine_name string")
    got = {r["row_id"]: r["new_error"] for r in a.lab_checks(rows, mines).collect()}
    assert got == {1: "bad date", 2: "fe out of range", 3: "unknown mine", 4: None, 5: "bad date",
                   6: "bad date", 7: "fe not numeric", 8: "unknown mine"}


def test_lab_import_leaves_other_rows(spark, sf001, scratch_dir):
    a.lab_import(spark, sf001, target_dir=f"{scratch_dir}/lab")
    before = spark.read.parquet(f"{sf001}/staging_lab_results.parquet")
    after = spark.read.parquet(f"{scratch_dir}/lab")
    untouched = before.where("status IS NULL OR status <> 'NEW'")
    assert after.count() == before.count()
    assert untouched.exceptAll(after).count() == 0
