import pytest

from orelytics.plans import production as p
from tests.oracle import assert_same_rows

CASES = [
    (p.equipment_kpi, p.EQUIPMENT_KPI_SQL),
    (p.tenure_productivity, p.TENURE_PRODUCTIVITY_SQL),
    (p.operator_kpi, p.OPERATOR_KPI_SQL),
    (p.daily_production_view, p.DAILY_PRODUCTION_VIEW_SQL),
    (p.shift_totals, p.SHIFT_TOTALS_SQL),
    (p.calendar_labels, p.CALENDAR_LABELS_SQL),
    (p.daily_tons_text, p.DAILY_TONS_TEXT_SQL),
    (p.equipment_summary, p.EQUIPMENT_SUMMARY_SQL),
    (p.production_filtered, p.PRODUCTION_FILTERED_SQL),
    (p.fact_counts, p.FACT_COUNTS_SQL),
    (p.production_by, p.PRODUCTION_BY_MINE_SQL),
    (p.equipment_oee, p.EQUIPMENT_OEE_SQL),
    (p.top_safe_rate, p.TOP_SAFE_RATE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), sf001, sql)


def test_fact_count_refuses_unknown_table(spark, sf001):
    with pytest.raises(ValueError):
        p.count_fact_rows(spark, sf001, "factory", 20240101, 20240331)


def test_report_group_is_validated(spark, sf001):
    with pytest.raises(ValueError):
        p.production_by(spark, sf001, group_by="mine; drop table")
    with pytest.raises(ValueError):
        p.production_by(spark, sf001, order_by="tons desc; --")


def test_oee_and_safe_rate_on_literals(spark):
    df = spark.createDataFrame([(10.0, 12, 80.0, 100), (12.0, 12, 100.0, 100), (8.0, 12, 0.0, 100)],
                               "h double, p int, t double, g int")
    got = [r[0] for r in df.select(p.oee_expr(F_col("h"), F_col("p"), F_col("t"), F_col("g"))).collect()]
    assert [float(x) for x in got] == [66.7, 100.0, 0.0]
    rates = spark.createDataFrame([(150.0, 8.0), (150.0, 0.0), (None, 8.0)], "t double, h double")
    got = [r[0] for r in rates.select(p.safe_rate_expr("t", "h")).collect()]
    assert got == [18.75, 0.0, None]


def F_col(name):
    from pyspark.sql import functions as F
    return F.col(name)


def test_top_days_with_ties_and_few_days(spark, scratch_dir):
    # Made-up records: machine 1 has four days, two of them equal, and two rows on one day; machine 2 has one day.
    rows = [(1, 20240301, 5), (1, 20240302, 9), (1, 20240303, 4), (1, 20240303, 5), (1, 20240304, 1), (2, 20240301, 3)]
    spark.createDataFrame(rows, "equipment_id long, date_id int, tons int").selectExpr(
        "equipment_id", "date_id", "CAST(tons AS DECIMAL(12,2)) AS tons_mined").write.parquet(f"{scratch_dir}/fact_production.parquet")
    found = {row.equipment_id: (row.days, [int(t) for t in row.top3]) for row in p.top_days_array(spark, scratch_dir).collect()}
    assert found == {1: (4, [9, 9, 5]), 2: (1, [3])}
