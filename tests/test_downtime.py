import pytest

from orelytics.plans import downtime as d
from orelytics.sources.tables import register_views
from tests.oracle import assert_same_rows

CASES = [
    (d.stoppage_counts, d.STOPPAGE_COUNTS_SQL),
    (d.machine_reliability, d.MACHINE_RELIABILITY_SQL),
    (d.machine_reasons, d.MACHINE_REASONS_SQL),
    (d.weekday_profile, d.WEEKDAY_PROFILE_SQL),
    (d.hourly_starts, d.HOURLY_STARTS_SQL),
    (d.busiest_start_hour, d.BUSIEST_START_HOUR_SQL),
    (d.downtime_classes, d.DOWNTIME_CLASSES_SQL),
    (d.length_bands, d.LENGTH_BANDS_SQL),
    (d.reason_pareto, d.REASON_PARETO_SQL),
    (d.threshold_day, d.THRESHOLD_DAY_SQL),
    (d.longest_unplanned, d.LONGEST_UNPLANNED_SQL),
    (d.top_reason_crosstab, d.TOP_REASON_CROSSTAB_SQL),
    (d.machine_downtime_report, d.MACHINE_DOWNTIME_REPORT_SQL),
    (d.unplanned_gaps, d.UNPLANNED_GAPS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), sf001, sql)


def test_downtime_class_boundaries(spark):
    df = spark.createDataFrame([(m,) for m in (14, 15, 60, 61, 240, 241, 480, 481, None)], "m int")
    got = [r[0] for r in df.select(d.downtime_class("m")).collect()]
    assert got == ["micro", "short", "short", "medium", "medium", "long", "long", "critical", "critical"]


def test_pareto_ties_share_cumulative_value(spark, scratch_dir):
    # Made-up stoppages of 60, 15, 15 and 10 minutes, each with its own reason.
    spark.createDataFrame([(20240101, reason, minutes) for reason, minutes in enumerate((60, 15, 15, 10))],
                          "date_id int, reason_id int, duration_min int").write.parquet(f"{scratch_dir}/fact_downtime.parquet")
    spark.createDataFrame(list(enumerate("abcd")), "reason_id int, reason_name string").write.parquet(
        f"{scratch_dir}/dim_downtime_reason.parquet")
    got = {r["reason_name"]: (float(r["cum_share"]), r["pareto_class"]) for r in d.reason_pareto(spark, scratch_dir).collect()}
    assert got == {"a": (60.0, "A"), "b": (90.0, "B"), "c": (90.0, "B"), "d": (100.0, "C")}


def test_sql_table_function_matches_dataframe(spark, sf001):
    register_views(spark, sf001, ["fact_downtime", "dim_downtime_reason"])
    d.register_downtime_report_function(spark)
    via_sql = spark.sql("SELECT * FROM equipment_downtime_report(1, 20240101, 20240331)")
    via_df = d.machine_downtime_report(spark, sf001)
    assert sorted(via_sql.collect()) == sorted(via_df.collect())


def test_gaps_with_same_day_neighbours(spark, scratch_dir):
    # Made-up stoppages: three on one day for machine 7, then one two days later, one for machine 8.
    rows = [(1, 20240101, 7, 1, False), (2, 20240101, 7, 1, False), (3, 20240101, 7, 1, False),
            (4, 20240103, 7, 1, False), (5, 20240102, 8, 1, False), (6, 20240105, 7, 1, True)]
    df = spark.createDataFrame(rows, "downtime_id bigint, date_id int, equipment_id bigint, reason_id int, is_planned boolean")
    df.write.parquet(f"{scratch_dir}/fact_downtime.parquet")
    got = {r["downtime_id"]: (str(r["prev_date"]), str(r["next_date"]), r["gap_days"], r["avg_gap"])
           for r in d.unplanned_gaps(spark, scratch_dir).collect()}
    assert got == {1: ("None", "2024-01-01", None, 2 / 3), 2: ("2024-01-01", "2024-01-01", 0, 2 / 3),
                   3: ("2024-01-01", "2024-01-03", 0, 2 / 3), 4: ("2024-01-01", "None", 2, 2 / 3),
                   5: ("None", "None", None, None)}
