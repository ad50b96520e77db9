"""Daily series of sensor readings, and operators' runs of shifts."""

import datetime as dt
import random

from orelytics.plans import duties, readings
from tests.oracle import assert_same_rows
from tests.plans import plan_text


def test_daily_means_match_sql(spark, sf001):
    assert_same_rows(readings.daily_means(spark, sf001), sf001, readings.DAILY_MEANS_SQL)


def test_daily_means_minute_by_minute(spark, scratch_dir):
    # Made-up readings of two sensors over nine days in March, some re-sent, some empty.
    draw = random.Random(4)
    rows = [(i, draw.randrange(2), draw.choice((1, 2, 5, 9)), draw.randrange(24) * 100 + draw.choice((0, 30)), draw.choice((None, 1.0, 2.5, -7.0))) for i in range(80)]
    spark.createDataFrame(rows, "telemetry_id long, sensor_id long, day int, time_id int, v double").selectExpr(
        "telemetry_id", "sensor_id", "20240300 + day AS date_id", "time_id", "CAST(v AS DECIMAL(10,2)) AS sensor_value").write.parquet(
        f"{scratch_dir}/fact_telemetry.parquet")
    expected = {}
    for sensor in range(2):
        at = {day * 1440 + time // 100 * 60 + time % 100: v for _, who, day, time, v in rows if who == sensor and v is not None}
        value, held = None, {}
        for minute in range(min(at), (max(at) // 1440 + 1) * 1440):
            value = at.get(minute, value)
            held.setdefault(minute // 1440, []).append(value)
        expected |= {(sensor, dt.date(2024, 3, day)): (sum(m // 1440 == day for m in at), len(values), round(sum(values) / len(values), 9))
                     for day, values in held.items()}
    found = readings.daily_means(spark, scratch_dir).collect()
    assert {(r.sensor_id, r.day): (r.readings, r.covered_min, round(r.mean_value, 9)) for r in found} == expected


def test_daily_means_of_odd_readings(spark, scratch_dir):
    # Made-up readings: a repeated id, missing ids, times, days and sensors, and two times that mean the same minute.
    rows = [(5, 1, 20240301, 600, 2), (5, 1, 20240301, 600, 3), (None, 1, 20240301, 600, 9), (7, 1, 20240301, None, 4), (8, 1, 20240303, 0, 1),
            (9, 2, 20240301, None, 5), (10, None, 20240301, 1200, 5), (11, 3, None, 0, 5), (12, 3, 20240301, 1200, 1),
            (13, 4, 20240301, 60, 2), (14, 4, 20240301, 100, 2)]
    spark.createDataFrame(rows, "telemetry_id long, sensor_id long, date_id int, time_id int, v int").selectExpr(
        "* EXCEPT (v)", "CAST(v AS DECIMAL(10,2)) AS sensor_value").write.parquet(f"{scratch_dir}/fact_telemetry.parquet")
    first, second, third = (dt.date(2024, 3, day) for day in (1, 2, 3))
    assert {tuple(row) for row in readings.daily_means(spark, scratch_dir).collect()} == {
        (1, first, 2, 1080, 3), (1, second, 0, 1440, 3), (1, third, 1, 1440, 1), (2, first, 1, None, None), (None, first, 1, 720, 5),
        (3, None, 1, 1440, 5), (3, first, 1, 1440, 3), (4, first, 2, 1380, 2)}


def test_daily_means_move_readings_once(spark, sf0001):
    plan = plan_text(readings.daily_means(spark, sf0001), "simple")
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange") == 2  # readings by sensor and day, then one row of each day by sensor


def test_unbroken_duties_match_sql(spark, sf001):
    assert_same_rows(duties.unbroken_duties(spark, sf001), sf001, duties.UNBROKEN_DUTIES_SQL)


def test_duty_over_month_end(spark, scratch_dir):
    # Made-up records: two machines in one shift, one row repeated, a free shift, an unknown shift and no operator.
    rows = [(1, 7, 20240229, 3, 1), (2, 7, 20240301, 1, 1), (3, 7, 20240301, 1, 2), (3, 7, 20240301, 1, 2), (4, 7, 20240301, 3, 1),
            (5, 7, 20240302, 4, 1), (6, None, 20240301, 1, 1), (7, None, 20240301, 2, 1), (8, 9, 20240301, 1, 1)]
    spark.createDataFrame(rows, "production_id long, operator_id long, date_id int, shift_id int, equipment_id long").selectExpr(
        "*", "CAST(4 AS DECIMAL(12,2)) AS operating_hours").write.parquet(f"{scratch_dir}/fact_production.parquet")
    assert [tuple(row) for row in duties.unbroken_duties(spark, scratch_dir).collect()] == [(7, dt.date(2024, 2, 29), 3, 2, 2, 12)]


def test_duties_of_odd_records(spark, scratch_dir):
    # Made-up records: one repeated, and missing days, machines and hours.
    rows = [(1, 7, 20240301, 1, 1, 4), (1, 7, 20240301, 1, 1, 4), (2, 7, 20240301, 2, None, 4), (3, 7, 20240301, 3, 1, None),
            (4, 7, None, 1, 2, 4), (5, 9, 20240301, 2, None, None), (6, 7, 20240303, 3, 2, 1)]
    spark.createDataFrame(rows, "production_id long, operator_id long, date_id int, shift_id int, equipment_id long, h int").selectExpr(
        "* EXCEPT (h)", "CAST(h AS DECIMAL(12,2)) AS operating_hours").write.parquet(f"{scratch_dir}/fact_production.parquet")
    long, *short = [(7, dt.date(2024, 3, 1), 1, 3, 1, 8), (7, dt.date(2024, 3, 3), 3, 1, 1, 1), (9, dt.date(2024, 3, 1), 2, 1, 0, None)]
    assert [tuple(row) for row in duties.unbroken_duties(spark, scratch_dir).collect()] == [long]
    assert {tuple(row) for row in duties.unbroken_duties(spark, scratch_dir, at_least=1).collect()} == {long, *short}


def test_duties_gather_records_of_kept_runs_only(spark, sf0001):
    plan = plan_text(duties.unbroken_duties(spark, sf0001), "simple")
    assert plan.count("Exchange hashpartitioning(production_id") == 1
    assert plan.index("Exchange hashpartitioning(production_id") < plan.index("Join [operator_id")  # the plan is printed from its end
