import datetime as dt
import random

from orelytics.operators.intervals import latest_before
from orelytics.plans import stoppages as s
from orelytics.streaming.alarm_episodes import alarm_episodes, join_episodes
from tests.oracle import assert_same_rows

DAY = dt.datetime(2024, 3, 1)


def test_stopped_time_matches_sql(spark, sf001):
    assert_same_rows(s.stopped_time(spark, sf001), sf001, s.STOPPED_TIME_SQL)


def test_failure_warnings_match_sql(spark, sf001):
    assert_same_rows(s.failure_warnings(spark, sf001), sf001, s.FAILURE_WARNINGS_SQL)


def stopped_minutes(spark, folder, stoppages):
    rows = [(i, machine, DAY + dt.timedelta(minutes=start), None if end is None else DAY + dt.timedelta(minutes=end), minutes)
            for i, (machine, start, end, minutes) in enumerate(stoppages)]
    spark.createDataFrame(rows, "downtime_id bigint, equipment_id bigint, start_time timestamp_ntz, end_time timestamp_ntz, duration_min int").write.parquet(
        f"{folder}/fact_downtime.parquet")
    return {(r.equipment_id, (r.day - DAY.date()).days): (r.stopped_min, r.stoppages, r.longest_min) for r in s.stopped_time(spark, folder).collect()}


def test_touching_nested_and_open_stoppages(spark, scratch_dir):
    # Made-up stoppages in minutes from midnight: two touch, one lies inside another, one has no end, others no time at all.
    got = stopped_minutes(spark, scratch_dir, [(1, 0, 60, None), (1, 60, 90, None), (1, 70, 80, None), (1, 1430, None, 20),
                                               (2, 5, None, None), (2, 9, 9, 5), (2, 9, 3, 5), (3, 1440, 2880, None)])
    assert got == {(1, 0): (100.0, 4, 90.0), (1, 1): (10.0, 1, 10.0), (3, 1): (1440.0, 1, 1440.0)}


def test_stopped_time_minute_by_minute(spark, scratch_dir):
    draw = random.Random(5)
    stoppages = [(draw.randrange(3), start := draw.randrange(4000), start + draw.randrange(1, 900), None) for _ in range(60)]
    got = stopped_minutes(spark, scratch_dir, stoppages)
    for machine in range(3):
        for day in range(4):
            minutes = {m for who, start, end, _ in stoppages if who == machine for m in range(start, end) if m // 1440 == day}
            assert got.get((machine, day), (0,))[0] == len(minutes)


def test_latest_mark_in_window(spark):
    draw = random.Random(7)
    moment = lambda minute: DAY + dt.timedelta(minutes=minute)
    rows = [(i, draw.randrange(3), draw.randrange(5000)) for i in range(200)]
    marks = [(draw.randrange(3), draw.randrange(5000)) for _ in range(60)]
    marks += [marks[0], (rows[0][1], rows[0][2]), (rows[1][1], rows[1][2] - 100)]  # repeated, at the same time, just within reach
    got = latest_before(spark.createDataFrame([(i, k, moment(m)) for i, k, m in rows], "id int, k int, at timestamp_ntz"),
                        spark.createDataFrame([(k, moment(m)) for k, m in marks], "k int, rung timestamp_ntz"), "k", "at", "rung", 100)
    want = {i: max((moment(m) for who, m in marks if who == k and 0 < at - m <= 100), default=None) for i, k, at in rows}
    assert {r.id: r.rung for r in got.collect()} == want


def test_episodes_in_any_order_of_arrival(spark):
    # Made-up alarms; the one at 12:00 arrives last and joins two episodes.
    columns = "equipment_id bigint, sensor_id bigint, date_id int, time_id int, is_alarm boolean"
    alarms = [(1, 5, 20240301, 800, True), (1, 6, 20240301, 1930, True), (1, 6, 20240301, 1930, True), (1, 7, 20240302, 331, True),
              (1, 5, 20240301, 1200, True), (1, 5, 20240301, 900, False), (2, 5, 20240301, 1200, True)]
    whole = alarm_episodes(spark.createDataFrame(alarms, columns))
    single = [alarm_episodes(spark.createDataFrame([alarm], columns)) for alarm in reversed(alarms)]
    merged = single[0]
    for part in single[1:]:
        merged = join_episodes(merged.unionByName(part))
    view = lambda df: {(r.equipment_id, r.started, r.ended, r.alarms, tuple(sorted(r.sensors))) for r in df.collect()}
    at = lambda day, hour, minute: dt.datetime(2024, 3, day, hour, minute)
    assert view(whole) == view(merged) == {(1, at(1, 8, 0), at(1, 19, 30), 4, (5, 6)), (1, at(2, 3, 31), at(2, 3, 31), 1, (7,)),
                                           (2, at(1, 12, 0), at(1, 12, 0), 1, (5,))}


def test_lost_tons_match_sql(spark, sf001):
    assert_same_rows(s.lost_tons(spark, sf001), sf001, s.LOST_TONS_SQL)


def test_shares_of_lost_tons_add_up(spark, sf001):
    shares = {}
    for row in s.lost_tons(spark, sf001).collect():
        shares.setdefault(row.mine_id, []).append(row.lost_pct)
    assert shares and all(set(found) == {None} or abs(sum(found) - 100) < 1e-6 for found in shares.values())
