import datetime

import pytest

from orelytics.functions.dates import calendar_age
from orelytics.plans import fleet as f
from tests.oracle import assert_same_rows

CASES = [
    (f.mine_machine_lists, f.MINE_MACHINE_LISTS_SQL),
    (f.shared_inventory_numbers, f.SHARED_INVENTORY_NUMBERS_SQL),
    (f.low_serial_machines, f.LOW_SERIAL_MACHINES_SQL),
    (f.machines_by_maker, f.MACHINES_BY_MAKER_SQL),
    (f.surname_prefix_match, f.SURNAME_PREFIX_MATCH_SQL),
    (f.text_lengths, f.TEXT_LENGTHS_SQL),
    (f.surname_cases, f.SURNAME_CASES_SQL),
    (f.inventory_parts, f.INVENTORY_PARTS_SQL),
    (f.operator_short_names, f.OPERATOR_SHORT_NAMES_SQL),
    (f.machine_cards, f.MACHINE_CARDS_SQL),
    (f.fleet_age_classes, f.FLEET_AGE_CLASSES_SQL),
    (f.calibration_status, f.CALIBRATION_STATUS_SQL),
    (f.send_to_maintenance, f.SEND_TO_MAINTENANCE_SQL),
    (f.enable_navigation, f.ENABLE_NAVIGATION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), sf001, sql)


def brute_age(start, end):
    import calendar
    months = (end.year - start.year) * 12 + end.month - start.month
    if end.day < start.day:
        months -= 1
        days = end.day - start.day + calendar.monthrange(start.year, start.month)[1]
    else:
        days = end.day - start.day
    return months // 12, months % 12, days


def test_calendar_age_matches_brute_force(spark):
    pairs = [(datetime.date(2020, 2, 29), datetime.date(2021, 2, 28)),
             (datetime.date(2019, 1, 31), datetime.date(2025, 3, 1)),
             (datetime.date(2024, 12, 31), datetime.date(2025, 3, 31)),
             (datetime.date(2010, 3, 31), datetime.date(2025, 3, 31)),
             (datetime.date(2023, 5, 15), datetime.date(2025, 3, 14))]
    df = spark.createDataFrame(pairs, "s date, e date")
    got = [tuple(r[0]) for r in df.select(calendar_age("s", "e")).collect()]
    assert got == [brute_age(s, e) for s, e in pairs]
    assert got[0] == (0, 11, 28)


def test_machine_ages_against_python(spark, sf001):
    import duckdb, os
    rows = duckdb.sql(f"select equipment_id, commissioning_date from '{os.path.join(sf001, 'dim_equipment.parquet')}'").fetchall()
    as_of = datetime.date(2025, 3, 31)
    expected = {}
    for eid, d in rows:
        if d is None:
            expected[eid] = (None, None, None, None, "attention")
        else:
            y, m, dd = brute_age(d, as_of)
            cls = "new" if y < 2 else "working" if y <= 4 else "attention"
            expected[eid] = (y, m, dd, (as_of - d).days, cls)
    got = {r[0]: tuple(r[1:]) for r in f.machine_ages(spark, sf001).collect()}
    assert got == expected


def test_calibration_order(spark, sf001):
    rows = f.calibration_status(spark, sf001).collect()
    rank = {"overdue": 1, "soon": 2, "ok": 3}
    keys = [(rank[r["cal_status"]], r["calibration_date"] is None, r["calibration_date"] or datetime.date.min)
            for r in rows]
    assert keys == sorted(keys)
