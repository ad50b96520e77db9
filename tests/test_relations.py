import pytest

from orelytics.operators.joins import distinct_id_pairs
from orelytics.plans import relations as r
from tests.oracle import assert_same_rows

CASES = [
    (r.day_event_log, r.DAY_EVENT_LOG_SQL),
    (r.active_mines, r.ACTIVE_MINES_SQL),
    (r.machines_without_sample_match, r.MACHINES_WITHOUT_SAMPLE_MATCH_SQL),
    (r.operators_on_both_types, r.OPERATORS_ON_BOTH_TYPES_SQL),
    (r.operator_type_overlap, r.OPERATOR_TYPE_OVERLAP_SQL),
    (r.operators_above_mean, r.OPERATORS_ABOVE_MEAN_SQL),
    (r.furthest_below_mine_mean, r.FURTHEST_BELOW_MINE_MEAN_SQL),
    (r.above_all_of_type, r.ABOVE_ALL_OF_TYPE_SQL),
    (r.production_sample_pairs, r.PRODUCTION_SAMPLE_PAIRS_SQL),
    (r.double_entries, r.DOUBLE_ENTRIES_SQL),
    (r.idle_machines, r.IDLE_MACHINES_SQL),
    (r.machine_idle_days, r.MACHINE_IDLE_DAYS_SQL),
    (r.mine_idle_weekdays, r.MINE_IDLE_WEEKDAYS_SQL),
    (r.sensors_on_producing_machines, r.SENSORS_ON_PRODUCING_MACHINES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), sf001, sql)


def test_pair_count_against_brute_force(spark):
    rows = [(1, 10), (1, 10), (1, 11), (1, 12), (2, 5), (2, 5), (3, 7)]
    df = spark.createDataFrame(rows, "g int, id int")
    got = {r["g"]: r["pairs"] for r in distinct_id_pairs(df, ["g"], "id").collect()}
    brute = {}
    for g, a in rows:
        brute.setdefault(g, 0)
        brute[g] += sum(1 for g2, b in rows if g2 == g and a < b)
    assert got == brute


def test_all_comparison_null_and_empty_rules(spark, sf001):
    # An empty comparison set keeps every row; tested with a type no machine has.
    all_rows = r.above_all_of_type(spark, sf001, type_name="NO SUCH TYPE").count()
    from orelytics.sources.tables import Warehouse
    assert all_rows == Warehouse(spark, sf001).fact_production.where("tons_mined IS NOT NULL").count()
