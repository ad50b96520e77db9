import pytest

from orelytics.plans import rankings as r
from tests.oracle import assert_same_rows

CASES = [
    (r.share_of_shift, r.SHARE_OF_SHIFT_SQL),
    (r.mine_running_tons, r.MINE_RUNNING_TONS_SQL),
    (r.fuel_moving_means, r.FUEL_MOVING_MEANS_SQL),
    (r.tons_moving_max, r.TONS_MOVING_MAX_SQL),
    (r.shift_day_specs, r.SHIFT_DAY_SPECS_SQL),
    (r.best_operator_per_shift, r.BEST_OPERATOR_PER_SHIFT_SQL),
    (r.operator_type_ranks, r.OPERATOR_TYPE_RANKS_SQL),
    (r.best_days_per_machine, r.BEST_DAYS_PER_MACHINE_SQL),
    (r.daily_dashboard, r.DAILY_DASHBOARD_SQL),
    (r.daily_progress, r.DAILY_PROGRESS_SQL),
    (r.daily_progress_totals, r.DAILY_PROGRESS_TOTALS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), sf001, sql)


def test_progress_summary(spark, sf001):
    progress = r.daily_progress(spark, sf001)
    rows = progress.collect()
    s = r.daily_progress_summary(progress).collect()[0]
    assert s["total"] == sum(x["tons"] for x in rows)
    best = max(rows, key=lambda x: x["tons"])
    first_best = min((x for x in rows if x["tons"] == best["tons"]), key=lambda x: x["day"])
    assert s["best_day"] == (first_best["day"] if best["tons"] > 0 else None)


def test_dashboard_ranked_by_tons(spark, sf001):
    rows = r.daily_dashboard(spark, sf001, rank_by="tons").collect()
    tons = sorted((x["tons"] for x in rows), reverse=True)
    for x in rows:
        assert x["day_rank"] == 1 + sum(1 for v in tons if v > x["tons"])
    by_tons = sorted(rows, key=lambda x: (-x["tons"], x["date_id"]))
    n = len(rows)
    sizes = [n // 3 + (1 if i < n % 3 else 0) for i in range(3)]
    expected = [b + 1 for b, size in enumerate(sizes) for _ in range(size)]
    assert [x["tertile"] for x in by_tons] == expected
    with pytest.raises(ValueError):
        r.daily_dashboard(spark, sf001, rank_by="fuel")
