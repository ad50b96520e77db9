import random
from itertools import combinations

import numpy as np
import pytest

from orelytics.operators import profiling
from orelytics.plans import  profiles
from tests.oracle import assert_same_rows


def plain_determinants(rows, target, candidates):
    """Every set of columns, compared row by row."""
    found = []
    for size in range(1, len(candidates) + 1):
        for columns in combinations(sorted(candidates), size):
            if any(set(smaller) <= set(columns) for smaller, _ in found):
                continue
            seen = {}
            if all(seen.setdefault(tuple(row[c] for c in columns), row[target]) == row[target] for row in rows):
                found.append((columns, len(seen)))
    return found


def test_percentiles_match_sql(spark, sf001):
    assert_same_rows(profiles.measure_percentiles(spark, sf001), sf001, profiles.MEASURE_PERCENTILES_SQL)


def test_percentiles_of_distinct_doubles(spark):
    values = {"a": np.random.default_rng(2).normal(size=4001), "b": np.array([3.0]), "c": np.array([1.0, 1.0, 2.0, 9.0])}
    rows = [(key, float(value)) for key, column in values.items() for value in column] + [("a", None), ("d", None)]
    got = profiling.exact_percentiles(spark.createDataFrame(rows, "k string, v double"), "k", "v", {"low": 0.01, "mid": 0.5})
    got = {r.k: (r.filled, r.min_value, r.low, r.mid, r.max_value) for r in got.collect()}
    assert set(got) == {"a", "b", "c"}
    for key, column in values.items():
        assert got[key] == pytest.approx((len(column), column.min(), np.quantile(column, 0.01), np.quantile(column, 0.5), column.max()))


def test_determinants_of_production(spark, sf0001):
    columns = ["date_id", "shift_id", "shaft_id", "location_id", "equipment_id", "operator_id"]
    rows = [r.asDict() for r in spark.read.parquet(f"{sf0001}/fact_production.parquet").select("mine_id", *columns).collect()]
    want = {(",".join(found), len(found), count) for found, count in plain_determinants(rows, "mine_id", columns)}
    assert {tuple(r) for r in profiles.production_determinants(spark, sf0001).collect()} == want


@pytest.mark.parametrize("tried", [5, 1000])
def test_determinants_with_nulls(spark, monkeypatch, tried):
    # Made-up rows: t follows from a and b together, and from e; NULL counts as a value.
    monkeypatch.setattr(profiling, "TRIED_ROWS", tried)
    draw = random.Random(tried)
    rows = []
    for _ in range(300):
        a, b = draw.choice([None, 1, 2]), draw.choice([None, 1, 2])
        t = None if (a, b) == (1, 1) else (a or 0) * 3 + (b or 0)
        rows.append({"a": a, "b": b, "c": draw.choice([None, 5]), "d": None, "e": None if t is None else t + 100, "t": t})
    df = spark.createDataFrame([tuple(row.values()) for row in rows], "a int, b int, c int, d int, e int, t int")
    got = profiling.determining_sets(df, "t", ["a", "b", "c", "d", "e"])
    assert sorted(got) == sorted(plain_determinants(rows, "t", "abcde")) == [(("a", "b"), 9), (("e",), 9)]


@pytest.mark.parametrize("tried", [5, 1000])
def test_determinants_beside_a_nearly_determining_column(spark, monkeypatch, tried):
    # Made-up rows: t follows from machine, but for one machine and the rows without one, which moved on day 7.
    monkeypatch.setattr(profiling, "TRIED_ROWS", tried)
    draw = random.Random(3)
    rows = []
    for day in range(15):
        for machine in [None, *range(40)]:
            moved = machine in (None, 4) and day >= 7
            rows.append({"crew": draw.randrange(9), "day": day, "level": draw.choice([None, 1, 2]), "machine": machine,
                         "shift": draw.randrange(3), "t": 50 if moved else (machine or 0) % 3})
    df = spark.createDataFrame([tuple(row.values()) for row in rows], "crew int, day int, level int, machine int, shift int, t int")
    checked, check = [], profiling._combinations
    monkeypatch.setattr(profiling, "_combinations", lambda *args: checked.append(args[-1]) or check(*args))
    candidates = ["crew", "day", "level", "machine", "shift"]
    found = profiling.determining_sets(df, "t", candidates)
    assert sorted(found) == sorted(plain_determinants(rows, "t", candidates))
    assert (("day", "machine"), 615) in found
    # All rows are grouped by one set at a time: by the nearest column, by all others together, and by what was found.
    assert set(checked) <= {("machine",), ("crew", "day", "level", "shift"), *dict(found)}


def test_determinants_of_no_rows(spark):
    assert profiling.determining_sets(spark.createDataFrame([], "a int, b int, t int"), "t", ["a", "b"]) == []
