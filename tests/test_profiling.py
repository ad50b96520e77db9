"""Column profiles against a brute-force count in Python.

The rows are built here: NULLs in profiled columns, a column that is all
NULL, tied frequencies (the smaller value wins) and fewer distinct values
than the top-n asks for.
"""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from orelytics.operators.profiling import dependency, profile_columns

SCHEMA = "id bigint, a bigint, b bigint, c bigint"


def _rows(seed: int):
    rnd = random.Random(seed)
    out = []
    for i in range(1, 301):
        a = None if rnd.random() < 0.2 else rnd.choice([1, 2, 2, 3, 3, 4, 5, 6, 7])
        b = rnd.choice([10, 20]) if rnd.random() < 0.9 else None
        out.append((i, a, b, None))
    return out


def _corr(xs, ys):
    pairs = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None]
    n = len(pairs)
    if n < 2:
        return None
    mx = sum(p[0] for p in pairs) / n
    my = sum(p[1] for p in pairs) / n
    sxy = sum((x - mx) * (y - my) for x, y in pairs)
    sxx = sum((x - mx) ** 2 for x, _ in pairs)
    syy = sum((y - my) ** 2 for _, y in pairs)
    return None if sxx == 0 or syy == 0 else sxy / math.sqrt(sxx * syy)


@pytest.mark.parametrize("seed", [3, 8])
def test_profile_matches_brute_force(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {r["column_name"]: r for r in profile_columns(df, ["a", "b", "c"], "id").collect()}
    ids = [r[0] for r in rows]
    for pos, name in enumerate(["a", "b", "c"], start=1):
        values = [r[pos] for r in rows]
        freq = Counter(v for v in values if v is not None)
        top = [str(v) for v, _ in sorted(freq.items(), key=lambda kv: (-kv[1], kv[0]))[:5]]
        r = got[name]
        assert r["distinct_values"] == len(freq)
        assert r["null_frac"] == pytest.approx(values.count(None) / len(values))
        assert (r["top_values"] or []) == top
        want = _corr(values, ids)
        if want is None:
            assert r["order_corr"] is None
        else:
            assert r["order_corr"] == pytest.approx(want)


def test_dependency_counts_rows_of_single_valued_keys(spark):
    rows = [(1, 1, 10, None), (2, 1, 10, None), (3, 2, 10, None), (4, 2, 20, None), (5, None, 10, None),
            (6, 3, None, None), (7, 3, 30, None)]
    r = dependency(spark.createDataFrame(rows, SCHEMA), "a", "b").collect()[0]
    assert r["distinct_pairs"] == 4          # (1,10), (2,10), (2,20), (3,30)
    assert r["dependency"] == pytest.approx(3 / 5)
