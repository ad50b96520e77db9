"""Distributed window operators against Spark's plain windows.

The rows are built here: one hot key holding most rows, keys with a single
row, hours with fewer rows than the frame reaches back, long gaps between
hours, tied ordering values and NULL measures.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from orelytics.operators.windows import ntile_of, rank_share, rolling_rows, with_position

SCHEMA = "id bigint, k int, d int, t int, v double"


def _rows(seed: int, n: int = 600):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        k = 1 if rnd.random() < 0.7 else rnd.choice([2, 3, 4])
        d = rnd.choice([20240101, 20240102, 20240105, 20240120])
        t = rnd.choice([0, 5, 59, 100, 101, 1300, 2359]) if k != 4 else 700
        v = None if rnd.random() < 0.1 else round(rnd.uniform(-5, 5), 2)
        out.append((i, k, d, t, v))
    out.append((10_000, 5, 20240101, 0, 1.0))          # a key with one row
    out.append((10_001, 6, 20240101, 0, None))         # a key with one NULL row
    rnd.shuffle(out)
    return out


@pytest.fixture(params=[1, 2])
def readings(spark, request):
    return spark.createDataFrame(_rows(request.param), SCHEMA).repartition(5)


def _by_id(df, cols):
    return {r["id"]: tuple(r[c] for c in cols) for r in df.select("id", *cols).collect()}


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-9


@pytest.mark.parametrize("preceding", [1, 3, 7])
def test_rolling_rows_matches_plain_window(spark, readings, preceding):
    order = ["d", "t", "id"]
    cols = {"lag_v": lambda w: F.lag("v").over(w),
            "avg_v": lambda w: F.avg("v").over(w.rowsBetween(-preceding, 0)),
            "std_v": lambda w: F.stddev_samp("v").over(w.rowsBetween(-preceding, 0)),
            "cnt": lambda w: F.count("v").over(w.rowsBetween(-preceding, 0))}
    got = rolling_rows(readings, ["k"], order, [F.col("d"), F.floor(F.col("t") / 100)], preceding, cols)
    w = W.partitionBy("k").orderBy(*order)
    want = readings.select("*", *[fn(w).alias(name) for name, fn in cols.items()])
    names = list(cols)
    g, e = _by_id(got, names), _by_id(want, names)
    assert g.keys() == e.keys()
    for key, expected in e.items():
        assert all(_close(a, b) for a, b in zip(g[key], expected)), (key, g[key], expected)
    assert got.columns == readings.columns + names


def test_rank_share_matches_percent_rank(spark, readings):
    got = rank_share(readings, ["k"], ["d", "t"])
    want = readings.withColumn("pct_rank", F.percent_rank().over(W.partitionBy("k").orderBy("d", "t")))
    g, e = _by_id(got, ["pct_rank"]), _by_id(want, ["pct_rank"])
    assert g.keys() == e.keys()
    assert all(_close(g[i][0], e[i][0]) for i in e)


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_with_position_matches_row_number(spark, readings, parts):
    order = [F.col("v").desc_nulls_last(), F.col("d"), F.col("id")]
    got = with_position(readings.repartition(parts), order, "pos", count_name="n")
    want = readings.withColumn("pos", F.row_number().over(W.orderBy(*order)))
    assert _by_id(got, ["pos"]) == _by_id(want, ["pos"])
    assert {r["n"] for r in got.select("n").distinct().collect()} == {readings.count()}


def test_with_position_on_empty_input(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert with_position(empty, ["id"]).count() == 0


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 7, 9, 13, 20])
def test_ntile_formula_matches_ntile(spark, n):
    df = spark.range(1, n + 1).withColumnRenamed("id", "pos")
    got = df.select(ntile_of(F.col("pos"), F.lit(n), 4).alias("a"),
                    F.ntile(4).over(W.orderBy("pos")).alias("b")).collect()
    assert all(x["a"] == x["b"] for x in got)


def test_rank_share_orders_nulls_first(spark, readings):
    got = rank_share(readings, ["k"], ["v"])
    want = readings.withColumn("pct_rank", F.percent_rank().over(W.partitionBy("k").orderBy("v")))
    g, e = _by_id(got, ["pct_rank"]), _by_id(want, ["pct_rank"])
    assert g.keys() == e.keys()
    assert all(_close(g[i][0], e[i][0]) for i in e)
