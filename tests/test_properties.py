"""Properties of the table-change operators on generated tables."""

import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orelytics.operators.changes import apply_transfers, delete_where, upsert

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
keys = st.integers(min_value=1, max_value=30)
values = st.one_of(st.none(), st.integers(min_value=-5, max_value=5))


@SETTINGS
@given(target=st.dictionaries(keys, st.tuples(values, values), max_size=12),
       batch=st.dictionaries(keys, st.tuples(values, values), max_size=12))
def test_upsert_is_idempotent_and_changes_only_listed_columns(spark, target, batch):
    schema = "k int, a int, b int"
    t = spark.createDataFrame([(k, a, b) for k, (a, b) in target.items()], schema)
    r = spark.createDataFrame([(k, a, b) for k, (a, b) in batch.items()], schema)
    once = upsert(t, r, ["k"], ["a"])
    twice = upsert(once, r, ["k"], ["a"])
    got = {row["k"]: (row["a"], row["b"]) for row in once.collect()}
    assert got == {row["k"]: (row["a"], row["b"]) for row in twice.collect()}
    for k, (a, b) in target.items():
        assert got[k] == ((batch[k][0], b) if k in batch else (a, b))
    for k, (a, b) in batch.items():
        if k not in target:
            assert got[k] == (a, b)


@SETTINGS
@given(rows=st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(20240101, 20240110))), max_size=25),
       cutoff=st.integers(20240101, 20240111))
def test_kept_plus_removed_is_the_input(spark, rows, cutoff):
    df = spark.createDataFrame(rows, "id int, date_id int")
    kept, removed = delete_where(df, F.col("date_id") < cutoff)
    assert sorted(map(tuple, kept.unionByName(removed).collect()), key=str) == sorted(rows, key=str)
    assert all(r["date_id"] is None or r["date_id"] >= cutoff for r in kept.collect())


@SETTINGS
@given(balances=st.dictionaries(st.integers(1, 6), st.integers(0, 1000), min_size=2, max_size=6),
       moves=st.lists(st.tuples(st.integers(1, 6), st.integers(1, 6), st.integers(0, 700)), max_size=6))
def test_transfers_conserve_the_total(spark, balances, moves):
    moves = [m for m in moves if m[0] in balances and m[1] in balances]
    bal = spark.createDataFrame(list(balances.items()), "equipment_id int, balance_tons int")
    tr = spark.createDataFrame(moves, "from_id int, to_id int, amount int")
    new, applied = apply_transfers(bal, tr, "equipment_id", "balance_tons")
    got = dict(map(tuple, new.collect()))
    assert sum(got.values()) == sum(balances.values())
    expected = dict(balances)
    for a, b, x in moves:
        expected[a] -= x
        expected[b] += x
    assert applied == (min(expected.values()) >= 0)
    assert got == (expected if applied else balances)
