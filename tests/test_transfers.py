from collections import defaultdict
from decimal import Decimal

from orelytics.plans import transfers as t


def settled_one_by_one(balances, rows):
    """Batches in order, each tried on a copy of the balances."""
    balances, applied = dict(balances), {}
    batches = defaultdict(dict)
    for transfer_id, batch, source, target, tons in rows:
        batches[batch][transfer_id] = (source, target, tons)
    for batch in sorted(batches):
        tried = dict(balances)
        known = True
        for source, target, tons in batches[batch].values():
            known &= source in tried and target in tried
            tried[source] = tried.get(source, 0) - tons
            tried[target] = tried.get(target, 0) + tons
        applied[batch] = known and min(tried.values()) >= 0
        balances = tried if applied[batch] else balances
    return balances, applied


def test_batches_equal_one_by_one(spark, sf001):
    balances = {r.equipment_id: r.balance_tons for r in spark.read.parquet(f"{sf001}/equipment_balance.parquet").collect()}
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/equipment_transfer.parquet").select(
        "transfer_id", "batch_id", "from_equipment_id", "to_equipment_id", "tons").collect()]
    want, applied = settled_one_by_one(balances, rows)
    assert {r.equipment_id: r.balance_tons for r in t.machine_balances(spark, sf001).collect()} == want
    assert {r.batch_id: r.applied for r in t.batch_decisions(spark, sf001).collect()} == applied
    assert len(set(applied.values())) == 2  # the tables hold batches of both kinds


def test_later_batch_needs_an_earlier_one(spark):
    # Made-up accounts: batch 2 spends what batch 1 brings; batch 3 is refused, so batch 4 can't spend its tons.
    balances = spark.createDataFrame([(1, Decimal(100)), (2, Decimal(0))], "equipment_id bigint, balance_tons decimal(14,2)")
    rows = [(1, 1, 1, 2, 60), (1, 1, 1, 2, 60), (2, 2, 2, 1, 50), (3, 3, 1, 2, 95), (4, 4, 2, 1, 20), (5, 5, 1, 9, 1), (6, 6, 1, 1, 500)]
    batches = spark.createDataFrame([(*row[:4], Decimal(row[4])) for row in rows],
                                    "transfer_id bigint, batch_id int, from_equipment_id bigint, to_equipment_id bigint, tons decimal(14,2)")
    final, decisions = t.settle_batches(spark, balances, batches)
    assert [r.applied for r in decisions.orderBy("batch_id").collect()] == [True, True, False, False, False, True]
    assert {r.equipment_id: int(r.balance_tons) for r in final.collect()} == {1: 90, 2: 10}
