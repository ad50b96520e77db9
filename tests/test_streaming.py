"""Streaming jobs on small made-up feeds: late rows, restarts and replays."""

import datetime as dt

from pyspark.sql import functions as F

from orelytics.streaming import production_reload, telemetry_hourly
from orelytics.streaming.incremental import store_result

PROD_SCHEMA = ("production_id bigint, date_id int, shift_id int, equipment_id bigint, operator_id bigint, "
               "tons_mined decimal(12,2), loaded_at timestamp_ntz")
TEL_SCHEMA = "equipment_id bigint, date_id int, time_id int, sensor_value decimal(10,2), is_alarm boolean"


def _rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_reload_keeps_latest_version_across_restart(spark, scratch_dir):
    from decimal import Decimal
    t = dt.datetime
    first = [(1, 20240101, 1, 5, 7, Decimal("10.00"), t(2024, 1, 1, 8)),
             (2, 20240101, 2, 5, 7, Decimal("11.00"), t(2024, 1, 1, 9))]
    late = [(1, 20240101, 1, 5, 7, Decimal("12.50"), t(2024, 2, 1, 8)),   # later version of record 1
            (3, 20231231, 3, 6, None, Decimal("1.00"), t(2024, 2, 2, 8))]  # arrives late for an earlier day
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    schema = _rows(spark, first, PROD_SCHEMA).schema
    _rows(spark, first, PROD_SCHEMA).write.mode("append").parquet(landing)
    production_reload.start_reload(spark, landing, schema, out, ckpt).awaitTermination()
    _rows(spark, late, PROD_SCHEMA).write.mode("append").parquet(landing)
    production_reload.start_reload(spark, landing, schema, out, ckpt).awaitTermination()
    got = {r["production_id"]: float(r["tons_mined"]) for r in production_reload.reloaded_table(spark, out).collect()}
    assert got == {1: 12.5, 2: 11.0, 3: 1.0}
    store_result(production_reload.reloaded_table(spark, out), f"{scratch_dir}/table")
    assert sorted(r["production_id"] for r in spark.read.parquet(f"{scratch_dir}/table").collect()) == [1, 2, 3]


def test_hourly_counts_every_row_once_across_restart(spark, scratch_dir):
    from decimal import Decimal
    wave1 = [(1, 20240101, 805, Decimal("2.00"), False), (1, 20240101, 830, None, True)]
    wave2 = [(1, 20240101, 859, Decimal("4.00"), True), (2, 20240102, 0, Decimal("1.00"), False)]
    landing, out, ckpt = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    schema = _rows(spark, wave1, TEL_SCHEMA).schema
    _rows(spark, wave1, TEL_SCHEMA).write.mode("append").parquet(landing)
    telemetry_hourly.start_hourly(spark, landing, schema, out, ckpt).awaitTermination()
    telemetry_hourly.start_hourly(spark, landing, schema, out, ckpt).awaitTermination()  # restart, nothing new
    _rows(spark, wave2, TEL_SCHEMA).write.mode("append").parquet(landing)
    telemetry_hourly.start_hourly(spark, landing, schema, out, ckpt).awaitTermination()
    got = {(r["equipment_id"], r["hour"]): (r["readings"], r["alarms"], r["mean_value"])
           for r in telemetry_hourly.hourly_table(spark, out).collect()}
    assert got == {(1, 8): (3, 2, 3.0), (2, 0): (1, 0, 1.0)}
    batch = telemetry_hourly.hourly_batch(spark.read.parquet(landing)).collect()
    assert sorted(map(tuple, batch)) == sorted(map(tuple, telemetry_hourly.hourly_table(spark, out).collect()))


def test_compaction_keeps_results_and_skips_covered_batches(spark, scratch_dir):
    from decimal import Decimal

    from orelytics.streaming.incremental import compact_partials

    waves = [[(1, 20240101, 805, Decimal("2.00"), False), (1, 20240101, 830, None, True)],
             [(1, 20240101, 859, Decimal("4.00"), True), (2, 20240102, 0, Decimal("1.00"), False)],
             [(1, 20240101, 810, Decimal("6.00"), False), (3, 20240103, 2359, Decimal("-1.00"), True)]]
    landing, out, ckpt, packed = (f"{scratch_dir}/{n}" for n in ("in", "out", "ckpt", "packed"))
    schema = _rows(spark, waves[0], TEL_SCHEMA).schema

    def last_batch():
        return spark.read.parquet(out).agg(F.max("batch_id")).first()[0]

    covered = []
    for wave in waves:
        _rows(spark, wave, TEL_SCHEMA).write.mode("append").parquet(landing)
        telemetry_hourly.start_hourly(spark, landing, schema, out, ckpt).awaitTermination()
        covered.append(compact_partials(spark, out, packed, telemetry_hourly.merge_hourly, last_batch()))
        assert compact_partials(spark, out, packed, telemetry_hourly.merge_hourly, last_batch()) == covered[-1]
        want = sorted(map(tuple, telemetry_hourly.hourly_batch(spark.read.parquet(landing)).collect()))
        assert sorted(map(tuple, telemetry_hourly.hourly_table(spark, out, packed).collect())) == want
        assert sorted(map(tuple, telemetry_hourly.hourly_table(spark, out).collect())) == want
    assert covered == sorted(covered) and len(set(covered)) == len(waves)


def test_reload_after_compaction_keeps_latest_version(spark, scratch_dir):
    from decimal import Decimal

    from orelytics.streaming.incremental import compact_partials

    t = dt.datetime
    first = [(1, 20240101, 1, 5, 7, Decimal("10.00"), t(2024, 1, 1, 8))]
    later = [(1, 20240101, 1, 5, 7, Decimal("12.50"), t(2024, 2, 1, 8)),
             (2, 20240102, 2, 5, 7, Decimal("3.00"), t(2024, 1, 2, 8))]
    landing, out, ckpt, packed = (f"{scratch_dir}/{n}" for n in ("in", "out", "ckpt", "packed"))
    schema = _rows(spark, first, PROD_SCHEMA).schema
    _rows(spark, first, PROD_SCHEMA).write.mode("append").parquet(landing)
    production_reload.start_reload(spark, landing, schema, out, ckpt).awaitTermination()
    done = spark.read.parquet(out).agg(F.max("batch_id")).first()[0]
    compact_partials(spark, out, packed, production_reload.latest_per_record, done)
    _rows(spark, later, PROD_SCHEMA).write.mode("append").parquet(landing)
    production_reload.start_reload(spark, landing, schema, out, ckpt).awaitTermination()
    got = {r["production_id"]: float(r["tons_mined"])
           for r in production_reload.reloaded_table(spark, out, packed).collect()}
    assert got == {1: 12.5, 2: 3.0}
