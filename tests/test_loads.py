import glob
import os

import pytest

from orelytics.plans import loads as ld
from orelytics.sources.tables import Warehouse
from tests.oracle import assert_same_rows, duck_rows
from tests.plans import plan_text

CASES = [
    (ld.shift_summary, ld.SHIFT_SUMMARY_SQL),
    (ld.load_shift_summary, ld.SHIFT_SUMMARY_SQL),
    (ld.tolerant_downtime_load, ld.TOLERANT_DOWNTIME_LOAD_SQL),
    (ld.tolerant_downtime_report, ld.TOLERANT_DOWNTIME_REPORT_SQL),
    (ld.checked_view_write, ld.CHECKED_VIEW_WRITE_SQL),
    (ld.load_daily_kpi, ld.DAILY_KPI_SQL),
    (ld.load_daily_kpi_report, ld.DAILY_KPI_REPORT_SQL),
    (ld.delete_day, ld.DELETE_DAY_SQL),
    (ld.production_by_date, ld.PRODUCTION_BY_DATE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    assert_same_rows(fn(spark, sf001), sf001, sql)


def test_all_or_nothing(spark, sf001, scratch_dir):
    target = f"{scratch_dir}/t"
    r = ld.load_all_or_nothing(spark, sf001, target_dir=target).collect()[0]
    _, bad = duck_rows(sf001, """SELECT count(*) FILTER (WHERE tons_mined < 0 OR equipment_id NOT IN (SELECT equipment_id FROM dim_equipment)
        OR operator_id IS NULL OR operator_id NOT IN (SELECT operator_id FROM dim_operator)), count(*)
        FROM fact_production WHERE date_id = 20240315""")
    assert (r["violations"], r["batch_rows"]) == bad[0]
    if r["violations"]:
        assert r["appended"] == 0
    dry = ld.load_all_or_nothing(spark, sf001, day=20240316, dry_run=True, target_dir=target).collect()[0]
    assert dry["appended"] == 0


def test_clean_batch_is_appended_once(spark, sf001, scratch_dir):
    wh, target = Warehouse(spark, sf001), f"{scratch_dir}/t"
    day = ld.batch_violation(wh, wh.fact_production.where("date_id = 20240315")).where("not _bad").drop("_bad")
    day.write.parquet(f"{scratch_dir}/fact_production.parquet")
    wh.dim_equipment.write.parquet(f"{scratch_dir}/dim_equipment.parquet")
    wh.dim_operator.write.parquet(f"{scratch_dir}/dim_operator.parquet")
    for _ in range(2):
        result = ld.load_all_or_nothing(spark, scratch_dir, target_dir=target).first()
        assert result["appended"] == result["batch_rows"] == day.count() > 0
        stored = spark.read.parquet(target).select("production_id", "date_id", "tons_mined").collect()
        assert sorted(stored) == sorted(day.select("production_id", "date_id", "tons_mined").collect())


def test_until_failure_keeps_prefix(spark, sf001, scratch_dir):
    rows = ld.load_until_failure(spark, sf001, target_dir=scratch_dir).collect()
    assert [r["batch_no"] for r in rows] == [1, 2, 3]
    seen_bad = False
    for r in rows:
        seen_bad = seen_bad or not r["valid"]
        assert r["loaded"] == (not seen_bad)
    ld.load_until_failure(spark, sf001, target_dir=scratch_dir)
    for r in rows:
        assert os.path.exists(f"{scratch_dir}/{r['batch_name']}") == r["loaded"]
        if r["loaded"]:
            assert spark.read.parquet(f"{scratch_dir}/{r['batch_name']}").count() == r["batch_rows"]


def test_reruns_store_one_copy(spark, sf001, scratch_dir):
    for _ in range(2):
        statuses = [r["status"] for r in ld.tolerant_downtime_load(spark, sf001, f"{scratch_dir}/d").collect()]
        written = ld.load_shift_summary(spark, sf001, target_dir=f"{scratch_dir}/s").count()
        accepted = ld.checked_view_write(spark, sf001, f"{scratch_dir}/v").where("accepted").count()
    assert spark.read.parquet(f"{scratch_dir}/d/fact_downtime").where("status = 'loaded'").count() == statuses.count("loaded")
    assert spark.read.parquet(f"{scratch_dir}/d/error_log").count() == statuses.count("error") > 0
    assert spark.read.parquet(f"{scratch_dir}/s").count() == written > 0
    assert spark.read.parquet(f"{scratch_dir}/v/outcome=accepted").count() == accepted > 0


def test_overlapping_summaries_store_each_date_once(spark, sf001, scratch_dir):
    for period in (("2025-01-01", "2025-01-10"), ("2025-01-05", "2025-01-15")):
        written = ld.load_shift_summary(spark, sf001, *period, target_dir=f"{scratch_dir}/summary")
        assert written.count() == ld.shift_summary(spark, sf001, *period).count()
    stored = spark.read.parquet(f"{scratch_dir}/summary")
    assert stored.count() == stored.select("report_date", "shift_name", "mine_name").distinct().count() == ld.shift_summary(spark, sf001).count()


def test_delete_leaves_other_days_alone(spark, sf001, scratch_dir):
    target = f"{scratch_dir}/t"
    first = ld.delete_day(spark, sf001, 20240401, target).first()
    before = set(glob.glob(f"{target}/date_id=*/*.parquet"))
    second = ld.delete_day(spark, sf001, 20240402, target).first()
    assert second["deleted"] > 0 and second["remaining"] == first["remaining"] - second["deleted"]
    assert {name for name in before - set(glob.glob(f"{target}/date_id=*/*.parquet")) if "date_id=20240402" not in name} == set()
    assert ld.delete_day(spark, sf001, 20240402, target).first()["deleted"] == 0


def test_daily_production_replaces_day(spark, sf001, scratch_dir):
    target = f"{scratch_dir}/prod"
    out = ld.load_daily_production(spark, sf001, target_dir=target)
    rows = out.collect()
    blocked_machines = {r["equipment_id"] for r in rows if r["status"] == "rejected"}
    for r in rows:
        if r["status"] == "loaded":
            assert r["equipment_id"] not in blocked_machines and r["reject_reason"] is None
        if r["status"] == "blocked":
            assert r["reject_reason"] == "machine blocked"
    day_rows = spark.read.parquet(target).where("date_id = 20240315").count()
    assert day_rows == sum(1 for r in rows if r["status"] == "loaded")
    again = ld.load_daily_production(spark, sf001, target_dir=target)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    assert spark.read.parquet(target).where("date_id = 20240315").count() == day_rows


def test_daily_production_fails_on_empty_day(spark, sf001, scratch_dir):
    with pytest.raises(ValueError):
        ld.load_daily_production(spark, sf001, day=20240113, target_dir=f"{scratch_dir}/p")


def test_kpi_upsert_rerun_changes_nothing(spark, sf001, scratch_dir):
    first = ld.load_daily_kpi(spark, sf001, new_path=f"{scratch_dir}/k1")
    second = ld.load_daily_kpi(spark, sf001, current_path=f"{scratch_dir}/k1", new_path=f"{scratch_dir}/k2")
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    assert spark.read.parquet(f"{scratch_dir}/k2").count() == spark.read.parquet(f"{scratch_dir}/k1").count()


def test_clustered_layout_prunes(spark, sf001, scratch_dir):
    path = f"{scratch_dir}/by_date"
    ld.production_by_date(spark, sf001, target_dir=path)
    plan = plan_text(spark.read.parquet(path).where("date_id = 20240315"))
    assert "PartitionFilters: [isnotnull(date_id" in plan and "(date_id#" in plan


def test_kpi_per_mine_downtime_counts_own_machines(spark, sf001):
    got = {r["mine_id"]: r["downtime_hours"]
           for r in ld.daily_kpi_rows(spark, sf001, 20240315, per_mine_downtime=True).collect()}
    _, want = duck_rows(sf001, """
        SELECT m.mine_id, sum(d.duration_min) / 60.0 FROM dim_mine m
        LEFT JOIN dim_equipment e ON e.mine_id = m.mine_id
        LEFT JOIN fact_downtime d ON d.equipment_id = e.equipment_id AND d.date_id = 20240315
        GROUP BY 1""")
    assert set(got) == {m for m, _ in want}
    for mine, hours in want:
        assert (got[mine] is None and hours is None) or abs(got[mine] - float(hours)) < 1e-9


def test_kpi_full_refresh_replaces_every_measure(spark, sf001, scratch_dir):
    from pyspark.sql import functions as F
    ld.load_daily_kpi(spark, sf001, new_path=f"{scratch_dir}/k1")
    stale = spark.read.parquet(f"{scratch_dir}/k1").withColumn("quality_score", F.lit(-1.0)) \
        .withColumn("tons_mined", F.lit(0).cast("decimal(22,2)"))
    stale.write.parquet(f"{scratch_dir}/stale")
    partial = ld.load_daily_kpi(spark, sf001, current_path=f"{scratch_dir}/stale", new_path=f"{scratch_dir}/k2")
    full = ld.load_daily_kpi(spark, sf001, current_path=f"{scratch_dir}/stale", new_path=f"{scratch_dir}/k3",
                             full_refresh=True)
    fresh = {r["mine_id"]: r for r in spark.read.parquet(f"{scratch_dir}/k1").collect()}
    for r in partial.collect():
        assert r["quality_score"] == -1.0 and r["tons_mined"] == fresh[r["mine_id"]]["tons_mined"]
    for r in full.collect():
        assert r["quality_score"] == fresh[r["mine_id"]]["quality_score"]
        assert r["tons_mined"] == fresh[r["mine_id"]]["tons_mined"]


def test_daily_production_rerun_keeps_one_copy(spark, sf001, scratch_dir):
    target = f"{scratch_dir}/prod"
    first = ld.load_daily_production(spark, sf001, day=20250305, target_dir=target).collect()
    ld.load_daily_production(spark, sf001, day=20250305, target_dir=target).collect()
    rejected = spark.read.parquet(f"{target}_rejected")
    loaded = spark.read.parquet(target)
    assert rejected.count() == sum(1 for r in first if r["status"] != "loaded") > 0
    assert [r["date_id"] for r in rejected.select("date_id").distinct().collect()] == [20250305]
    assert loaded.count() == sum(1 for r in first if r["status"] == "loaded")


@pytest.mark.parametrize("day", [20240315, 20250305])
def test_daily_load_counts_match_rules(spark, sf001, scratch_dir, day):
    got = ld.load_daily_production_counts(spark, sf001, day=day, target_dir=f"{scratch_dir}/p{day}").collect()[0]
    _, want = duck_rows(sf001, ld.LOAD_DAILY_PRODUCTION_COUNTS_SQL.replace("20240315", str(day)))
    assert tuple(got) == tuple(want[0])
    assert got["validated"] == got["rejected"] + got["loaded"]
