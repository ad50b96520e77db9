from orelytics.plans import lab
from tests.oracle import assert_same_rows


def test_load_matches_sql(spark, sf001):
    assert_same_rows(lab.load_lab_results(spark, sf001), sf001, lab.LOAD_LAB_RESULTS_SQL)


def test_spellings_of_dates_numbers_and_mines(spark):
    # Made-up laboratory rows.
    rows = [("05-03-2024", "61,5", "7.25", " РУДНИК "), ("2024-03-05\n", None, "wet", "рудник"), ("31-02-2024", "60", None, "рудник"),
            ("5-3-2024", "60", None, "рудник"), (None, "60", None, "рудник"), ("05-03-2024", "100.01", None, "рудник"), ("05-03-2024", "", None, "рудник"),
            ("05-03-2024", "-1", None, "рудник"), ("05-03-2024", "100", None, None), ("05-03-2024", "1.", None, "рудник")]
    mines = spark.createDataFrame([(4, "Рудник"), (2, "рудник ")], "mine_id int, mine_name string")
    found = {r.row_id: r for r in lab.read_samples(spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)], "row_id bigint, sample_date string, fe_content string, moisture string, mine_name string"), mines).collect()}
    assert [(found[i].date_id, found[i].mine_id, found[i].fe, found[i].water) for i in (0, 1)] == [(20240305, 2, 61.5, 7.25), (20240305, 2, None, None)]
    no_date, no_fe = "no date", "fe is no number from 0 to 100"
    assert [found[i].reason for i in range(10)] == [None, None, no_date, no_date, no_date, no_fe, no_fe, no_fe, "unknown mine", no_fe]


def test_every_new_row_is_loaded_or_quarantined_once(spark, sf001, scratch_dir):
    samples, quarantine, staging = (f"{scratch_dir}/{name}" for name in ("samples", "quarantine", "staging"))
    for _ in range(2):
        loaded = lab.load_lab_results(spark, sf001, "march", samples, quarantine, staging).count()
    before, after, rejected = spark.read.parquet(f"{sf001}/staging_lab_results.parquet"), spark.read.parquet(staging), spark.read.parquet(quarantine)
    assert spark.read.parquet(samples).count() == loaded
    assert rejected.where("reason IS NOT NULL").count() == rejected.count() == before.where("status = 'NEW'").count() - loaded
    assert after.count() == before.count() and after.where("status = 'NEW'").count() == 0
    assert after.schema["status"].dataType == before.schema["status"].dataType
