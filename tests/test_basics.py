import pytest

from orelytics.plans import basics as b
from tests.oracle import assert_same_rows
from tests.plans import plan_text

NAMES = ["scan_table", "shift_labels_source", "production_calendar", "typed_staging_table", "mixed_batches", "telemetry_clone",
         "project_columns", "filter_compare", "filter_between", "filter_in_list", "filter_null", "case_searched",
         "select_distinct", "join_star", "join_left", "join_global_aggregate", "lateral_machine_summary",
         "agg_global", "agg_grouped", "agg_by_expression", "agg_filter_clause", "agg_stddev", "win_over_aggregate",
         "win_moving_stddev", "win_ntile", "win_percent_rank", "sort_multi_key", "sort_by_expression", "top_k",
         "str_pad_repeat", "date_arithmetic", "date_parse", "null_handling", "type_cast"]


@pytest.mark.parametrize("name", NAMES)
def test_matches_sql(spark, sf001, name):
    assert_same_rows(getattr(b, name)(spark, sf001), sf001, getattr(b, name.upper() + "_SQL"))


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = plan_text(b.scan_table(spark, sf001))
    assert "PushedFilters: [IsNotNull(date_id), EqualTo(date_id,20240315)]" in plan
    assert "ReadSchema: struct<date_id:int,equipment_id:bigint,tons_mined:decimal(12,2)>" in plan


def test_sorted_rows_read_back_in_position_order(spark, sf001):
    for fn in (b.sort_multi_key, b.sort_by_expression):
        positions = [r["position"] for r in fn(spark, sf001).collect()]
        assert positions == list(range(1, len(positions) + 1))
