"""The command-line runner: job lookup, parameter conversion and output."""

from __future__ import annotations

import pytest

from orelytics.__main__ import main, parse
from orelytics.plans import production


@pytest.mark.parametrize("argv", [
    ["production", "/data"],                                  # no function
    ["nowhere.job", "/data"],                                 # no such module
    ["production.shift_name", "/data"],                       # a helper, not a job
    ["production.equipment_kpi", "/data", "--colour", "1"],   # unknown parameter
    ["production.equipment_kpi", "/data", "--date_from"],     # missing value
])
def test_bad_calls_are_refused(argv):
    with pytest.raises(SystemExit):
        parse(argv)


def test_job_writes_its_result(spark, sf0001, scratch_dir):
    out = f"{scratch_dir}/kpi"
    main(["production.equipment_kpi", sf0001, "--date_from", "20240301", "--date_to", "20240331", "--out", out])
    want = production.equipment_kpi(spark, sf0001, date_from=20240301, date_to=20240331)
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == sorted(map(tuple, want.collect()))
