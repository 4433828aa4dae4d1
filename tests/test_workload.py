"""Workload jobs against DuckDB statements of their results."""

import os

import pytest

from helpers import assert_same, duck
from querylens import jobs
from querylens.plans import workload_sql


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
@pytest.mark.parametrize(
    "name",
    ["table_query_performance", "query_patterns", "tables_queried_together", "resource_group_daily_percentiles", "peak_concurrency"],
)
def test_workload_job_matches_sql(spark, data_root, name, data):
    data_dir = os.path.join(data_root, data)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), getattr(workload_sql, name.upper()))
