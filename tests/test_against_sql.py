"""Every job with a SQL statement of its result matches DuckDB on the same tables."""

import os

import pytest

from helpers import assert_same, duck
from querylens import jobs
from querylens.plans import expected_sql
from querylens.streaming import jobs as stream_jobs

STATEMENTS = expected_sql.all_queries()


def job(name):
    return getattr(jobs, name, None) or getattr(stream_jobs, name)


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, data_root, name, data):
    data_dir = os.path.join(data_root, data)
    assert_same(job(name)(spark, data_dir), duck(data_dir), STATEMENTS[name])
