"""Reports over moving spans: against SQL, and from stores that grow day by day."""

import os
from datetime import timedelta
from pathlib import Path

import pytest

from helpers import assert_same, duck, rows_of_duck, rows_of_spark
from querylens import jobs
from querylens.config import DEFAULT_AS_OF
from querylens.plans import trends_sql
from querylens.sources.store import ModelStore

JOBS = ["team_latency_by_span", "table_audience_trend"]


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, data_root, name, data):
    data_dir = os.path.join(data_root, data)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), getattr(trends_sql, name.upper()))


@pytest.mark.parametrize("name", JOBS)
def test_later_runs_add_days_and_keep_earlier_files(spark, small_dir, name):
    store, job = ModelStore.in_session(spark), getattr(jobs, name)
    files = []
    for ago in (9, 8, 0, 0):
        got = rows_of_spark(job(spark, small_dir, DEFAULT_AS_OF - timedelta(days=ago, hours=5 * (ago > 0)), store=store))
        files.append([(str(f), f.stat().st_mtime_ns) for f in sorted(Path(store.root).rglob("*.parquet"))])
        assert files[0] == [f for f in files[-1] if f in files[0]]
    assert files[3] == files[2] and len(files[2]) > len(files[1])
    assert got == rows_of_duck(duck(small_dir), getattr(trends_sql, name.upper()))
    with pytest.raises(ValueError):
        job(spark, small_dir, DEFAULT_AS_OF - timedelta(days=3), store=store)


def test_percentiles_of_many_queries_stay_near_their_rank(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    sql = f"""
        SELECT span, cost_center, list_sort(list(wall_time_ms)) FROM query_log JOIN (SELECT 90 AS span) ON true
        LEFT JOIN ({trends_sql.identity()}) ON user_email IS NOT DISTINCT FROM lower(usr)
        WHERE query_id IN (SELECT query_id FROM query_log GROUP BY 1 HAVING count(*) = 1) AND wall_time_ms IS NOT NULL
          AND {trends_sql.utc_day('create_time')} > {trends_sql.TODAY} - 90 AND create_time <= {trends_sql.ts(DEFAULT_AS_OF)} GROUP BY ALL"""
    values = {team: v for _, team, v in duck(data_dir).execute(sql).fetchall()}
    rows = [r for r in jobs.team_latency_by_span(spark, data_dir).collect() if r["span_days"] == 90]
    largest = max(rows, key=lambda r: r["query_count"])
    assert largest["query_count"] > 4096
    for share in (50, 95, 99):
        of_team = values[largest["cost_center"]]
        place = sum(v <= largest[f"p{share}_wall_ms"] for v in of_team) / len(of_team)
        assert abs(place - share / 100) < 0.01
