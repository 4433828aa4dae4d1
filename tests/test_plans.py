"""Physical plans: no Python evaluation, no cartesian products, time filters in the scan."""

import contextlib
import io
import os

import pytest

from querylens import jobs

PURE_JOBS = [
    "access_events",
    "table_usage_folded_logins",
    "table_activity_rollup",
    "login_table_rollup",
    "daily_performance_resolved",
    "priority_tiers",
    "context_recommendation",
    "context_recommendation_per_person",
    "top_consumers",
    "team_top_tables",
    "team_context_tiers",
    "owning_team",
    "migration_order",
    "capacity_report",
    "resource_group_latency_percentiles",
    "login_identity",
    "unresolved_logins",
    "foreign_table_usage",
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", PURE_JOBS)
def test_plan_has_no_python_or_cartesian(spark, sf_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, sf_dir))
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"


def test_time_window_reaches_the_log_scan(spark, sf_dir):
    plan = plan_of(jobs.table_activity_rollup(spark, sf_dir))
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "query_log" in block]
    assert scans and all("GreaterThanOrEqual(create_time" in s and "LessThan(create_time" in s for s in scans)
    assert all("EqualTo(query_state,FINISHED)" in s for s in scans)


def test_scans_read_only_needed_columns(spark, sf_dir):
    plan = plan_of(jobs.table_activity_rollup(spark, sf_dir))
    for block in plan.split("\n\n"):
        if "Scan parquet" in block and "query_log" in block:
            assert "wall_time_ms" not in block and "end_time" not in block


def test_global_rank_is_bounded(spark, sf_dir):
    plan = plan_of(jobs.priority_tiers(spark, sf_dir))
    assert "TakeOrderedAndProject" in plan


def test_grouped_top_k_limits_before_shuffle(spark, sf_dir):
    plan = plan_of(jobs.top_consumers(spark, sf_dir))
    assert "WindowGroupLimit" in plan


def test_daily_slices_prune_partitions(spark, sf_dir):
    from querylens.config import DEFAULT_AS_OF
    from querylens.operators.activity import slice_by_time
    from querylens.sources.store import ModelStore
    from querylens.sources.tables import Inputs
    import datetime as dt

    store = ModelStore.in_session(spark)
    inp = Inputs.from_dir(spark, sf_dir)
    events = jobs.stored_events(store, inp, DEFAULT_AS_OF - dt.timedelta(days=20), DEFAULT_AS_OF)
    plan = plan_of(slice_by_time(events, DEFAULT_AS_OF - dt.timedelta(days=2), DEFAULT_AS_OF))
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert os.path.isdir(store.root.replace("file:", ""))
