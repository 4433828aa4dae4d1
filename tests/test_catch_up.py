"""Models after missed runs and late queries: against SQL, other schedules, and stops."""

import os
from datetime import timedelta
from pathlib import Path

import pytest

from helpers import assert_same, at, duck, frame, rows_of_spark
from querylens import jobs
from querylens.config import DEFAULT_AS_OF
from querylens.plans import catch_up_sql
from querylens.sources.store import ModelStore
from querylens.sources.tables import Inputs


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_performance_after_a_gap(spark, data_root, data):
    data_dir = os.path.join(data_root, data)
    store = ModelStore.in_session(spark)
    jobs.daily_performance_catch_up(spark, data_dir, [jobs.PERFORMANCE_GAP_START], store)

    def files():
        return {str(f): f.stat().st_mtime_ns for f in Path(store.root).rglob("*") if f.is_file()}

    before = files()
    got = jobs.daily_performance_catch_up(spark, data_dir, store=store)
    assert_same(got, duck(data_dir), catch_up_sql.DAILY_PERFORMANCE_CATCH_UP)
    after = files()
    assert before.items() <= after.items()
    dates = {p.parent.name for p in map(Path, after.keys() - before.keys()) if "=" in p.parent.name}
    assert 13 < len(dates) < 20
    # Nothing was logged since, so a later run writes nothing.
    late = jobs.daily_performance_catch_up(spark, data_dir, [jobs.PERFORMANCE_GAP_START, DEFAULT_AS_OF, DEFAULT_AS_OF], store)
    assert files() == after and late.count() == got.count()


def test_access_after_a_gap(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    want = catch_up_sql.USER_ACCESS_CATCH_UP
    other_schedule = [jobs.CATCH_UP_RUNS[0], at(2024, 6, 9, 3), DEFAULT_AS_OF]
    for runs in (jobs.CATCH_UP_RUNS, other_schedule):
        assert_same(jobs.user_access_catch_up(spark, data_dir, runs), duck(data_dir), want)


def test_each_query_is_added_once(spark):
    def query(k, created, ended):
        return {"query_id": k, "create_time": created, "end_time": ended, "usr": "ann", "query_state": "FINISHED"}

    start = at(2024, 6, 1, 12)
    long, short = query("long", at(2024, 5, 31), at(2024, 6, 2, 11)), query("short", at(2024, 6, 1, 13), at(2024, 6, 1, 14))
    forgotten = query("forgotten", at(2024, 6, 1, 9), at(2024, 6, 1, 10))
    tables = frame(spark, "table_accesses", [{"query_id": q, "catalog_name": "c", "schema_name": "s", "table_name": "t", "is_output": False} for q in ("long", "short", "forgotten")])
    store = ModelStore.in_session(spark)

    def run(days, *rows):
        inp = Inputs.from_frames(spark, query_log=frame(spark, "query_log", rows), table_accesses=tables)
        state = jobs.catch_up_access_run(store, inp, start + timedelta(days=days), at(2024, 1, 1))
        return [r["query_count"] for r in state.collect()]

    assert run(0, long) == []
    # The long query ended after the first run; another one reached the log a day late, twice.
    assert run(1, long, short, forgotten, forgotten) == [3]
    versions = len(store.versions("user_access"))
    assert run(2, long, short, forgotten) == [3] and len(store.versions("user_access")) == versions
    # A run that stored its queries but not its state goes on with the same ones.
    extra = query("extra", at(2024, 6, 4), at(2024, 6, 4))
    store.commit(store.read_since("added_queries", start).where("query_id = 'short'"), "added_queries", start + timedelta(days=5))
    assert run(5, long, short, extra) == [4]
    assert rows_of_spark(store.read_previous("user_access", at(2024, 6, 3))) != []


def test_runs_store_only_the_activity_they_add(spark):
    start = at(2024, 6, 1, 12)
    store = ModelStore.in_session(spark)
    log, read = [], []

    def run(day, *tables):
        """The state after a run for which one query on each of ``tables`` is new, and how many rows the run stored."""
        for t in tables:
            when = start + timedelta(days=day, hours=-1)
            log.append({"query_id": f"{day}{t}", "create_time": when, "end_time": when, "usr": "ann", "query_state": "FINISHED"})
            read.append({"query_id": f"{day}{t}", "catalog_name": "c", "schema_name": "s", "table_name": t, "is_output": False})
        inp = Inputs.from_frames(spark, query_log=frame(spark, "query_log", log), table_accesses=frame(spark, "table_accesses", read))
        state = jobs.catch_up_access_run(store, inp, start + timedelta(days=day), at(2024, 1, 1))
        stored = spark.read.parquet(store.location("user_access", start + timedelta(days=day))).count()
        return {r["table_name"]: r["query_count"] for r in state.collect()}, stored

    assert run(0, "a", "b", "c") == ({"a": 1, "b": 1, "c": 1}, 3)
    assert run(1, "b") == ({"a": 1, "b": 2, "c": 1}, 1)
    # What runs added is put together with the state once it has outgrown it.
    stored = []
    for day in range(2, 6):
        state, rows = run(day, "b")
        assert state == {"a": 1, "b": day + 1, "c": 1}
        stored.append(rows)
    assert set(stored) == {1, 3}
    first = store.read("user_access", start + timedelta(days=1))
    assert {r["table_name"]: r["query_count"] for r in first.collect()} == {"a": 1, "b": 2, "c": 1}
