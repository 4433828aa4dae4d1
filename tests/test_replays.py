"""Daily replays equal the same refresh rules applied run by run in DuckDB."""

import datetime as dt
import os

import pytest

from helpers import assert_same, duck
from querylens import jobs
from querylens.plans import expected_sql as sql
from querylens.sources.store import ModelStore


def replay_in_duckdb(con, start, end, backfill, refresh):
    con.execute(f"CREATE OR REPLACE TABLE state AS {backfill(start)}")
    day = start + dt.timedelta(days=1)
    while day <= end:
        con.execute(f"CREATE OR REPLACE TABLE nxt AS {refresh(day)}")
        con.execute("CREATE OR REPLACE TABLE state AS SELECT * FROM nxt")
        day += dt.timedelta(days=1)
    return "SELECT * FROM state"


def stored_rows(spark, store, model):
    """How many rows each run stored."""
    folders = [store.folder(model, name) for _, name in store.versions(model)]
    return [spark.read.parquet(f).count() for f in folders]


@pytest.fixture(scope="module")
def replay_dir(data_root):
    return os.path.join(data_root, "sf0.001")


def test_usage_replay(spark, replay_dir):
    con = duck(replay_dir)
    final = replay_in_duckdb(
        con,
        jobs.USAGE_REPLAY_START,
        jobs.DEFAULT_AS_OF,
        lambda t: sql.table_usage(t),
        lambda t: sql.table_usage_refresh(as_of=t, previous="SELECT * FROM state"),
    )
    assert_same(jobs.table_usage_replay(spark, replay_dir), con, final)


def test_access_replay(spark, replay_dir):
    con = duck(replay_dir)
    final = replay_in_duckdb(
        con,
        jobs.MONTH_REPLAY_START,
        jobs.DEFAULT_AS_OF,
        lambda t: sql.user_access(t),
        lambda t: sql.user_access_refresh(as_of=t, previous="SELECT * FROM state"),
    )
    store = ModelStore.in_session(spark)
    assert_same(jobs.user_access_replay(spark, replay_dir, store), con, final)
    first, *later = stored_rows(spark, store, "user_access")
    assert len(later) == 30 and sorted(later)[15] < first / 10


def test_performance_replay(spark, replay_dir):
    con = duck(replay_dir)
    final = replay_in_duckdb(
        con,
        jobs.MONTH_REPLAY_START,
        jobs.DEFAULT_AS_OF,
        lambda t: sql.daily_performance(t),
        lambda t: sql.daily_performance_refresh(as_of=t, previous="SELECT * FROM state"),
    )
    store = ModelStore.in_session(spark)
    assert_same(jobs.daily_performance_replay(spark, replay_dir, store), con, final)
    first, *later = stored_rows(spark, store, "daily_performance")
    assert len(later) == 30 and max(later) < first / 10


def test_refresh_is_idempotent_and_survives_a_stop(spark, replay_dir):
    from querylens.sources.store import stamp
    from querylens.sources.tables import Inputs

    inp = Inputs.from_dir(spark, replay_dir)
    store = ModelStore.in_session(spark)
    store.commit(jobs._usage_backfill(inp, jobs.DEFAULT_PREVIOUS_AS_OF), "table_usage", jobs.DEFAULT_PREVIOUS_AS_OF)
    # an interrupted run leaves a folder without the commit marker
    partial = f"{store.root}/table_usage/{stamp(jobs.DEFAULT_AS_OF)}-interrupted"
    jobs._usage_backfill(inp, jobs.DEFAULT_AS_OF).limit(3).write.parquet(partial)
    os.remove(os.path.join(partial.replace("file:", ""), "_SUCCESS"))
    previous = store.location("table_usage", jobs.DEFAULT_PREVIOUS_AS_OF)
    assert store.location("table_usage", jobs.DEFAULT_AS_OF) == previous
    first = jobs.refresh_usage_run(store, inp, jobs.DEFAULT_AS_OF)
    again = jobs.refresh_usage_run(store, inp, jobs.DEFAULT_AS_OF)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    assert first.count() == jobs.table_usage_refresh(spark, replay_dir).count()
