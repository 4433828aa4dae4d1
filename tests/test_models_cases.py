"""Hand-derived cases for the usage, access and performance models."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import at, frame
from querylens.config import DEFAULT_AS_OF
from querylens.operators.activity import user_table_accesses
from querylens.plans import access, performance, usage

T1 = DEFAULT_AS_OF


def inputs(spark, log_rows, access_rows, inventory=(), metadata=()):
    return (
        frame(spark, "query_log", log_rows),
        frame(spark, "table_accesses", access_rows),
        frame(spark, "table_inventory", list(inventory)),
        frame(spark, "model_metadata", list(metadata)),
    )


def test_exclusions_follow_like_semantics(spark):
    names = ["orders", "tmp", "TMP_a", "_dbt_tmp", "tmp_a", "tmpl", "x__dbt_tmp", "xydbt_tmp", "a$files", None]
    rows = [{"query_id": "q", "catalog_name": "lakehouse", "schema_name": "s", "table_name": n} for n in names]
    kept = {r.table_name for r in user_table_accesses(frame(spark, "table_accesses", rows)).collect()}
    assert kept == {"orders", "tmp", "TMP_a", "_dbt_tmp"}


def test_excluded_catalogs_and_schema(spark):
    rows = [
        {"query_id": "q", "catalog_name": c, "schema_name": s, "table_name": "t"}
        for c, s in [("system", "s"), ("querylog_db", "s"), ("lakehouse", "information_schema"), ("crm_pg", "s")]
    ]
    kept = [r.catalog_name for r in user_table_accesses(frame(spark, "table_accesses", rows)).collect()]
    assert kept == ["crm_pg"]


def _usage_case_rows():
    day = at(2024, 6, 30, 10)
    log = [
        {"query_id": "q1", "create_time": day, "usr": "Ann@x", "query_state": "FINISHED", "source": "cli"},
        {"query_id": "q2", "create_time": day, "usr": "ann@x", "query_state": "FINISHED", "source": "cli"},
        {"query_id": "q3", "create_time": day, "usr": None, "query_state": "FINISHED", "source": "cli"},
        {"query_id": "q4", "create_time": day, "usr": "bo@x", "query_state": "FAILED", "source": "cli"},
        # a re-delivered copy of q1
        {"query_id": "q1", "create_time": day, "usr": "Ann@x", "query_state": "FINISHED", "source": "cli"},
    ]
    t = {"catalog_name": "lakehouse", "schema_name": "s", "table_name": "t"}
    acc = [
        {"query_id": "q1", **t, "is_output": False, "physical_bytes": 10},
        {"query_id": "q1", **t, "is_output": False, "physical_bytes": None},
        {"query_id": "q2", **t, "is_output": True, "physical_bytes": 5},
        {"query_id": "q3", **t, "is_output": None, "physical_bytes": 1},
        {"query_id": "q4", **t, "is_output": False, "physical_bytes": 100},
    ]
    return log, acc


def test_usage_rollup_counts(spark):
    log, acc = _usage_case_rows()
    lg, ac, inv, meta = inputs(spark, log, acc)
    row = usage.table_usage(lg, ac, inv, meta, T1).collect()[0]
    assert (row.total_query_count, row.unique_users, row.read_count, row.write_count) == (3, 2, 2, 1)
    assert row.total_bytes_scanned == 16
    assert row.days_since_last_access == 1 and row.usage_status == "active"
    folded = usage.table_usage(lg, ac, inv, meta, T1, fold_login_case=True).collect()[0]
    assert folded.unique_users == 1


def test_access_rollup_counts(spark):
    log, acc = _usage_case_rows()
    lg, ac, _, _ = inputs(spark, log, acc)
    empty = frame(spark, "employees", [])
    rows = {
        r.user_email: r
        for r in access.user_access(
            lg, ac, empty, frame(spark, "role_grants", []), frame(spark, "roles", []), None, T1
        ).collect()
    }
    ann = rows["ann@x"]
    assert (ann.query_count, ann.read_count, ann.write_count, ann.bytes_scanned) == (2, 2, 1, 15)
    nobody = rows[None]
    assert (nobody.query_count, nobody.read_count, nobody.write_count, nobody.bytes_scanned) == (1, 0, 0, 1)
    assert nobody.user_type == "human"


def test_status_boundaries(spark):
    log, acc = [], []
    for idle in (30, 31, 90, 91, 180, 181):
        when = at(2024, 7, 1, 11) - dt.timedelta(days=idle)
        # the earliest falls outside a 180-day backfill, so place it via a refresh prior state
        log.append({"query_id": f"q{idle}", "create_time": when, "usr": "u", "query_state": "FINISHED"})
        acc.append({"query_id": f"q{idle}", "catalog_name": "lakehouse", "schema_name": "s", "table_name": f"t{idle}"})
    lg, ac, inv, meta = inputs(spark, log, acc)
    prior = usage.table_usage(lg, ac, inv, meta, at(2024, 6, 1, 12))
    nxt = usage.refresh_table_usage(prior, lg, ac, inv, meta, T1)
    status = {r.table_name: r.usage_status for r in nxt.collect()}
    assert status == {
        "t30": "active",
        "t31": "low_usage",
        "t90": "low_usage",
        "t91": "unused",
        "t180": "unused",
        "t181": "stale",
    }


def test_window_edge_is_inclusive(spark):
    edge = T1 - dt.timedelta(days=180)
    log = [
        {"query_id": "in", "create_time": edge, "usr": "u", "query_state": "FINISHED"},
        {"query_id": "out", "create_time": edge - dt.timedelta(seconds=1), "usr": "u", "query_state": "FINISHED"},
    ]
    acc = [{"query_id": q, "catalog_name": "c", "schema_name": "s", "table_name": q} for q in ("in", "out")]
    lg, ac, inv, meta = inputs(spark, log, acc)
    assert [r.table_name for r in usage.table_usage(lg, ac, inv, meta, T1).collect()] == ["in"]


def _lake(name):
    return {"catalog_name": "lakehouse", "schema_name": "s", "table_name": name}


def test_refresh_freezes_counters_and_tracks_removal(spark):
    t = _lake
    early = at(2024, 6, 20, 9)
    late = at(2024, 6, 30, 9)
    log = [{"query_id": f"a{i}", "create_time": early, "usr": "u", "query_state": "FINISHED"} for i in range(3)]
    log += [{"query_id": f"b{i}", "create_time": late, "usr": "u", "query_state": "FINISHED"} for i in range(7)]
    log += [{"query_id": f"n{i}", "create_time": late, "usr": "u", "query_state": "FINISHED"} for i in range(2)]
    acc = [{"query_id": f"a{i}", **t("kept")} for i in range(3)]
    acc += [{"query_id": f"b{i}", **t("kept")} for i in range(7)]
    acc += [{"query_id": f"n{i}", **t("new")} for i in range(2)]
    acc += [{"query_id": "a0", **t("gone")}, {"query_id": "a0", **t("back")}]
    acc += [{"query_id": "a0", "catalog_name": "sandbox", "schema_name": "s", "table_name": "x"}]
    inv = [
        {"table_catalog": "lakehouse", "table_schema": "s", "table_name": n, "snapshot_date": dt.date(2024, 6, 24)}
        for n in ("kept", "gone")
    ] + [
        {"table_catalog": "lakehouse", "table_schema": "S", "table_name": n.upper(), "snapshot_date": dt.date(2024, 7, 1)}
        for n in ("kept", "new", "back")
    ] + [{"table_catalog": "lakehouse", "table_schema": "s", "table_name": "kept", "snapshot_date": dt.date(2024, 7, 1)}]
    lg, ac, iv, meta = inputs(spark, log, acc, inv)
    prior = usage.table_usage(lg, ac, iv, meta, at(2024, 6, 25, 12))
    before = {r.table_name: r for r in prior.collect()}
    assert before["back"].removed_at == dt.date(2024, 6, 25) and before["gone"].removed_at is None
    nxt = {r.table_name: r for r in usage.refresh_table_usage(prior, lg, ac, iv, meta, T1).collect()}
    assert nxt["kept"].total_query_count == 3 and nxt["kept"].last_accessed == dt.date(2024, 6, 30)
    assert nxt["new"].total_query_count == 2
    assert nxt["gone"].removed_at == dt.date(2024, 7, 1) and not nxt["gone"].table_exists
    assert nxt["back"].removed_at is None and nxt["back"].table_exists
    assert nxt["x"].removed_at is None and not nxt["x"].table_exists
    recomputed = {
        r.table_name: r
        for r in usage.refresh_table_usage(prior, lg, ac, iv, meta, T1, counters="recompute").collect()
    }
    assert recomputed["kept"].total_query_count == 10


def test_inventory_case_variants_give_one_row(spark):
    log = [{"query_id": "q", "create_time": at(2024, 6, 30), "usr": "u", "query_state": "FINISHED"}]
    acc = [{"query_id": "q", "catalog_name": "lakehouse", "schema_name": "s", "table_name": "T"}]
    inv = [
        {"table_catalog": "lakehouse", "table_schema": "s", "table_name": n, "snapshot_date": dt.date(2024, 7, 1)}
        for n in ("T", "t", "t")
    ]
    meta = [
        {"database_name": "LAKEHOUSE", "schema_name": "s", "alias": "t", "unique_id": "m1", "owner": "old",
         "materialization": "table", "path": "p", "package_name": "k", "generated_at": at(2024, 1, 1)},
        {"database_name": "lakehouse", "schema_name": "S", "alias": "T", "unique_id": "m1", "owner": "new",
         "materialization": "table", "path": "p", "package_name": "k", "generated_at": at(2024, 2, 1)},
    ]
    lg, ac, iv, md = inputs(spark, log, acc, inv, meta)
    rows = usage.table_usage(lg, ac, iv, md, T1).collect()
    assert len(rows) == 1 and rows[0].table_exists and rows[0].dbt_owner == "new" and rows[0].is_dbt_model


def test_access_refresh_watermark_and_null_key(spark):
    t = {"catalog_name": "c", "schema_name": "s", "table_name": "t"}
    mark = at(2024, 6, 20, 10)
    log = [{"query_id": f"p{i}", "create_time": mark - dt.timedelta(hours=i), "usr": "u", "query_state": "FINISHED"}
           for i in range(5)]
    log += [
        {"query_id": "at_mark", "create_time": mark, "usr": "u", "query_state": "FINISHED"},
        {"query_id": "after", "create_time": mark + dt.timedelta(days=1), "usr": "u", "query_state": "FINISHED"},
        {"query_id": "null1", "create_time": mark - dt.timedelta(days=1), "usr": None, "query_state": "FINISHED"},
        {"query_id": "null2", "create_time": mark + dt.timedelta(days=2), "usr": None, "query_state": "FINISHED"},
    ]
    acc = [{"query_id": r["query_id"], **t} for r in log]
    lg, ac, _, _ = inputs(spark, log, acc)
    emp, grants, roles = frame(spark, "employees", []), frame(spark, "role_grants", []), frame(spark, "roles", [])
    prior_log = lg.where(F.col("create_time") <= mark)
    prior = access.user_access(prior_log, ac, emp, grants, roles, None, at(2024, 6, 21))
    assert {r.user_email: r.query_count for r in prior.collect()} == {"u": 6, None: 1}
    nxt = access.refresh_user_access(prior, lg, ac, emp, grants, roles, None, T1)
    got = {r.user_email: r.query_count for r in nxt.collect()}
    assert got == {"u": 7, None: 2}
    assert nxt.count() == 2


def test_performance_measures(spark):
    day = at(2024, 6, 28, 8)
    walls = [1, 2, 3, 4, None]
    queues = [1000, 1001, 10000, 10001, None]
    states = ["FINISHED", "FINISHED", "FINISHED", "FAILED", "CANCELED"]
    log = [
        {"query_id": f"q{i}", "create_time": day, "usr": "U@x", "query_state": s, "wall_time_ms": w,
         "queued_time_ms": q, "peak_user_memory_bytes": w}
        for i, (w, q, s) in enumerate(zip(walls, queues, states))
    ]
    lg = frame(spark, "query_log", log)
    emp, grants, roles = frame(spark, "employees", []), frame(spark, "role_grants", []), frame(spark, "roles", [])
    r = performance.daily_performance(lg, emp, grants, roles, T1).collect()[0]
    assert (r.query_count, r.successful_count, r.failed_count) == (5, 3, 1)
    assert (r.sum_wall_ms, r.max_wall_ms) == (10, 4)
    assert (r.queries_queued_over_1s, r.queries_queued_over_10s) == (3, 1)
    assert (r.p50_wall_ms, r.p95_wall_ms, r.p99_wall_ms) == (2, 4, 4)
    assert r.user_email == "u@x" and r.source == "<unknown>" and r.resource_group_id == "(unassigned)"


def test_performance_partial_day_and_alignment(spark):
    log = [
        {"query_id": "m", "create_time": at(2024, 6, 28, 8), "usr": "u", "query_state": "FINISHED"},
        {"query_id": "e", "create_time": at(2024, 6, 28, 16), "usr": "u", "query_state": "FINISHED"},
    ]
    lg = frame(spark, "query_log", log)
    emp, grants, roles = frame(spark, "employees", []), frame(spark, "role_grants", []), frame(spark, "roles", [])
    prior = performance.daily_performance(lg, emp, grants, roles, at(2024, 6, 29))
    assert prior.collect()[0].query_count == 2
    cut = performance.refresh_daily_performance(prior, lg, emp, grants, roles, T1)
    assert [r.query_count for r in cut.collect()] == [1]
    whole = performance.refresh_daily_performance(prior, lg, emp, grants, roles, T1, align_to_day=True)
    assert [r.query_count for r in whole.collect()] == [2]


def test_refresh_from_empty_state_excludes_the_window_start(spark):
    edge = T1 - dt.timedelta(days=180)
    log = [
        {"query_id": "edge", "create_time": edge, "usr": "u", "query_state": "FINISHED"},
        {"query_id": "before", "create_time": edge - dt.timedelta(seconds=1), "usr": "u", "query_state": "FINISHED"},
        {"query_id": "inside", "create_time": edge + dt.timedelta(days=1), "usr": "u", "query_state": "FINISHED"},
    ]
    acc = [{"query_id": r["query_id"], "catalog_name": "c", "schema_name": "s", "table_name": r["query_id"]}
           for r in log]
    lg, ac, _, _ = inputs(spark, log, acc)
    emp, grants, roles = frame(spark, "employees", []), frame(spark, "role_grants", []), frame(spark, "roles", [])
    from querylens.schemas import USER_ACCESS

    empty_state = spark.createDataFrame([], USER_ACCESS)
    nxt = access.refresh_user_access(empty_state, lg, ac, emp, grants, roles, None, T1)
    assert [r.table_name for r in nxt.collect()] == ["inside"]


def test_ingest_quarantines_and_reruns_to_the_same_table(spark, tmp_path):
    import os

    from querylens import jobs
    from querylens.sources.ingest import clean_query_log

    # made-up raw log rows for the test, two of them invalid and one re-delivered
    rows = [
        {"query_id": "a", "create_time": at(2024, 6, 1), "end_time": at(2024, 6, 1, 1), "query_state": "FINISHED"},
        {"query_id": "a", "create_time": at(2024, 6, 1), "end_time": at(2024, 6, 1, 1), "query_state": "FINISHED"},
        {"query_id": "b", "create_time": at(2024, 6, 2), "end_time": at(2024, 6, 1), "query_state": "FINISHED"},
        {"query_id": "c", "create_time": at(2024, 6, 2), "end_time": at(2024, 6, 2), "query_state": "FAILED",
         "wall_time_ms": -1},
    ]
    good, bad = clean_query_log(frame(spark, "query_log", rows))
    assert [r.query_id for r in good.collect()] == ["a"]
    assert sorted((r.query_id, r.reason) for r in bad.collect()) == [
        ("b", "end_time before create_time"), ("c", "wall_time_ms is negative")]
    folder = str(tmp_path / "raw")
    os.makedirs(folder)
    frame(spark, "query_log", rows).coalesce(1).write.parquet(os.path.join(folder, "query_log.parquet"))
    first = jobs.ingest_query_log(spark, folder)
    again = jobs.ingest_query_log(spark, folder)
    assert first.inputFiles() == again.inputFiles() and first.count() == 1
