"""Streaming jobs equal the batch definitions, across several micro-batches and a restart."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from helpers import assert_same, at, duck, frame
from querylens.plans import expected_sql
from querylens.sources.store import ModelStore
from querylens.sources.tables import Inputs
from querylens.streaming import jobs, log_streams, sensitive_access

STATEMENTS = expected_sql.all_queries()


def split(src: str, dst: str, parts: int, reverse: bool = False):
    """Write ``src`` as ``parts`` files in ``dst`` (file order kept, or reversed)."""
    table = pq.read_table(src)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    chunks = [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]
    if reverse:
        chunks = chunks[::-1]
    os.makedirs(dst, exist_ok=True)
    return chunks


def feed(chunks, dst, upto):
    for i, chunk in enumerate(chunks[:upto]):
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        if not os.path.exists(path):
            pq.write_table(chunk, path)


@pytest.fixture(scope="module")
def stream_dirs(data_root):
    src = os.path.join(data_root, "sf0.001")
    work = tempfile.mkdtemp(prefix="querylens-stream-")
    log_dir, acc_dir = os.path.join(work, "log"), os.path.join(work, "acc")
    # accesses arrive in the opposite order to the log, so many arrive before their query's row
    log_chunks = split(os.path.join(src, "query_log.parquet"), log_dir, 4)
    acc_chunks = split(os.path.join(src, "table_accesses.parquet"), acc_dir, 4, reverse=True)
    return src, work, log_dir, acc_dir, log_chunks, acc_chunks


def test_stream_user_access_with_restart(spark, stream_dirs):
    src, work, log_dir, acc_dir, log_chunks, acc_chunks = stream_dirs
    store = ModelStore(spark, os.path.join(work, "access_state"))
    ckpt = os.path.join(work, "access_ckpt")
    inp = Inputs.from_dir(spark, src)

    def run():
        q = log_streams.stream_user_access(
            log_streams.read_log_stream(spark, log_dir, 1), log_streams.read_access_stream(spark, acc_dir, 1),
            store, ckpt,
        )
        q.awaitTermination()

    feed(log_chunks, log_dir, 2)
    feed(acc_chunks, acc_dir, 2)
    run()
    feed(log_chunks, log_dir, 4)
    feed(acc_chunks, acc_dir, 4)
    run()
    run()
    out = log_streams.user_access_from_stream(store, inp.employees, inp.role_grants, inp.roles, inp.login_aliases)
    assert_same(out, duck(src), STATEMENTS["stream_user_access"])


def test_stream_daily_performance_with_restart(spark, stream_dirs):
    src, work, log_dir, _, log_chunks, _ = stream_dirs
    store = ModelStore(spark, os.path.join(work, "perf_state"))
    ckpt = os.path.join(work, "perf_ckpt")
    inp = Inputs.from_dir(spark, src)
    feed(log_chunks, log_dir, 4)

    def run():
        q = log_streams.stream_daily_performance(
            log_streams.read_log_stream(spark, log_dir, 1), store, inp.employees, inp.role_grants, inp.roles, ckpt
        )
        q.awaitTermination()

    run()
    run()
    assert_same(log_streams.latest_state(store, "daily_performance"), duck(src), STATEMENTS["stream_daily_performance"])


def test_late_queries_change_open_days_only(spark, tmp_path, monkeypatch):
    store = ModelStore(spark, str(tmp_path / "state"))
    people = [frame(spark, name, []) for name in ("employees", "role_grants", "roles")]

    def log(*queries):
        rows = [{"query_id": q, "create_time": t, "end_time": t, "usr": "a@x.org", "query_state": "FINISHED"} for q, t in queries]
        frame(spark, "query_log", rows).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))

    def run():
        stream = log_streams.read_log_stream(spark, str(tmp_path / "log"))
        log_streams.stream_daily_performance(stream, store, *people, str(tmp_path / "checkpoint")).awaitTermination()

    log(("a", at(2024, 1, 1, 8)), ("b", at(2024, 1, 9, 8)), ("c", at(2024, 1, 10, 8)))
    run()
    log(("g", at(2024, 1, 10, 9)))
    run()
    # One is new, one repeated, one late for an open day, one for a day that is final.
    log(("d", at(2024, 1, 11, 8)), ("c", at(2024, 1, 10, 8)), ("e", at(2024, 1, 9, 7)), ("f", at(2024, 1, 1, 9)))
    with monkeypatch.context() as broken:
        # A stop after the batch's rows have been kept.
        broken.delattr(log_streams, "daily_performance_between")
        with pytest.raises(StreamingQueryException):
            run()
    run()
    run()
    counts = {r["date"].day: r["query_count"] for r in log_streams.latest_state(store, "daily_performance").collect()}
    assert counts == {1: 1, 9: 2, 10: 2, 11: 1}
    first, _, last = (os.listdir(store.folder("daily_performance", name)) for _, name in store.versions("daily_performance"))
    assert "date=2024-01-01" in first and sorted(d for d in last if "=" in d) == [f"date=2024-01-{d}" for d in ("09", "10", "11")]


def test_neighbouring_batches_in_either_order(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path / "state"))
    people = [frame(spark, name, []) for name in ("employees", "role_grants", "roles")]
    for query, day in (("b", 20), ("a", 1)):
        row = {"query_id": query, "create_time": at(2024, 1, day), "end_time": at(2024, 1, day), "usr": "a@x.org"}
        frame(spark, "query_log", [row]).coalesce(1).write.mode("append").parquet(str(tmp_path / "log"))
        stream = log_streams.read_log_stream(spark, str(tmp_path / "log"))
        log_streams.stream_daily_performance(stream, store, *people, str(tmp_path / "checkpoint")).awaitTermination()
    assert sorted(r["date"].day for r in log_streams.latest_state(store, "daily_performance").collect()) == [1, 20]


def test_stream_query_log_dedup(spark, stream_dirs):
    src, work, log_dir, _, log_chunks, _ = stream_dirs
    feed(log_chunks, log_dir, 4)
    table = os.path.join(work, "clean_log")
    ckpt = os.path.join(work, "dedup_ckpt")
    for _ in range(2):
        log_streams.stream_query_log_dedup(log_streams.read_log_stream(spark, log_dir, 1), table, ckpt).awaitTermination()
    from querylens import schemas

    out = spark.read.schema(schemas.QUERY_LOG).parquet(table)
    assert_same(out, duck(src), STATEMENTS["stream_query_log_dedup"])


def test_sensitive_access_in_any_order_and_with_restart(spark, stream_dirs):
    src, work, _, _, log_chunks, acc_chunks = stream_dirs
    inp = Inputs.from_dir(spark, src)
    store = ModelStore(spark, os.path.join(work, "audit"))
    log_dir, acc_dir = os.path.join(work, "audit_log"), os.path.join(work, "audit_acc")
    for folder in (log_dir, acc_dir):
        os.makedirs(folder)
    written = []
    for upto in (2, 4, 4):
        feed(log_chunks, log_dir, upto)
        feed(acc_chunks, acc_dir, upto)
        sensitive_access.audit_sensitive_access(
            log_streams.read_log_stream(spark, log_dir, 1), log_streams.read_access_stream(spark, acc_dir, 1),
            sensitive_access.sensitive_tables(inp.model_metadata), inp.employees, inp.role_grants, inp.roles, inp.login_aliases,
            store, os.path.join(work, "audit_checkpoint"),
        ).awaitTermination()
        written.append(sensitive_access.read_audit(store).count())
    assert 0 < written[0] < written[1] == written[2]
    assert_same(sensitive_access.read_audit(store), duck(src), expected_sql.SENSITIVE_ACCESS)


def test_sensitive_access_of_odd_tables(spark, data_root):
    src = os.path.join(data_root, "odd")
    assert_same(jobs.stream_sensitive_access(spark, src), duck(src), expected_sql.SENSITIVE_ACCESS)
