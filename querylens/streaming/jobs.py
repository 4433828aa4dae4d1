"""Runnable streaming jobs over a folder of input tables.

Each job streams the log (and accesses) from ``data_dir`` with an
``availableNow`` trigger, which processes everything present and stops, then
returns the stored result. Checkpoints and states live in a fresh namespace
under the session's shared folder; calling the library functions with a fixed
store and checkpoint instead resumes a previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from querylens import schemas
from querylens.sources.store import ModelStore
from querylens.sources.tables import Inputs
from querylens.streaming import log_streams, sensitive_access


def _path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_query_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    store = ModelStore.in_session(spark)
    table = f"{store.root}/query_log_clean"
    q = log_streams.stream_query_log_dedup(
        log_streams.read_log_stream(spark, _path(data_dir, "query_log")), table, f"{store.root}/_checkpoints/dedup"
    )
    q.awaitTermination()
    return spark.read.schema(schemas.QUERY_LOG).parquet(table)


def stream_daily_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs.from_dir(spark, data_dir)
    store = ModelStore.in_session(spark)
    q = log_streams.stream_daily_performance(
        log_streams.read_log_stream(spark, _path(data_dir, "query_log")),
        store,
        inp.employees,
        inp.role_grants,
        inp.roles,
        f"{store.root}/_checkpoints/performance",
    )
    q.awaitTermination()
    return log_streams.latest_state(store, "daily_performance")


def stream_user_access(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs.from_dir(spark, data_dir)
    store = ModelStore.in_session(spark)
    q = log_streams.stream_user_access(
        log_streams.read_log_stream(spark, _path(data_dir, "query_log")),
        log_streams.read_access_stream(spark, _path(data_dir, "table_accesses")),
        store,
        f"{store.root}/_checkpoints/access",
    )
    q.awaitTermination()
    return log_streams.user_access_from_stream(
        store, inp.employees, inp.role_grants, inp.roles, inp.login_aliases
    )


def stream_sensitive_access(spark: SparkSession, data_dir: str, tag: str = "pii") -> DataFrame:
    """The audit trail of all accesses to tables with ``tag``."""
    inp = Inputs.from_dir(spark, data_dir)
    store = ModelStore.in_session(spark)
    q = sensitive_access.audit_sensitive_access(
        log_streams.read_log_stream(spark, _path(data_dir, "query_log")),
        log_streams.read_access_stream(spark, _path(data_dir, "table_accesses")),
        sensitive_access.sensitive_tables(inp.model_metadata, tag),
        inp.employees,
        inp.role_grants,
        inp.roles,
        inp.login_aliases,
        store,
        f"{store.root}/_checkpoints/sensitive_access",
    )
    q.awaitTermination()
    return sensitive_access.read_audit(store)
