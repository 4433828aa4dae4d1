"""Structured Streaming jobs over the query log and table accesses.

All three jobs checkpoint their source offsets, so a restart after a stop
resumes where the last committed micro-batch ended, and every sink is
idempotent per batch id, so a batch that is replayed after a failure writes
nothing twice:

* the clean-log stream appends through Spark's exactly-once file sink;
* the performance and access streams bring each batch into a versioned state
  (``ModelStore``) whose version is the batch id; a replayed batch finds its
  version already committed and is skipped.

Event time is ``create_time``. Rows are logged when a query ends, up to a few
days after creation, so the log watermark allows ``lateness`` (3 days) before
a day's state is dropped; re-delivered copies carry the same ``create_time``,
which lets ``dropDuplicates`` include it and forget old query ids.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens import schemas
from querylens.config import DEFAULT_CONFIG, EPOCH, Config
from querylens.functions.columns import login, source_or_unknown, utc_date
from querylens.operators.activity import user_table_accesses, with_event_date
from querylens.operators.identity import enrich, resolve_identity
from querylens.operators.rollups import LOGIN_ROLLUP_COLUMNS
from querylens.plans.performance import daily_performance_between
from querylens.schemas import TK, USER_ACCESS, USER_ACCESS_KEY
from querylens.sources.store import ModelStore, is_dir

LATENESS = "3 days"
_MICROSECOND = timedelta(microseconds=1)


def _file_stream(spark: SparkSession, schema, path: str, max_files_per_trigger: int | None) -> DataFrame:
    """A Parquet file stream over a folder, or over one file through a name filter."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_dir(spark, path):
        return reader.parquet(path)
    parent, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(parent)


def read_log_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _file_stream(spark, schemas.QUERY_LOG, path, max_files_per_trigger)


def read_access_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return _file_stream(spark, schemas.TABLE_ACCESSES, path, max_files_per_trigger)


def dedup_log(log_stream: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Each query once, however many copies arrive within the lateness allowance."""
    return log_stream.withWatermark("create_time", lateness).dropDuplicates(["query_id", "create_time"])


def _batch_version(batch_id: int) -> str:
    return f"b{batch_id:012d}"


# ------------------------------------------------------------------ clean log


def stream_query_log_dedup(
    log_stream: DataFrame, table_path: str, checkpoint: str, *, available_now: bool = True
):
    """Append each ended query once to the Parquet table at ``table_path``."""
    writer = (
        dedup_log(log_stream)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ------------------------------------------------------------------ daily performance


def stream_daily_performance(
    log_stream: DataFrame,
    store: ModelStore,
    employees: DataFrame,
    grants: DataFrame,
    roles: DataFrame,
    checkpoint: str,
    cfg: Config = DEFAULT_CONFIG,
    *,
    available_now: bool = True,
    model: str = "daily_performance",
    lateness: timedelta = timedelta(days=3),
):
    """Keep the daily performance model current from the log stream.

    Rows are dropped that were created more than ``lateness`` before the newest
    query known when the previous batch began, so neighbouring batches may come in
    either order; until then a day is open. Each batch computes the days it brought
    rows of anew, from these rows and those that earlier batches kept, and stores
    these days only. Only rows of days still open are kept, so no batch reads
    more than its own rows and the last few days. A batch that is replayed keeps
    its rows twice, which is harmless, as each query counts once.
    """

    def replace_days(batch: DataFrame, batch_id: int) -> None:
        version = _batch_version(batch_id)
        if any(st == version for st, _ in store.versions(model)):
            return
        rows = with_event_date(batch.where(F.col("usr").isNotNull()))
        progress = f"{model}_newest_query"
        earlier = [folder for st, folder in store.versions(progress) if st < version]
        known = [store.read_version(progress, folder).first()["newest"] for folder in earlier[-2:]]
        if len(known) == 2:
            rows = rows.where(F.unix_micros("create_time") > known[0] - lateness // _MICROSECOND)
        # One row a day.
        found = rows.groupBy("event_date").agg(F.max(F.unix_micros("create_time")).alias("newest")).collect()
        if not found:
            return
        newest = max([r["newest"] for r in found] + known)

        kept = f"{store.root}/{model}_open_days"
        folders = [f"{kept}/event_date={r['event_date']}" for r in found]
        folders = [f for f in folders if is_dir(store.spark, f)] if is_dir(store.spark, kept) else []
        all_rows = rows
        if folders:
            stored = store.spark.read.schema(rows.schema).option("basePath", kept).parquet(*folders)
            all_rows = rows.unionByName(stored)
        still_open = rows
        if known:
            # What the next batch may add to.
            still_open = rows.where(F.col("event_date") >= F.lit((EPOCH + known[-1] * _MICROSECOND - lateness).date()))
        still_open.hint("rebalance", F.col("event_date")).write.mode("append").partitionBy("event_date").parquet(kept)
        store.commit_version(store.spark.range(1).select(F.lit(newest).alias("newest")), progress, version)

        days = daily_performance_between(all_rows.drop("event_date"), employees, grants, roles, None, None, None, cfg)
        store.commit_version(days, model, version, changes=bool(store.versions(model)))

    writer = log_stream.writeStream.foreachBatch(replace_days).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _latest(store: ModelStore, model: str, schema=None) -> DataFrame | None:
    versions = store.versions(model)
    if not versions:
        return None
    return store.read_version(model, versions[-1][1], schema)


def latest_state(store: ModelStore, model: str) -> DataFrame:
    """The newest committed version of a streamed model (empty if none yet)."""
    found = _latest(store, model)
    if found is None:
        from querylens.sources.store import MODEL_SCHEMAS

        return store.spark.createDataFrame([], MODEL_SCHEMAS[model])
    return found


# ------------------------------------------------------------------ user access


def _union_inputs(log_stream: DataFrame, access_stream: DataFrame) -> DataFrame:
    """Both streams as one, so each micro-batch sees log and access rows together."""
    log_part = log_stream.select(
        F.lit("log").alias("kind"),
        "query_id",
        "create_time",
        "usr",
        "source",
        "query_state",
        *[F.lit(None).cast(t).alias(c) for c, t in zip(TK, ("string",) * 3)],
        F.lit(None).cast("boolean").alias("is_output"),
        F.lit(None).cast("long").alias("physical_bytes"),
        F.lit(None).cast("long").alias("physical_rows"),
    )
    acc_part = access_stream.select(
        F.lit("access").alias("kind"),
        "query_id",
        F.lit(None).cast("timestamp").alias("create_time"),
        F.lit(None).cast("string").alias("usr"),
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("query_state"),
        *TK,
        "is_output",
        "physical_bytes",
        "physical_rows",
    )
    return log_part.unionByName(acc_part)


SEEN_LOG = "seen_queries"
SEEN_ACCESS = "seen_accesses"
ROLLUP = "user_access_activity"


def _read_all_batches(store: ModelStore, name: str, schema, before: str) -> DataFrame | None:
    folders = [store.folder(name, f) for st, f in store.versions(name) if st < before]
    if not folders:
        return None
    return store.spark.read.schema(schema).parquet(*folders)


_ROLLUP_SCHEMA = schemas.ddl(
    "catalog_name string, schema_name string, table_name string, user_email string, source string, "
    "first_accessed date, last_accessed date, last_accessed_ts timestamp, query_count bigint, "
    "write_count bigint, read_count bigint, bytes_scanned bigint, rows_scanned bigint"
)
_SEEN_LOG_SCHEMA = schemas.ddl("query_id string, create_time timestamp, usr string, source string")


def access_batch_delta(
    new_log: DataFrame,
    new_acc: DataFrame,
    prev_log: DataFrame | None,
    prev_acc: DataFrame | None,
    cfg: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Rollup contribution of one batch: access events whose log and access rows are now both known.

    An event is new when its log row or its access row arrived in this batch.
    A (table, query) pair adds to ``query_count`` only if it was not already
    complete before this batch, so a query counts once per key whichever order
    its rows arrive in.
    """
    spark = new_log.sparkSession
    if prev_log is None:
        prev_log = spark.createDataFrame([], _SEEN_LOG_SCHEMA)
    if prev_acc is None:
        prev_acc = spark.createDataFrame([], schemas.TABLE_ACCESSES)
    acc_all = prev_acc.unionByName(new_acc)
    from_new_log = new_log.join(acc_all, "query_id", "inner").withColumn("_new_pair", F.lit(True))
    # Only queries that received accesses in this batch can have an already
    # counted pair; filtering the history to them first keeps the distinct small.
    touched = new_acc.select("query_id").distinct()
    old_pairs = (
        prev_acc.join(touched, "query_id", "left_semi")
        .select("query_id", *TK)
        .distinct()
        .withColumn("_old", F.lit(True))
    )
    from_old_log = (
        prev_log.join(new_acc, "query_id", "inner")
        .join(old_pairs, ["query_id", *TK], "left")
        .withColumn("_new_pair", F.col("_old").isNull())
        .drop("_old")
    )
    events = from_new_log.unionByName(from_old_log)
    keyed = events.select(
        *TK,
        login(F.col("usr")).alias("user_email"),
        source_or_unknown(F.col("source"), cfg).alias("source"),
        "query_id",
        "create_time",
        "is_output",
        "physical_bytes",
        "physical_rows",
        "_new_pair",
    )
    agg = keyed.groupBy(*TK, "user_email", "source").agg(
        F.min("create_time").alias("_first"),
        F.max("create_time").alias("last_accessed_ts"),
        F.count_distinct(F.when(F.col("_new_pair"), F.col("query_id"))).cast("long").alias("query_count"),
        F.count_if(F.col("is_output")).cast("long").alias("write_count"),
        F.count_if(~F.col("is_output")).cast("long").alias("read_count"),
        F.sum(F.coalesce(F.col("physical_bytes"), F.lit(0))).cast("long").alias("bytes_scanned"),
        F.sum(F.coalesce(F.col("physical_rows"), F.lit(0))).cast("long").alias("rows_scanned"),
    )
    return agg.select(
        *TK,
        "user_email",
        "source",
        utc_date(F.col("_first")).alias("first_accessed"),
        utc_date(F.col("last_accessed_ts")).alias("last_accessed"),
        "last_accessed_ts",
        "query_count",
        "write_count",
        "read_count",
        "bytes_scanned",
        "rows_scanned",
    )


def add_activity(previous: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Add a delta rollup into the stored rollup: counters add, the date range widens.

    Full outer join on the five key columns with NULL equal to NULL; a marker
    on each side tells which side's key to keep.
    """
    if previous is None:
        return delta
    keys = list(USER_ACCESS_KEY)
    p = previous.select(
        *[F.col(c).alias(f"_p_{c}") for c in LOGIN_ROLLUP_COLUMNS], F.lit(True).alias("_in_p")
    )
    d = delta.withColumn("_in_d", F.lit(True))
    on = None
    for k in keys:
        cond = d[k].eqNullSafe(p[f"_p_{k}"])
        on = cond if on is None else on & cond
    j = d.join(p, on, "full_outer")
    in_d = F.col("_in_d").isNotNull()
    counters = ("query_count", "write_count", "read_count", "bytes_scanned", "rows_scanned")
    return j.select(
        *[F.when(in_d, F.col(k)).otherwise(F.col(f"_p_{k}")).alias(k) for k in keys],
        F.least(F.col("_p_first_accessed"), F.col("first_accessed")).alias("first_accessed"),
        F.greatest(F.col("_p_last_accessed"), F.col("last_accessed")).alias("last_accessed"),
        F.greatest(F.col("_p_last_accessed_ts"), F.col("last_accessed_ts")).alias("last_accessed_ts"),
        *[
            (F.coalesce(F.col(f"_p_{c}"), F.lit(0).cast("long")) + F.coalesce(F.col(c), F.lit(0).cast("long"))).alias(c)
            for c in counters
        ],
    )


def stream_user_access(
    log_stream: DataFrame,
    access_stream: DataFrame,
    store: ModelStore,
    checkpoint: str,
    cfg: Config = DEFAULT_CONFIG,
    *,
    available_now: bool = True,
):
    """Keep the access rollup current from the log and access streams, with no time window.

    Each batch stores the finished queries and user-table accesses it brought
    (per-batch folders, so the next batches can match late partners), adds the
    newly completed events to the rollup and commits the rollup as a new
    version named by the batch id. Identity is attached when the model is read
    (``user_access_from_stream``).
    """
    both = _union_inputs(log_stream, access_stream)

    def process(batch: DataFrame, batch_id: int) -> None:
        version = _batch_version(batch_id)
        if any(st == version for st, _ in store.versions(ROLLUP)):
            return
        prev_log = _read_all_batches(store, SEEN_LOG, _SEEN_LOG_SCHEMA, version)
        prev_acc = _read_all_batches(store, SEEN_ACCESS, schemas.TABLE_ACCESSES, version)
        logs = (
            batch.where((F.col("kind") == F.lit("log")) & (F.col("query_state") == F.lit("FINISHED")))
            .select("query_id", "create_time", "usr", "source")
            .distinct()
        )
        if prev_log is not None:
            logs = logs.join(prev_log.select("query_id"), "query_id", "left_anti")
        accs = user_table_accesses(
            batch.where(F.col("kind") == F.lit("access")).select(*schemas.TABLE_ACCESSES.fieldNames()), cfg
        )
        new_log = store.commit_version(logs, SEEN_LOG, version)
        new_acc = store.commit_version(accs, SEEN_ACCESS, version)
        delta = access_batch_delta(new_log, new_acc, prev_log, prev_acc, cfg)
        current = _latest(store, ROLLUP, _ROLLUP_SCHEMA)
        store.commit_version(add_activity(current, delta).select(*LOGIN_ROLLUP_COLUMNS), ROLLUP, version)

    writer = both.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def user_access_from_stream(
    store: ModelStore,
    employees: DataFrame,
    grants: DataFrame,
    roles: DataFrame,
    aliases: DataFrame | None,
    cfg: Config = DEFAULT_CONFIG,
) -> DataFrame | None:
    """The streamed access rollup with the identity block, as the access model's columns."""
    rollup = _latest(store, ROLLUP, _ROLLUP_SCHEMA)
    if rollup is None:
        return None
    ident = resolve_identity(rollup.select("user_email"), employees, grants, roles, aliases, cfg)
    return enrich(rollup, ident).select(*USER_ACCESS.fieldNames())
