"""Daily performance model: volume, outcomes, resources, percentiles and queueing.

One row per (UTC day, lower-cased login, client, resource group) over all query
states. Percentiles do not add, so a refresh recomputes the last few days and
replaces those keys in the stored state, which also picks up late-logged rows.

All measures are one ``agg``: sums and maxima aggregate map-side, and each
measure column gets a single array-valued ``percentile_approx`` sketch (p50,
p95, p99 at once) that also merges map-side, so a hot service account costs
one sketch per task on the shuffle rather than all of its rows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylens.config import DEFAULT_CONFIG, Config, as_utc, day_of, window_start
from querylens.functions.columns import login, null_safe_on, source_or_unknown, ts_lit, utc_date, utc_midnight
from querylens.operators.activity import created_between, one_row_per_query, slice_by_time, with_event_date
from querylens.operators.identity import enrich, log_logins, resolve_identity
from querylens.schemas import DAILY_PERFORMANCE, DAILY_PERFORMANCE_KEY, MEASURES
from querylens.sources.store import cut_lineage



def _sum0(c: str) -> Column:
    return F.sum(F.coalesce(F.col(c), F.lit(0))).cast("long")


def _pct(sketch: str, i: int) -> Column:
    return F.col(sketch)[i].cast("long")


def performance_rollup(rows: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per-day measures of one-row-per-query log rows with a non-NULL login."""
    keyed = rows.select(
        utc_date(F.col("create_time")).alias("date"),
        login(F.col("usr")).alias("user_email"),
        source_or_unknown(F.col("source"), cfg).alias("source"),
        F.coalesce(F.col("resource_group_id"), F.lit(cfg.unassigned_resource_group)).alias("resource_group_id"),
        "create_time",
        "query_state",
        *MEASURES,
    )
    acc = cfg.percentile_accuracy
    agg = keyed.groupBy(*DAILY_PERFORMANCE_KEY).agg(
        F.count(F.lit(1)).cast("long").alias("query_count"),
        F.count_if(F.col("query_state") == F.lit("FINISHED")).cast("long").alias("successful_count"),
        F.count_if(F.col("query_state") == F.lit("FAILED")).cast("long").alias("failed_count"),
        _sum0("wall_time_ms").alias("sum_wall_ms"),
        _sum0("cpu_time_ms").alias("sum_cpu_ms"),
        _sum0("queued_time_ms").alias("sum_queued_ms"),
        _sum0("total_bytes").alias("sum_bytes_scanned"),
        _sum0("output_bytes").alias("sum_output_bytes"),
        _sum0("total_rows").alias("sum_rows_scanned"),
        F.max("wall_time_ms").alias("max_wall_ms"),
        F.max("peak_user_memory_bytes").alias("max_mem_bytes"),
        F.max("peak_task_total_memory").alias("max_task_mem_bytes"),
        F.max("queued_time_ms").alias("max_queued_ms"),
        _sum0("completed_splits").alias("sum_splits"),
        F.max("completed_splits").alias("max_splits"),
        F.percentile_approx("wall_time_ms", [0.5, 0.95, 0.99], acc).alias("_wall"),
        F.percentile_approx("peak_user_memory_bytes", [0.5, 0.95, 0.99], acc).alias("_mem"),
        F.percentile_approx("queued_time_ms", 0.95, acc).alias("_queued"),
        F.count_if(F.col("queued_time_ms") > F.lit(cfg.queue_over_1s_ms)).cast("long").alias("queries_queued_over_1s"),
        F.count_if(F.col("queued_time_ms") > F.lit(cfg.queue_over_10s_ms)).cast("long").alias(
            "queries_queued_over_10s"
        ),
        F.min("create_time").alias("first_seen_ts"),
        F.max("create_time").alias("last_seen_ts"),
    )
    return agg.select(
        *DAILY_PERFORMANCE_KEY,
        "query_count",
        "successful_count",
        "failed_count",
        "sum_wall_ms",
        "sum_cpu_ms",
        "sum_queued_ms",
        "sum_bytes_scanned",
        "sum_output_bytes",
        "sum_rows_scanned",
        "max_wall_ms",
        "max_mem_bytes",
        "max_task_mem_bytes",
        "max_queued_ms",
        "sum_splits",
        "max_splits",
        _pct("_wall", 0).alias("p50_wall_ms"),
        _pct("_wall", 1).alias("p95_wall_ms"),
        _pct("_wall", 2).alias("p99_wall_ms"),
        _pct("_mem", 0).alias("p50_mem_bytes"),
        _pct("_mem", 1).alias("p95_mem_bytes"),
        _pct("_mem", 2).alias("p99_mem_bytes"),
        F.col("_queued").cast("long").alias("p95_queued_ms"),
        "queries_queued_over_1s",
        "queries_queued_over_10s",
        "first_seen_ts",
        "last_seen_ts",
    )


def performance_rows(log: DataFrame, start: datetime | None, end: datetime | None) -> DataFrame:
    """One row per query with a login, all states, created in [start, end]."""
    window = created_between(log.where(F.col("usr").isNotNull()), start, end)
    return one_row_per_query(window)


def stored_query_rows(log: DataFrame, start: datetime | None, end: datetime | None) -> DataFrame:
    """``performance_rows`` with ``event_date``, to store partitioned and slice from later."""
    return with_event_date(performance_rows(log, start, end))


def daily_performance_between(
    log: DataFrame,
    employees: DataFrame,
    grants: DataFrame,
    roles: DataFrame,
    aliases: DataFrame | None,
    start: datetime | None,
    end: datetime | None,
    cfg: Config = DEFAULT_CONFIG,
    *,
    resolve_aliases: bool = False,
    identity: DataFrame | None = None,
    query_rows: DataFrame | None = None,
) -> DataFrame:
    """The model's rows for queries created in [start, end], with identity.

    By default the HR address is the login itself (no alias, no domain
    bridge); ``resolve_aliases`` applies the access model's full precedence.
    ``identity`` may be a precomputed identity table of the matching kind, and
    ``query_rows`` stored, date-partitioned ``stored_query_rows`` to slice from.
    """
    rows = slice_by_time(query_rows, start, end) if query_rows is not None else performance_rows(log, start, end)
    rollup = performance_rollup(rows, cfg)
    if identity is not None:
        return enrich(rollup, identity).select(*DAILY_PERFORMANCE.fieldNames())
    if query_rows is not None:
        logins = log_logins(slice_by_time(query_rows, start, end))
    else:
        logins = log_logins(created_between(log.where(F.col("usr").isNotNull()), start, end))
    ident = resolve_identity(
        logins,
        employees,
        grants,
        roles,
        aliases,
        cfg,
        use_aliases=resolve_aliases,
        use_bridge=resolve_aliases,
    )
    return enrich(rollup, ident).select(*DAILY_PERFORMANCE.fieldNames())


def daily_performance(
    log: DataFrame,
    employees: DataFrame,
    grants: DataFrame,
    roles: DataFrame,
    as_of: datetime,
    cfg: Config = DEFAULT_CONFIG,
    *,
    aliases: DataFrame | None = None,
    resolve_aliases: bool = False,
    identity: DataFrame | None = None,
) -> DataFrame:
    """Backfill: the 180 days up to ``as_of``."""
    return daily_performance_between(
        log,
        employees,
        grants,
        roles,
        aliases,
        window_start(as_of, cfg.backfill_days),
        as_of,
        cfg,
        resolve_aliases=resolve_aliases,
        identity=identity,
    )


def counted_queries(log: DataFrame, first_created: datetime, as_of: datetime) -> DataFrame:
    """Log rows with a login that were created from ``first_created`` on and have ended by ``as_of``."""
    rows = created_between(log.where(F.col("usr").isNotNull()), first_created, as_of)
    return rows.where(F.col("end_time") <= ts_lit(as_of))


def dates_with_new_queries(log: DataFrame, first_created: datetime, last_run: datetime, as_of: datetime) -> list[date]:
    """The UTC dates, a few hundred at most, of queries that ended or were created since ``last_run``."""
    since = (F.col("create_time") > ts_lit(last_run)) | (F.col("end_time") > ts_lit(last_run))
    rows = counted_queries(log, first_created, as_of).where(since)
    return sorted(r["day"] for r in rows.select(utc_date(F.col("create_time")).alias("day")).distinct().collect())


def performance_of_dates(
    log: DataFrame,
    employees: DataFrame,
    grants: DataFrame,
    roles: DataFrame,
    first_created: datetime,
    as_of: datetime,
    dates: list[date] | None = None,
    cfg: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """The model's rows of whole ``dates`` (all if None), with the run's clock as ``computed_at``."""
    rows = counted_queries(log, first_created, as_of)
    if dates is not None:
        start, end = utc_midnight(dates[0]), utc_midnight(dates[-1] + timedelta(days=1))
        rows = created_between(rows, start, end, end_inclusive=False).where(utc_date(F.col("create_time")).isin(dates))
    rollup = daily_performance_between(rows, employees, grants, roles, None, None, None, cfg)
    return rollup.withColumn("computed_at", ts_lit(as_of))


def replace_keys(previous: DataFrame, recomputed: DataFrame, keys) -> DataFrame:
    """Every recomputed row plus every stored row whose key was not recomputed."""
    rk = recomputed.select(*keys)
    kept = previous.join(rk, null_safe_on(previous, rk, keys), "left_anti")
    return kept.unionByName(recomputed.select(*previous.columns))


def refresh_daily_performance(
    previous: DataFrame,
    log: DataFrame,
    employees: DataFrame,
    grants: DataFrame,
    roles: DataFrame,
    as_of: datetime,
    cfg: Config = DEFAULT_CONFIG,
    *,
    align_to_day: bool = False,
    aliases: DataFrame | None = None,
    resolve_aliases: bool = False,
    identity: DataFrame | None = None,
    query_rows: DataFrame | None = None,
) -> DataFrame:
    """Recompute the last ``performance_lookback_days`` and replace those keys.

    The default window starts mid-day, as_of minus the lookback, so a day cut by
    it is replaced by a partial row. ``align_to_day`` starts at midnight of that
    day, so every recomputed day is whole.
    """
    if align_to_day:
        start = utc_midnight(day_of(as_of) - timedelta(days=cfg.performance_lookback_days))
    else:
        start = window_start(as_of, cfg.performance_lookback_days)
    recomputed = daily_performance_between(
        log,
        employees,
        grants,
        roles,
        aliases,
        start,
        as_of,
        cfg,
        resolve_aliases=resolve_aliases,
        identity=identity,
        query_rows=query_rows,
    )
    # Recomputed keys all fall on or after the window's first day, so older days
    # pass through untouched (partition pruning keeps them out of the join) and
    # only the few recent days are anti-joined against the recomputed keys.
    recomputed = cut_lineage(recomputed)
    state = previous.select(*DAILY_PERFORMANCE.fieldNames())
    first_day = F.lit(as_utc(start).date())
    older = state.where(F.col("date") < first_day)
    recent = state.where(F.col("date") >= first_day)
    return older.unionByName(replace_keys(recent, recomputed, list(DAILY_PERFORMANCE_KEY)))


def resource_group_percentiles(log: DataFrame, as_of: datetime, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Latency and queueing percentiles per resource group over the backfill window.

    All states and logins count (a NULL login too). A resource group may hold a
    large share of all queries; its sketch is built per task and merged, so
    the group never has to fit in one task.
    """
    rows = one_row_per_query(
        created_between(
            log.select("query_id", "create_time", "resource_group_id", "wall_time_ms", "queued_time_ms"),
            window_start(as_of, cfg.backfill_days),
            as_of,
        )
    )
    acc = cfg.percentile_accuracy
    agg = rows.groupBy(
        F.coalesce(F.col("resource_group_id"), F.lit(cfg.unassigned_resource_group)).alias("resource_group_id")
    ).agg(
        F.count(F.lit(1)).cast("long").alias("query_count"),
        F.percentile_approx("wall_time_ms", [0.5, 0.95, 0.99], acc).alias("_wall"),
        F.percentile_approx("queued_time_ms", 0.95, acc).alias("_queued"),
    )
    return agg.select(
        "resource_group_id",
        "query_count",
        _pct("_wall", 0).alias("p50_wall_ms"),
        _pct("_wall", 1).alias("p95_wall_ms"),
        _pct("_wall", 2).alias("p99_wall_ms"),
        F.col("_queued").cast("long").alias("p95_queued_ms"),
    )
