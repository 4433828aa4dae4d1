"""Per-login access model: who uses which table, through which client, and who they are.

One row per (table, lower-cased login, client). The backfill rolls up 180 days;
a refresh adds only activity created strictly after the stored high-water mark
(the greatest ``last_accessed_ts``), adds its counters to the stored ones and
re-enriches only the keys it touched. NULL logins are a key value matched
null-safely, so repeated refreshes never duplicate their rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.config import DEFAULT_CONFIG, EPOCH, Config, window_start
from querylens.functions.columns import null_safe_on, ts_lit
from querylens.operators.activity import (
    LOG_EVENT_COLUMNS, accesses_in_id_range, created_between, finished, one_row_per_query, slice_by_time, user_events,
)
from querylens.operators.identity import enrich, log_logins, resolve_identity
from querylens.operators.rollups import LOGIN_ROLLUP_COLUMNS, login_table_rollup
from querylens.schemas import USER_ACCESS, USER_ACCESS_KEY
from querylens.sources.store import cut_lineage

ADDED_COUNTERS = ("query_count", "write_count", "read_count", "bytes_scanned", "rows_scanned")
ACTIVITY_COLUMNS = LOGIN_ROLLUP_COLUMNS[len(USER_ACCESS_KEY):]


def login_activity(
    log: DataFrame,
    accesses: DataFrame,
    start: datetime | None,
    end: datetime | None,
    cfg: Config = DEFAULT_CONFIG,
    *,
    start_inclusive: bool = True,
    end_inclusive: bool = True,
    events: DataFrame | None = None,
) -> DataFrame:
    """Per (table, login, client) activity of finished queries created in the range.

    ``events`` may be stored, date-partitioned user-table events to slice the
    range from instead of joining the log to the accesses.
    """
    if events is not None:
        events = slice_by_time(events, start, end, start_inclusive=start_inclusive, end_inclusive=end_inclusive)
    else:
        events = user_events(
            log, accesses, start, end, cfg, start_inclusive=start_inclusive, end_inclusive=end_inclusive
        )
    return login_table_rollup(events, cfg)


def identity_for(rows: DataFrame, employees, grants, roles, aliases, cfg: Config, **options) -> DataFrame:
    """Identity rows for the distinct logins of ``rows`` only."""
    return resolve_identity(rows.select("user_email"), employees, grants, roles, aliases, cfg, **options)


def user_access(
    log: DataFrame,
    accesses: DataFrame,
    employees: DataFrame,
    grants: DataFrame,
    roles: DataFrame,
    aliases: DataFrame | None,
    as_of: datetime,
    cfg: Config = DEFAULT_CONFIG,
    identity: DataFrame | None = None,
) -> DataFrame:
    """Backfill: 180-day access rollup enriched with user type, HR identity and roles.

    ``identity`` may be a precomputed identity table (one row per login, e.g.
    a stored ``login_identity``) to enrich from instead of resolving again.
    """
    start = window_start(as_of, cfg.backfill_days)
    rollup = login_activity(log, accesses, start, as_of, cfg)
    logins = log_logins(created_between(log, start, as_of))
    return enrich_access(rollup, employees, grants, roles, aliases, cfg, identity, logins=logins)


def enrich_access(
    rollup: DataFrame,
    employees: DataFrame,
    grants: DataFrame,
    roles: DataFrame,
    aliases: DataFrame | None,
    cfg: Config = DEFAULT_CONFIG,
    identity: DataFrame | None = None,
    *,
    logins: DataFrame | None = None,
) -> DataFrame:
    """The access model from a per-(table, login, client) rollup: identity attached per login.

    ``logins`` (a ``user_email`` column covering the rollup's logins, e.g. from
    ``log_logins``) is what gets resolved; by default the rollup's own logins.
    """
    if identity is None:
        identity = identity_for(logins if logins is not None else rollup, employees, grants, roles, aliases, cfg)
    return enrich(rollup, identity).select(*USER_ACCESS.fieldNames())


def high_water_mark(previous: DataFrame) -> datetime | None:
    """Greatest ``last_accessed_ts`` of a stored state (one scalar), or None if empty.

    Collecting this single value lets the next scan filter on a literal, which
    Parquet pushdown and partition pruning can use.
    """
    micros = previous.agg(F.max(F.unix_micros("last_accessed_ts")).alias("m")).first()["m"]
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def merge_access(previous: DataFrame, delta: DataFrame, identity: DataFrame) -> DataFrame:
    """Whole next state: touched keys summed and re-enriched, untouched keys as stored.

    Both joins are on the five key columns with NULL equal to NULL, so Spark
    shares one hash partitioning of ``previous`` between them.
    """
    keys = list(USER_ACCESS_KEY)
    prev = previous.select(*keys, *[F.col(c).alias(f"_p_{c}") for c in ACTIVITY_COLUMNS])
    joined = delta.join(prev, null_safe_on(delta, prev, keys), "left")
    touched = joined.select(
        *[delta[k] for k in keys],
        F.least(F.col("first_accessed"), F.col("_p_first_accessed")).alias("first_accessed"),
        F.greatest(F.col("last_accessed"), F.col("_p_last_accessed")).alias("last_accessed"),
        F.greatest(F.col("last_accessed_ts"), F.col("_p_last_accessed_ts")).alias("last_accessed_ts"),
        *[
            (F.coalesce(F.col(f"_p_{c}"), F.lit(0).cast("long")) + F.col(c)).alias(c)
            for c in ADDED_COUNTERS
        ],
    )
    touched = enrich(touched, identity).select(*USER_ACCESS.fieldNames())
    dkeys = delta.select(*keys)
    untouched = previous.join(dkeys, null_safe_on(previous, dkeys, keys), "left_anti")
    return untouched.select(*USER_ACCESS.fieldNames()).unionByName(touched)


def activity_after(
    mark: datetime | None,
    log: DataFrame,
    accesses: DataFrame,
    as_of: datetime,
    cfg: Config = DEFAULT_CONFIG,
    events: DataFrame | None = None,
) -> DataFrame:
    """Activity created after ``mark`` up to ``as_of``; an empty state marks the start of the backfill window."""
    start = mark if mark is not None else window_start(as_of, cfg.backfill_days)
    return login_activity(log, accesses, start, as_of, cfg, start_inclusive=False, events=events)


def refresh_user_access(
    previous: DataFrame,
    log: DataFrame,
    accesses: DataFrame,
    employees: DataFrame,
    grants: DataFrame,
    roles: DataFrame,
    aliases: DataFrame | None,
    as_of: datetime,
    cfg: Config = DEFAULT_CONFIG,
    mark: datetime | None = None,
    identity: DataFrame | None = None,
    events: DataFrame | None = None,
) -> DataFrame:
    """Next access state: activity created after the stored mark, up to ``as_of``, added in.

    An empty state takes the start of the backfill window as its mark (still
    exclusive). ``mark`` may be passed when the caller already knows it.
    """
    if mark is None:
        mark = high_water_mark(previous)
    delta = cut_lineage(activity_after(mark, log, accesses, as_of, cfg, events))
    if identity is None:
        start = mark if mark is not None else window_start(as_of, cfg.backfill_days)
        logins = log_logins(created_between(log, start, as_of, start_inclusive=False))
        identity = identity_for(logins, employees, grants, roles, aliases, cfg)
    return merge_access(previous, delta, identity)


def logged_queries(log: DataFrame, first_created: datetime, ended_after: datetime | None, as_of: datetime) -> DataFrame:
    """One row per finished query that was created from ``first_created`` on and has ended by ``as_of``."""
    rows = created_between(finished(log), first_created, as_of).where(F.col("end_time") <= ts_lit(as_of))
    if ended_after is not None:
        rows = rows.where(F.col("end_time") > ts_lit(ended_after))
    return one_row_per_query(rows.select(*LOG_EVENT_COLUMNS, "end_time"))


def queries_activity(
    queries: DataFrame,
    accesses: DataFrame,
    employees: DataFrame,
    grants: DataFrame,
    roles: DataFrame,
    aliases: DataFrame | None,
    cfg: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """The access model's rows of exactly these stored ``queries``, to add to its state.

    Only the logins of these queries are looked up again.
    """
    delta = cut_lineage(login_activity(queries, accesses_in_id_range(queries, accesses), None, None, cfg))
    return enrich_access(delta, employees, grants, roles, aliases, cfg)


def reenrich_user_access(
    state: DataFrame,
    employees: DataFrame,
    grants: DataFrame,
    roles: DataFrame,
    aliases: DataFrame | None,
    cfg: Config = DEFAULT_CONFIG,
    identity: DataFrame | None = None,
) -> DataFrame:
    """Re-apply current HR, alias and role data to every stored row; activity untouched."""
    ident = identity if identity is not None else identity_for(state, employees, grants, roles, aliases, cfg)
    base = state.select(*USER_ACCESS_KEY, *ACTIVITY_COLUMNS)
    return enrich(base, ident).select(*USER_ACCESS.fieldNames())
