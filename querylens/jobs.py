"""Runnable jobs: each takes a Spark session and a folder of input tables.

These are the entry points a scheduler calls. Every job reads the input
tables from ``data_dir`` (one Parquet data set per input), runs with the
documented defaults, and returns a lazy DataFrame. Jobs that keep state store
each model run as a versioned folder under the session's shared folder
(``spark.checkpoint.dir``) and return the committed state read back from
storage, so the result's lineage starts at the stored files.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.config import DEFAULT_AS_OF, DEFAULT_CONFIG, DEFAULT_PREVIOUS_AS_OF, Config, day_of, utc, window_start
from querylens.operators import activity, catalog, identity, rollups
from querylens.plans import access, aliases, lineage, performance, reports, trends, usage, workload
from querylens.sources import foreign, ingest
from querylens.sources.daily import extend_days
from querylens.sources.state import upsert
from querylens.sources.store import ModelStore, input_fingerprint, stamp
from querylens.sources.tables import Inputs
from querylens.schemas import DAILY_PERFORMANCE, TABLE_USAGE_KEY, TK

# Defaults of the time-range rollups and the replays.
RANGE_START = utc(2024, 6, 1)
RANGE_END = utc(2024, 7, 1)
USAGE_REPLAY_START = utc(2024, 6, 17, 12)
MONTH_REPLAY_START = utc(2024, 6, 1, 12)
NEWLY_SEEN_SINCE = date(2024, 6, 25)
# Daily runs of which those from June 11 to 20 were missed.
CATCH_UP_RUNS = tuple(utc(2024, 6, day, 12) for day in (*range(1, 11), *range(21, 31))) + (DEFAULT_AS_OF,)
# The longest time between a query's end and its row in the log that catching up allows for.
LOGGED_WITHIN = timedelta(days=3)
PERFORMANCE_GAP_START = utc(2024, 6, 18, 12)
INVENTORY_D0 = date(2024, 6, 24)
INVENTORY_D1 = date(2024, 7, 1)


def _inputs(spark: SparkSession, data_dir: str) -> Inputs:
    return Inputs.from_dir(spark, data_dir)


def stored_events(store: ModelStore, inp: Inputs, start: datetime, end: datetime) -> DataFrame:
    """User-table events of finished queries created in [start, end], stored by UTC day.

    A sequence of daily runs over a period joins the log to the accesses once
    here; each run then reads only the day partitions of its own window.
    """
    events = activity.with_event_date(activity.user_events(inp.query_log, inp.table_accesses, start, end))
    return store.commit_version(events, "user_events", f"{stamp(start)}_{stamp(end)}")


def stored_query_rows(store: ModelStore, inp: Inputs, start: datetime, end: datetime) -> DataFrame:
    """One row per query with a login, created in [start, end], stored by UTC day."""
    rows = performance.stored_query_rows(inp.query_log, start, end)
    return store.commit_version(rows, "query_rows", f"{stamp(start)}_{stamp(end)}")


def stored_identity(store: ModelStore, inp: Inputs, as_of: datetime, *, resolved: bool = True) -> DataFrame:
    """Identity of every login of the log, resolved once per run clock and kept as a small table.

    Each later run resolves anew, so new logins and changes of HR data and
    roles arrive. Jobs that enrich several days of fixed inputs join one such table instead of
    resolving identities again; it has one row per distinct login, so Spark
    broadcasts it whenever its stored size is under the broadcast threshold and
    falls back to a shuffle join otherwise. ``resolved`` selects the access
    model's precedence (alias, bridge, login) or the login alone.
    """
    name = "login_identity" if resolved else "login_identity_direct"
    ident = identity.login_identity(
        inp.query_log,
        inp.employees,
        inp.role_grants,
        inp.roles,
        inp.login_aliases if resolved else None,
        use_aliases=resolved,
        use_bridge=resolved,
    )
    return store.commit_version(ident, name, stamp(as_of))


# ---------------------------------------------------------------- scans and identity


def access_events(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return activity.access_events(inp.query_log, inp.table_accesses)


def user_table_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_table_accesses(_inputs(spark, data_dir).table_accesses)


def snapshot_table_inventory(
    spark: SparkSession, data_dir: str, day: date = day_of(DEFAULT_AS_OF), store: ModelStore | None = None
) -> DataFrame:
    """Store the tables that exist on ``day`` and return the stored table; a rerun returns the same one."""
    store = store or ModelStore.in_session(spark)
    tables = catalog.snapshot_table_inventory(_inputs(spark, data_dir).table_inventory, day)
    return store.commit_version(tables, "table_inventory_snapshot", f"{day:%Y%m%d}")


def inventory_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.inventory_changes(_inputs(spark, data_dir).table_inventory, INVENTORY_D0, INVENTORY_D1)


def latest_model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.latest_model_metadata(_inputs(spark, data_dir).model_metadata)


def employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.employee_directory(_inputs(spark, data_dir).employees)


def employees_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.employees_by_email(identity.employee_directory(_inputs(spark, data_dir).employees))


def employees_by_handle(spark: SparkSession, data_dir: str) -> DataFrame:
    return identity.employees_by_handle(identity.employee_directory(_inputs(spark, data_dir).employees))


def user_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return identity.user_roles(inp.role_grants, inp.roles)


def domain_bridge_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    by_email = identity.employees_by_email(identity.employee_directory(inp.employees))
    return identity.domain_bridge_matches(identity.log_logins(inp.query_log), by_email)


def login_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return identity.login_identity(inp.query_log, inp.employees, inp.role_grants, inp.roles, inp.login_aliases)


def login_identity_restricted(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return identity.login_identity(
        inp.query_log,
        inp.employees,
        inp.role_grants,
        inp.roles,
        inp.login_aliases,
        cfg,
        handle_domains=cfg.handle_domains,
    )


def unresolved_logins(spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Human logins with activity in the window that match no HR record."""
    inp = _inputs(spark, data_dir)
    rows = activity.created_between(
        activity.finished(inp.query_log.select(*activity.LOG_EVENT_COLUMNS)),
        DEFAULT_AS_OF - timedelta(days=cfg.backfill_days),
        DEFAULT_AS_OF,
    )
    rows = activity.one_row_per_query(rows).where(F.col("usr").isNotNull())
    per_login = rows.groupBy(F.lower("usr").alias("user_email")).agg(
        F.count(F.lit(1)).cast("long").alias("query_count"), F.max("create_time").alias("last_seen_ts")
    )
    ident = identity.resolve_identity(
        per_login.select("user_email"), inp.employees, inp.role_grants, inp.roles, inp.login_aliases, cfg
    )
    missing = ident.where((F.col("user_type") == F.lit("human")) & ~F.col("hr_matched")).select("user_email")
    return per_login.join(missing, "user_email", "left_semi").select("user_email", "query_count", "last_seen_ts")


def login_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """HR addresses with names like those of unresolved logins, to choose new aliases from."""
    return aliases.alias_suggestions(
        unresolved_logins(spark, data_dir), employees_by_email(spark, data_dir), login_identity(spark, data_dir)
    )


def adapt_access_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return foreign.adapt_access_history(_inputs(spark, data_dir).access_history)


def foreign_table_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage.foreign_table_usage(_inputs(spark, data_dir).access_history, DEFAULT_AS_OF)


# ---------------------------------------------------------------- ingestion


def _ingest(spark: SparkSession, data_dir: str, name: str, clean) -> DataFrame:
    """Validate raw files, store clean rows and the quarantine, return the stored clean table.

    Both outputs are stored under a fingerprint of the input files, so a rerun
    on the same files returns the table written the first time.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    version = input_fingerprint(spark, path)
    store = ModelStore.in_session(spark, namespace="ingest")
    good, quarantined = clean(ingest.read_declared(spark, path, name))
    store.commit_version(quarantined, f"{name}_quarantine", version)
    return store.commit_version(good, name, version)


def ingest_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store the raw log; return the stored clean table (one row per query)."""
    return _ingest(spark, data_dir, "query_log", ingest.clean_query_log)


def ingest_table_accesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and store raw accesses; return the stored clean rows (repeats kept)."""
    return _ingest(spark, data_dir, "table_accesses", ingest.clean_table_accesses)


# ---------------------------------------------------------------- usage model


def _usage_backfill(inp: Inputs, as_of: datetime, **kw) -> DataFrame:
    return usage.table_usage(inp.query_log, inp.table_accesses, inp.table_inventory, inp.model_metadata, as_of, **kw)


def table_usage_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    store = ModelStore.in_session(spark)
    return store.commit(_usage_backfill(inp, DEFAULT_AS_OF), "table_usage", DEFAULT_AS_OF)


def table_usage_folded_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    return _usage_backfill(_inputs(spark, data_dir), DEFAULT_AS_OF, fold_login_case=True)


def table_usage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return usage.table_usage_by_day(inp.query_log, inp.table_accesses, DEFAULT_AS_OF)


def dormant_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    ident = identity.login_identity(inp.query_log, inp.employees, inp.role_grants, inp.roles, inp.login_aliases)
    return reports.dormant_logins(inp.query_log, ident, DEFAULT_AS_OF)


def table_activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return usage.table_activity(inp.query_log, inp.table_accesses, RANGE_START, RANGE_END, end_inclusive=False)


def refresh_usage_run(
    store: ModelStore,
    inp: Inputs,
    as_of: datetime,
    cfg: Config = DEFAULT_CONFIG,
    counters: str = "freeze",
    events: DataFrame | None = None,
    previous: DataFrame | None = None,
) -> DataFrame:
    """One daily usage run: read the previous stored state, refresh, commit.

    ``events`` may be stored events covering the run's window (``stored_events``);
    ``previous`` the state just committed by the run before, already read back.
    A state already stored at ``as_of`` is returned as it is.
    """
    done = store.committed("table_usage", as_of)
    if done is not None:
        return done
    if previous is None:
        previous = store.read_previous("table_usage", as_of)
    if previous is None:
        nxt = _usage_backfill(inp, as_of)
    else:
        nxt = usage.refresh_table_usage(
            previous, inp.query_log, inp.table_accesses, inp.table_inventory, inp.model_metadata, as_of, cfg,
            counters=counters, events=events,
        )
    return store.commit(nxt, "table_usage", as_of)


def _usage_two_runs(
    spark: SparkSession, data_dir: str, counters: str = "freeze", store: ModelStore | None = None
) -> DataFrame:
    """Refresh the usage state of ``store``; one without an earlier state gets a backfill first."""
    inp = _inputs(spark, data_dir)
    store = store or ModelStore.in_session(spark)
    if store.location("table_usage", DEFAULT_AS_OF, before=True) is None:
        store.commit(_usage_backfill(inp, DEFAULT_PREVIOUS_AS_OF), "table_usage", DEFAULT_PREVIOUS_AS_OF)
    return refresh_usage_run(store, inp, DEFAULT_AS_OF, counters=counters)


def table_usage_refresh(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    return _usage_two_runs(spark, data_dir, store=store)


def table_usage_recompute(spark: SparkSession, data_dir: str) -> DataFrame:
    return _usage_two_runs(spark, data_dir, counters="recompute")


def _daily(start: datetime, end: datetime):
    day = start
    while day <= end:
        yield day
        day += timedelta(days=1)


def table_usage_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill at the first inventory date, then one refresh per day, each stored."""
    inp = _inputs(spark, data_dir)
    store = ModelStore.in_session(spark)
    state = store.commit(_usage_backfill(inp, USAGE_REPLAY_START), "table_usage", USAGE_REPLAY_START)
    lookback = timedelta(days=DEFAULT_CONFIG.usage_lookback_days)
    events = stored_events(store, inp, USAGE_REPLAY_START + timedelta(days=1) - lookback, DEFAULT_AS_OF)
    for as_of in _daily(USAGE_REPLAY_START + timedelta(days=1), DEFAULT_AS_OF):
        state = refresh_usage_run(store, inp, as_of, events=events, previous=state)
    return state


def upsert_model_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a newer usage backfill into an older stored one by table key."""
    inp = _inputs(spark, data_dir)
    store = ModelStore.in_session(spark)
    previous = store.commit(_usage_backfill(inp, DEFAULT_PREVIOUS_AS_OF), "table_usage", DEFAULT_PREVIOUS_AS_OF)
    # stored first: the upsert reads the changes three times (key check, anti join, union)
    changes = store.commit(_usage_backfill(inp, DEFAULT_AS_OF), "table_usage_changes", DEFAULT_AS_OF)
    return store.commit(upsert(previous, changes, list(TABLE_USAGE_KEY)), "table_usage", DEFAULT_AS_OF)


# ---------------------------------------------------------------- usage reports


def _usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored usage backfill that a report reads (reports run over stored models)."""
    store = ModelStore.in_session(spark)
    return store.commit(_usage_backfill(_inputs(spark, data_dir), DEFAULT_AS_OF), "table_usage", DEFAULT_AS_OF)


def priority_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.priority_tiers(_usage(spark, data_dir))


def context_keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words by which an assistant finds the tables that a question is about."""
    return reports.context_keywords(_usage(spark, data_dir))


def active_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.active_priority(_usage(spark, data_dir))


def most_queried(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_queried(_usage(spark, data_dir))


def migration_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.migration_order(_usage(spark, data_dir))


def newly_seen_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.newly_seen_tables(_usage(spark, data_dir), NEWLY_SEEN_SINCE)


def cleanup_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cleanup_candidates(table_usage_refresh(spark, data_dir))


def cleanup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cleanup_summary(table_usage_refresh(spark, data_dir))


def cleanup_candidates_never_queried(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    refreshed = table_usage_refresh(spark, data_dir)
    return reports.cleanup_candidates_with_never_queried(
        refreshed, inp.table_inventory, inp.model_metadata, day_of(DEFAULT_AS_OF)
    )


def dropped_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.dropped_tables(table_usage_refresh(spark, data_dir))


def usage_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    store = ModelStore.in_session(spark)
    previous = store.commit(_usage_backfill(inp, DEFAULT_PREVIOUS_AS_OF), "table_usage", DEFAULT_PREVIOUS_AS_OF)
    current = refresh_usage_run(store, inp, DEFAULT_AS_OF)
    return reports.usage_status_changes(previous, current)


# ---------------------------------------------------------------- access model


def _access_backfill(inp: Inputs, as_of: datetime, ident: DataFrame | None = None) -> DataFrame:
    return access.user_access(
        inp.query_log, inp.table_accesses, inp.employees, inp.role_grants, inp.roles, inp.login_aliases, as_of,
        identity=ident,
    )


def user_access_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    store = ModelStore.in_session(spark)
    return store.commit(_access_backfill(inp, DEFAULT_AS_OF), "user_access", DEFAULT_AS_OF)


def login_table_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return access.login_activity(inp.query_log, inp.table_accesses, RANGE_START, RANGE_END, end_inclusive=False)


def refresh_access_run(
    store: ModelStore,
    inp: Inputs,
    as_of: datetime,
    events: DataFrame | None = None,
    previous: DataFrame | None = None,
    mark: datetime | None = None,
    ident: DataFrame | None = None,
) -> DataFrame:
    """One access run: read the previous stored state, add activity after its mark, commit.

    ``events`` may be stored events covering everything after the mark;
    ``previous`` and ``mark`` the prior state and its mark when already known;
    ``ident`` the logins' identities, else only those of the run's own activity are
    looked up. A state already stored at ``as_of`` is returned as it is.
    """
    done = store.committed("user_access", as_of)
    if done is not None:
        return done
    if previous is None:
        previous = store.read_previous("user_access", as_of)
    if previous is None:
        nxt = _access_backfill(inp, as_of, ident)
    else:
        nxt = access.refresh_user_access(
            previous, inp.query_log, inp.table_accesses, inp.employees, inp.role_grants, inp.roles,
            inp.login_aliases, as_of, mark=mark, identity=ident, events=events,
        )
    return store.commit(nxt, "user_access", as_of)


def user_access_refresh(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Refresh the access state of ``store``; one without an earlier state gets a backfill first.

    A state stored in an older column layout is brought to the current one: new
    columns are NULL in rows without new activity.
    """
    inp = _inputs(spark, data_dir)
    store = store or ModelStore.in_session(spark)
    if store.location("user_access", DEFAULT_AS_OF, before=True) is None:
        store.commit(_access_backfill(inp, DEFAULT_PREVIOUS_AS_OF), "user_access", DEFAULT_PREVIOUS_AS_OF)
    return refresh_access_run(store, inp, DEFAULT_AS_OF)


def user_access_replay(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Backfill, then one refresh per day for a month; each stores the activity that it adds to the state."""
    inp = _inputs(spark, data_dir)
    store = store or ModelStore.in_session(spark)
    ident = stored_identity(store, inp, DEFAULT_AS_OF)
    state = store.commit(_access_backfill(inp, MONTH_REPLAY_START, ident), "user_access", MONTH_REPLAY_START)
    # Marks only move forward, so every later delta lies after the first mark.
    mark = access.high_water_mark(state)
    events = stored_events(
        store, inp, mark or window_start(MONTH_REPLAY_START, DEFAULT_CONFIG.backfill_days), DEFAULT_AS_OF
    )
    for as_of in _daily(MONTH_REPLAY_START + timedelta(days=1), DEFAULT_AS_OF):
        added = access.activity_after(mark, inp.query_log, inp.table_accesses, as_of, events=events)
        added = access.enrich_access(
            added, inp.employees, inp.role_grants, inp.roles, inp.login_aliases, identity=ident
        )
        mark = access.high_water_mark(store.commit_changes(added, "user_access", as_of)) or mark
    return store.read("user_access", DEFAULT_AS_OF)


def catch_up_access_run(
    store: ModelStore,
    inp: Inputs,
    as_of: datetime,
    first_created: datetime,
    logged_within: timedelta = LOGGED_WITHIN,
) -> DataFrame:
    """The access state after a run that adds all queries which are new in the log (``add_new_queries``)."""
    add_new_queries(store, inp, as_of, first_created, logged_within)
    return store.read("user_access", as_of)


def add_new_queries(
    store: ModelStore, inp: Inputs, as_of: datetime, first_created: datetime, logged_within: timedelta = LOGGED_WITHIN
) -> None:
    """Add every finished query that the log has by ``as_of`` and no earlier run added, however late it came.

    Each run first stores the queries that it adds. The next ones leave those out, so
    a query counts once whatever the schedule, and a run that was stopped goes
    on with the same queries. Runs look back over queries that ended up to
    ``logged_within`` before the last run. A run stores only the activity that it adds
    to the state. Without new queries it writes none.
    """
    if stamp(as_of) in dict(store.versions("user_access")):
        return
    last_run = store.last_run("user_access", as_of)
    queries = store.committed("added_queries", as_of)
    if queries is None:
        since = None if last_run is None else last_run - logged_within
        queries = access.logged_queries(inp.query_log, first_created, since, as_of)
        added = None if since is None else store.read_since("added_queries", since)
        if added is not None:
            queries = queries.join(added.select("query_id"), "query_id", "left_anti")
        queries = store.commit(queries, "added_queries", as_of)
    if last_run is None or not queries.isEmpty():
        added = access.queries_activity(
            queries, inp.table_accesses, inp.employees, inp.role_grants, inp.roles, inp.login_aliases
        )
        store.commit_changes(added, "user_access", as_of)


def user_access_catch_up(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[datetime] = CATCH_UP_RUNS,
    store: ModelStore | None = None,
) -> DataFrame:
    """The access model after ``runs`` with a gap of ten days, in which long queries are logged late."""
    inp = _inputs(spark, data_dir)
    store = store or ModelStore.in_session(spark)
    first_created = window_start(runs[0], DEFAULT_CONFIG.backfill_days)
    for as_of in runs:
        add_new_queries(store, inp, as_of, first_created)
    return store.read("user_access", runs[-1])


def reenrich_user_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-apply current identity data to the refreshed state and store it as the current state."""
    inp = _inputs(spark, data_dir)
    store = ModelStore.in_session(spark)
    ident = stored_identity(store, inp, DEFAULT_AS_OF)
    store.commit(_access_backfill(inp, DEFAULT_PREVIOUS_AS_OF, ident), "user_access", DEFAULT_PREVIOUS_AS_OF)
    state = refresh_access_run(store, inp, DEFAULT_AS_OF, ident=ident)
    redone = access.reenrich_user_access(state, inp.employees, inp.role_grants, inp.roles, inp.login_aliases)
    # Committed one tick after the state it rewrites, so it becomes the current
    # state while the version it was derived from stays readable.
    return store.commit(redone, "user_access", DEFAULT_AS_OF + timedelta(microseconds=1))


# ---------------------------------------------------------------- access reports


def _access(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored access backfill that a report reads."""
    store = ModelStore.in_session(spark)
    return store.commit(_access_backfill(_inputs(spark, data_dir), DEFAULT_AS_OF), "user_access", DEFAULT_AS_OF)


def top_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_consumers(_access(spark, data_dir))


def source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.source_breakdown(_access(spark, data_dir))


def primary_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.primary_source(_access(spark, data_dir))


def team_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_rollup(_access(spark, data_dir))


def team_top_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_top_tables(_access(spark, data_dir))


def team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_totals(_access(spark, data_dir))


def cost_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_by_team(_access(spark, data_dir))


def cost_by_login(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cost_by_login(_access(spark, data_dir))


def owning_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.owning_team(_access(spark, data_dir))


def usage_and_access(inp: Inputs, as_of: datetime, cfg: Config = DEFAULT_CONFIG) -> tuple[DataFrame, DataFrame]:
    """Both activity models from one fine rollup of the window's events.

    Reports that read both models share the log-to-accesses join: the fine
    rollup is stored once and both models are derived from it, then stored
    themselves, so the report's several branches read small stored tables and
    never recompute the join.
    """
    store = ModelStore.in_session(inp.spark)
    start = window_start(as_of, cfg.backfill_days)
    events = activity.user_events(inp.query_log, inp.table_accesses, start, as_of, cfg)
    fine = store.commit(rollups.fine_rollup(events, cfg), "activity_fine_rollup", as_of)
    table_activity = rollups.table_rollup_from_fine(fine).select(*rollups.TABLE_ROLLUP_COLUMNS)
    u = usage.describe_usage(table_activity, inp.table_inventory, inp.model_metadata, as_of, cfg)
    a = access.enrich_access(
        rollups.login_rollup_from_fine(fine),
        inp.employees,
        inp.role_grants,
        inp.roles,
        inp.login_aliases,
        cfg,
        logins=identity.log_logins(activity.created_between(inp.query_log, start, as_of)),
    )
    return store.commit(u, "table_usage", as_of), store.commit(a, "user_access", as_of)


def context_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.context_recommendation(*usage_and_access(_inputs(spark, data_dir), DEFAULT_AS_OF))


def context_recommendation_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.context_recommendation(*usage_and_access(_inputs(spark, data_dir), DEFAULT_AS_OF), per_person=True)


def team_context_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.team_context_tiers(*usage_and_access(_inputs(spark, data_dir), DEFAULT_AS_OF), day_of(DEFAULT_AS_OF))


def publish_reports(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Refresh the stored usage and access models, then store four reports made from them alone.

    Each report is a table of its own in ``store``. Returned is one row per
    report row, with its table and main figure. A rerun returns the stored reports.
    """
    store = store or ModelStore.in_session(spark)
    used = table_usage_refresh(spark, data_dir, store)
    accessed = user_access_refresh(spark, data_dir, store)
    made = {
        "priority_tiers": (reports.priority_tiers(used), "priority_score"),
        "context_recommendation": (reports.context_recommendation(used, accessed), "priority_score"),
        "team_top_tables": (reports.team_top_tables(accessed), "total_queries"),
        "cleanup_candidates": (reports.cleanup_candidates(used), "days_since_last_access"),
    }
    rows = []
    for name, (report, figure) in made.items():
        stored = store.commit(report, f"report_{name}", DEFAULT_AS_OF)
        team = F.col("cost_center") if name == "team_top_tables" else F.lit(None).cast("string")
        rows.append(
            stored.select(
                F.lit(name).alias("report"), team.alias("cost_center"), *TK, F.col(figure).cast("double").alias("figure")
            )
        )
    return reduce(DataFrame.unionByName, rows)


# ---------------------------------------------------------------- performance model


def _perf_backfill(inp: Inputs, as_of: datetime, **kw) -> DataFrame:
    return performance.daily_performance(inp.query_log, inp.employees, inp.role_grants, inp.roles, as_of, **kw)


def _perf_identity(store: ModelStore, inp: Inputs, as_of: datetime) -> DataFrame:
    return stored_identity(store, inp, as_of, resolved=False)


def daily_performance_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    store = ModelStore.in_session(spark)
    return store.commit(_perf_backfill(inp, DEFAULT_AS_OF), "daily_performance", DEFAULT_AS_OF)


def daily_performance_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return _perf_backfill(inp, DEFAULT_AS_OF, aliases=inp.login_aliases, resolve_aliases=True)


def refresh_performance_run(
    store: ModelStore,
    inp: Inputs,
    as_of: datetime,
    align_to_day: bool = False,
    query_rows: DataFrame | None = None,
    previous: DataFrame | None = None,
    ident: DataFrame | None = None,
) -> DataFrame:
    """One performance run: recompute the last days and replace their keys in the stored state.

    ``query_rows`` may be stored per-query rows covering the run's window;
    ``previous`` the state just committed by the run before, already read back;
    ``ident`` the logins' identities, else only those of the run's own activity are
    looked up. A state already stored at ``as_of`` is returned as it is.
    """
    done = store.committed("daily_performance", as_of)
    if done is not None:
        return done
    if previous is None:
        previous = store.read_previous("daily_performance", as_of)
    if previous is None:
        nxt = _perf_backfill(inp, as_of, identity=ident)
    else:
        nxt = performance.refresh_daily_performance(
            previous, inp.query_log, inp.employees, inp.role_grants, inp.roles, as_of, align_to_day=align_to_day,
            identity=ident, query_rows=query_rows,
        )
    return store.commit(nxt, "daily_performance", as_of)


def _perf_two_runs(spark: SparkSession, data_dir: str, align_to_day: bool) -> DataFrame:
    inp = _inputs(spark, data_dir)
    store = ModelStore.in_session(spark)
    store.commit(_perf_backfill(inp, DEFAULT_PREVIOUS_AS_OF), "daily_performance", DEFAULT_PREVIOUS_AS_OF)
    return refresh_performance_run(store, inp, DEFAULT_AS_OF, align_to_day=align_to_day)


def daily_performance_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return _perf_two_runs(spark, data_dir, align_to_day=False)


def daily_performance_refresh_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    return _perf_two_runs(spark, data_dir, align_to_day=True)


def daily_performance_replay(spark: SparkSession, data_dir: str, store: ModelStore | None = None) -> DataFrame:
    """Backfill, then one refresh per day for a month; each reads and stores only the dates that it recomputes."""
    inp = _inputs(spark, data_dir)
    store = store or ModelStore.in_session(spark)
    ident = _perf_identity(store, inp, DEFAULT_AS_OF)
    store.commit(_perf_backfill(inp, MONTH_REPLAY_START, identity=ident), "daily_performance", MONTH_REPLAY_START)
    lookback = timedelta(days=DEFAULT_CONFIG.performance_lookback_days)
    rows = stored_query_rows(store, inp, MONTH_REPLAY_START + timedelta(days=1) - lookback, DEFAULT_AS_OF)
    for as_of in _daily(MONTH_REPLAY_START + timedelta(days=1), DEFAULT_AS_OF):
        recent = store.read_previous("daily_performance", as_of, first_day=day_of(as_of - lookback))
        dates = performance.refresh_daily_performance(
            recent, inp.query_log, inp.employees, inp.role_grants, inp.roles, as_of, identity=ident, query_rows=rows
        )
        store.commit_changes(dates, "daily_performance", as_of)
    return store.read("daily_performance", DEFAULT_AS_OF)


def daily_performance_catch_up(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[datetime] = (PERFORMANCE_GAP_START, DEFAULT_AS_OF),
    store: ModelStore | None = None,
) -> DataFrame:
    """The performance model after ``runs``, however far apart: each recomputes only the dates that gained queries.

    A run stores those dates alone; all others stay in the files that earlier
    runs wrote. Without new queries nothing is written.
    """
    inp = _inputs(spark, data_dir)
    store = store or ModelStore.in_session(spark)
    model = "performance_by_date"
    first_created = window_start(runs[0], DEFAULT_CONFIG.backfill_days)
    for as_of in runs:
        if store.committed(model, as_of) is not None:
            continue
        last_run, dates = store.last_run(model, as_of), None
        if last_run is not None:
            dates = performance.dates_with_new_queries(inp.query_log, first_created, last_run, as_of)
        if dates != []:
            rows = performance.performance_of_dates(
                inp.query_log, inp.employees, inp.role_grants, inp.roles, first_created, as_of, dates
            )
            store.commit(rows, model, as_of)
    return store.read_newest_parts(model, runs[-1]).select(*DAILY_PERFORMANCE.fieldNames(), "computed_at")


def capacity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.capacity_report(daily_performance_backfill(spark, data_dir))


def resource_group_latency_percentiles(
    spark: SparkSession, data_dir: str, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return performance.resource_group_percentiles(inp.query_log, DEFAULT_AS_OF, cfg)


# ---------------------------------------------------------------- workload


def table_query_performance(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return workload.table_query_performance(inp.query_log, inp.table_accesses, as_of)


def query_patterns(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    inp = _inputs(spark, data_dir)
    return workload.query_patterns(inp.query_log, inp.table_accesses, as_of)


def cleanup_dependents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables built from each cleanup candidate, whose owners to ask before it is dropped."""
    inp = _inputs(spark, data_dir)
    return lineage.cleanup_dependents(
        inp.query_log, inp.table_accesses, table_usage_refresh(spark, data_dir), DEFAULT_AS_OF
    )


def migration_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waves of a platform migration, so that every table moves after those it is built from."""
    inp = _inputs(spark, data_dir)
    return lineage.migration_waves(inp.query_log, inp.table_accesses, migration_order(spark, data_dir), DEFAULT_AS_OF)


def build_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables by what their builds cost, with the last time that this was of use to anybody."""
    inp = _inputs(spark, data_dir)
    return lineage.build_value(inp.query_log, inp.table_accesses, DEFAULT_AS_OF)


def tables_queried_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Joins to suggest between the tables that an assistant may use."""
    inp = _inputs(spark, data_dir)
    return workload.tables_queried_together(
        inp.query_log, inp.table_accesses, priority_tiers(spark, data_dir), DEFAULT_AS_OF
    )


def resource_group_daily_percentiles(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return workload.resource_group_daily_percentiles(_inputs(spark, data_dir).query_log, as_of)


def peak_concurrency(spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    return workload.peak_concurrency(_inputs(spark, data_dir).query_log, as_of)


# ---------------------------------------------------------------- moving spans


def team_latency_by_span(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    spans: tuple[int, ...] = trends.SPANS,
    store: ModelStore | None = None,
) -> DataFrame:
    """Teams' latency over several spans. A ``store`` with earlier runs reads only the log of the days since."""
    inp = _inputs(spark, data_dir)

    def summarize(start: datetime, end: datetime) -> DataFrame:
        logins = identity.log_logins(activity.created_between(inp.query_log, start, end))
        ident = identity.resolve_identity(logins, inp.employees, inp.role_grants, inp.roles, inp.login_aliases)
        return trends.team_latency_days(inp.query_log, ident, start, end)

    first = day_of(as_of) - timedelta(days=max(spans) - 1)
    days = extend_days(store or ModelStore.in_session(spark), "team_latency_days", first, as_of, summarize)
    return trends.team_latency_by_span(days, day_of(as_of), spans)


def table_audience_trend(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, days: int = 90, store: ModelStore | None = None
) -> DataFrame:
    """Tables' users over several spans, day by day. A ``store`` with earlier runs reads only the log of the days since."""
    inp = _inputs(spark, data_dir)

    def summarize(start: datetime, end: datetime) -> DataFrame:
        return trends.table_users_by_day(inp.query_log, inp.table_accesses, start, end)

    first = day_of(as_of) - timedelta(days=days + max(trends.SPANS) - 2)
    users = extend_days(store or ModelStore.in_session(spark), "table_users_by_day", first, as_of, summarize)
    return trends.table_audience_trend(users, day_of(as_of), days)


# ---------------------------------------------------------------- all models


def backfill_all_models(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, store: ModelStore | None = None
) -> DataFrame:
    """Build and store the three models at ``as_of``; one summary row per stored model.

    The usage and access models read the same 180 days of user-table events,
    so the log-to-accesses join and the event aggregation run once: their
    result, the fine rollup per (table, login, client), is stored and both
    models are derived from it.
    """
    inp = _inputs(spark, data_dir)
    store = store or ModelStore.in_session(spark)
    events = activity.user_events(
        inp.query_log, inp.table_accesses, window_start(as_of, DEFAULT_CONFIG.backfill_days), as_of
    )
    fine = store.commit(rollups.fine_rollup(events), "activity_fine_rollup", as_of)
    table_activity = rollups.table_rollup_from_fine(fine).select(*rollups.TABLE_ROLLUP_COLUMNS)
    built = {
        "table_usage": store.commit(
            usage.describe_usage(table_activity, inp.table_inventory, inp.model_metadata, as_of), "table_usage", as_of
        ),
        "user_access": store.commit(
            access.enrich_access(
                rollups.login_rollup_from_fine(fine), inp.employees, inp.role_grants, inp.roles, inp.login_aliases,
                identity=stored_identity(store, inp, as_of),
            ),
            "user_access",
            as_of,
        ),
        "daily_performance": store.commit(
            _perf_backfill(inp, as_of, identity=_perf_identity(store, inp, as_of)), "daily_performance", as_of
        ),
    }
    return _summary(spark, store, built, as_of)


def refresh_all_models(
    spark: SparkSession,
    data_dir: str,
    previous_as_of: datetime = DEFAULT_PREVIOUS_AS_OF,
    as_of: datetime = DEFAULT_AS_OF,
    store: ModelStore | None = None,
) -> DataFrame:
    """Daily entry point: refresh each stored model from its previous state and commit it.

    ``store`` is the persistent store of a deployment; by default a fresh one,
    seeded with backfills at ``previous_as_of``. The usage and access deltas
    are sliced from one stored set of events covering both windows (7 days
    back, or back to the access model's mark if that is earlier), so the log
    is joined to the accesses once per run. Each model commits on its own; a
    model whose state at ``as_of`` is already committed is not recomputed, so
    a run resumed after a stop redoes only the models it had not finished.
    """
    inp = _inputs(spark, data_dir)
    store = store or ModelStore.in_session(spark)
    for model, build in (
        ("table_usage", lambda t: _usage_backfill(inp, t)),
        ("user_access", lambda t: _access_backfill(inp, t)),
        ("daily_performance", lambda t: _perf_backfill(inp, t)),
    ):
        if store.location(model, previous_as_of) is None:
            store.commit(build(previous_as_of), model, previous_as_of)
    start = as_of - timedelta(days=DEFAULT_CONFIG.usage_lookback_days)
    previous_access = store.read_previous("user_access", as_of)
    mark = access.high_water_mark(previous_access) if previous_access is not None else None
    if mark is None:
        mark = window_start(as_of, DEFAULT_CONFIG.backfill_days)
    events = stored_events(store, inp, min(start, mark), as_of)
    built = {
        "table_usage": refresh_usage_run(store, inp, as_of, events=events),
        "user_access": refresh_access_run(store, inp, as_of, events=events, previous=previous_access, mark=mark),
        "daily_performance": refresh_performance_run(store, inp, as_of),
    }
    return _summary(spark, store, built, as_of)


def _summary(spark: SparkSession, store: ModelStore, built: dict[str, DataFrame], as_of: datetime) -> DataFrame:
    frames = [
        df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(model).alias("model"),
            F.lit(as_of).alias("as_of"),
            "row_count",
            F.lit(store.location(model, as_of)).alias("location"),
        )
        for model, df in built.items()
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out

