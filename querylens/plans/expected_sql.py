"""DuckDB SQL stating what the jobs return, used to check them on the same tables.

Each statement runs over views named like the input tables and uses the jobs'
default parameters. They are written independently of the Spark code, from
the definitions in the job docstrings, so a disagreement points at a bug on
one side. Percentile columns use ``quantile_disc``, whose value is one of the
group's values at the nearest rank, within the bound the jobs guarantee.
Queries whose result depends on stored state across runs are stated as
single statements over both runs' windows.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from querylens.config import DEFAULT_AS_OF, DEFAULT_PREVIOUS_AS_OF, as_utc, utc


def ts(t: datetime) -> str:
    return f"TIMESTAMPTZ '{as_utc(t).strftime('%Y-%m-%d %H:%M:%S.%f')}+00'"


def d(x: date) -> str:
    return f"DATE '{x.isoformat()}'"


def utc_day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


USER_ACCESSES = """
    SELECT * FROM table_accesses
    WHERE catalog_name IS NOT NULL AND schema_name IS NOT NULL AND table_name IS NOT NULL
      AND catalog_name NOT IN ('system', 'jmx', 'tpch', 'tpcds', 'querylog_db')
      AND schema_name <> 'information_schema'
      AND table_name NOT LIKE 'tmp_%' AND table_name NOT LIKE '%__dbt_tmp%' AND table_name NOT LIKE '%$%'
"""


def finished_log(start: datetime | None, end: datetime | None, *, start_op: str = ">=", end_op: str = "<=") -> str:
    cond = ["query_state = 'FINISHED'"]
    if start is not None:
        cond.append(f"create_time {start_op} {ts(start)}")
    if end is not None:
        cond.append(f"create_time {end_op} {ts(end)}")
    return f"SELECT DISTINCT query_id, create_time, usr, source FROM query_log WHERE {' AND '.join(cond)}"


def events(start, end, **kw) -> str:
    return f"SELECT a.*, l.create_time, l.usr, l.source FROM ({USER_ACCESSES}) a JOIN ({finished_log(start, end, **kw)}) l USING (query_id)"


def table_rollup(start, end, user: str = "usr", **kw) -> str:
    return f"""
    SELECT catalog_name, schema_name, table_name,
           {utc_day('min(create_time)')} AS first_accessed,
           {utc_day('max(create_time)')} AS last_accessed,
           count(DISTINCT query_id) AS total_query_count,
           count(DISTINCT {user}) AS unique_users,
           count(*) FILTER (WHERE is_output) AS write_count,
           count(*) FILTER (WHERE NOT is_output) AS read_count,
           CAST(coalesce(sum(physical_bytes), 0) AS BIGINT) AS total_bytes_scanned,
           CAST(coalesce(sum(physical_rows), 0) AS BIGINT) AS total_rows_scanned
    FROM ({events(start, end, **kw)}) GROUP BY ALL"""


def snapshot(day: date) -> str:
    return f"""
    SELECT DISTINCT lower(table_catalog) AS catalog_name, lower(table_schema) AS schema_name,
           lower(table_name) AS table_name
    FROM table_inventory
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM table_inventory WHERE snapshot_date <= {d(day)})
      AND lower(table_schema) NOT IN ('information_schema', 'pg_catalog')"""


LATEST_METADATA = """
    SELECT database_name, schema_name, alias, unique_id, materialization, owner, tags, path, package_name,
           generated_at
    FROM (
        SELECT lower(database_name) AS database_name, lower(schema_name) AS schema_name, lower(alias) AS alias,
               unique_id, materialization, owner, tags, path, package_name, generated_at,
               row_number() OVER (PARTITION BY lower(database_name), lower(schema_name), lower(alias)
                                  ORDER BY generated_at DESC, unique_id, path) AS rn
        FROM model_metadata
    ) WHERE rn = 1"""


def describe(rows: str, today: date, prior_removed: str = "CAST(NULL AS DATE)") -> str:
    """Status, existence, removal and ownership for rows with counters and a date range."""
    return f"""
    SELECT r.catalog_name, r.schema_name, r.table_name, r.first_accessed, r.last_accessed,
           r.total_query_count, r.unique_users, r.write_count, r.read_count,
           r.total_bytes_scanned, r.total_rows_scanned,
           CAST({d(today)} - r.last_accessed AS BIGINT) AS days_since_last_access,
           CASE WHEN {d(today)} - r.last_accessed > 180 THEN 'stale'
                WHEN {d(today)} - r.last_accessed > 90 THEN 'unused'
                WHEN {d(today)} - r.last_accessed > 30 THEN 'low_usage'
                ELSE 'active' END AS usage_status,
           sn.catalog_name IS NOT NULL AS table_exists,
           CASE WHEN r.catalog_name NOT IN ('lakehouse', 'warehouse') OR sn.catalog_name IS NOT NULL THEN NULL
                ELSE coalesce({prior_removed}, {d(today)}) END AS removed_at,
           m.unique_id IS NOT NULL AS is_dbt_model,
           m.unique_id AS dbt_unique_id, m.materialization AS dbt_materialization, m.owner AS dbt_owner,
           m.tags AS dbt_tags, m.path AS dbt_path, m.package_name AS dbt_package
    FROM ({rows}) r
    LEFT JOIN ({snapshot(today)}) sn ON sn.catalog_name = lower(r.catalog_name)
         AND sn.schema_name = lower(r.schema_name) AND sn.table_name = lower(r.table_name)
    LEFT JOIN ({LATEST_METADATA}) m ON m.database_name = lower(r.catalog_name)
         AND m.schema_name = lower(r.schema_name) AND m.alias = lower(r.table_name)"""


def table_usage(as_of: datetime = DEFAULT_AS_OF, user: str = "usr") -> str:
    return describe(table_rollup(as_of - timedelta(days=180), as_of, user), as_utc(as_of).date())


def table_usage_refresh(
    as_of0: datetime = DEFAULT_PREVIOUS_AS_OF,
    as_of: datetime = DEFAULT_AS_OF,
    recompute: bool = False,
    previous: str | None = None,
) -> str:
    """Next usage state; ``previous`` (SQL of a stored state) replaces the backfill at as_of0."""
    s0 = previous or table_usage(as_of0)
    delta = table_rollup(as_of - timedelta(days=7), as_of)
    window = table_rollup(as_of - timedelta(days=180), as_of)
    counters = ["total_query_count", "unique_users", "write_count", "read_count", "total_bytes_scanned",
                "total_rows_scanned"]
    if recompute:
        picked = ", ".join(
            f"CASE WHEN w.catalog_name IS NOT NULL THEN w.{c} WHEN p.catalog_name IS NOT NULL THEN p.{c} "
            f"ELSE dl.{c} END AS {c}" for c in counters
        )
    else:
        picked = ", ".join(f"CASE WHEN p.catalog_name IS NOT NULL THEN p.{c} ELSE dl.{c} END AS {c}" for c in counters)
    folded = f"""
    SELECT coalesce(p.catalog_name, dl.catalog_name) AS catalog_name,
           coalesce(p.schema_name, dl.schema_name) AS schema_name,
           coalesce(p.table_name, dl.table_name) AS table_name,
           least(p.first_accessed, dl.first_accessed) AS first_accessed,
           greatest(p.last_accessed, dl.last_accessed) AS last_accessed,
           {picked}, p.removed_at AS prior_removed
    FROM ({s0}) p
    FULL OUTER JOIN ({delta}) dl ON p.catalog_name = dl.catalog_name AND p.schema_name = dl.schema_name
         AND p.table_name = dl.table_name
    LEFT JOIN ({window}) w ON w.catalog_name = coalesce(p.catalog_name, dl.catalog_name)
         AND w.schema_name = coalesce(p.schema_name, dl.schema_name)
         AND w.table_name = coalesce(p.table_name, dl.table_name)"""
    return describe(folded, as_utc(as_of).date(), "r.prior_removed")


# ---------------------------------------------------------------- identity

DIRECTORY = """
    SELECT lower(primary_work_email) AS email,
           lower(first_name) || '.' || lower(last_name) AS handle,
           full_name, job_title, cost_center, cost_center_hierarchy, active_status
    FROM employees
    WHERE is_deleted = false AND first_name IS NOT NULL AND last_name IS NOT NULL"""

_BEST_ORDER = """CASE WHEN active_status = 1 THEN 0 ELSE 1 END, full_name NULLS LAST, job_title NULLS LAST,
               cost_center NULLS LAST, cost_center_hierarchy NULLS LAST"""

BY_EMAIL = f"""
    SELECT email, full_name, job_title, cost_center, cost_center_hierarchy FROM (
        SELECT *, row_number() OVER (PARTITION BY email ORDER BY {_BEST_ORDER}) AS rn
        FROM ({DIRECTORY}) WHERE email IS NOT NULL
    ) WHERE rn = 1"""

BY_HANDLE = f"""
    SELECT handle, full_name, job_title, cost_center, cost_center_hierarchy FROM (
        SELECT *, row_number() OVER (PARTITION BY handle ORDER BY {_BEST_ORDER}) AS rn
        FROM ({DIRECTORY})
    ) WHERE rn = 1"""

USER_ROLES = """
    SELECT lower(g.subject_user) AS user_email, list_sort(list_distinct(list(r.name))) AS roles
    FROM role_grants g JOIN roles r ON g.role_id = r.id
    WHERE g.subject_user IS NOT NULL
    GROUP BY 1"""

LOG_LOGINS = "SELECT DISTINCT lower(usr) AS user_email FROM query_log"


def bridge(logins: str = LOG_LOGINS) -> str:
    return f"""
    SELECT DISTINCT user_email AS login_email, split_part(user_email, '@', 1) || '@example.com' AS hr_email
    FROM ({logins})
    WHERE ends_with(user_email, '@legacy.example')
      AND split_part(user_email, '@', 1) || '@example.com' IN (SELECT email FROM ({BY_EMAIL}))"""


def identity(logins: str = LOG_LOGINS, *, resolve: bool = True, handle_domains=None, matched_flag=False) -> str:
    if resolve:
        resolved = f"""
        SELECT l.user_email, coalesce(a.hr_email, b.hr_email, l.user_email) AS hr_email
        FROM (SELECT DISTINCT user_email FROM ({logins})) l
        LEFT JOIN login_aliases a ON a.login_email = l.user_email
        LEFT JOIN ({bridge(logins)}) b ON b.login_email = l.user_email"""
    else:
        resolved = f"SELECT DISTINCT user_email, user_email AS hr_email FROM ({logins})"
    guard = ""
    if handle_domains is not None:
        listed = ", ".join(f"'{x}'" for x in handle_domains)
        guard = f" AND string_split(r.user_email, '@')[-1] IN ({listed})"
    flag = ", (e.email IS NOT NULL OR h.handle IS NOT NULL) AS hr_matched" if matched_flag else ""
    pick = "CASE WHEN e.email IS NOT NULL THEN e.{0} ELSE h.{0} END"
    return f"""
    SELECT r.user_email, r.hr_email,
           CASE WHEN starts_with(r.user_email, 'sa_') THEN 'service_account'
                WHEN r.user_email = '<system>' THEN 'system' ELSE 'human' END AS user_type,
           {pick.format('full_name')} AS employee_name,
           {pick.format('job_title')} AS job_title,
           {pick.format('cost_center')} AS cost_center,
           {pick.format('cost_center_hierarchy')} AS cost_center_hierarchy,
           ur.roles{flag}
    FROM ({resolved}) r
    LEFT JOIN ({BY_EMAIL}) e ON e.email = r.hr_email
    LEFT JOIN ({BY_HANDLE}) h ON e.email IS NULL AND h.handle = split_part(r.hr_email, '@', 1){guard}
    LEFT JOIN ({USER_ROLES}) ur ON ur.user_email = r.user_email"""


# ---------------------------------------------------------------- access model

def login_rollup(start, end, *, events_sql: str | None = None, **kw) -> str:
    source_rows = events_sql if events_sql is not None else events(start, end, **kw)
    return f"""
    SELECT catalog_name, schema_name, table_name, lower(usr) AS user_email,
           coalesce(source, '<unknown>') AS source,
           {utc_day('min(create_time)')} AS first_accessed, {utc_day('max(create_time)')} AS last_accessed,
           max(create_time) AS last_accessed_ts,
           count(DISTINCT query_id) AS query_count,
           count(*) FILTER (WHERE is_output) AS write_count,
           count(*) FILTER (WHERE NOT is_output) AS read_count,
           CAST(coalesce(sum(physical_bytes), 0) AS BIGINT) AS bytes_scanned,
           CAST(coalesce(sum(physical_rows), 0) AS BIGINT) AS rows_scanned
    FROM ({source_rows}) GROUP BY ALL"""


IDENTITY_BLOCK = "i.user_type, i.employee_name, i.job_title, i.cost_center, i.cost_center_hierarchy, i.roles"


def user_access(as_of: datetime = DEFAULT_AS_OF) -> str:
    return f"""
    SELECT r.*, {IDENTITY_BLOCK}
    FROM ({login_rollup(as_of - timedelta(days=180), as_of)}) r
    LEFT JOIN ({identity()}) i ON i.user_email IS NOT DISTINCT FROM r.user_email"""


def user_access_refresh(
    as_of0: datetime = DEFAULT_PREVIOUS_AS_OF, as_of: datetime = DEFAULT_AS_OF, previous: str | None = None
) -> str:
    """Next access state; ``previous`` (SQL of a stored state) replaces the backfill at as_of0."""
    s0 = previous or user_access(as_of0)
    mark = f"(SELECT coalesce(max(last_accessed_ts), {ts(as_of - timedelta(days=180))}) FROM ({s0}))"
    delta_events = (
        f"SELECT a.*, l.create_time, l.usr, l.source FROM ({USER_ACCESSES}) a JOIN "
        f"(SELECT DISTINCT query_id, create_time, usr, source FROM query_log WHERE query_state = 'FINISHED' "
        f"AND create_time > {mark} AND create_time <= {ts(as_of)}) l USING (query_id)"
    )
    delta = login_rollup(None, None, events_sql=delta_events)
    keys = ["catalog_name", "schema_name", "table_name", "user_email", "source"]
    on = " AND ".join(f"p.{k} IS NOT DISTINCT FROM dl.{k}" for k in keys)
    return f"""
    WITH p AS ({s0}), dl AS ({delta})
    SELECT dl.catalog_name, dl.schema_name, dl.table_name, dl.user_email, dl.source,
           least(p.first_accessed, dl.first_accessed) AS first_accessed,
           greatest(p.last_accessed, dl.last_accessed) AS last_accessed,
           greatest(p.last_accessed_ts, dl.last_accessed_ts) AS last_accessed_ts,
           coalesce(p.query_count, 0) + dl.query_count AS query_count,
           coalesce(p.write_count, 0) + dl.write_count AS write_count,
           coalesce(p.read_count, 0) + dl.read_count AS read_count,
           coalesce(p.bytes_scanned, 0) + dl.bytes_scanned AS bytes_scanned,
           coalesce(p.rows_scanned, 0) + dl.rows_scanned AS rows_scanned,
           {IDENTITY_BLOCK}
    FROM dl LEFT JOIN p ON {on}
    LEFT JOIN ({identity()}) i ON i.user_email IS NOT DISTINCT FROM dl.user_email
    UNION ALL
    SELECT p.* FROM p WHERE NOT EXISTS (SELECT 1 FROM dl WHERE {on})"""


# ---------------------------------------------------------------- performance model

def performance(start: datetime, end: datetime, *, resolve: bool = False, all_time: bool = False) -> str:
    window = "" if all_time else f"AND create_time >= {ts(start)} AND create_time <= {ts(end)}"
    rows = f"SELECT DISTINCT * FROM query_log WHERE usr IS NOT NULL {window}"
    agg = f"""
    SELECT {utc_day('create_time')} AS date, lower(usr) AS user_email, coalesce(source, '<unknown>') AS source,
           coalesce(resource_group_id, '(unassigned)') AS resource_group_id,
           count(*) AS query_count,
           count(*) FILTER (WHERE query_state = 'FINISHED') AS successful_count,
           count(*) FILTER (WHERE query_state = 'FAILED') AS failed_count,
           CAST(coalesce(sum(wall_time_ms), 0) AS BIGINT) AS sum_wall_ms,
           CAST(coalesce(sum(cpu_time_ms), 0) AS BIGINT) AS sum_cpu_ms,
           CAST(coalesce(sum(queued_time_ms), 0) AS BIGINT) AS sum_queued_ms,
           CAST(coalesce(sum(total_bytes), 0) AS BIGINT) AS sum_bytes_scanned,
           CAST(coalesce(sum(output_bytes), 0) AS BIGINT) AS sum_output_bytes,
           CAST(coalesce(sum(total_rows), 0) AS BIGINT) AS sum_rows_scanned,
           max(wall_time_ms) AS max_wall_ms, max(peak_user_memory_bytes) AS max_mem_bytes,
           max(peak_task_total_memory) AS max_task_mem_bytes, max(queued_time_ms) AS max_queued_ms,
           CAST(coalesce(sum(completed_splits), 0) AS BIGINT) AS sum_splits, max(completed_splits) AS max_splits,
           quantile_disc(wall_time_ms, 0.5) AS p50_wall_ms, quantile_disc(wall_time_ms, 0.95) AS p95_wall_ms,
           quantile_disc(wall_time_ms, 0.99) AS p99_wall_ms,
           quantile_disc(peak_user_memory_bytes, 0.5) AS p50_mem_bytes,
           quantile_disc(peak_user_memory_bytes, 0.95) AS p95_mem_bytes,
           quantile_disc(peak_user_memory_bytes, 0.99) AS p99_mem_bytes,
           quantile_disc(queued_time_ms, 0.95) AS p95_queued_ms,
           count(*) FILTER (WHERE queued_time_ms > 1000) AS queries_queued_over_1s,
           count(*) FILTER (WHERE queued_time_ms > 10000) AS queries_queued_over_10s,
           min(create_time) AS first_seen_ts, max(create_time) AS last_seen_ts
    FROM ({rows}) GROUP BY ALL"""
    logins = f"SELECT DISTINCT lower(usr) AS user_email FROM query_log WHERE usr IS NOT NULL"
    return f"""
    SELECT r.*, {IDENTITY_BLOCK}
    FROM ({agg}) r LEFT JOIN ({identity(logins, resolve=resolve)}) i ON i.user_email = r.user_email"""


def daily_performance(as_of: datetime = DEFAULT_AS_OF, **kw) -> str:
    return performance(as_of - timedelta(days=180), as_of, **kw)


def daily_performance_refresh(
    as_of0: datetime = DEFAULT_PREVIOUS_AS_OF,
    as_of: datetime = DEFAULT_AS_OF,
    aligned: bool = False,
    previous: str | None = None,
) -> str:
    """Next performance state; ``previous`` (SQL of a stored state) replaces the backfill at as_of0."""
    if aligned:
        day = as_utc(as_of).date() - timedelta(days=3)
        start = utc(day.year, day.month, day.day)
    else:
        start = as_of - timedelta(days=3)
    keys = ["date", "user_email", "source", "resource_group_id"]
    on = " AND ".join(f"p.{k} = r.{k}" for k in keys)
    return f"""
    WITH p AS ({previous or daily_performance(as_of0)}), r AS ({performance(start, as_of)})
    SELECT * FROM r
    UNION ALL
    SELECT p.* FROM p WHERE NOT EXISTS (SELECT 1 FROM r WHERE {on})"""


CAPACITY_REPORT = f"""
    SELECT date, resource_group_id, CAST(sum(query_count) AS BIGINT) AS query_count,
           CAST(sum(failed_count) AS BIGINT) AS failed_count, CAST(sum(sum_cpu_ms) AS BIGINT) AS sum_cpu_ms,
           CAST(sum(queries_queued_over_1s) AS BIGINT) AS queries_queued_over_1s,
           max(max_queued_ms) AS max_queued_ms,
           sum(failed_count) / sum(query_count) AS failure_rate,
           sum(queries_queued_over_1s) / sum(query_count) AS queued_share
    FROM ({daily_performance()}) GROUP BY ALL"""


RESOURCE_GROUP_PERCENTILES = f"""
    SELECT coalesce(resource_group_id, '(unassigned)') AS resource_group_id, count(*) AS query_count,
           quantile_disc(wall_time_ms, 0.5) AS p50_wall_ms, quantile_disc(wall_time_ms, 0.95) AS p95_wall_ms,
           quantile_disc(wall_time_ms, 0.99) AS p99_wall_ms, quantile_disc(queued_time_ms, 0.95) AS p95_queued_ms
    FROM (SELECT DISTINCT * FROM query_log
          WHERE create_time >= {ts(DEFAULT_AS_OF - timedelta(days=180))} AND create_time <= {ts(DEFAULT_AS_OF)})
    GROUP BY ALL"""


# ---------------------------------------------------------------- reports

def _round_half_up(num: str, den: str, places: int) -> str:
    scale = 10**places
    return f"CAST((({num}) * {2 * scale} + ({den})) // (2 * ({den})) AS DOUBLE) / {scale}"


def _score(q: str, u: str, days: str):
    num = f"CAST({q} AS HUGEINT) * {u}"
    den = f"greatest({days}, 1)"
    return num, den, f"CAST({num} AS DOUBLE) / {den}"


def priority_tiers() -> str:
    num, den, s = _score("total_query_count", "unique_users", "days_since_last_access")
    return f"""
    WITH u AS ({table_usage()}),
    ranked AS (
        SELECT *, {s} AS s, {_round_half_up(num, den, 2)} AS priority_score,
               row_number() OVER (ORDER BY {s} DESC, catalog_name, schema_name, table_name) AS rk
        FROM u WHERE usage_status IN ('active', 'low_usage') AND table_exists
    )
    SELECT catalog_name, schema_name, table_name, total_query_count, unique_users, read_count, write_count,
           days_since_last_access, usage_status, is_dbt_model, dbt_owner, dbt_path, priority_score,
           CASE WHEN rk <= 50 THEN 'Tier 1 - Core (always loaded)'
                WHEN rk <= 200 THEN 'Tier 2 - Extended (on demand)'
                ELSE 'Tier 3 - Discovery (name only)' END AS ai_context_tier
    FROM ranked"""


def active_priority() -> str:
    num, den, _ = _score("total_query_count", "unique_users", "days_since_last_access")
    return f"""
    SELECT catalog_name, schema_name, table_name, total_query_count, unique_users, days_since_last_access,
           usage_status, dbt_owner, CAST(({num}) // ({den}) AS BIGINT) AS priority_score
    FROM ({table_usage()}) WHERE usage_status = 'active'"""


MOST_QUERIED = f"""
    SELECT catalog_name, schema_name, table_name, total_query_count, unique_users
    FROM ({table_usage()}) WHERE usage_status = 'active'
    ORDER BY total_query_count DESC, catalog_name, schema_name, table_name LIMIT 50"""


def _top_rows(per_person: bool) -> str:
    if per_person:
        return f"""
        SELECT * FROM (
            SELECT catalog_name, schema_name, table_name, user_email, any_value(employee_name) AS employee_name,
                   any_value(cost_center) AS cost_center, sum(query_count) AS q,
                   row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                                      ORDER BY sum(query_count) DESC, user_email NULLS LAST) AS rk
            FROM ({user_access()}) WHERE user_type = 'human'
            GROUP BY catalog_name, schema_name, table_name, user_email
        ) WHERE rk <= 3"""
    return f"""
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                                         ORDER BY query_count DESC, user_email NULLS LAST, source) AS rk
            FROM ({user_access()}) WHERE user_type = 'human'
        ) WHERE rk <= 3"""


def context_recommendation(per_person: bool = False) -> str:
    num, den, _ = _score("total_query_count", "unique_users", "days_since_last_access")
    return f"""
    WITH u AS ({table_usage()}),
    top AS ({_top_rows(per_person)}),
    users AS (
        SELECT catalog_name, schema_name, table_name,
               list(employee_name ORDER BY rk) AS top_users,
               list_sort(list_distinct(list(cost_center)) || CASE WHEN bool_or(cost_center IS NULL)
                         THEN [NULL::VARCHAR] ELSE [] END, 'ASC', 'NULLS LAST') AS teams
        FROM top GROUP BY ALL
    ),
    src AS (
        SELECT catalog_name, schema_name, table_name, source, sum(query_count) AS q
        FROM ({user_access()}) GROUP BY ALL
    ),
    main AS (
        SELECT * FROM (
            SELECT *, row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                                         ORDER BY q DESC, source) AS rk FROM src
        ) WHERE rk = 1
    )
    SELECT u.catalog_name, u.schema_name, u.table_name, {_round_half_up(num, den, 1)} AS priority_score,
           u.total_query_count, u.unique_users, u.read_count, u.write_count, u.days_since_last_access,
           users.top_users, users.teams, main.source AS primary_source, u.is_dbt_model, u.dbt_owner, u.dbt_path
    FROM u
    LEFT JOIN users USING (catalog_name, schema_name, table_name)
    LEFT JOIN main USING (catalog_name, schema_name, table_name)
    WHERE u.usage_status IN ('active', 'low_usage') AND u.table_exists"""


TOP_CONSUMERS = f"""
    SELECT catalog_name, schema_name, table_name, CAST(rk AS INTEGER) AS consumer_rank, user_email, source,
           query_count, employee_name, cost_center
    FROM ({_top_rows(False)})"""

SOURCE_BREAKDOWN = f"""
    SELECT catalog_name, schema_name, table_name, source, CAST(sum(query_count) AS BIGINT) AS queries
    FROM ({user_access()}) GROUP BY ALL"""

PRIMARY_SOURCE = f"""
    SELECT catalog_name, schema_name, table_name, source AS primary_source, queries FROM (
        SELECT *, row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                                     ORDER BY queries DESC, source) AS rk
        FROM ({SOURCE_BREAKDOWN})
    ) WHERE rk = 1"""

_CLEANUP_COLUMNS = """catalog_name, schema_name, table_name, usage_status, days_since_last_access, last_accessed,
           total_query_count, unique_users, is_dbt_model, dbt_owner, dbt_path, table_exists, removed_at"""

CLEANUP_CANDIDATES = f"""
    SELECT {_CLEANUP_COLUMNS} FROM ({table_usage_refresh()})
    WHERE usage_status IN ('stale', 'unused') AND table_exists"""

CLEANUP_SUMMARY = f"""
    SELECT catalog_name, schema_name, table_name, days_since_last_access, dbt_owner FROM ({CLEANUP_CANDIDATES})"""

CLEANUP_NEVER_QUERIED = f"""
    {CLEANUP_CANDIDATES}
    UNION ALL
    SELECT s.catalog_name, s.schema_name, s.table_name, 'never_queried', CAST(NULL AS BIGINT), CAST(NULL AS DATE),
           CAST(0 AS BIGINT), CAST(0 AS BIGINT), m.unique_id IS NOT NULL, m.owner, m.path, true, CAST(NULL AS DATE)
    FROM ({snapshot(date(2024, 7, 1))}) s
    LEFT JOIN ({LATEST_METADATA}) m ON m.database_name = s.catalog_name AND m.schema_name = s.schema_name
         AND m.alias = s.table_name
    WHERE s.catalog_name IN ('lakehouse', 'warehouse')
      AND NOT EXISTS (SELECT 1 FROM ({table_usage_refresh()}) u
                      WHERE lower(u.catalog_name) = s.catalog_name AND lower(u.schema_name) = s.schema_name
                        AND lower(u.table_name) = s.table_name)"""

TEAM_ROLLUP = f"""
    SELECT cost_center, catalog_name, schema_name, table_name,
           CAST(sum(query_count) AS BIGINT) AS total_queries,
           count(DISTINCT user_email) AS team_members_querying, max(last_accessed) AS last_team_access
    FROM ({user_access()}) WHERE user_type = 'human' AND cost_center IS NOT NULL GROUP BY ALL"""

TEAM_TOP_TABLES = f"""
    SELECT * FROM (
        SELECT *, CAST(row_number() OVER (PARTITION BY cost_center
               ORDER BY total_queries DESC, catalog_name, schema_name, table_name) AS INTEGER) AS rank_within_team
        FROM ({TEAM_ROLLUP})
    ) WHERE rank_within_team <= 20"""

TEAM_TOTALS = f"""
    SELECT cost_center, catalog_name, schema_name, table_name, CAST(sum(query_count) AS BIGINT) AS queries
    FROM ({user_access()}) WHERE user_type = 'human' GROUP BY ALL"""

COST_BY_TEAM = f"""
    SELECT cost_center, CAST(sum(bytes_scanned) AS BIGINT) AS bytes_scanned,
           CAST(sum(rows_scanned) AS BIGINT) AS rows_scanned, CAST(sum(query_count) AS BIGINT) AS query_count,
           CAST(sum(bytes_scanned) AS DOUBLE) / nullif(CAST(sum(sum(bytes_scanned)) OVER () AS DOUBLE), 0)
               AS bytes_share
    FROM ({user_access()}) GROUP BY ALL"""

COST_BY_LOGIN = f"""
    SELECT user_email, any_value(user_type) AS user_type, CAST(sum(bytes_scanned) AS BIGINT) AS bytes_scanned,
           CAST(sum(rows_scanned) AS BIGINT) AS rows_scanned, CAST(sum(query_count) AS BIGINT) AS query_count,
           CAST(sum(bytes_scanned) AS DOUBLE) / nullif(CAST(sum(sum(bytes_scanned)) OVER () AS DOUBLE), 0)
               AS bytes_share
    FROM ({user_access()}) GROUP BY ALL"""


def team_context_tiers() -> str:
    idle = "(DATE '2024-07-01' - last_team_access)"
    num, den, s = _score("total_queries", "team_members_querying", idle)
    return f"""
    SELECT cost_center, catalog_name, schema_name, table_name, total_queries, team_members_querying,
           last_team_access, score AS team_score, CAST(rk AS INTEGER) AS team_rank,
           CASE WHEN rk <= 50 THEN 'Tier 1 - Core (always loaded)'
                WHEN rk <= 200 THEN 'Tier 2 - Extended (on demand)'
                ELSE 'Tier 3 - Discovery (name only)' END AS context_tier
    FROM (
        SELECT t.*, {_round_half_up(num, den, 2)} AS score,
               row_number() OVER (PARTITION BY cost_center ORDER BY {s} DESC,
                                  catalog_name, schema_name, table_name) AS rk
        FROM ({TEAM_ROLLUP}) t
        WHERE EXISTS (SELECT 1 FROM ({table_usage()}) u
                      WHERE u.catalog_name = t.catalog_name AND u.schema_name = t.schema_name
                        AND u.table_name = t.table_name
                        AND u.usage_status IN ('active', 'low_usage') AND u.table_exists)
    )"""


OWNING_TEAM = f"""
    SELECT catalog_name, schema_name, table_name, cost_center AS owning_team, total_queries AS team_queries,
           CAST(table_queries AS BIGINT) AS table_queries, total_queries / table_queries AS share
    FROM (
        SELECT *, row_number() OVER (PARTITION BY catalog_name, schema_name, table_name
                                     ORDER BY total_queries DESC, cost_center) AS rk,
               sum(total_queries) OVER (PARTITION BY catalog_name, schema_name, table_name) AS table_queries
        FROM ({TEAM_ROLLUP})
    ) WHERE rk = 1"""


def migration_order() -> str:
    num, den, s = _score("total_query_count", "unique_users", "days_since_last_access")
    return f"""
    SELECT catalog_name, schema_name, table_name, {_round_half_up(num, den, 2)} AS priority_score,
           total_query_count,
           CAST(row_number() OVER w AS INTEGER) AS catalog_rank,
           CAST(sum(total_query_count) OVER w AS BIGINT) AS cumulative_queries,
           sum(total_query_count) OVER w / sum(total_query_count) OVER (PARTITION BY catalog_name)
               AS cumulative_share
    FROM ({table_usage()}) WHERE table_exists
    WINDOW w AS (PARTITION BY catalog_name ORDER BY {s} DESC, schema_name, table_name
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""


DROPPED_TABLES = f"""
    SELECT catalog_name, schema_name, table_name, removed_at, last_accessed, days_since_last_access,
           total_query_count, dbt_owner
    FROM ({table_usage_refresh()}) WHERE removed_at IS NOT NULL"""

NEWLY_SEEN_TABLES = f"""
    SELECT catalog_name, schema_name, table_name, first_accessed, total_query_count, unique_users, table_exists
    FROM ({table_usage()}) WHERE first_accessed > DATE '2024-06-25'"""

USAGE_STATUS_CHANGES = f"""
    SELECT n.catalog_name, n.schema_name, n.table_name, p.usage_status AS previous_status,
           n.usage_status AS next_status, n.days_since_last_access
    FROM ({table_usage_refresh()}) n
    LEFT JOIN ({table_usage(DEFAULT_PREVIOUS_AS_OF)}) p USING (catalog_name, schema_name, table_name)
    WHERE p.usage_status IS NULL OR p.usage_status <> n.usage_status"""

INVENTORY_CHANGES = f"""
    SELECT catalog_name, schema_name, table_name,
           CASE WHEN a.catalog_name IS NULL THEN 'added' ELSE 'removed' END AS change
    FROM ({snapshot(date(2024, 6, 24))}) a
    FULL OUTER JOIN ({snapshot(date(2024, 7, 1))}) b USING (catalog_name, schema_name, table_name)
    WHERE a.catalog_name IS NULL OR b.catalog_name IS NULL"""

UNRESOLVED_LOGINS = f"""
    WITH q AS (
        SELECT lower(usr) AS user_email, count(DISTINCT query_id) AS query_count, max(create_time) AS last_seen_ts
        FROM query_log
        WHERE query_state = 'FINISHED' AND usr IS NOT NULL
          AND create_time >= {ts(DEFAULT_AS_OF - timedelta(days=180))} AND create_time <= {ts(DEFAULT_AS_OF)}
        GROUP BY 1
    )
    SELECT q.* FROM q JOIN ({identity('SELECT user_email FROM q', matched_flag=True)}) i USING (user_email)
    WHERE i.user_type = 'human' AND NOT i.hr_matched"""

ACCESS_EVENTS = """
    SELECT l.query_id, l.create_time, l.usr, l.source, l.query_state, a.catalog_name, a.schema_name, a.table_name,
           a.is_output, a.physical_bytes, a.physical_rows
    FROM table_accesses a
    JOIN (SELECT DISTINCT query_id, create_time, usr, source, query_state FROM query_log) l USING (query_id)"""

# Three parts between dots outside double quotes; names of another form give empty parts.
_NAME = r'^{0}\.{0}\.{0}$'.format(r'((?:"[^"]*"|[^."])*)')
_SPLIT = "[" + ", ".join(f"regexp_extract(o.object_name, '{_NAME}', {k})" for k in (1, 2, 3)) + "]"


def _part(i: int) -> str:
    p = f"parts[{i}]"
    return f"""CASE WHEN regexp_matches({p}, '^".*"$') THEN {p}[2:-2] ELSE lower({p}) END"""


ADAPT_ACCESS_HISTORY = f"""
    WITH objs AS (
        SELECT query_id, query_start_time, user_name, unnest(direct_objects_accessed) AS o, false AS is_output
        FROM access_history
        UNION ALL
        SELECT query_id, query_start_time, user_name, unnest(objects_modified) AS o, true AS is_output
        FROM access_history
    ),
    split AS (
        SELECT query_id, query_start_time, user_name, is_output, o.object_domain AS object_domain,
               {_SPLIT} AS parts
        FROM objs
    ),
    named AS (
        SELECT query_id, query_start_time AS create_time, lower(user_name) AS usr,
               {_part(1)} AS catalog_name, {_part(2)} AS schema_name, {_part(3)} AS table_name,
               is_output, object_domain
        FROM split WHERE len(parts) = 3
    )
    SELECT * FROM named WHERE length(catalog_name) > 0 AND length(schema_name) > 0 AND length(table_name) > 0"""

FOREIGN_TABLE_USAGE = f"""
    SELECT catalog_name, schema_name, table_name,
           {utc_day('min(create_time)')} AS first_accessed, {utc_day('max(create_time)')} AS last_accessed,
           count(DISTINCT query_id) AS total_query_count, count(DISTINCT usr) AS unique_users,
           count(*) FILTER (WHERE is_output) AS write_count, count(*) FILTER (WHERE NOT is_output) AS read_count
    FROM ({ADAPT_ACCESS_HISTORY})
    WHERE object_domain = 'Table'
      AND create_time >= {ts(DEFAULT_AS_OF - timedelta(days=180))} AND create_time <= {ts(DEFAULT_AS_OF)}
    GROUP BY ALL"""

INGEST_QUERY_LOG = """
    SELECT DISTINCT * FROM query_log
    WHERE query_id IS NOT NULL AND create_time IS NOT NULL AND query_state IS NOT NULL
      AND NOT coalesce(end_time < create_time, false)
      AND NOT coalesce(wall_time_ms < 0 OR cpu_time_ms < 0 OR queued_time_ms < 0 OR peak_user_memory_bytes < 0
                       OR peak_task_total_memory < 0 OR completed_splits < 0 OR total_bytes < 0
                       OR output_bytes < 0 OR total_rows < 0, false)"""

INGEST_TABLE_ACCESSES = """
    SELECT * FROM table_accesses
    WHERE query_id IS NOT NULL AND catalog_name IS NOT NULL AND schema_name IS NOT NULL AND table_name IS NOT NULL
      AND NOT coalesce(physical_bytes < 0, false) AND NOT coalesce(physical_rows < 0, false)"""

EMPLOYEE_DIRECTORY = DIRECTORY

LATEST_MODEL_METADATA = LATEST_METADATA

RANGE = (utc(2024, 6, 1), utc(2024, 7, 1))

TABLE_USAGE_BY_DAY = f"""
    SELECT {utc_day('create_time')} AS date, catalog_name, schema_name, table_name,
           count(DISTINCT query_id) AS query_count, count(DISTINCT usr) AS unique_users,
           count(*) FILTER (WHERE NOT is_output) AS read_count, count(*) FILTER (WHERE is_output) AS write_count,
           CAST(coalesce(sum(physical_bytes), 0) AS BIGINT) AS bytes_scanned,
           CAST(coalesce(sum(physical_rows), 0) AS BIGINT) AS rows_scanned
    FROM ({events(DEFAULT_AS_OF - timedelta(days=180), DEFAULT_AS_OF)}) GROUP BY ALL"""

DORMANT_LOGINS = f"""
    WITH q AS (
        SELECT lower(usr) AS user_email, count(DISTINCT query_id) AS query_count, max(create_time) AS last_seen_ts
        FROM query_log
        WHERE query_state = 'FINISHED' AND usr IS NOT NULL
          AND create_time >= {ts(DEFAULT_AS_OF - timedelta(days=180))} AND create_time <= {ts(DEFAULT_AS_OF)}
        GROUP BY 1
    )
    SELECT q.user_email, i.user_type, i.employee_name, i.cost_center, i.roles, q.query_count, q.last_seen_ts,
           CAST(DATE '2024-07-01' - {utc_day('q.last_seen_ts')} AS BIGINT) AS days_since_last_query
    FROM q LEFT JOIN ({identity()}) i USING (user_email)
    WHERE DATE '2024-07-01' - {utc_day('q.last_seen_ts')} > 30"""


SENSITIVE_ACCESS = f"""
    SELECT l.query_id, l.create_time, l.query_state, l.source, lower(l.usr), i.user_type, i.employee_name, i.cost_center, i.roles,
           a.catalog_name, a.schema_name, a.table_name, a.is_output, a.physical_bytes
    FROM table_accesses a JOIN (SELECT DISTINCT query_id, create_time, query_state, source, usr FROM query_log) l USING (query_id)
    JOIN ({LATEST_METADATA}) m ON (m.database_name, m.schema_name, m.alias) = (lower(catalog_name), lower(a.schema_name), lower(table_name))
    LEFT JOIN ({identity()}) i ON i.user_email IS NOT DISTINCT FROM lower(l.usr)
    WHERE list_contains(m.tags, 'pii')"""


def all_queries() -> dict[str, str]:
    """Statements keyed by job name, for every job whose result SQL can state."""
    perf_all_time = performance(None, None, all_time=True)
    logins_stream = "SELECT DISTINCT lower(usr) AS user_email FROM query_log"
    return {
        "access_events": ACCESS_EVENTS,
        "user_table_accesses": USER_ACCESSES,
        "snapshot_table_inventory": snapshot(date(2024, 7, 1)),
        "inventory_changes": INVENTORY_CHANGES,
        "latest_model_metadata": LATEST_MODEL_METADATA,
        "employee_directory": EMPLOYEE_DIRECTORY,
        "employees_by_email": BY_EMAIL,
        "employees_by_handle": BY_HANDLE,
        "user_roles": USER_ROLES,
        "domain_bridge_matches": bridge(),
        "login_identity": identity(),
        "login_identity_restricted": identity(
            handle_domains=("example.com", "legacy.example", "partner.example")
        ),
        "unresolved_logins": UNRESOLVED_LOGINS,
        "ingest_query_log": INGEST_QUERY_LOG,
        "ingest_table_accesses": INGEST_TABLE_ACCESSES,
        "stream_query_log_dedup": "SELECT DISTINCT * FROM query_log",
        "table_usage_backfill": table_usage(),
        "table_usage_folded_logins": table_usage(user="lower(usr)"),
        "table_activity_rollup": table_rollup(*RANGE, end_op="<"),
        "table_usage_refresh": table_usage_refresh(),
        "table_usage_recompute": table_usage_refresh(recompute=True),
        "upsert_model_state": f"""
            SELECT * FROM ({table_usage()})
            UNION ALL
            SELECT p.* FROM ({table_usage(DEFAULT_PREVIOUS_AS_OF)}) p
            WHERE NOT EXISTS (SELECT 1 FROM ({table_usage()}) c WHERE c.catalog_name = p.catalog_name
                              AND c.schema_name = p.schema_name AND c.table_name = p.table_name)""",
        "priority_tiers": priority_tiers(),
        "active_priority": active_priority(),
        "most_queried": MOST_QUERIED,
        "migration_order": migration_order(),
        "newly_seen_tables": NEWLY_SEEN_TABLES,
        "cleanup_candidates": CLEANUP_CANDIDATES,
        "cleanup_summary": CLEANUP_SUMMARY,
        "cleanup_candidates_never_queried": CLEANUP_NEVER_QUERIED,
        "dropped_tables": DROPPED_TABLES,
        "usage_status_changes": USAGE_STATUS_CHANGES,
        "adapt_access_history": ADAPT_ACCESS_HISTORY,
        "foreign_table_usage": FOREIGN_TABLE_USAGE,
        "user_access_backfill": user_access(),
        "login_table_rollup": login_rollup(*RANGE, end_op="<"),
        "user_access_refresh": user_access_refresh(),
        "reenrich_user_access": user_access_refresh(),
        "stream_user_access": f"""
            SELECT r.*, {IDENTITY_BLOCK}
            FROM ({login_rollup(None, None)}) r
            LEFT JOIN ({identity(logins_stream)}) i ON i.user_email IS NOT DISTINCT FROM r.user_email""",
        "top_consumers": TOP_CONSUMERS,
        "source_breakdown": SOURCE_BREAKDOWN,
        "primary_source": PRIMARY_SOURCE,
        "team_rollup": TEAM_ROLLUP,
        "team_top_tables": TEAM_TOP_TABLES,
        "team_totals": TEAM_TOTALS,
        "cost_by_team": COST_BY_TEAM,
        "cost_by_login": COST_BY_LOGIN,
        "owning_team": OWNING_TEAM,
        "context_recommendation": context_recommendation(),
        "context_recommendation_per_person": context_recommendation(per_person=True),
        "team_context_tiers": team_context_tiers(),
        "daily_performance_backfill": daily_performance(),
        "daily_performance_resolved": daily_performance(resolve=True),
        "daily_performance_refresh": daily_performance_refresh(),
        "daily_performance_refresh_aligned": daily_performance_refresh(aligned=True),
        "stream_daily_performance": perf_all_time,
        "stream_sensitive_access": SENSITIVE_ACCESS,
        "capacity_report": CAPACITY_REPORT,
        "resource_group_latency_percentiles": RESOURCE_GROUP_PERCENTILES,
        "table_usage_by_day": TABLE_USAGE_BY_DAY,
        "dormant_logins": DORMANT_LOGINS,
    }
