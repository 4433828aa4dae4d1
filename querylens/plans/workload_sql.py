"""DuckDB SQL stating what the workload jobs return with their default parameters, used to check them."""

from querylens.config import DEFAULT_AS_OF, DEFAULT_CONFIG, window_start
from querylens.plans.expected_sql import USER_ACCESSES, priority_tiers, ts, utc_day

START, END = ts(window_start(DEFAULT_AS_OF, DEFAULT_CONFIG.backfill_days)), ts(DEFAULT_AS_OF)

QUERIES = f"SELECT DISTINCT * FROM query_log WHERE create_time BETWEEN {START} AND {END}"
TOUCHED = f"SELECT DISTINCT query_id, catalog_name, schema_name, table_name FROM ({USER_ACCESSES})"

TABLE_QUERY_PERFORMANCE = f"""
    SELECT catalog_name, schema_name, table_name, count(*), count(*) FILTER (WHERE query_state = 'FAILED'),
           count(*) FILTER (WHERE query_state = 'FAILED') / count(*), coalesce(sum(cpu_time_ms), 0)::BIGINT,
           quantile_disc(wall_time_ms, 0.5), quantile_disc(wall_time_ms, 0.95), quantile_disc(wall_time_ms, 0.99),
           quantile_disc(peak_user_memory_bytes, 0.95), quantile_disc(queued_time_ms, 0.95)
    FROM ({TOUCHED}) JOIN ({QUERIES}) USING (query_id) GROUP BY ALL"""

QUERY_PATTERNS = f"""
    WITH sets AS (
        SELECT query_id, list_sort(list(DISTINCT catalog_name || '.' || schema_name || '.' || table_name)) AS tables
        FROM ({TOUCHED}) GROUP BY query_id),
    patterns AS (
        SELECT coalesce(source, '<unknown>') AS source, tables, count(*) AS n,
               count(*) FILTER (WHERE query_state = 'FAILED') AS failed, count(DISTINCT lower(usr)) AS users,
               coalesce(sum(cpu_time_ms), 0)::BIGINT AS cpu, coalesce(sum(wall_time_ms), 0)::BIGINT AS wall,
               coalesce(sum(total_bytes), 0)::BIGINT AS bytes, max(create_time) AS seen
        FROM sets JOIN ({QUERIES}) USING (query_id) GROUP BY 1, 2)
    SELECT source, tables, n, failed, users, cpu, wall, bytes, cpu / nullif(sum(cpu) OVER (), 0), seen FROM patterns"""

TABLES_QUERIED_TOGETHER = f"""
    WITH reads AS (
        SELECT DISTINCT query_id, lower(usr) AS usr, catalog_name AS c, schema_name AS s, table_name AS t
        FROM ({USER_ACCESSES}) JOIN ({QUERIES}) USING (query_id)
        SEMI JOIN ({priority_tiers()}) USING (catalog_name, schema_name, table_name)
        WHERE query_state = 'FINISHED' AND NOT is_output),
    readers AS (SELECT c, s, t, count(*) AS n FROM reads GROUP BY ALL)
    SELECT a.c, a.s, a.t, b.c, b.s, b.t, count(*), count(DISTINCT a.usr), count(*) / any_value(n)
    FROM reads a JOIN reads b ON a.query_id = b.query_id AND (a.c, a.s, a.t) <> (b.c, b.s, b.t)
    JOIN readers r ON (r.c, r.s, r.t) = (a.c, a.s, a.t)
    GROUP BY a.c, a.s, a.t, b.c, b.s, b.t"""

RESOURCE_GROUP_DAILY_PERCENTILES = f"""
    WITH groups AS (
        SELECT {utc_day('create_time')} AS date, coalesce(resource_group_id, '(unassigned)') AS g, count(*) AS n,
               list_sort(list(wall_time_ms) FILTER (WHERE wall_time_ms IS NOT NULL)) AS wall,
               list_sort(list(queued_time_ms) FILTER (WHERE queued_time_ms IS NOT NULL)) AS queued
        FROM ({QUERIES}) GROUP BY 1, 2)
    SELECT date, g, n, wall[(len(wall) * 50 + 99) // 100], wall[(len(wall) * 95 + 99) // 100],
           wall[(len(wall) * 99 + 99) // 100], queued[(len(queued) * 95 + 99) // 100] FROM groups"""

PEAK_CONCURRENCY = f"""
    WITH q AS (
        SELECT DISTINCT query_id, coalesce(resource_group_id, '(unassigned)') AS g, create_time AS a, end_time AS z,
               create_time + to_milliseconds(coalesce(queued_time_ms, 0)) AS w
        FROM query_log WHERE end_time > {START} AND create_time <= {END} AND create_time < end_time),
    days AS (SELECT unnest(generate_series({START}::TIMESTAMPTZ - INTERVAL 12 HOUR, {END}, INTERVAL 24 HOUR)) AS day),
    instants AS (
        SELECT DISTINCT g, day, greatest(a, day, {START}) AS t FROM q JOIN days ON a < day + INTERVAL 24 HOUR AND z > day
        WHERE z > greatest(a, day, {START})),
    levels AS (
        SELECT i.g, i.day, i.t, count(*) AS open, count(*) FILTER (WHERE i.t < q.w) AS queued
        FROM instants i JOIN q ON q.g = i.g AND q.a <= i.t AND i.t < q.z GROUP BY ALL)
    SELECT {utc_day('day')}, g, max(open), arg_min(t, (-open, t)), max(queued) FROM levels GROUP BY day, g"""
