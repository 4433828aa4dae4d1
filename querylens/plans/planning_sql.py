"""DuckDB SQL stating what the planning jobs return with their default parameters, used to check them."""

from querylens.config import DEFAULT_AS_OF, window_start
from querylens.plans.expected_sql import (
    BY_EMAIL, UNRESOLVED_LOGINS, events, identity, migration_order, priority_tiers, table_usage, ts,
)

MIGRATION_WAVES = f"""
    WITH RECURSIVE tables AS (
        SELECT catalog_name || '.' || schema_name || '.' || table_name AS t, catalog_name, schema_name, table_name
        FROM ({migration_order()})),
    rows AS (SELECT t, query_id, is_output FROM table_accesses JOIN tables USING (catalog_name, schema_name, table_name)),
    builds AS (
        SELECT t, arg_max(query_id, (create_time, query_id)) AS query_id
        FROM rows JOIN query_log USING (query_id)
        WHERE is_output AND query_state = 'FINISHED' AND create_time <= {ts(DEFAULT_AS_OF)} GROUP BY t),
    sources AS (
        SELECT DISTINCT b.t, r.t AS s FROM builds b JOIN rows r USING (query_id) WHERE NOT r.is_output AND r.t <> b.t),
    reach AS (SELECT t, s FROM sources UNION SELECT r.t, e.s FROM reach r JOIN sources e ON r.s = e.t),
    mutual AS (SELECT a.t, min(a.s) AS s FROM reach a JOIN reach b ON (b.t, b.s) = (a.s, a.t) GROUP BY a.t),
    groups AS (SELECT t, coalesce(least(t, s), t) AS g FROM tables LEFT JOIN mutual USING (t)),
    between AS (
        SELECT DISTINCT a.g, b.g AS s FROM sources e JOIN groups a ON a.t = e.t JOIN groups b ON b.t = e.s WHERE a.g <> b.g),
    depth AS (SELECT g, 1 AS wave FROM groups UNION SELECT b.g, d.wave + 1 FROM between b JOIN depth d ON d.g = b.s)
    SELECT catalog_name, schema_name, table_name, (SELECT max(wave) FROM depth d WHERE d.g = groups.g), g,
           count(*) OVER (PARTITION BY g), (SELECT count(*) FROM sources e WHERE e.t = groups.t)
    FROM groups JOIN tables USING (t)"""

_STARTS = "list_transform(list_filter(string_split_regex({}, '[-._]'), lambda x: x <> ''), lambda x: left(x, 3))"

LOGIN_ALIAS_SUGGESTIONS = f"""
    WITH logins AS (SELECT user_email, query_count, split_part(user_email, '@', 1) AS a FROM ({UNRESOLVED_LOGINS})),
    people AS (SELECT email, split_part(email, '@', 1) AS b FROM ({BY_EMAIL})),
    pairs AS (
        SELECT *, 1 - levenshtein(a, b) / greatest(length(a), length(b)) AS similarity
        FROM logins JOIN people ON list_has_any({_STARTS.format('a')}, {_STARTS.format('b')}))
    SELECT user_email, email, row_number() OVER (PARTITION BY user_email ORDER BY similarity DESC, email) AS place, similarity,
           query_count, email IN (SELECT hr_email FROM ({identity()}) WHERE hr_email IS NOT NULL)
    FROM pairs QUALIFY place <= 3"""

BUILD_VALUE = f"""
    WITH RECURSIVE e AS (
        SELECT DISTINCT (catalog_name, schema_name, table_name) AS t, catalog_name, schema_name, table_name, query_id,
               is_output, create_time, usr
        FROM ({events(window_start(DEFAULT_AS_OF, 180), DEFAULT_AS_OF)}) WHERE is_output IS NOT NULL),
    cpu AS (SELECT DISTINCT query_id, coalesce(cpu_time_ms, 0) AS cpu FROM query_log),
    builds AS (
        SELECT t, catalog_name, schema_name, table_name, count(*) AS n, CAST(sum(cpu) AS BIGINT) AS cpu,
               max(create_time) AS last, arg_max(query_id, (create_time, query_id)) AS latest
        FROM e JOIN cpu USING (query_id) WHERE is_output GROUP BY ALL),
    ends AS (
        SELECT t, count(*) AS n, count(DISTINCT lower(usr)) AS readers, max(create_time) AS last
        FROM e WHERE query_id NOT IN (SELECT query_id FROM e WHERE is_output) GROUP BY t),
    feeds AS (SELECT DISTINCT e.t, b.t AS fed FROM builds b JOIN e ON e.query_id = b.latest AND NOT e.is_output),
    reach AS (SELECT t, t AS fed FROM builds UNION SELECT r.t, f.fed FROM reach r JOIN feeds f ON f.t = r.fed),
    useful AS (SELECT r.t, max(ends.last) AS last FROM reach r JOIN ends ON ends.t = r.fed GROUP BY r.t)
    SELECT catalog_name, schema_name, table_name, b.n, b.cpu, b.last, coalesce(ends.n, 0), coalesce(readers, 0), ends.last, useful.last
    FROM builds b LEFT JOIN ends USING (t) LEFT JOIN useful USING (t)"""

_WORDS = r"list_filter(string_split_regex(lower({}), '[^\p{{L}}\p{{Nd}}]+'), lambda w: w <> '')"

CONTEXT_KEYWORD_INDEX = f"""
    WITH tables AS (
        SELECT p.*, u.dbt_tags FROM ({priority_tiers()}) p JOIN ({table_usage()}) u USING (catalog_name, schema_name, table_name)),
    words AS (
        SELECT DISTINCT unnest({_WORDS.format("concat_ws(' ', schema_name, table_name, array_to_string(dbt_tags, ' '))")}) AS keyword,
               catalog_name, schema_name, table_name, ai_context_tier
        FROM tables)
    SELECT *, list_contains({_WORDS.format('table_name')}, keyword),
           ln((SELECT count(*) FROM tables) / count(*) OVER (PARTITION BY keyword))
    FROM words"""
