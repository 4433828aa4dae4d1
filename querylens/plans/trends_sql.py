"""DuckDB SQL stating what the reports over moving spans return with their default parameters, used to check them."""

from querylens.config import DEFAULT_AS_OF, day_of
from querylens.plans.expected_sql import d, events, identity, ts, utc_day

TODAY = d(day_of(DEFAULT_AS_OF))

TEAM_LATENCY_BY_SPAN = f"""
    WITH q AS (
        SELECT DISTINCT query_id, {utc_day('create_time')} AS day, lower(usr) AS login, wall_time_ms AS w, queued_time_ms AS z
        FROM query_log WHERE create_time <= {ts(DEFAULT_AS_OF)})
    SELECT span, cost_center, count(*), quantile_disc(w, 0.5), quantile_disc(w, 0.95), quantile_disc(w, 0.99), quantile_disc(z, 0.95)
    FROM (SELECT unnest([7, 30, 90]) AS span) JOIN q ON day > {TODAY} - span
    LEFT JOIN ({identity()}) ON user_email IS NOT DISTINCT FROM login
    GROUP BY span, cost_center"""

TABLE_AUDIENCE_TREND = f"""
    WITH used AS (
        SELECT DISTINCT catalog_name, schema_name, table_name, {utc_day('create_time')} AS used_on, lower(usr) AS usr
        FROM ({events(None, DEFAULT_AS_OF)}) WHERE usr IS NOT NULL),
    days AS (SELECT {TODAY} - unnest(range(90))::INT AS day)
    SELECT catalog_name, schema_name, table_name, day, count(DISTINCT usr) FILTER (WHERE used_on > day - 7),
           count(DISTINCT usr) FILTER (WHERE used_on > day - 30), count(DISTINCT usr)
    FROM days JOIN used ON used_on <= day AND used_on > day - 90
    GROUP BY ALL"""
