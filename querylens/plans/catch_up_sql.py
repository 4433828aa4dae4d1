"""DuckDB SQL stating what the models hold after missed runs were caught up with, used to check the jobs."""

from datetime import datetime

from querylens.config import DEFAULT_AS_OF, DEFAULT_CONFIG, utc, window_start
from querylens.plans.expected_sql import IDENTITY_BLOCK, identity, login_rollup, performance, ts, utc_day


def _logged(first_run: datetime) -> str:
    """The log as the last run sees it, in place of the whole log."""
    start = window_start(first_run, DEFAULT_CONFIG.backfill_days)
    return f"""query_log AS (
        SELECT * FROM main.query_log
        WHERE create_time BETWEEN {ts(start)} AND {ts(DEFAULT_AS_OF)} AND end_time <= {ts(DEFAULT_AS_OF)})"""


USER_ACCESS_CATCH_UP = f"""
    WITH {_logged(utc(2024, 6, 1, 12))}
    SELECT r.*, {IDENTITY_BLOCK} FROM ({login_rollup(None, None)}) r
    LEFT JOIN ({identity()}) i ON i.user_email IS NOT DISTINCT FROM r.user_email"""

BEFORE_GAP = utc(2024, 6, 18, 12)

DAILY_PERFORMANCE_CATCH_UP = f"""
    WITH {_logged(BEFORE_GAP)},
    gained AS (
        SELECT DISTINCT {utc_day('create_time')} AS date FROM query_log
        WHERE usr IS NOT NULL AND greatest(create_time, end_time) > {ts(BEFORE_GAP)})
    SELECT r.*, CASE WHEN date IN (SELECT date FROM gained) THEN {ts(DEFAULT_AS_OF)} ELSE {ts(BEFORE_GAP)} END
    FROM ({performance(BEFORE_GAP, DEFAULT_AS_OF, all_time=True)}) r"""
