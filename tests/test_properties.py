"""Properties of the models on the sf0.01 tables: keys, percentile bounds, counts, partitioning."""

import math
import os

import pytest
from pyspark.sql import functions as F

from helpers import duck, rows_of_spark
from querylens import jobs
from querylens.schemas import DAILY_PERFORMANCE_KEY, TK, USER_ACCESS_KEY

KEYED = {
    "table_usage_backfill": TK,
    "table_usage_refresh": TK,
    "user_access_backfill": USER_ACCESS_KEY,
    "user_access_refresh": USER_ACCESS_KEY,
    "daily_performance_backfill": DAILY_PERFORMANCE_KEY,
    "login_identity": ("user_email",),
    "priority_tiers": TK,
    "context_recommendation": TK,
    "team_top_tables": ("cost_center",) + TK,
    "migration_order": TK,
}


@pytest.mark.parametrize("name", sorted(KEYED))
def test_keys_are_unique(spark, sf_dir, name):
    df = getattr(jobs, name)(spark, sf_dir)
    keys = list(KEYED[name])
    # null-safe: group on the key columns, NULL being one value
    assert df.groupBy(*keys).count().where(F.col("count") > 1).count() == 0


def test_enrichment_keeps_row_count(spark, sf_dir):
    from querylens.plans import access
    from querylens.config import DEFAULT_AS_OF, window_start
    from querylens.sources.tables import Inputs

    inp = Inputs.from_dir(spark, sf_dir)
    rollup = access.login_activity(inp.query_log, inp.table_accesses, window_start(DEFAULT_AS_OF, 180), DEFAULT_AS_OF)
    assert jobs.user_access_backfill(spark, sf_dir).count() == rollup.count()


def test_performance_orderings_and_counts(spark, sf_dir):
    perf = jobs.daily_performance_backfill(spark, sf_dir)
    bad = perf.where(
        (F.col("p50_wall_ms") > F.col("p95_wall_ms"))
        | (F.col("p95_wall_ms") > F.col("p99_wall_ms"))
        | (F.col("p99_wall_ms") > F.col("max_wall_ms"))
        | (F.col("p50_mem_bytes") > F.col("p95_mem_bytes"))
        | (F.col("p99_mem_bytes") > F.col("max_mem_bytes"))
        | (F.col("successful_count") + F.col("failed_count") > F.col("query_count"))
        | (F.col("queries_queued_over_10s") > F.col("queries_queued_over_1s"))
    )
    assert bad.count() == 0


def _within_bound(values, q, got):
    """``got`` is one of the values at a rank within max(1, 1% of n) of ceil(q * n)."""
    if not values:
        return got is None
    n = len(values)
    target = math.ceil(q * n)
    slack = max(1, 0.01 * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == got]
    return any(abs(r - target) <= slack for r in ranks)


def test_percentiles_respect_the_rank_bound(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    perf = jobs.daily_performance_backfill(spark, data_dir)
    got = {
        (str(r.date), r.user_email, r.source, r.resource_group_id): r
        for r in perf.collect()
    }
    con = duck(data_dir)
    groups = con.execute("""
        SELECT CAST(timezone('UTC', create_time) AS DATE) AS d, lower(usr), coalesce(source, '<unknown>'),
               coalesce(resource_group_id, '(unassigned)'),
               list(wall_time_ms) FILTER (WHERE wall_time_ms IS NOT NULL),
               list(peak_user_memory_bytes) FILTER (WHERE peak_user_memory_bytes IS NOT NULL),
               list(queued_time_ms) FILTER (WHERE queued_time_ms IS NOT NULL)
        FROM (SELECT DISTINCT * FROM query_log WHERE usr IS NOT NULL
              AND create_time >= TIMESTAMPTZ '2024-01-03 12:00:00+00'
              AND create_time <= TIMESTAMPTZ '2024-07-01 12:00:00+00')
        GROUP BY ALL""").fetchall()
    assert len(groups) == len(got)
    for d, u, s, g, walls, mems, queues in groups:
        r = got[(str(d), u, s, g)]
        for q, v in ((0.5, r.p50_wall_ms), (0.95, r.p95_wall_ms), (0.99, r.p99_wall_ms)):
            assert _within_bound(walls or [], q, v)
        for q, v in ((0.5, r.p50_mem_bytes), (0.95, r.p95_mem_bytes), (0.99, r.p99_mem_bytes)):
            assert _within_bound(mems or [], q, v)
        assert _within_bound(queues or [], 0.95, r.p95_queued_ms)


def test_results_do_not_depend_on_partitioning(spark, sf_dir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = rows_of_spark(jobs.migration_order(spark, sf_dir))
        b = rows_of_spark(jobs.context_recommendation(spark, sf_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == rows_of_spark(jobs.migration_order(spark, sf_dir))
    assert b == rows_of_spark(jobs.context_recommendation(spark, sf_dir))
