"""What queries cost and how they run together: per table, per pattern, per hour of the platform.

All of these count each query of the log once. A query's tables are a handful,
so sets of them are built per query; whatever is counted per table, pair,
pattern or day is aggregated before it is shuffled.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylens.config import DEFAULT_CONFIG, Config, window_start
from querylens.functions.columns import login, source_or_unknown, ts_lit, utc_date
from querylens.operators.activity import accesses_in_id_range, created_between, finished, one_row_per_query, user_table_accesses
from querylens.operators.ordered import rank_and_running_sum
from querylens.schemas import TK
from querylens.sources.store import cut_lineage

# The second table of a pair, in the order of the table key.
_JOINED = ("joined_catalog", "joined_schema", "joined_table")


def _queries(log: DataFrame, as_of: datetime, cfg: Config, *columns: str) -> DataFrame:
    """One row per query of the window ending at ``as_of``, with these columns."""
    return one_row_per_query(
        created_between(log.select("query_id", "create_time", *columns), window_start(as_of, cfg.backfill_days), as_of)
    )


def _recent_accesses(log: DataFrame, accesses: DataFrame, as_of: datetime, cfg: Config) -> DataFrame:
    """User-table accesses that the window's queries can have, by the range of their ids."""
    window = created_between(log, window_start(as_of, cfg.backfill_days), as_of)
    return user_table_accesses(accesses_in_id_range(window, accesses), cfg)


def _touched(log: DataFrame, accesses: DataFrame, as_of: datetime, cfg: Config) -> DataFrame:
    """One row per query and user table it reads or writes."""
    return one_row_per_query(_recent_accesses(log, accesses, as_of, cfg).select("query_id", *TK))


def _group(cfg: Config) -> Column:
    return F.coalesce("resource_group_id", F.lit(cfg.unassigned_resource_group)).alias("resource_group_id")


def table_query_performance(
    log: DataFrame, accesses: DataFrame, as_of: datetime, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Latency, failures and resource use of the queries that touch each table.

    A query counts once, and in full, for every table it touches. Percentiles
    are values of the table's queries, from mergeable sketches.
    """
    measures = ("cpu_time_ms", "wall_time_ms", "peak_user_memory_bytes", "queued_time_ms")
    rows = _touched(log, accesses, as_of, cfg).join(_queries(log, as_of, cfg, "query_state", *measures), "query_id")
    acc = cfg.percentile_accuracy
    per_table = rows.groupBy(*TK).agg(
        F.count("*").alias("query_count"),
        F.count_if(F.col("query_state") == "FAILED").alias("failed_count"),
        F.coalesce(F.sum("cpu_time_ms"), F.lit(0)).cast("long").alias("sum_cpu_ms"),
        F.percentile_approx("wall_time_ms", [0.5, 0.95, 0.99], acc).alias("wall"),
        F.percentile_approx("peak_user_memory_bytes", 0.95, acc).cast("long").alias("p95_mem_bytes"),
        F.percentile_approx("queued_time_ms", 0.95, acc).cast("long").alias("p95_queued_ms"),
    )
    return per_table.select(
        *TK,
        "query_count",
        "failed_count",
        (F.col("failed_count") / F.col("query_count")).alias("failure_rate"),
        "sum_cpu_ms",
        *(F.col("wall")[i].cast("long").alias(f"p{p}_wall_ms") for i, p in enumerate((50, 95, 99))),
        "p95_mem_bytes",
        "p95_queued_ms",
    )


def query_patterns(log: DataFrame, accesses: DataFrame, as_of: datetime, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """What the queries of one client over the same set of tables cost together, dearest first."""
    tables = _touched(log, accesses, as_of, cfg).select("query_id", F.concat_ws(".", *TK).alias("name"))
    sets = tables.groupBy("query_id").agg(F.sort_array(F.collect_set("name")).alias("tables"))
    measures = ("cpu_time_ms", "wall_time_ms", "total_bytes")
    rows = sets.join(_queries(log, as_of, cfg, "usr", "source", "query_state", *measures), "query_id")
    totals = {"sum_cpu_ms": "cpu_time_ms", "sum_wall_ms": "wall_time_ms", "sum_bytes_scanned": "total_bytes"}
    # per login first, so that the distinct logins of a frequent pattern are counted from few rows
    per_login = rows.groupBy(source_or_unknown(F.col("source"), cfg).alias("source"), "tables", login(F.col("usr")).alias("usr")).agg(
        F.count("*").alias("query_count"),
        F.count_if(F.col("query_state") == "FAILED").alias("failed_count"),
        *(F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in totals.items()),
        F.max("create_time").alias("last_seen_ts"),
    )
    patterns = cut_lineage(
        per_login.groupBy("source", "tables").agg(
            F.sum("query_count").alias("query_count"),
            F.sum("failed_count").alias("failed_count"),
            F.count("usr").alias("user_count"),
            *(F.sum(name).alias(name) for name in totals),
            F.max("last_seen_ts").alias("last_seen_ts"),
        )
    )
    all_cpu = patterns.agg(F.sum("sum_cpu_ms")).first()[0]
    share = F.col("sum_cpu_ms") / F.lit(all_cpu) if all_cpu else F.lit(None).cast("double")
    return patterns.select(
        "source", "tables", "query_count", "failed_count", "user_count", *totals, share.alias("cpu_share"), "last_seen_ts"
    ).orderBy(F.col("sum_cpu_ms").desc(), "source", "tables")


def tables_queried_together(
    log: DataFrame, accesses: DataFrame, tables: DataFrame, as_of: datetime, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Ordered pairs of ``tables`` that finished queries read together, to suggest joins.

    Queries over the same tables by the same login are counted together before
    their pairs are formed, so a scheduled query costs one row however often it ran.
    """
    reads = _recent_accesses(log, accesses, as_of, cfg).where(~F.col("is_output")).select("query_id", *TK)
    reads = one_row_per_query(reads.join(tables.select(*TK), list(TK), "left_semi"))
    sets = reads.groupBy("query_id").agg(F.sort_array(F.collect_set(F.struct(*TK))).alias("tables"))
    queries = _queries(finished(log), as_of, cfg, "usr").select("query_id", login(F.col("usr")).alias("usr"))
    sets = cut_lineage(sets.join(queries, "query_id").groupBy("tables", "usr").agg(F.count("*").alias("n")))

    readers = sets.select(F.explode("tables").alias("one"), "n").groupBy("one").agg(F.sum("n").alias("readers"))
    pairs = (
        sets.select("tables", "usr", "n", F.explode("tables").alias("one"))
        .select("one", "usr", "n", F.explode(F.filter("tables", lambda t: t > F.col("one"))).alias("other"))
        .groupBy("one", "other", "usr")
        .agg(F.sum("n").alias("n"))
        .groupBy("one", "other")
        .agg(F.sum("n").alias("joint_queries"), F.count("usr").alias("joint_users"))
    )
    both = F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))
    return (
        pairs.select(F.inline(both), "joint_queries", "joint_users")
        .join(readers, "one")
        .select(
            *(F.col(f"one.{c}").alias(c) for c in TK),
            *(F.col(f"other.{c}").alias(name) for c, name in zip(TK, _JOINED)),
            "joint_queries",
            "joint_users",
            (F.col("joint_queries") / F.col("readers")).alias("share"),
        )
    )


def resource_group_daily_percentiles(log: DataFrame, as_of: datetime, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Exact latency and queueing percentiles per UTC day and resource group.

    The value at rank ceil(q * n) is found in running counts of equal values,
    so a large group is neither gathered nor sorted in one task.
    """
    wanted = {"p50_wall_ms": ("wall", 50), "p95_wall_ms": ("wall", 95), "p99_wall_ms": ("wall", 99), "p95_queued_ms": ("queued", 95)}
    key = F.struct(utc_date(F.col("create_time")).alias("date"), _group(cfg))
    measures = F.array(
        F.struct(F.lit("wall").alias("measure"), F.col("wall_time_ms").alias("value")),
        F.struct(F.lit("queued").alias("measure"), F.col("queued_time_ms").alias("value")),
    )
    rows = _queries(log, as_of, cfg, "resource_group_id", "wall_time_ms", "queued_time_ms")
    counts = cut_lineage(rows.select(key.alias("key"), F.inline(measures)).groupBy("key", "measure", "value").agg(F.count("*").alias("n")))
    running = rank_and_running_sum(
        counts.where("value IS NOT NULL").select(F.struct("key", "measure").alias("series"), "value", "n"),
        "series", [F.col("value")], "n", running_col="up_to", total_col="of",
    )

    def at_rank(measure: str, percent: int) -> Column:
        reached = F.col("up_to") * 100 >= F.col("of") * percent
        return F.min(F.when((F.col("series.measure") == measure) & reached, F.col("value")))

    found = running.groupBy(F.col("series.key").alias("key")).agg(*(at_rank(*w).alias(c) for c, w in wanted.items()))
    queries = counts.where("measure = 'wall'").groupBy("key").agg(F.sum("n").alias("query_count"))
    return queries.join(found, "key", "left").select("key.*", "query_count", *wanted)


def peak_concurrency(log: DataFrame, as_of: datetime, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The most queries open, and queued, at one instant per UTC day and resource group.

    A query is open from its creation until just before its end. Each day's
    starts and ends become steps of +1 and -1, whose running sum is the number
    of open queries; the sum is computed over ranges of time, not per group.
    """
    start = window_start(as_of, cfg.backfill_days)
    log = log.where((F.col("end_time") > ts_lit(start)) & (F.col("create_time") <= ts_lit(as_of)))
    rows = one_row_per_query(log.select("query_id", "create_time", "end_time", "queued_time_ms", "resource_group_id"))
    waited = F.col("create_time") + F.make_dt_interval(secs=F.coalesce("queued_time_ms", F.lit(0)) / F.lit(1000).cast("decimal(18,6)"))
    spans = rows.select(
        _group(cfg),
        F.greatest("create_time", ts_lit(start)).alias("since"),
        F.inline(
            F.array(
                F.struct(F.lit("open").alias("state"), F.col("end_time").alias("until")),
                F.struct(F.lit("queued").alias("state"), F.least("end_time", waited).alias("until")),
            )
        ),
    ).where("since < until")
    last = F.least(F.col("until") - F.expr("INTERVAL 0.000001 SECOND"), ts_lit(as_of))
    days = spans.withColumn("date", F.explode(F.sequence(utc_date(F.col("since")), utc_date(last))))
    midnight, next_midnight = (F.timestamp_seconds((F.unix_date("date") + k).cast("long") * 86400) for k in (0, 1))
    steps = days.select(
        F.struct("date", "resource_group_id", "state").alias("series"),
        F.inline(
            F.array(
                F.struct(F.greatest("since", midnight).alias("at"), F.lit(1).alias("step")),
                F.struct(F.col("until").alias("at"), F.lit(-1).alias("step")),
            )
        ),
        next_midnight.alias("next"),
    ).where((F.col("at") < F.col("next")) & (F.col("at") <= ts_lit(as_of)))
    steps = steps.groupBy("series", "at").agg(F.sum("step").alias("step"))
    levels = rank_and_running_sum(steps, "series", [F.col("at")], "step", running_col="level")
    is_open = F.col("series.state") == "open"
    peak = levels.groupBy("series.date", "series.resource_group_id").agg(
        F.min(F.when(is_open, F.struct((-F.col("level")).alias("less"), "at"))).alias("peak"),
        F.max(F.when(~is_open, F.col("level"))).alias("queued"),
    )
    return peak.select(
        "date",
        "resource_group_id",
        (-F.col("peak.less")).alias("peak_open"),
        F.col("peak.at").alias("peak_open_at"),
        F.coalesce("queued", F.lit(0)).cast("long").alias("peak_queued"),
    )
