"""Reports over the stored models: priorities, consumers, teams, cost and cleanup.

Reports read the usage model (one row per table) and the access model (one
row per table, login and client). Grouped top-k selections filter directly on
``row_number`` so Spark plans a ``WindowGroupLimit`` that keeps only the top
rows of each group before the shuffle; the global priority rank orders only
the top ``tier2_rank`` tables (a distributed ``TakeOrderedAndProject``) and
broadcasts that bounded list back, so no window ever sees the whole table list.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querylens.config import DEFAULT_CONFIG, Config, day_of, window_start
from querylens.functions.columns import days_between, integer_ratio, priority_parts, ratio_rounded_half_up, utc_date
from querylens.operators.activity import LOG_EVENT_COLUMNS, created_between, finished, one_row_per_query
from querylens.operators.catalog import latest_model_metadata, snapshot_table_inventory
from querylens.operators.grouping import asc, desc, first_in_group
from querylens.operators.ordered import rank_and_running_sum
from querylens.schemas import TK


def rankable(usage: DataFrame) -> DataFrame:
    """Tables in use (active or low_usage) that still exist."""
    return usage.where(F.col("usage_status").isin("active", "low_usage") & F.col("table_exists"))


def _score_parts(queries: str, users: str, idle: Column) -> tuple[Column, Column, Column]:
    num, den = priority_parts(F.col(queries), F.col(users), idle)
    return num, den, num / den


def tier(rank: Column, cfg: Config) -> Column:
    t1, t2, t3 = cfg.tier_labels
    return F.when(rank <= cfg.tier1_rank, F.lit(t1)).when(rank <= cfg.tier2_rank, F.lit(t2)).otherwise(F.lit(t3))


def _tk_order() -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in TK]


def priority_tiers(usage: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Rank rankable tables by queries * users / max(idle days, 1) and assign context tiers.

    The score is shown rounded half-up to 2 places; the rank uses the exact
    ratio, ties broken by the table key.
    """
    num, den, s = _score_parts("total_query_count", "unique_users", F.col("days_since_last_access"))
    scored = rankable(usage).withColumns({"_s": s, "priority_score": ratio_rounded_half_up(num, den, 2)})
    order = [F.col("_s").desc(), *_tk_order()]
    top = (
        scored.select(*TK, "_s")
        .orderBy(*order)
        .limit(cfg.tier2_rank)
        .withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
        .select(*TK, "_rank")
    )
    ranked = scored.join(F.broadcast(top), list(TK), "left")
    return ranked.select(
        *TK,
        "total_query_count",
        "unique_users",
        "read_count",
        "write_count",
        "days_since_last_access",
        "usage_status",
        "is_dbt_model",
        "dbt_owner",
        "dbt_path",
        "priority_score",
        tier(F.col("_rank"), cfg).alias("ai_context_tier"),
    ).orderBy(F.col("priority_score").desc(), *_tk_order())


def words_of_name(name: Column) -> Column:
    """The words of a name in lower case: its longest runs of letters and digits of any script."""
    return F.transform(F.filter(F.split(name, r"[^\p{L}\p{Nd}]+"), lambda w: w != ""), F.lower)


def context_keywords(usage: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """One row per word and usable table that has it in its schema, name or tags, so that questions find their tables.

    A word weighs ln(tables / tables that have it): rare words say more.
    ``usage`` is a stored model; it is read twice.
    """
    tables = priority_tiers(usage, cfg).select(*TK, "ai_context_tier").join(usage.select(*TK, "dbt_tags"), list(TK))
    tags = F.array_join(F.coalesce("dbt_tags", F.array().cast("array<string>")), " ")
    words = tables.withColumns(
        {"in_name": words_of_name(F.col("table_name")), "others": words_of_name(F.concat_ws(" ", "schema_name", tags))}
    ).select(*TK, "ai_context_tier", "in_name", F.explode(F.array_union("in_name", "others")).alias("keyword"))
    having = words.groupBy("keyword").agg(F.count("*").alias("tables"))
    return words.join(having, "keyword").select(
        "keyword",
        *TK,
        "ai_context_tier",
        F.array_contains("in_name", F.col("keyword")).alias("in_table_name"),
        F.log(F.lit(float(rankable(usage).count())) / F.col("tables")).alias("weight"),
    )


def active_priority(usage: DataFrame) -> DataFrame:
    """Active tables (existing or not) scored with integer division, highest first."""
    num, den, _ = _score_parts("total_query_count", "unique_users", F.col("days_since_last_access"))
    return (
        usage.where(F.col("usage_status") == F.lit("active"))
        .select(
            *TK,
            "total_query_count",
            "unique_users",
            "days_since_last_access",
            "usage_status",
            "dbt_owner",
            integer_ratio(num, den).alias("priority_score"),
        )
        .orderBy(F.col("priority_score").desc(), *_tk_order())
    )


def most_queried(usage: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """The k most-queried active tables (existence not checked)."""
    return (
        usage.where(F.col("usage_status") == F.lit("active"))
        .select(*TK, "total_query_count", "unique_users")
        .orderBy(F.col("total_query_count").desc(), *_tk_order())
        .limit(cfg.most_queried_k)
    )


def humans(access: DataFrame) -> DataFrame:
    return access.where(F.col("user_type") == F.lit("human"))


def top_consumers(access: DataFrame, n: int | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Each table's n heaviest human (login, client) rows by query count."""
    n = cfg.top_users_per_table if n is None else n
    w = Window.partitionBy(*TK).orderBy(
        F.col("query_count").desc(), F.col("user_email").asc_nulls_last(), F.col("source").asc_nulls_last()
    )
    ranked = humans(access).withColumn("consumer_rank", F.row_number().over(w)).where(F.col("consumer_rank") <= n)
    return ranked.select(
        *TK, "consumer_rank", "user_email", "source", "query_count", "employee_name", "cost_center"
    )


def top_people(access: DataFrame, n: int | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Each table's n heaviest human logins, their queries summed over all clients."""
    n = cfg.top_users_per_table if n is None else n
    per_login = (
        humans(access)
        .groupBy(*TK, "user_email")
        .agg(
            F.sum("query_count").alias("query_count"),
            F.any_value("employee_name").alias("employee_name"),
            F.any_value("cost_center").alias("cost_center"),
        )
    )
    w = Window.partitionBy(*TK).orderBy(F.col("query_count").desc(), F.col("user_email").asc_nulls_last())
    ranked = per_login.withColumn("consumer_rank", F.row_number().over(w)).where(F.col("consumer_rank") <= n)
    return ranked.select(*TK, "consumer_rank", "user_email", "query_count", "employee_name", "cost_center")


def consumer_summary(top: DataFrame) -> DataFrame:
    """Per table: names of the top rows in rank order, and their distinct teams.

    NULL names and teams are kept: the values are collected inside structs,
    which ``collect_list`` never drops, then unpacked. Teams sort ascending with
    NULL last. Each group holds at most n rows.
    """
    agg = top.groupBy(*TK).agg(
        F.array_sort(F.collect_list(F.struct("consumer_rank", "employee_name", "cost_center"))).alias("_top")
    )
    return agg.select(
        *TK,
        F.transform("_top", lambda x: x["employee_name"]).alias("top_users"),
        F.array_sort(F.array_distinct(F.transform("_top", lambda x: x["cost_center"]))).alias("teams"),
    )


def source_breakdown(access: DataFrame) -> DataFrame:
    """Queries per table and client over all user types."""
    return access.groupBy(*TK, "source").agg(F.sum("query_count").cast("long").alias("queries"))


def primary_source(access: DataFrame) -> DataFrame:
    """Per table, the client with most queries (ties to the smallest name) and its count."""
    picked = first_in_group(
        source_breakdown(access), list(TK), [desc("queries"), asc("source")], ["source", "queries"]
    )
    return picked.select(*TK, F.col("source").alias("primary_source"), "queries")


def context_recommendation(
    usage: DataFrame, access: DataFrame, cfg: Config = DEFAULT_CONFIG, *, per_person: bool = False
) -> DataFrame:
    """Rankable tables with score (1 place), top human users, their teams and main client.

    ``per_person`` sums each login's queries over all clients before picking the
    top users, so one person appears at most once.
    """
    num, den, _ = _score_parts("total_query_count", "unique_users", F.col("days_since_last_access"))
    ranked = rankable(usage).select(
        *TK,
        ratio_rounded_half_up(num, den, 1).alias("priority_score"),
        "total_query_count",
        "unique_users",
        "read_count",
        "write_count",
        "days_since_last_access",
        "is_dbt_model",
        "dbt_owner",
        "dbt_path",
    )
    top = top_people(access, cfg=cfg) if per_person else top_consumers(access, cfg=cfg)
    users = consumer_summary(top)
    main = primary_source(access).select(*TK, "primary_source")
    joined = ranked.join(users, list(TK), "left").join(main, list(TK), "left")
    return joined.select(
        *TK,
        "priority_score",
        "total_query_count",
        "unique_users",
        "read_count",
        "write_count",
        "days_since_last_access",
        "top_users",
        "teams",
        "primary_source",
        "is_dbt_model",
        "dbt_owner",
        "dbt_path",
    ).orderBy(F.col("priority_score").desc(), *_tk_order())


CLEANUP_COLUMNS = (
    *TK,
    "usage_status",
    "days_since_last_access",
    "last_accessed",
    "total_query_count",
    "unique_users",
    "is_dbt_model",
    "dbt_owner",
    "dbt_path",
    "table_exists",
    "removed_at",
)


def cleanup_candidates(usage: DataFrame) -> DataFrame:
    """Existing tables idle for over 90 days (stale or unused), longest idle first."""
    dormant = usage.where(F.col("usage_status").isin("stale", "unused") & F.col("table_exists"))
    return dormant.select(*CLEANUP_COLUMNS).orderBy(F.col("days_since_last_access").desc(), *_tk_order())


def never_queried_tables(
    usage: DataFrame, inventory: DataFrame, metadata: DataFrame, day: date, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Monitored tables listed on ``day`` that have no usage row, ignoring case."""
    listed = snapshot_table_inventory(inventory, day, cfg).where(F.col("catalog_name").isin(*cfg.monitored_catalogs))
    used = usage.select(*[F.lower(c).alias(c) for c in TK])
    missing = listed.join(used, list(TK), "left_anti")
    meta = latest_model_metadata(metadata).select(
        F.col("database_name").alias("catalog_name"),
        "schema_name",
        F.col("alias").alias("table_name"),
        "unique_id",
        "owner",
        "path",
    )
    withmeta = missing.join(meta, list(TK), "left")
    return withmeta.select(
        *TK,
        F.lit("never_queried").alias("usage_status"),
        F.lit(None).cast("long").alias("days_since_last_access"),
        F.lit(None).cast("date").alias("last_accessed"),
        F.lit(0).cast("long").alias("total_query_count"),
        F.lit(0).cast("long").alias("unique_users"),
        F.col("unique_id").isNotNull().alias("is_dbt_model"),
        F.col("owner").alias("dbt_owner"),
        F.col("path").alias("dbt_path"),
        F.lit(True).alias("table_exists"),
        F.lit(None).cast("date").alias("removed_at"),
    )


def cleanup_candidates_with_never_queried(
    usage: DataFrame, inventory: DataFrame, metadata: DataFrame, day: date, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Cleanup candidates plus listed tables never queried in the usage window."""
    extra = never_queried_tables(usage, inventory, metadata, day, cfg)
    dormant = usage.where(F.col("usage_status").isin("stale", "unused") & F.col("table_exists"))
    return (
        dormant.select(*CLEANUP_COLUMNS)
        .unionByName(extra)
        .orderBy(F.col("days_since_last_access").desc_nulls_first(), *_tk_order())
    )


def cleanup_summary(usage: DataFrame) -> DataFrame:
    return cleanup_candidates(usage).select(*TK, "days_since_last_access", "dbt_owner")


def team_rollup(access: DataFrame) -> DataFrame:
    """Per team and table: human queries, distinct logins and last access."""
    team_rows = humans(access).where(F.col("cost_center").isNotNull())
    return team_rows.groupBy("cost_center", *TK).agg(
        F.sum("query_count").cast("long").alias("total_queries"),
        F.count_distinct("user_email").cast("long").alias("team_members_querying"),
        F.max("last_accessed").alias("last_team_access"),
    )


def team_top_tables(access: DataFrame, n: int | None = None, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Each team's n most-queried tables, ordered by team then rank."""
    n = cfg.top_tables_per_team if n is None else n
    w = Window.partitionBy("cost_center").orderBy(F.col("total_queries").desc(), *_tk_order())
    ranked = team_rollup(access).withColumn("rank_within_team", F.row_number().over(w))
    return ranked.where(F.col("rank_within_team") <= n).orderBy("cost_center", "rank_within_team")


def team_totals(access: DataFrame) -> DataFrame:
    """Human queries per team and table; activity with no known team is its own group."""
    return (
        humans(access)
        .groupBy("cost_center", *TK)
        .agg(F.sum("query_count").cast("long").alias("queries"))
        .orderBy(F.col("queries").desc(), F.col("cost_center").asc_nulls_last(), *_tk_order())
    )


def _with_share(df: DataFrame, column: str, name: str) -> DataFrame:
    """Add ``column / sum(column)`` as a double; NULL when the total is 0.

    The grand total is one scalar computed by a separate aggregation and put
    back as a literal, so no window gathers the rows into one task.
    """
    total = df.agg(F.sum(column).alias("t")).first()["t"]
    if not total:
        return df.withColumn(name, F.lit(None).cast("double"))
    return df.withColumn(name, F.col(column).cast("double") / F.lit(float(total)))


def cost_by_team(access: DataFrame) -> DataFrame:
    """Scanned bytes, rows and queries per team (NULL team included) and share of all bytes."""
    per_team = access.groupBy("cost_center").agg(
        F.sum("bytes_scanned").cast("long").alias("bytes_scanned"),
        F.sum("rows_scanned").cast("long").alias("rows_scanned"),
        F.sum("query_count").cast("long").alias("query_count"),
    )
    return _with_share(per_team, "bytes_scanned", "bytes_share")


def cost_by_login(access: DataFrame) -> DataFrame:
    """Scanned bytes, rows and queries per login with its user type and share of all bytes."""
    per_login = access.groupBy("user_email").agg(
        F.any_value("user_type").alias("user_type"),
        F.sum("bytes_scanned").cast("long").alias("bytes_scanned"),
        F.sum("rows_scanned").cast("long").alias("rows_scanned"),
        F.sum("query_count").cast("long").alias("query_count"),
    )
    return _with_share(per_login, "bytes_scanned", "bytes_share")


def team_context_tiers(usage: DataFrame, access: DataFrame, today: date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Score and tier each team's rankable tables from the team's own activity."""
    teams = team_rollup(access).join(rankable(usage).select(*TK), list(TK), "left_semi")
    idle = days_between(F.col("last_team_access"), F.lit(today))
    num, den, s = _score_parts("total_queries", "team_members_querying", idle)
    # the rank spans all of a team's tables, so it is computed over range partitions
    ranked = rank_and_running_sum(
        teams.withColumn("_s", s),
        "cost_center",
        [F.col("_s").desc(), *_tk_order()],
        "total_queries",
        rank_col="team_rank",
        running_col="_running",
    )
    return ranked.select(
        "cost_center",
        *TK,
        "total_queries",
        "team_members_querying",
        "last_team_access",
        ratio_rounded_half_up(num, den, 2).alias("team_score"),
        "team_rank",
        tier(F.col("team_rank"), cfg).alias("context_tier"),
    )


def owning_team(access: DataFrame) -> DataFrame:
    """Per table, the team with most queries (ties to the smallest name) and its share."""
    agg = team_rollup(access).groupBy(*TK).agg(
        F.min(F.struct((-F.col("total_queries")).alias("q"), F.col("cost_center").alias("c"))).alias("_top"),
        F.sum("total_queries").cast("long").alias("table_queries"),
    )
    return agg.select(
        *TK,
        F.col("_top.c").alias("owning_team"),
        (-F.col("_top.q")).cast("long").alias("team_queries"),
        "table_queries",
        ((-F.col("_top.q")).cast("double") / F.col("table_queries").cast("double")).alias("share"),
    )


def migration_order(usage: DataFrame) -> DataFrame:
    """Existing tables per catalog by priority, with cumulative query count and share.

    The rank and running total are computed over range partitions of
    (catalog, score), so one catalog holding most tables is still spread over
    many tasks.
    """
    num, den, s = _score_parts("total_query_count", "unique_users", F.col("days_since_last_access"))
    existing = usage.where(F.col("table_exists")).select(
        *TK,
        "total_query_count",
        s.alias("_s"),
        ratio_rounded_half_up(num, den, 2).alias("priority_score"),
    )
    order = [F.col("_s").desc(), F.col("schema_name").asc_nulls_last(), F.col("table_name").asc_nulls_last()]
    ranked = rank_and_running_sum(
        existing,
        "catalog_name",
        order,
        "total_query_count",
        rank_col="catalog_rank",
        running_col="cumulative_queries",
        total_col="_catalog_total",
    )
    return ranked.select(
        *TK,
        "priority_score",
        "total_query_count",
        "catalog_rank",
        F.col("cumulative_queries").cast("long").alias("cumulative_queries"),
        (F.col("cumulative_queries").cast("double") / F.col("_catalog_total").cast("double")).alias(
            "cumulative_share"
        ),
    )


def dropped_tables(usage: DataFrame) -> DataFrame:
    """Monitored tables recorded as removed from the catalog, by removal date."""
    return (
        usage.where(F.col("removed_at").isNotNull())
        .select(*TK, "removed_at", "last_accessed", "days_since_last_access", "total_query_count", "dbt_owner")
        .orderBy("removed_at", *_tk_order())
    )


def newly_seen_tables(usage: DataFrame, since: date) -> DataFrame:
    """Tables whose first query in the window came after ``since``."""
    return usage.where(F.col("first_accessed") > F.lit(since)).select(
        *TK, "first_accessed", "total_query_count", "unique_users", "table_exists"
    )


def usage_status_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Tables whose freshness status changed between two states, or that are new."""
    prev = previous.select(*TK, F.col("usage_status").alias("previous_status"))
    joined = current.join(prev, list(TK), "left")
    changed = F.col("previous_status").isNull() | (F.col("previous_status") != F.col("usage_status"))
    return joined.where(changed).select(
        *TK, "previous_status", F.col("usage_status").alias("next_status"), "days_since_last_access"
    )


def capacity_report(performance: DataFrame) -> DataFrame:
    """Failure rate, queued share and CPU per day and resource group; percentiles never averaged."""
    agg = performance.groupBy("date", "resource_group_id").agg(
        F.sum("query_count").cast("long").alias("query_count"),
        F.sum("failed_count").cast("long").alias("failed_count"),
        F.sum("sum_cpu_ms").cast("long").alias("sum_cpu_ms"),
        F.sum("queries_queued_over_1s").cast("long").alias("queries_queued_over_1s"),
        F.max("max_queued_ms").alias("max_queued_ms"),
    )
    return agg.withColumns(
        {
            "failure_rate": F.col("failed_count").cast("double") / F.col("query_count").cast("double"),
            "queued_share": F.col("queries_queued_over_1s").cast("double") / F.col("query_count").cast("double"),
        }
    )


def dormant_logins(
    log: DataFrame,
    identity: DataFrame,
    as_of: datetime,
    idle_days: int = 30,
    cfg: Config = DEFAULT_CONFIG,
) -> DataFrame:
    """Logins active in the backfill window whose last finished query is over ``idle_days`` old.

    Candidates for revoking roles and aliases: people who left or changed team,
    retired service accounts. One row per non-NULL lower-cased login with its
    identity, queries in the window, last query time and idle days.
    """
    rows = one_row_per_query(
        created_between(
            finished(log.select(*LOG_EVENT_COLUMNS)), window_start(as_of, cfg.backfill_days), as_of
        )
    ).where(F.col("usr").isNotNull())
    per_login = rows.groupBy(F.lower("usr").alias("user_email")).agg(
        F.count(F.lit(1)).cast("long").alias("query_count"), F.max("create_time").alias("last_seen_ts")
    )
    idle = days_between(utc_date(F.col("last_seen_ts")), F.lit(day_of(as_of)))
    dormant = per_login.withColumn("days_since_last_query", idle).where(F.col("days_since_last_query") > idle_days)
    ident = identity.select("user_email", "user_type", "employee_name", "cost_center", "roles")
    return dormant.join(ident, "user_email", "left").select(
        "user_email",
        "user_type",
        "employee_name",
        "cost_center",
        "roles",
        "query_count",
        "last_seen_ts",
        "days_since_last_query",
    )
