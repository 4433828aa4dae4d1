"""Per-table usage model: which tables are used, how much, how recently, and by whom owned.

One row per table key (catalog, schema, table; exact case). The backfill rolls
up 180 days of finished queries. A refresh folds in a 7-day delta with a full
outer join so that dormant tables keep ageing, keeps the counters of tables
already stored (they are frozen at first storage; ``recompute`` rebuilds them
from the window instead), and re-derives freshness, existence, removal date and
ownership for every known table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.config import DEFAULT_CONFIG, Config, day_of, window_start
from querylens.functions.columns import days_between, ts_lit, usage_status, utc_date
from querylens.operators.activity import slice_by_time, user_events
from querylens.operators.catalog import latest_model_metadata, snapshot_table_inventory
from querylens.operators.rollups import TABLE_ROLLUP_COLUMNS, table_rollup
from querylens.schemas import TABLE_USAGE, TK
from querylens.sources.foreign import ACCESS_HISTORY_MAPPING, LogMapping, adapt_log

COUNTERS = (
    "total_query_count",
    "unique_users",
    "write_count",
    "read_count",
    "total_bytes_scanned",
    "total_rows_scanned",
)


def table_activity(
    log: DataFrame,
    accesses: DataFrame,
    start: datetime | None,
    end: datetime | None,
    cfg: Config = DEFAULT_CONFIG,
    *,
    fold_login_case: bool = False,
    end_inclusive: bool = True,
    events: DataFrame | None = None,
) -> DataFrame:
    """Per-table rollup of user-table activity of finished queries created in the range.

    ``events`` may be stored, date-partitioned user-table events (see
    ``with_event_date``); the range is then sliced from them instead of joining
    the log to the accesses again.
    """
    if events is not None:
        events = slice_by_time(events, start, end, end_inclusive=end_inclusive)
    else:
        events = user_events(log, accesses, start, end, cfg, end_inclusive=end_inclusive)
    return table_rollup(events, fold_login_case=fold_login_case).select(*TABLE_ROLLUP_COLUMNS)


def _describe(
    rows: DataFrame,
    inventory: DataFrame,
    metadata: DataFrame,
    as_of: datetime,
    cfg: Config,
) -> DataFrame:
    """Add idle days, status, existence and ownership to rows with ``last_accessed``.

    ``rows`` may carry ``_prior_removed_at`` (the stored removal date). Inventory
    and metadata have one row per lower-cased key, so both left joins keep the
    row count; AQE broadcasts them when their runtime size is small.
    """
    today = day_of(as_of)
    snapshot = snapshot_table_inventory(inventory, today, cfg).select(
        F.col("catalog_name").alias("_c"),
        F.col("schema_name").alias("_s"),
        F.col("table_name").alias("_t"),
        F.lit(True).alias("_listed"),
    )
    meta = latest_model_metadata(metadata).select(
        F.col("database_name").alias("_c"),
        F.col("schema_name").alias("_s"),
        F.col("alias").alias("_t"),
        F.col("unique_id").alias("dbt_unique_id"),
        F.col("materialization").alias("dbt_materialization"),
        F.col("owner").alias("dbt_owner"),
        F.col("tags").alias("dbt_tags"),
        F.col("path").alias("dbt_path"),
        F.col("package_name").alias("dbt_package"),
    )
    keyed = rows.withColumns(
        {"_c": F.lower("catalog_name"), "_s": F.lower("schema_name"), "_t": F.lower("table_name")}
    )
    joined = keyed.join(snapshot, ["_c", "_s", "_t"], "left").join(meta, ["_c", "_s", "_t"], "left")
    idle = days_between(F.col("last_accessed"), F.lit(today))
    exists = F.col("_listed").isNotNull()
    prior = F.col("_prior_removed_at") if "_prior_removed_at" in rows.columns else F.lit(None).cast("date")
    removed = F.when(~F.col("catalog_name").isin(*cfg.monitored_catalogs) | exists, F.lit(None).cast("date")).otherwise(
        F.coalesce(prior, F.lit(today))
    )
    return joined.select(
        *TK,
        "first_accessed",
        "last_accessed",
        *COUNTERS,
        idle.alias("days_since_last_access"),
        usage_status(idle, cfg).alias("usage_status"),
        exists.alias("table_exists"),
        removed.alias("removed_at"),
        F.col("dbt_unique_id").isNotNull().alias("is_dbt_model"),
        "dbt_unique_id",
        "dbt_materialization",
        "dbt_owner",
        "dbt_tags",
        "dbt_path",
        "dbt_package",
    )


def table_usage(
    log: DataFrame,
    accesses: DataFrame,
    inventory: DataFrame,
    metadata: DataFrame,
    as_of: datetime,
    cfg: Config = DEFAULT_CONFIG,
    *,
    fold_login_case: bool = False,
) -> DataFrame:
    """Backfill: 180-day usage per table with status, existence, removal date and ownership.

    ``fold_login_case`` counts logins differing only in case as one user.
    """
    activity = table_activity(
        log, accesses, window_start(as_of, cfg.backfill_days), as_of, cfg, fold_login_case=fold_login_case
    )
    return describe_usage(activity, inventory, metadata, as_of, cfg)


def describe_usage(
    activity: DataFrame, inventory: DataFrame, metadata: DataFrame, as_of: datetime, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """The usage model from a per-table activity rollup (one row per table)."""
    return _describe(activity, inventory, metadata, as_of, cfg).select(*TABLE_USAGE.fieldNames())


def _fold_delta(previous: DataFrame, delta: DataFrame) -> DataFrame:
    """Full outer join of stored state and delta on the exact key (key parts are never NULL).

    Matched rows widen the date range and keep the stored counters; new tables
    take the delta's; untouched stored tables keep everything.
    """
    p = previous.select(
        *TK,
        F.col("first_accessed").alias("_p_first"),
        F.col("last_accessed").alias("_p_last"),
        *[F.col(c).alias(f"_p_{c}") for c in COUNTERS],
        F.col("removed_at").alias("_prior_removed_at"),
        F.lit(True).alias("_in_p"),
    )
    d = delta.select(
        *TK,
        F.col("first_accessed").alias("_d_first"),
        F.col("last_accessed").alias("_d_last"),
        *[F.col(c).alias(f"_d_{c}") for c in COUNTERS],
    )
    j = p.join(d, list(TK), "full_outer")
    return j.select(
        *TK,
        F.least("_p_first", "_d_first").alias("first_accessed"),
        F.greatest("_p_last", "_d_last").alias("last_accessed"),
        *[F.when(F.col("_in_p"), F.col(f"_p_{c}")).otherwise(F.col(f"_d_{c}")).alias(c) for c in COUNTERS],
        "_prior_removed_at",
    )


def refresh_table_usage(
    previous: DataFrame,
    log: DataFrame,
    accesses: DataFrame,
    inventory: DataFrame,
    metadata: DataFrame,
    as_of: datetime,
    cfg: Config = DEFAULT_CONFIG,
    *,
    counters: str = "freeze",
    events: DataFrame | None = None,
) -> DataFrame:
    """Next usage state from the stored one and the last ``usage_lookback_days`` of activity.

    ``counters="freeze"`` keeps the stored counters of known tables;
    ``counters="recompute"`` takes them from the full backfill window at
    ``as_of`` for every table active in it, so overlapping deltas are never
    added twice. Every stored table is returned; none is deleted.
    """
    if counters not in ("freeze", "recompute"):
        raise ValueError("counters must be 'freeze' or 'recompute'")
    start = window_start(as_of, cfg.usage_lookback_days)
    delta = table_activity(log, accesses, start, as_of, cfg, events=events)
    folded = _fold_delta(previous, delta)
    if counters == "recompute":
        # ``events`` may cover the short window alone, so the long one is read from the log.
        window = table_activity(log, accesses, window_start(as_of, cfg.backfill_days), as_of, cfg).select(
            *TK, *[F.col(c).alias(f"_w_{c}") for c in COUNTERS], F.lit(True).alias("_in_w")
        )
        folded = folded.join(window, list(TK), "left").select(
            *TK,
            "first_accessed",
            "last_accessed",
            *[F.when(F.col("_in_w"), F.col(f"_w_{c}")).otherwise(F.col(c)).alias(c) for c in COUNTERS],
            "_prior_removed_at",
        )
    return _describe(folded, inventory, metadata, as_of, cfg).select(*TABLE_USAGE.fieldNames())


def mapped_table_usage(
    export: DataFrame, mapping: LogMapping, as_of: datetime, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Per-table usage from another platform's exported log, whose columns ``mapping`` names.

    Only objects of domain ``Table`` in the 180-day window count; users are the
    lower-cased exported logins.
    """
    rows = adapt_log(export, mapping).where(
        (F.col("object_domain") == F.lit("Table"))
        & (F.col("create_time") >= ts_lit(window_start(as_of, cfg.backfill_days)))
        & (F.col("create_time") <= ts_lit(as_of))
    ).withColumns(
        {
            "source": F.lit(None).cast("string"),
            "physical_bytes": F.lit(None).cast("long"),
            "physical_rows": F.lit(None).cast("long"),
        }
    )
    return table_rollup(rows).select(
        *TK, "first_accessed", "last_accessed", "total_query_count", "unique_users", "write_count", "read_count"
    )


def foreign_table_usage(history: DataFrame, as_of: datetime, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per-table usage from an access history with nested lists of the objects read and written."""
    return mapped_table_usage(history, ACCESS_HISTORY_MAPPING, as_of, cfg)


def table_usage_by_day(
    log: DataFrame, accesses: DataFrame, as_of: datetime, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Daily activity history per table over the backfill window.

    One row per (UTC day, table): distinct queries, distinct logins as typed,
    read and write rows, bytes and rows. Rolled up per (day, table, login)
    first, so both distinct counts come from one map-side aggregation.
    """
    events = user_events(log, accesses, window_start(as_of, cfg.backfill_days), as_of, cfg)
    per_user = events.groupBy(utc_date(F.col("create_time")).alias("date"), *TK, "usr").agg(
        F.count_distinct("query_id").alias("_queries"),
        F.count_if(F.col("is_output")).alias("_writes"),
        F.count_if(~F.col("is_output")).alias("_reads"),
        F.sum(F.coalesce(F.col("physical_bytes"), F.lit(0))).alias("_bytes"),
        F.sum(F.coalesce(F.col("physical_rows"), F.lit(0))).alias("_rows"),
    )
    return per_user.groupBy("date", *TK).agg(
        F.sum("_queries").cast("long").alias("query_count"),
        F.count("usr").cast("long").alias("unique_users"),
        F.sum("_reads").cast("long").alias("read_count"),
        F.sum("_writes").cast("long").alias("write_count"),
        F.sum("_bytes").cast("long").alias("bytes_scanned"),
        F.sum("_rows").cast("long").alias("rows_scanned"),
    )
