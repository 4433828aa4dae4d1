"""Activity rollups per table and per (table, login, client).

Counts follow one rule everywhere: a query counts once per group (distinct
query_id); read and write counts are access rows (repeats count, a NULL
``is_output`` is neither); byte and row sums treat NULL as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylens.config import DEFAULT_CONFIG, Config
from querylens.functions.columns import login, source_or_unknown, utc_date
from querylens.schemas import TK

TABLE_ROLLUP_COLUMNS = TK + (
    "first_accessed",
    "last_accessed",
    "total_query_count",
    "unique_users",
    "write_count",
    "read_count",
    "total_bytes_scanned",
    "total_rows_scanned",
)

LOGIN_ROLLUP_COLUMNS = TK + (
    "user_email",
    "source",
    "first_accessed",
    "last_accessed",
    "last_accessed_ts",
    "query_count",
    "write_count",
    "read_count",
    "bytes_scanned",
    "rows_scanned",
)


def _access_measures() -> list[Column]:
    return [
        F.count_if(F.col("is_output")).alias("write_count"),
        F.count_if(~F.col("is_output")).alias("read_count"),
        F.sum(F.coalesce(F.col("physical_bytes"), F.lit(0))).alias("bytes_scanned"),
        F.sum(F.coalesce(F.col("physical_rows"), F.lit(0))).alias("rows_scanned"),
    ]


def fine_rollup(events: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Activity per (table, login as typed, client): the compact intermediate of both models.

    Every event-level measure is additive over this grain, and each query has
    exactly one login and client, so per-table and per-(login, client) rollups
    both derive from it exactly: distinct queries of a coarser group are the
    sum of its fine groups' distinct queries. Building both models from one
    fine rollup scans and joins the events once.
    """
    keyed = events.select(
        *TK,
        F.col("usr"),
        source_or_unknown(F.col("source"), cfg).alias("source"),
        "query_id",
        "create_time",
        "is_output",
        "physical_bytes",
        "physical_rows",
    )
    return keyed.groupBy(*TK, "usr", "source").agg(
        F.min("create_time").alias("first_ts"),
        F.max("create_time").alias("last_ts"),
        F.count_distinct("query_id").cast("long").alias("query_count"),
        *_access_measures(),
    )


def table_rollup_from_fine(fine: DataFrame, *, fold_login_case: bool = False) -> DataFrame:
    """Per-table activity from the fine rollup; users are logins as typed unless folded."""
    user = F.lower("usr") if fold_login_case else F.col("usr")
    return fine.groupBy(*TK).agg(
        utc_date(F.min("first_ts")).alias("first_accessed"),
        utc_date(F.max("last_ts")).alias("last_accessed"),
        F.sum("query_count").cast("long").alias("total_query_count"),
        F.count_distinct(user).cast("long").alias("unique_users"),
        F.sum("write_count").cast("long").alias("write_count"),
        F.sum("read_count").cast("long").alias("read_count"),
        F.sum("bytes_scanned").cast("long").alias("total_bytes_scanned"),
        F.sum("rows_scanned").cast("long").alias("total_rows_scanned"),
    )


def login_rollup_from_fine(fine: DataFrame) -> DataFrame:
    """Per (table, lower-cased login, client) activity from the fine rollup."""
    agg = fine.groupBy(*TK, login(F.col("usr")).alias("user_email"), "source").agg(
        F.min("first_ts").alias("_first"),
        F.max("last_ts").alias("last_accessed_ts"),
        F.sum("query_count").cast("long").alias("query_count"),
        F.sum("write_count").cast("long").alias("write_count"),
        F.sum("read_count").cast("long").alias("read_count"),
        F.sum("bytes_scanned").cast("long").alias("bytes_scanned"),
        F.sum("rows_scanned").cast("long").alias("rows_scanned"),
    )
    return agg.select(
        *TK,
        "user_email",
        "source",
        utc_date(F.col("_first")).alias("first_accessed"),
        utc_date(F.col("last_accessed_ts")).alias("last_accessed"),
        "last_accessed_ts",
        "query_count",
        "write_count",
        "read_count",
        "bytes_scanned",
        "rows_scanned",
    )


def table_rollup(events: DataFrame, *, fold_login_case: bool = False) -> DataFrame:
    """Per-table activity from access events, through the fine rollup.

    Two exact distinct counts (queries and users) on the events would make
    Spark ``Expand`` every row once per distinct column; the fine rollup needs
    one, and both steps aggregate map-side, so a hot table costs one row per
    task on each shuffle.
    """
    return table_rollup_from_fine(fine_rollup(events), fold_login_case=fold_login_case)


def login_table_rollup(events: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Per (table, lower-cased login, client) activity from access events.

    The distinct count is planned as a two-level aggregation keyed first by
    (group, query_id), which spreads a hot login over many tasks.
    """
    return login_rollup_from_fine(fine_rollup(events, cfg))
