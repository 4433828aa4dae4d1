"""Scans of the query log and table accesses, and their join into access events.

Filters are written on raw columns with literal bounds so Catalyst pushes them
into the Parquet scan (``PushedFilters``) and prunes every unused column.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylens.config import DEFAULT_CONFIG, Config, as_utc
from querylens.functions.columns import like_any, ts_lit, utc_date
from querylens.schemas import TK

LOG_EVENT_COLUMNS = ("query_id", "create_time", "usr", "source", "query_state")
ACCESS_COLUMNS = ("query_id",) + TK + ("is_output", "physical_bytes", "physical_rows")


def one_row_per_query(log: DataFrame) -> DataFrame:
    """Collapse re-delivered log rows: rows sharing a query_id are identical copies.

    Copies are whole-row equal, so a hash ``distinct`` over the projected
    columns is exact (``dropDuplicates`` would plan a sort-based ``first``).
    Partitioning by query_id first satisfies the distinct and the later join on
    query_id with one exchange; a query has a handful of copies at most, so no
    partition is hot.
    """
    return log.repartition("query_id").distinct()


def created_between(
    log: DataFrame,
    start: datetime | None,
    end: datetime | None,
    *,
    start_inclusive: bool = True,
    end_inclusive: bool = True,
) -> DataFrame:
    """Keep queries whose create_time lies in the given range (either side optional)."""
    cond: Column | None = None
    if start is not None:
        lo = F.col("create_time") >= ts_lit(start) if start_inclusive else F.col("create_time") > ts_lit(start)
        cond = lo
    if end is not None:
        hi = F.col("create_time") <= ts_lit(end) if end_inclusive else F.col("create_time") < ts_lit(end)
        cond = hi if cond is None else cond & hi
    return log if cond is None else log.where(cond)


def finished(log: DataFrame) -> DataFrame:
    return log.where(F.col("query_state") == F.lit("FINISHED"))


def user_table_accesses(accesses: DataFrame, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Drop accesses to engine catalogs, metadata schemas, temporary and build tables.

    LIKE patterns are case-sensitive and '_' matches any one character, so
    ``tmp_%`` also drops ``tmplx`` and keeps ``TMP_X``. A NULL key part drops the row.
    """
    cat, sch, tbl = (F.col(c) for c in TK)
    keep = (
        cat.isNotNull()
        & sch.isNotNull()
        & tbl.isNotNull()
        & ~cat.isin(*cfg.excluded_catalogs)
        & (sch != F.lit(cfg.excluded_schema))
        & ~like_any(tbl, cfg.excluded_table_patterns)
    )
    return accesses.where(keep)


def accesses_in_id_range(log: DataFrame, accesses: DataFrame) -> DataFrame:
    """The accesses whose query_id lies between the least and the greatest one of ``log``.

    A join on query_id implies this range, so no match is lost. Ids start with
    the creation time, so for a slice of a few days the range lets the scan of
    the accesses, the largest input, skip most files.
    """
    low, high = log.agg(F.min("query_id"), F.max("query_id")).first()
    if low is None:
        return accesses.limit(0)
    return accesses.where(F.col("query_id").between(low, high))


def access_events(log: DataFrame, accesses: DataFrame) -> DataFrame:
    """One row per access row whose query is in the log (inner join on query_id).

    The log side is collapsed to one row per query first; repeated access rows
    stay repeated. Both sides are hash-partitioned on query_id, so the dedup's
    exchange is reused by the join; AQE turns it into a broadcast join when the
    filtered log turns out small (as in a 7-day delta).
    """
    q = one_row_per_query(log.select(*LOG_EVENT_COLUMNS))
    a = accesses.select(*ACCESS_COLUMNS)
    return a.join(q, "query_id", "inner").select(
        "query_id", "create_time", "usr", "source", "query_state", *TK, "is_output", "physical_bytes", "physical_rows"
    )


def user_events(
    log: DataFrame,
    accesses: DataFrame,
    start: datetime | None,
    end: datetime | None,
    cfg: Config = DEFAULT_CONFIG,
    *,
    start_inclusive: bool = True,
    end_inclusive: bool = True,
) -> DataFrame:
    """Access events of FINISHED queries created in the range, on user tables only.

    With a start, accesses outside of the range's query ids are left out before the join.
    """
    window = created_between(
        finished(log.select(*LOG_EVENT_COLUMNS)),
        start,
        end,
        start_inclusive=start_inclusive,
        end_inclusive=end_inclusive,
    )
    if start is not None:
        accesses = accesses_in_id_range(window, accesses)
    return access_events(window, user_table_accesses(accesses, cfg))


def with_event_date(df: DataFrame) -> DataFrame:
    """Add ``event_date``, the UTC day of ``create_time``, to partition stored activity by."""
    return df.withColumn("event_date", utc_date(F.col("create_time")))


def slice_by_time(
    dated: DataFrame,
    start: datetime | None,
    end: datetime | None,
    *,
    start_inclusive: bool = True,
    end_inclusive: bool = True,
) -> DataFrame:
    """Rows of date-partitioned activity created in the range.

    The extra predicate on ``event_date`` lets Spark prune the stored
    partitions outside the range before reading any file.
    """
    out = dated
    if start is not None:
        out = out.where(F.col("event_date") >= F.lit(as_utc(start).date()))
    if end is not None:
        out = out.where(F.col("event_date") <= F.lit(as_utc(end).date()))
    return created_between(out, start, end, start_inclusive=start_inclusive, end_inclusive=end_inclusive)
