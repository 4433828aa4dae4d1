"""Joins that broadcast only what was counted and is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of an id or two: about 16 MB.
MOST_ROWS = 1_000_000


def if_small_broadcast(stored: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """``stored``, a materialized table of a few short columns, marked for broadcast if it has few rows.

    A larger one is joined by a shuffle.
    """
    return F.broadcast(stored) if stored.count() <= most_rows else stored


def join_counted(rows: DataFrame, counted: DataFrame, on: list[str], most_rows: int = MOST_ROWS) -> DataFrame:
    """Inner join of ``rows`` with ``counted``, which has one row for each key and, as ``n_rows``, how many of ``rows`` have it.

    At most ``most_rows`` keys can each have more than one in ``most_rows`` of all
    rows. Only these are broadcast, which splits their rows over all tasks. The
    others are joined by a shuffle, where none is large enough to hold up its task.
    """
    keys, total = counted.agg(F.count("*"), F.coalesce(F.sum("n_rows"), F.lit(0))).first()
    if keys <= most_rows:
        return rows.join(F.broadcast(counted), on)
    often = F.col("n_rows") > total / most_rows
    frequent = F.broadcast(counted.where(often))
    rest = rows.join(frequent.select(*on), on, "left_anti").join(counted.where(~often), on)
    return rows.join(frequent, on).unionByName(rest)
