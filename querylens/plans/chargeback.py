"""Monthly costs of teams, by the team that a login belonged to when its query ran."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querylens.config import DEFAULT_CONFIG, Config
from querylens.functions.columns import login, utc_date
from querylens.operators.activity import user_events


class OverlappingPeriods(ValueError):
    """A login belongs to two teams at once."""


def check_periods(history: DataFrame) -> None:
    """Raise ``OverlappingPeriods`` if two periods of one login share an instant.

    ``history`` has user_email, cost_center, valid_from (included) and valid_to (not
    included); NULL leaves that side open.
    """
    start = F.coalesce("valid_from", F.timestamp_micros(F.lit(-(2**62))))
    in_order = Window.partitionBy("user_email").orderBy("start", F.asc_nulls_last("valid_to"))
    following = F.lead("start").over(in_order)
    clash = history.withColumn("start", start).withColumn("following", following)
    found = clash.where("following IS NOT NULL AND (valid_to IS NULL OR valid_to > following)").select("user_email").first()
    if found:
        raise OverlappingPeriods(f"periods of {found['user_email']} overlap")


def monthly_team_chargeback(
    log: DataFrame, accesses: DataFrame, history: DataFrame, as_of: datetime, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """Queries, scanned bytes and rows per month and team, and the team's share of the month's bytes.

    Accesses are added up per query first, so each query meets its login's few
    periods once. Queries outside of all periods make the team NULL.
    """
    check_periods(history)
    per_query = user_events(log, accesses, None, as_of, cfg).groupBy("query_id", "create_time", login(F.col("usr")).alias("login")).agg(
        *(F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("physical_bytes", "physical_rows"))
    )
    then = (
        (F.col("login") == F.col("user_email"))
        & (F.col("valid_from").isNull() | (F.col("create_time") >= F.col("valid_from")))
        & (F.col("valid_to").isNull() | (F.col("create_time") < F.col("valid_to")))
    )
    month = F.trunc(utc_date(F.col("create_time")), "month").alias("month")
    charged = per_query.join(history, then, "left").groupBy(month, "cost_center").agg(
        F.count("*").alias("query_count"),
        F.sum("physical_bytes").cast("long").alias("bytes_scanned"),
        F.sum("physical_rows").cast("long").alias("rows_scanned"),
    )
    total = F.sum("bytes_scanned").over(Window.partitionBy("month"))
    return charged.withColumn("bytes_share", F.try_divide(F.col("bytes_scanned").cast("double"), total.cast("double")))
