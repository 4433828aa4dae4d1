"""Reports over moving spans of days, made from small daily summaries instead of the log.

Percentiles and distinct users do not add up over days. The summaries therefore
keep what does: sketches of each day's values, and the set of each day's users.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querylens.config import DEFAULT_CONFIG, Config
from querylens.functions.columns import login, utc_date
from querylens.operators.activity import created_between, one_row_per_query, user_events
from querylens.schemas import TK

SPANS = (7, 30, 90)
# Values that a sketch keeps at least: smaller groups are exact, in larger ones ranks are off by about 0.1 %.
SKETCH_SIZE = 4096


def team_latency_days(log: DataFrame, identity: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Per UTC day and team: queries, and sketches of their run and queue times.

    Sketches are made per login first, so that a busy login's queries are never
    joined to its identity one by one.
    """
    columns = ("query_id", "create_time", "usr", "wall_time_ms", "queued_time_ms")
    queries = one_row_per_query(created_between(log.select(*columns), start, end))
    per_login = queries.groupBy(utc_date(F.col("create_time")).alias("day"), login(F.col("usr")).alias("login")).agg(
        F.count("*").alias("query_count"),
        F.kll_sketch_agg_bigint("wall_time_ms", SKETCH_SIZE).alias("wall"),
        F.kll_sketch_agg_bigint("queued_time_ms", SKETCH_SIZE).alias("queued"),
    )
    teams = identity.select("user_email", "cost_center")
    of_team = per_login.join(teams, F.col("login").eqNullSafe(F.col("user_email")), "left")
    return _merged(of_team, "day", "cost_center")


def _merged(summaries: DataFrame, *keys: str) -> DataFrame:
    return summaries.groupBy(*keys).agg(
        F.sum("query_count").alias("query_count"),
        *(F.kll_merge_agg_bigint(c, SKETCH_SIZE).alias(c) for c in ("wall", "queued")),
    )


def _quantile(sketch: str, share: float) -> Column:
    filled = F.kll_sketch_get_n_bigint(sketch) > 0
    return F.when(filled, F.kll_sketch_get_quantile_bigint(sketch, F.lit(share)))


def team_latency_by_span(days: DataFrame, last_day: date, spans: Sequence[int] = SPANS) -> DataFrame:
    """Percentiles of each team's run and queue times over the last days, from ``team_latency_days`` alone."""
    age = F.datediff(F.lit(last_day), F.col("day"))
    within = F.filter(F.array(*map(F.lit, spans)), lambda span: span > age)
    merged = _merged(days.withColumn("span_days", F.explode(within)), "span_days", "cost_center")
    return merged.select(
        "span_days",
        "cost_center",
        "query_count",
        *(_quantile("wall", p / 100).alias(f"p{p}_wall_ms") for p in (50, 95, 99)),
        _quantile("queued", 0.95).alias("p95_queued_ms"),
    )


def table_users_by_day(log: DataFrame, accesses: DataFrame, start: datetime, end: datetime, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Each table's different users per UTC day: one row for each, however often they came."""
    events = user_events(log, accesses, start, end, cfg).where("usr IS NOT NULL")
    return events.select(utc_date(F.col("create_time")).alias("day"), *TK, login(F.col("usr")).alias("user_email")).distinct()


def table_audience_trend(users: DataFrame, last_day: date, days: int = 90, spans: Sequence[int] = SPANS) -> DataFrame:
    """Different users of each table in the spans that end with each of the last ``days`` days.

    ``users`` are the rows of ``table_users_by_day``, from the longest span before the
    first day on. A user counts from a day of use until the span has passed or
    the next day of use comes. Adding up these arrivals and departures counts
    everyone once, without comparing days with days.
    """
    following = F.lead("day").over(Window.partitionBy(*TK, "user_email").orderBy("day"))
    used = users.withColumn("following", following)
    names = [f"users_{span}d" for span in spans]

    def change(day: Column, by: Sequence[int]) -> Column:
        return F.struct(day.alias("on"), *(F.lit(n).cast("long").alias(name) for n, name in zip(by, names)))

    left = [
        change(F.least(F.date_add("day", span), "following"), [-(k == other) for other in range(len(spans))])
        for k, span in enumerate(spans)
    ]
    changes = used.select(*TK, F.inline(F.array(change(F.col("day"), [1] * len(spans)), *left)))
    first = last_day - timedelta(days=days - 1)
    calendar = F.explode(F.sequence(F.lit(first), F.lit(last_day))).alias("on")
    every_day = users.select(*TK).distinct().select(*TK, calendar, *(F.lit(0).cast("long").alias(c) for c in names))
    daily = changes.unionByName(every_day).groupBy(*TK, F.col("on").alias("day")).agg(*(F.sum(c).alias(c) for c in names))
    so_far = Window.partitionBy(*TK).orderBy("day")
    return (
        daily.select(*TK, "day", *(F.sum(c).over(so_far).alias(c) for c in names))
        .where(F.col("day").between(F.lit(first), F.lit(last_day)))
        .where(F.col(f"users_{max(spans)}d") > 0)
    )
