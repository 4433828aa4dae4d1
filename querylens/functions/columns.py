"""Scalar column expressions; all are built-in Spark functions, so they stay in codegen."""

from __future__ import annotations

from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylens.config import UTC, Config, as_utc

_MICROS_PER_DAY = 86_400_000_000
_WIDE = "decimal(38,0)"


def ts_lit(ts: datetime) -> Column:
    """A timestamp literal for an instant; naive datetimes are taken as UTC."""
    return F.lit(as_utc(ts))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day = F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def utc_midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC)


def days_between(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end`` (dates), as a long."""
    return F.datediff(end, start).cast("long")


def login(usr: Column) -> Column:
    """The model's login key: the login lower-cased, NULL kept, blanks kept."""
    return F.lower(usr)


def source_or_unknown(source: Column, cfg: Config) -> Column:
    return F.coalesce(source, F.lit(cfg.unknown_source))


def user_type(user_email: Column, cfg: Config) -> Column:
    """service_account for the literal prefix, system for the system login, else human (NULL too)."""
    return (
        F.when(user_email.startswith(cfg.service_account_prefix), F.lit("service_account"))
        .when(user_email == F.lit(cfg.system_login), F.lit("system"))
        .otherwise(F.lit("human"))
    )


def usage_status(days_idle: Column, cfg: Config) -> Column:
    return (
        F.when(days_idle > cfg.stale_after_days, F.lit("stale"))
        .when(days_idle > cfg.unused_after_days, F.lit("unused"))
        .when(days_idle > cfg.low_usage_after_days, F.lit("low_usage"))
        .otherwise(F.lit("active"))
    )


def ratio_rounded_half_up(num: Column, den: Column, places: int) -> Column:
    """num / den rounded half-up to ``places`` decimals, computed in integers.

    Binary doubles make ``round(23/40, 2)`` land on either side of the half, so
    the rounding is done on the exact fraction and only the result is a double.
    """
    scale = 10**places
    wide, twice = num.cast(_WIDE) * F.lit(2 * scale) + den, den * F.lit(2)
    return ((wide - wide % twice) / twice).cast("double") / F.lit(float(scale))


def integer_ratio(num: Column, den: Column) -> Column:
    """num / den with the fraction dropped (integer division)."""
    return F.call_function("div", num, den)


def priority_parts(queries: Column, users: Column, days_idle: Column) -> tuple[Column, Column]:
    """Numerator and divisor of the priority score: queries * users / max(idle days, 1).

    The numerator is a wide decimal: a hot table's product can pass the range of a long.
    """
    return (queries.cast("decimal(19,0)") * users.cast("decimal(19,0)")).cast(_WIDE), F.greatest(days_idle, F.lit(1).cast("long"))


def null_safe_on(left: DataFrame, right: DataFrame, keys) -> Column:
    """Join condition matching every key exactly, with NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def like_any(col: Column, patterns) -> Column:
    return reduce(lambda a, b: a | b, [col.like(p) for p in patterns])
