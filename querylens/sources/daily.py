"""Tables of daily summaries that grow by the days since their last run.

A run writes the days from the last run's day on, as a version of its own, and
leaves all earlier files as they are. The day in which a run ended is incomplete, so
the next run writes it anew; readers take each day from its newest version.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.config import day_of
from querylens.functions.columns import utc_midnight
from querylens.sources.store import ModelStore, stamp


def _day(version: str) -> date:
    return date.fromisoformat(version[:8])


def extend_days(
    store: ModelStore, name: str, first_day: date, as_of: datetime, summarize: Callable[[datetime, datetime], DataFrame]
) -> DataFrame:
    """Bring the daily table ``name`` up to ``as_of`` and return its rows from ``first_day`` on.

    ``summarize(start, end)`` gives the rows, with a column ``day``, of what was
    created from ``start`` to ``end``. Only days that the table lacks are
    summarized. Runs go forward: one before the last stored run is rejected, and one
    at the same time writes nothing.
    """
    stored = [version for version, _ in store.versions(name)]
    if stored and stored[-1] > stamp(as_of):
        raise ValueError(f"{name} is stored up to {stored[-1]}, later than {stamp(as_of)}")
    start = utc_midnight(max(first_day, _day(stored[-1])) if stored else first_day)
    if stamp(as_of) not in stored:
        store.commit_version(summarize(start, as_of), name, stamp(as_of))
    return read_days(store, name, first_day, day_of(as_of))


def read_days(store: ModelStore, name: str, first_day: date, last_day: date) -> DataFrame:
    """The stored rows of these days; versions that end earlier are not opened."""
    versions = [(v, folder) for v, folder in store.versions(name) if first_day <= _day(v)]
    parts = []
    for k, (version, folder) in enumerate(versions):
        # The next version has the day in which this one ended.
        end = _day(version) if k + 1 < len(versions) else None
        rows = store.read_version(name, folder).where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
        parts.append(rows if end is None else rows.where(F.col("day") < F.lit(end)))
    return reduce(DataFrame.unionByName, parts)
