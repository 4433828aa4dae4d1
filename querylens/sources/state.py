"""Keyed merges of model states and reconciliation of their columns."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from querylens.functions.columns import null_safe_on


class DuplicateKeyError(ValueError):
    """A batch of changes holds the same key more than once."""


def assert_unique(changes: DataFrame, key: Sequence[str]) -> None:
    """Raise if any key occurs twice in ``changes`` (NULL equal to NULL).

    One aggregation with map-side combine; only a single offending key, if any,
    reaches the Spark driver.
    """
    dup = changes.groupBy(*key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        shown = {k: dup[0][k] for k in key}
        raise DuplicateKeyError(f"changes repeat key {shown} ({dup[0]['count']} rows)")


def upsert(previous: DataFrame, changes: DataFrame, key: Sequence[str], *, check: bool = True) -> DataFrame:
    """Replace matched keys, insert new ones, keep the rest; nothing is deleted.

    Keys match exactly and null-safely. The result is the next state, to be
    written to a new location (a Parquet table cannot be overwritten while it
    is being read).
    """
    if check:
        assert_unique(changes, key)
    ck = changes.select(*key)
    kept = previous.join(ck, null_safe_on(previous, ck, key), "left_anti")
    return kept.unionByName(changes.select(*previous.columns), allowMissingColumns=False)


def add_up(parts: Sequence[DataFrame], key: Sequence[str], measures: dict[str, Callable[[str], Column]]) -> DataFrame:
    """One row per key from a state and the rows that later runs added to it, oldest first.

    Each of ``measures`` is combined over all parts by its aggregate function.
    The other columns are those of the newest part that has the key.
    """
    columns = parts[0].columns
    newest = [c for c in columns if c not in key and c not in measures]
    rows = reduce(DataFrame.unionByName, [part.withColumn("_part", F.lit(k)) for k, part in enumerate(parts)])
    # Most keys are in one part only, so rows are dealt out by key before they are aggregated.
    total = rows.repartition(*key).groupBy(*key).agg(
        *[combine(c).alias(c) for c, combine in measures.items()],
        F.max_by(F.struct(*newest), "_part").alias("_newest"),
    )
    return total.select(*[F.col(f"_newest.{c}") if c in newest else F.col(c) for c in columns])


def sync_columns(previous: DataFrame, schema: T.StructType) -> DataFrame:
    """Reconcile a stored state with a changed output schema.

    Columns only in ``schema`` are added as typed NULLs, columns missing from it
    are dropped, and columns whose type changed are cast to the new type.
    """
    have = {f.name: f.dataType for f in previous.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in have:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif have[field.name] != field.dataType:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return previous.select(*cols)
