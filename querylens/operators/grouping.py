"""Grouped selection operators.

``first_in_group`` picks one row per key by an explicit order with a
``min(struct)`` aggregate. Unlike ``row_number`` over a window it needs no sort
of the whole group and runs as a partial (map-side) aggregation, so a hot key
costs one row per map task on the shuffle instead of all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def asc(col: str | Column) -> tuple[Column, bool]:
    return (F.col(col) if isinstance(col, str) else col, False)


def desc(col: str | Column) -> tuple[Column, bool]:
    return (F.col(col) if isinstance(col, str) else col, True)


def _order_fields(order: Sequence[tuple[Column, bool]]) -> list[Column]:
    fields: list[Column] = []
    for i, (c, descending) in enumerate(order):
        # NULLS LAST in both directions: the null flag sorts false before true.
        fields.append(c.isNull().alias(f"_n{i}"))
        if descending:
            fields.append(_negate(c).alias(f"_v{i}"))
        else:
            fields.append(c.alias(f"_v{i}"))
    return fields


def _negate(c: Column) -> Column:
    return -c


def first_in_group(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[tuple[Column, bool]],
    payload: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the payload of the first row in ``order`` (NULLS LAST).

    Descending order is supported for numeric and timestamp-as-micros columns,
    which are negated; string columns must be ascending.
    """
    packed = F.struct(*_order_fields(order), F.struct(*[F.col(p) for p in payload]).alias("_p"))
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    picked = df.groupBy(*key_cols).agg(F.min(packed).alias("_first"))
    key_names = [c for c in picked.columns if c != "_first"]
    return picked.select(*key_names, *[F.col("_first._p")[p].alias(p) for p in payload])
