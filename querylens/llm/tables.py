"""Intermediate tables, written once and read by several later steps."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from querylens.sources.store import state_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the session's shared folder and read it back.

    Unlike a checkpoint it is compressed, and later steps read only the columns that they need.
    """
    path = f"{state_root(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
