"""Input tables, read with their declared schemas.

The jobs take DataFrames, so any Spark source works; ``Inputs.from_dir`` is the
convenience for a folder holding one Parquet data set per input. Optional
dimensions (HR list, grants, aliases, model metadata, inventory) that are not
supplied become empty frames of the declared schema instead of failing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from querylens import schemas
from querylens.sources.store import exists


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read input ``name`` from ``data_dir/name.parquet`` with its declared schema."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def empty(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.INPUTS[name])


@dataclass
class Inputs:
    """The eight relations the models read, plus the foreign access history."""

    spark: SparkSession
    query_log: DataFrame
    table_accesses: DataFrame
    table_inventory: DataFrame
    model_metadata: DataFrame
    employees: DataFrame
    role_grants: DataFrame
    roles: DataFrame
    login_aliases: DataFrame
    access_history: DataFrame | None = None

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str) -> "Inputs":
        def load(name: str, required: bool = False) -> DataFrame:
            path = f"{data_dir.rstrip('/')}/{name}.parquet"
            if not required and not exists(spark, path):
                return empty(spark, name)
            return read_input(spark, data_dir, name)

        return cls(
            spark=spark,
            query_log=load("query_log", required=True),
            table_accesses=load("table_accesses", required=True),
            table_inventory=load("table_inventory"),
            model_metadata=load("model_metadata"),
            employees=load("employees"),
            role_grants=load("role_grants"),
            roles=load("roles"),
            login_aliases=load("login_aliases"),
            access_history=load("access_history"),
        )

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Inputs":
        names = (
            "query_log",
            "table_accesses",
            "table_inventory",
            "model_metadata",
            "employees",
            "role_grants",
            "roles",
            "login_aliases",
            "access_history",
        )
        return cls(spark=spark, **{n: frames.get(n) if frames.get(n) is not None else empty(spark, n) for n in names})
