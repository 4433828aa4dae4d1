"""Ingestion of the raw query log and table accesses, with a quarantine.

Files are read with the declared schema (no inference), rows are validated
with column expressions, invalid rows go to a quarantine with the first failed
rule as the reason, and the clean rows are returned for storage. The query log
is collapsed to one row per query: re-delivered rows are identical copies, so
a hash ``distinct`` after partitioning by query_id is exact and shuffles once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens import schemas


def read_declared(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read files at ``path`` with the declared schema of input ``name``."""
    return spark.read.schema(schemas.INPUTS[name]).parquet(path)


def _first_failure(rules: list[tuple[str, Column]]) -> Column:
    expr = F.lit(None).cast("string")
    for reason, bad in reversed(rules):
        expr = F.when(bad, F.lit(reason)).otherwise(expr)
    return expr


def query_log_rules() -> list[tuple[str, Column]]:
    rules = [
        ("query_id is null", F.col("query_id").isNull()),
        ("create_time is null", F.col("create_time").isNull()),
        ("query_state is null", F.col("query_state").isNull()),
        ("end_time before create_time", F.col("end_time") < F.col("create_time")),
    ]
    rules += [(f"{m} is negative", F.col(m) < F.lit(0)) for m in schemas.MEASURES]
    return rules


def table_access_rules() -> list[tuple[str, Column]]:
    return [
        ("query_id is null", F.col("query_id").isNull()),
        ("catalog_name is null", F.col("catalog_name").isNull()),
        ("schema_name is null", F.col("schema_name").isNull()),
        ("table_name is null", F.col("table_name").isNull()),
        ("physical_bytes is negative", F.col("physical_bytes") < F.lit(0)),
        ("physical_rows is negative", F.col("physical_rows") < F.lit(0)),
    ]


def split_valid(df: DataFrame, rules: list[tuple[str, Column]]) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with a ``reason`` column)."""
    tagged = df.withColumn("reason", _first_failure(rules))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return valid, quarantined


def clean_query_log(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one valid row per query_id, quarantined rows)."""
    valid, quarantined = split_valid(raw.select(*schemas.QUERY_LOG.fieldNames()), query_log_rules())
    return valid.repartition("query_id").distinct(), quarantined


def clean_table_accesses(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(every valid access row, repeats kept; quarantined rows)."""
    return split_valid(raw.select(*schemas.TABLE_ACCESSES.fieldNames()), table_access_rules())
