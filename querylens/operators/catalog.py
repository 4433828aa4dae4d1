"""Table inventory snapshots and transformation-model metadata.

Both are matched to activity ignoring case, so both are normalised to lower
case here, once, and deduplicated after lower-casing: a table listed as ``T``
and ``t`` is one table and can never duplicate a usage row.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.config import DEFAULT_CONFIG, Config
from querylens.operators.grouping import asc, desc, first_in_group
from querylens.schemas import TK


def union_inventories(*lists: DataFrame) -> DataFrame:
    """One inventory from several catalogs' table lists, matched by position, without repeats.

    Each input has (catalog, schema, table, snapshot date) columns in that
    order, whatever their names.
    """
    names = ["table_catalog", "table_schema", "table_name", "snapshot_date"]
    renamed = [df.toDF(*names) for df in lists]
    out = renamed[0]
    for df in renamed[1:]:
        out = out.unionByName(df)
    return out.distinct()


def inventory_from_catalog(spark, catalog: str, schemas: list[str], snapshot: date) -> DataFrame:
    """A table list of a catalog attached to the session, as one inventory snapshot.

    Uses ``SHOW TABLES`` per schema; only table names (metadata) pass through
    the Spark driver.
    """
    frames = [
        spark.sql(f"SHOW TABLES IN `{catalog}`.`{schema}`").select(
            F.lit(catalog).alias("table_catalog"),
            F.col("namespace").alias("table_schema"),
            F.col("tableName").alias("table_name"),
            F.lit(snapshot).alias("snapshot_date"),
        )
        for schema in schemas
    ]
    return union_inventories(*frames)


def snapshot_table_inventory(inventory: DataFrame, day: date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Tables listed in the latest snapshot on or before ``day``, lower-cased and distinct.

    The latest snapshot date is a one-row aggregate joined back by broadcast
    (its size is one row by construction), so no value passes through the
    Spark driver and the date filter still reaches the scan.
    """
    upto = inventory.where(F.col("snapshot_date") <= F.lit(day))
    latest = upto.agg(F.max("snapshot_date").alias("snapshot_date"))
    rows = upto.join(F.broadcast(latest), "snapshot_date", "left_semi")
    lowered = rows.select(
        F.lower("table_catalog").alias("catalog_name"),
        F.lower("table_schema").alias("schema_name"),
        F.lower("table_name").alias("table_name"),
    )
    return lowered.where(~F.col("schema_name").isin(*cfg.hidden_inventory_schemas)).distinct()


def inventory_changes(inventory: DataFrame, d0: date, d1: date, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Monitored tables added or removed between the snapshots at ``d0`` and ``d1``."""
    a = snapshot_table_inventory(inventory, d0, cfg).withColumn("_a", F.lit(True))
    b = snapshot_table_inventory(inventory, d1, cfg).withColumn("_b", F.lit(True))
    both = a.join(b, list(TK), "full_outer")
    return both.where(F.col("_a").isNull() | F.col("_b").isNull()).select(
        *TK, F.when(F.col("_a").isNull(), F.lit("added")).otherwise(F.lit("removed")).alias("change")
    )


METADATA_PAYLOAD = ("unique_id", "materialization", "owner", "tags", "path", "package_name", "generated_at")


def latest_model_metadata(metadata: DataFrame) -> DataFrame:
    """Newest version of each model per lower-cased (database, schema, alias).

    Ties on ``generated_at`` go to the smallest unique_id, then path.
    """
    keyed = metadata.select(
        F.lower("database_name").alias("database_name"),
        F.lower("schema_name").alias("schema_name"),
        F.lower("alias").alias("alias"),
        *METADATA_PAYLOAD,
    )
    return first_in_group(
        keyed,
        ["database_name", "schema_name", "alias"],
        [desc(F.unix_micros(F.col("generated_at"))), asc("unique_id"), asc("path")],
        list(METADATA_PAYLOAD),
    )
