"""Rank and running total within groups, without gathering a group into one task.

A window partitioned by a group moves every row of the group to one task; a
catalog or team can hold a large share of all rows. Here the rows are first
range-partitioned on (group, order), which splits a large group over many
partitions of similar size. Each partition computes local ranks and running
sums, and a small table of per-partition totals (one row per partition and
group) turns them into global ones: a partition's offset is the sum of the
totals of the earlier partitions of the same group. Only that small table is
ordered as a whole and joined back; its size is bounded by the number of
partitions times the number of groups present in each partition.

The range-partitioned rows are checkpointed (``spark.checkpoint.dir``) so the
partition ids the totals refer to cannot change on recomputation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from querylens.sources.store import state_root


def rank_and_running_sum(
    df: DataFrame,
    group: str,
    order: Sequence[Column],
    value: str,
    *,
    rank_col: str = "rank",
    running_col: str = "running_sum",
    total_col: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add the 1-based rank in ``order`` within ``group`` and the running sum of ``value``.

    ``order`` must be a total order within a group (end it with a unique key).
    ``total_col`` optionally adds the group's total of ``value``.
    """
    spark = df.sparkSession
    state_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        df.repartitionByRange(n, F.col(group).asc_nulls_last(), *order)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local_order = Window.partitionBy("_part", group).orderBy(*order)
    local = ordered.withColumns(
        {
            "_local_rank": F.row_number().over(local_order),
            "_local_sum": F.sum(value).over(local_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        }
    )
    totals = ordered.groupBy(group, "_part").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s")
    )
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(group)
    offsets = totals.select(
        group,
        "_part",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_rank_offset"),
        F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_sum_offset"),
        F.sum("_s").over(everything).alias("_group_total"),
    )
    joined = local.join(offsets, local[group].eqNullSafe(offsets[group]) & (local["_part"] == offsets["_part"]))
    out = joined.select(
        local["*"],
        (F.col("_local_rank") + F.col("_rank_offset")).cast("int").alias(rank_col),
        (F.col("_local_sum") + F.col("_sum_offset")).alias(running_col),
        F.col("_group_total"),
    ).drop("_part", "_local_rank", "_local_sum")
    if total_col is not None:
        return out.withColumnRenamed("_group_total", total_col)
    return out.drop("_group_total")
