"""Which tables are built from which, seen from what finished queries read and write."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from querylens.config import DEFAULT_CONFIG, Config, window_start
from querylens.operators.activity import (
    accesses_in_id_range, created_between, finished, one_row_per_query, user_table_accesses,
)
from querylens.operators.graph import greatest_fed, levels, mutual_groups
from querylens.plans.reports import cleanup_candidates
from querylens.schemas import TK
from querylens.sources.store import cut_lineage


def builds(log: DataFrame, accesses: DataFrame, as_of: datetime, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """Distinct pairs (source, built) of different tables that one finished query reads and writes."""
    rows = user_table_accesses(accesses, cfg).where("is_output IS NOT NULL")
    queries = one_row_per_query(created_between(finished(log), None, as_of).select("query_id"))
    per_query = (
        rows.join(queries, "query_id")
        .groupBy("query_id")
        .agg(
            F.collect_set(F.when(~F.col("is_output"), F.struct(*TK))).alias("read"),
            F.collect_set(F.when(F.col("is_output"), F.struct(*TK))).alias("written"),
        )
    )
    # scheduled queries repeat the same sets many times over
    sets = per_query.select(F.sort_array("read").alias("read"), F.sort_array("written").alias("written")).distinct()
    return (
        sets.select(F.explode("read").alias("source"), "written")
        .select("source", F.explode("written").alias("built"))
        .where("source != built")
        .distinct()
    )


def cleanup_dependents(
    log: DataFrame, accesses: DataFrame, usage: DataFrame, as_of: datetime, cfg: Config = DEFAULT_CONFIG
) -> DataFrame:
    """For each cleanup candidate, the tables built from it directly or through others, with the fewest builds between.

    Each step follows one more build from the tables found last, and stops when
    it finds none that is new, so cycles end.
    """
    edges = cut_lineage(builds(log, accesses, as_of, cfg))
    last = cut_lineage(cleanup_candidates(usage).select(F.struct(*TK).alias("candidate")).withColumn("source", F.col("candidate")))
    found = [last.withColumn("distance", F.lit(0).cast("long"))]
    while not last.isEmpty():
        known = reduce(DataFrame.unionAll, found).select("candidate", F.col("source").alias("built"))
        reached = last.join(edges, "source").select("candidate", "built").distinct()
        last = cut_lineage(reached.join(known, ["candidate", "built"], "left_anti").withColumnRenamed("built", "source"))
        found.append(last.withColumn("distance", F.lit(len(found)).cast("long")))
    names = ("dependent_catalog", "dependent_schema", "dependent_table")
    dependents = reduce(DataFrame.unionAll, found).where("distance > 0").select(
        "candidate.*", *(F.col(f"source.{c}").alias(name) for c, name in zip(TK, names)), "distance"
    )
    described = usage.select(
        *(F.col(c).alias(name) for c, name in zip(TK, names)),
        F.col("usage_status").alias("dependent_status"),
        F.col("dbt_owner").alias("dependent_owner"),
    )
    return dependents.join(described, list(names), "left").select(
        *TK, *names, "distance", "dependent_status", "dependent_owner"
    )


def current_sources(log: DataFrame, accesses: DataFrame, tables: DataFrame, as_of: datetime) -> DataFrame:
    """(built, source): for each of ``tables``, the others of them that its latest build read.

    A table's latest build is the last finished query that wrote it, by creation
    time and then query id. Keys match exactly.
    """
    queries = created_between(finished(log), None, as_of).select("query_id", "create_time")
    listed = tables.select(*TK)
    writes = accesses.where("is_output").join(listed, list(TK), "left_semi").select("query_id", F.struct(*TK).alias("built"))
    build = F.max(F.struct("create_time", "query_id"))["query_id"]
    latest = writes.join(queries, "query_id").groupBy("built").agg(build.alias("query_id"))
    reads = accesses.where("NOT is_output").join(listed, list(TK), "left_semi").select("query_id", F.struct(*TK).alias("source"))
    return latest.join(reads, "query_id").where("built != source").select("built", "source").distinct()


def migration_waves(log: DataFrame, accesses: DataFrame, tables: DataFrame, as_of: datetime) -> DataFrame:
    """The wave in which each of ``tables`` moves to another platform: after all tables that it is built from.

    Tables that are built from each other, directly or through chains, form a
    group and move together. ``source_count`` counts a table's own sources.
    """
    # Groups are named for their smallest full name; the key tells apart names with dots in their parts.
    # Numbers in the order of names stand for the tables while groups and waves are searched.
    node = F.struct(F.concat_ws(".", *TK).alias("name"), *TK)
    listed = cut_lineage(
        tables.select(*TK, node.alias("full")).orderBy("full").select(*TK, "full.name", F.monotonically_increasing_id().alias("node"))
    )
    number = listed.select(F.struct(*TK).alias("table"), "node")
    edges = cut_lineage(
        current_sources(log, accesses, listed, as_of)
        .join(number.toDF("built", "node"), "built")
        .join(number.toDF("source", "source_node"), "source")
        .select("node", F.col("source_node").alias("source"))
    )
    groups = cut_lineage(mutual_groups(listed.select("node"), edges))
    of_source = groups.toDF("source", "source_group")
    between = edges.join(groups, "node").join(of_source, "source").where("group != source_group")
    waves = levels(groups.select(F.col("group").alias("node")).distinct(), between.select(F.col("group").alias("node"), F.col("source_group").alias("source")))
    sizes = groups.groupBy("group").agg(F.count("*").alias("group_size"))
    sources = edges.groupBy("node").agg(F.count("*").alias("source_count"))
    return (
        listed.drop("name")
        .join(groups, "node")
        .join(waves.toDF("group", "wave"), "group")
        .join(sizes, "group")
        .join(listed.select(F.col("node").alias("group"), F.col("name").alias("group_name")), "group")
        .join(sources, "node", "left")
        .select(*TK, "wave", "group_name", "group_size", F.coalesce("source_count", F.lit(0).cast("long")).alias("source_count"))
    )


def builds_and_end_reads(touched: DataFrame, queries: DataFrame) -> DataFrame:
    """Per table (``node``), what its builds cost and who read it in queries that build nothing.

    ``touched`` has a row per access, ``queries`` one per query. Only numbers and times are
    aggregated, so no task sorts its rows by table or keeps them all.
    """
    rows = (
        touched.repartition("query_id")
        .distinct()
        .join(queries, "query_id")
        # All rows of a query: a few tables.
        .withColumn("end_read", ~F.max("is_output").over(Window.partitionBy("query_id")))
    )
    built, read = F.col("is_output"), F.col("end_read")
    return rows.groupBy("node").agg(
        F.count_if(built).alias("build_count"),
        F.sum(F.when(built, F.coalesce("cpu_time_ms", F.lit(0)))).cast("long").alias("build_cpu_ms"),
        F.count_if(read).alias("end_read_count"),
        F.count_distinct(F.when(read, F.lower("usr"))).alias("end_reader_count"),
        F.max(F.when(read, F.col("create_time"))).alias("last_end_read"),
    )


def build_value(log: DataFrame, accesses: DataFrame, as_of: datetime, cfg: Config = DEFAULT_CONFIG) -> DataFrame:
    """What building each table cost in the look-back window, and when people last read it or anything made from it.

    Usage counts a build as use, so a table that is rebuilt every night looks
    busy though nobody reads it. Here only queries that build nothing count as
    reads. A table also is of use while a table whose latest build read it is,
    directly or through others: ``last_useful_read`` is the last read of them all.
    """
    queries = created_between(
        finished(log.select("query_id", "create_time", "usr", "query_state", "cpu_time_ms")),
        window_start(as_of, cfg.backfill_days),
        as_of,
    )
    touched = (
        user_table_accesses(accesses_in_id_range(queries, accesses), cfg)
        .where("is_output IS NOT NULL")
        .select("query_id", F.struct(*TK).alias("node"), "is_output")
    )
    built = touched.where("is_output").join(queries.select("query_id", "create_time"), "query_id")
    latest_builds = built.groupBy("node").agg(F.max(F.struct("create_time", "query_id")).alias("latest"))
    activity = builds_and_end_reads(touched, one_row_per_query(queries.drop("query_state")))
    tables = cut_lineage(activity.join(latest_builds, "node"))
    latest = tables.select("latest.query_id", F.col("node").alias("built"))
    reads = user_table_accesses(accesses, cfg).where("NOT is_output").select("query_id", F.struct(*TK).alias("source"))
    feeds = reads.join(latest, "query_id").select(F.col("built").alias("node"), "source").distinct()
    feeds = feeds.join(tables.select(F.col("node").alias("source")), "source", "left_semi")
    useful = greatest_fed(tables.select("node", F.col("last_end_read").alias("value")), feeds)
    return (
        tables.join(useful, "node")
        .select(
            "node.*", "build_count", "build_cpu_ms", F.col("latest.create_time").alias("last_built"),
            "end_read_count", "end_reader_count", "last_end_read", F.col("value").alias("last_useful_read"),
        )
        .orderBy(F.desc("build_cpu_ms"), *TK)
    )
