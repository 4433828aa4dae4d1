"""Migration waves, alias suggestions and mapped logs: against SQL, a plain graph search, and small cases."""

import os
import random

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, at, duck, frame
from querylens import jobs
from querylens.operators.graph import levels, mutual_groups
from querylens.plans import lineage, planning_sql, reports
from querylens.plans.aliases import alias_suggestions
from querylens.sources.foreign import MappingError, adapt_log


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["login_alias_suggestions", "migration_waves", "build_value", "context_keyword_index"])
def test_planning_job_matches_sql(spark, data_root, name, data):
    data_dir = os.path.join(data_root, data)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), getattr(planning_sql, name.upper()))


def reachable(edges, start):
    seen, left = set(), [start]
    while left:
        for source in edges.get(left.pop(), ()):
            if source not in seen:
                seen.add(source)
                left.append(source)
    return seen


def test_groups_and_levels_match_a_plain_search(spark):
    rng = random.Random(8)
    # Two rings, one inside the other's sources, among random edges from higher to lower numbers.
    pairs = {(a, rng.randrange(a)) for a in range(1, 40) for _ in range(rng.randrange(2))}
    pairs |= {(3, 4), (4, 5), (5, 3), (20, 21), (21, 20), (20, 5), (7, 7)}
    edges = {}
    for a, b in pairs:
        edges.setdefault(a, set()).add(b)
    reach = {n: reachable(edges, n) for n in range(40)}
    want = {n: min([n] + [m for m in reach[n] if n in reach[m]]) for n in range(40)}
    nodes = spark.range(40).withColumnRenamed("id", "node")
    links = spark.createDataFrame(sorted(pairs), "node long, source long")
    assert {r["node"]: r["group"] for r in mutual_groups(nodes, links).collect()} == want
    between = {(want[a], want[b]) for a, b in pairs if want[a] != want[b]}

    def level(g):
        return 1 + max((level(b) for a, b in between if a == g), default=0)

    groups = sorted(set(want.values()))
    got = levels(spark.createDataFrame([(g,) for g in groups], "node long"), spark.createDataFrame(sorted(between), "node long, source long"))
    assert {r["node"]: r["level"] for r in got.collect()} == {g: level(g) for g in groups}


def test_long_chains_take_few_jobs(spark):
    # A chain of 30 tables, its last five in a ring.
    chain = spark.createDataFrame([(n, n - 1) for n in range(1, 30)] + [(25, 29)], "node long, source long")
    nodes = spark.range(30).withColumnRenamed("id", "node")
    spark.sparkContext.setJobGroup("chain", "groups and levels of a chain")
    try:
        groups = {r["node"]: r["group"] for r in mutual_groups(nodes, chain).collect()}
        placed = {r["node"]: r["level"] for r in levels(nodes, chain.where("source < node")).collect()}
        jobs_run = len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert groups == {n: min(n, 25) for n in range(30)}
    assert placed == {n: n + 1 for n in range(30)}
    assert jobs_run < 200


def test_suggestions_compare_names_alone(spark):
    logins = [("alex.p@example.com", 5), ("zoë.miller", 2), ("x@example.com", 1), ("...", 1)]
    people = [("alexander.p@example.com",), ("alex.parker@else.example",), ("zoe.miller@example.com",), ("zoë.moller@example.com",), ("ann.alex@example.com",)]
    got = alias_suggestions(
        spark.createDataFrame(logins, "user_email string, query_count long"),
        spark.createDataFrame(people, "email string"),
        spark.createDataFrame([("zoe.miller@example.com",), (None,)], "hr_email string"),
        most=2,
    )
    rows = {(r["user_email"], r["suggestion_rank"]): (r["hr_email"], round(r["similarity"], 4), r["taken"]) for r in got.collect()}
    assert rows == {
        ("alex.p@example.com", 1): ("alex.parker@else.example", round(1 - 5 / 11, 4), False),
        ("alex.p@example.com", 2): ("alexander.p@example.com", round(1 - 5 / 11, 4), False),
        ("zoë.miller", 1): ("zoe.miller@example.com", 0.9, True),
        ("zoë.miller", 2): ("zoë.moller@example.com", 0.9, False),
    }


def test_a_mapping_must_fit_its_export(spark):
    schema = "job string, started timestamp, who string, `from.catalog` string, from_schema string, from_table string, wrote array<struct<object_name string, object_domain string>>"
    export = spark.createDataFrame(
        [("j1", at(2024, 6, 1), "Ann", "Lake", "Core", "T", [('A."b.C".d', "View"), ("only.two", "Table")]), ("j2", None, None, None, "s", "t", None)], schema
    )
    mapping = {
        "query_id": "job", "create_time": "started", "usr": "who",
        "tables_read": ["from.catalog", "from_schema", "from_table"], "tables_written": "wrote",
    }
    rows = {tuple(r)[2:] for r in adapt_log(export, mapping).collect()}
    assert rows == {("ann", "Lake", "Core", "T", False, "Table"), ("ann", "a", "b.C", "d", True, "View")}
    for wrong in (
        mapping | {"usr": "login"}, mapping | {"tables_read": ["from_schema", "from_table"]},
        {k: v for k, v in mapping.items() if k != "usr"}, mapping | {"tables_written": ["from_schema", "from_table", "to"]},
    ):
        with pytest.raises(MappingError):
            adapt_log(export, wrong)


def test_a_table_is_of_use_while_what_it_feeds_is_read(spark):
    # Made-up queries: raw feeds mid, mid feeds mart and back; only mart is read. "old" fed mart before its latest build.
    queries = {
        "q1": (1, {"raw"}, {"mid"}), "q2": (2, {"old"}, {"mart"}), "q3": (3, {"mid"}, {"mart"}), "q4": (4, {"mart"}, {"raw", "old"}),
        "q5": (5, {"mart"}, set()), "q6": (6, {"never built"}, set()), "q7": (7, {"lone"}, {"lone"}), "q8": (8, {"mart"}, set()),
    }
    log = [
        {"query_id": q, "create_time": at(2024, 6, day), "usr": usr, "query_state": "FINISHED", "cpu_time_ms": None if q == "q1" else 10}
        for (q, (day, _, _)), usr in zip(queries.items(), ["etl"] * 4 + ["Ann", "ann", None, "ANN"])
    ]
    accesses = [
        {"query_id": q, "catalog_name": "lake", "schema_name": "s", "table_name": t, "is_output": out}
        for q, (_, read, built) in queries.items() for out, tables in ((False, read), (True, built)) for t in tables
    ]
    got = lineage.build_value(frame(spark, "query_log", log * 2), frame(spark, "table_accesses", accesses * 2), at(2024, 7, 1))
    rows = {r["table_name"]: (r["build_count"], r["build_cpu_ms"], r["end_read_count"], r["end_reader_count"], r["last_useful_read"] and r["last_useful_read"].day) for r in got.collect()}
    assert rows == {"raw": (1, 10, 0, 0, 8), "mid": (1, 0, 0, 0, 8), "mart": (2, 20, 2, 1, 8), "old": (1, 10, 0, 0, None), "lone": (1, 10, 0, 0, None)}


def test_accesses_are_not_sorted_by_table_to_value_builds(spark):
    queries = frame(spark, "query_log", []).select("query_id", "create_time", "usr", "cpu_time_ms")
    touched = frame(spark, "table_accesses", []).select("query_id", F.struct("table_name").alias("node"), "is_output")
    plan = lineage.builds_and_end_reads(touched, queries)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_words_of_names(spark):
    name = "Sales_2024--ÉTÉ.наш#x"
    assert spark.range(1).select(reports.words_of_name(F.lit(name))).first()[0] == ["sales", "2024", "été", "наш", "x"]
