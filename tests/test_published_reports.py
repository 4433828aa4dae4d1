"""Reports over stored models, what cleanup candidates feed, and states in an older layout."""

from collections import defaultdict

from pyspark.sql import functions as F

from helpers import at, rows_of_spark
from querylens import jobs
from querylens.config import DEFAULT_AS_OF, DEFAULT_PREVIOUS_AS_OF
from querylens.plans import lineage, reports
from querylens.schemas import DAILY_PERFORMANCE, TK
from querylens.sources.store import ModelStore, stamp


def test_published_reports_are_stored_and_kept_by_a_rerun(spark, small_dir):
    store = ModelStore.in_session(spark)
    first = jobs.publish_reports(spark, small_dir, store)
    rows = rows_of_spark(first)
    tables = defaultdict(set)
    for r in first.collect():
        tables[r["report"]].add(tuple(r[c] for c in TK))
    assert tables["priority_tiers"] and tables["priority_tiers"] == tables["context_recommendation"]
    assert tables["cleanup_candidates"] and not tables["priority_tiers"] & tables["cleanup_candidates"]
    again = jobs.publish_reports(spark, small_dir, store)
    assert rows_of_spark(again) == rows and sorted(again.inputFiles()) == sorted(first.inputFiles())
    assert all("/report_" in f for f in first.inputFiles())


def test_refresh_of_an_older_layout(spark, small_dir):
    current, older = ModelStore.in_session(spark), ModelStore.in_session(spark)
    want = jobs.user_access_refresh(spark, small_dir, current)
    before = current.read("user_access", DEFAULT_PREVIOUS_AS_OF)
    changed = before.drop("roles").withColumn("query_count", F.col("query_count").cast("int")).withColumn("old", F.lit("x"))
    changed.write.parquet(f"{older.root}/user_access/{stamp(DEFAULT_PREVIOUS_AS_OF)}-older")
    got = jobs.user_access_refresh(spark, small_dir, older)
    assert got.dtypes == want.dtypes
    assert rows_of_spark(got.drop("roles")) == rows_of_spark(want.drop("roles"))
    assert older.location("user_access", DEFAULT_AS_OF) != older.location("user_access", DEFAULT_PREVIOUS_AS_OF)


def test_dependents_match_a_plain_search(spark, small_dir):
    inp = jobs.Inputs.from_dir(spark, small_dir)
    usage = jobs.table_usage_refresh(spark, small_dir)
    edges = defaultdict(set)
    for source, built in lineage.builds(inp.query_log, inp.table_accesses, DEFAULT_AS_OF).collect():
        edges[tuple(source)].add(tuple(built))
    want = set()
    for candidate in (tuple(r) for r in reports.cleanup_candidates(usage).select(*TK).collect()):
        seen, last, distance = {candidate}, {candidate}, 0
        while last:
            distance += 1
            last = {b for a in last for b in edges[a]} - seen
            seen |= last
            want |= {(*candidate, *b, distance) for b in last}
    got = lineage.cleanup_dependents(inp.query_log, inp.table_accesses, usage, DEFAULT_AS_OF).collect()
    assert len(got) == len(want) and {tuple(r)[:7] for r in got} == want


def test_builds_ignore_other_queries(spark):
    from helpers import frame

    def access(query, table, out):
        return {"query_id": query, "catalog_name": "lakehouse", "schema_name": "s", "table_name": table, "is_output": out}

    log = [
        {"query_id": q, "create_time": at(2024, 6, 1), "query_state": state}
        for q, state in (("q1", "FINISHED"), ("q2", "FAILED"))
    ]
    rows = [access("q1", "a", False), access("q1", "a", True), access("q1", "b", True), access("q1", "c", None)]
    rows += [access("q2", "b", False), access("q2", "c", True)]
    found = lineage.builds(frame(spark, "query_log", log), frame(spark, "table_accesses", rows), DEFAULT_AS_OF).collect()
    assert [(r.source.table_name, r.built.table_name) for r in found] == [("a", "b")]


def test_empty_partitioned_state_is_read_back(spark):
    store = ModelStore.in_session(spark)
    stored = store.commit(spark.createDataFrame([], DAILY_PERFORMANCE), "daily_performance", DEFAULT_AS_OF)
    assert stored.count() == 0 and stored.columns == DAILY_PERFORMANCE.fieldNames()
