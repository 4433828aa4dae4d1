"""Inputs by any path form, large days in several files, identities that renew, and exact scores."""

import os

from pyspark.sql import functions as F

from helpers import at, frame
from querylens import jobs
from querylens.functions.columns import integer_ratio, priority_parts, ratio_rounded_half_up
from querylens.sources.store import ModelStore
from querylens.sources.tables import Inputs


def test_optional_inputs_are_found_by_every_path_form(spark, small_dir):
    for path in (small_dir, f"file:{small_dir}"):
        inp = Inputs.from_dir(spark, path)
        assert inp.employees.count() > 0 and inp.table_inventory.count() > 0


def test_missing_optional_input_is_empty(spark, small_dir, tmp_path):
    for name in ("query_log", "table_accesses"):
        os.symlink(os.path.join(small_dir, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    assert Inputs.from_dir(spark, f"file:{tmp_path}").employees.count() == 0


def test_large_day_is_written_by_several_tasks(spark):
    store = ModelStore(spark, f"{spark.conf.get('spark.checkpoint.dir')}/large-day", {"rows": ["day"]})
    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(key)
    rows = spark.range(0, 200_000, 1, 8).select("id", F.rand(1).alias("x"), F.lit("2024-06-01").alias("day"))
    try:
        spark.conf.set(key, "100k")
        stored = store.commit_version(rows, "rows", "v1")
    finally:
        spark.conf.set(key, before)
    assert stored.count() == 200_000
    assert len(stored.inputFiles()) > 1


def test_scores_are_exact_beyond_doubles(spark):
    cases = [(123456789012345, 100, 7), (10_000_000_007, 5_000_003, 3), (9_000_000_000_000, 2_000_000, 180), (23, 1, 40)]
    df = spark.createDataFrame(cases, "q long, u long, d long")
    num, den = priority_parts(F.col("q"), F.col("u"), F.col("d"))
    got = df.select("q", "u", "d", integer_ratio(num, den), ratio_rounded_half_up(num, den, 2)).collect()
    for q, u, d, whole, rounded in got:
        assert whole == q * u // d
        assert rounded == (200 * q * u + d) // (2 * d) / 100.0


def test_new_logins_and_roles_arrive_in_a_lasting_store(spark):
    store = ModelStore.in_session(spark)

    def inputs(role, *logins):
        log = [
            {"query_id": f"2024060{k}_000000_0000{k}_aaaaa", "create_time": at(2024, 6, k), "end_time": at(2024, 6, k),
             "usr": login, "query_state": "FINISHED"}
            for k, login in enumerate(logins, 1)
        ]
        seen = [{"query_id": r["query_id"], "catalog_name": "c", "schema_name": "s", "table_name": "t"} for r in log]
        return Inputs.from_frames(
            spark,
            query_log=frame(spark, "query_log", log),
            table_accesses=frame(spark, "table_accesses", seen),
            roles=frame(spark, "roles", [{"id": 1, "name": role}]),
            role_grants=frame(spark, "role_grants", [{"subject_user": x, "role_id": 1} for x in logins]),
        )

    first, second = at(2024, 6, 2), at(2024, 6, 9)
    jobs.refresh_access_run(store, inputs("reader", "ann@example.com"), first)
    later = inputs("owner", "ann@example.com", "bob@example.com", "ann@example.com")
    rows = jobs.refresh_access_run(store, later, second).collect()
    assert {r["user_type"] for r in rows} == {"human"}
    assert all("owner" in str(r["roles"]) for r in rows)
    # A rerun at a stored clock returns the stored state.
    assert jobs.refresh_access_run(store, inputs("other", "eve@example.com"), second).count() == len(rows)
