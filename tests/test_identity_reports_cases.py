"""Hand-derived cases for identity resolution and the reports.

Logins, names and addresses below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import frame
from querylens.config import DEFAULT_CONFIG
from querylens.operators import identity
from querylens.plans import reports
from querylens.schemas import TABLE_USAGE, USER_ACCESS
from querylens.sources.state import DuplicateKeyError, sync_columns, upsert


def hr(spark, rows):
    base = {"full_name": "X", "job_title": "eng", "cost_center_hierarchy": "C > D > T", "active_status": 1,
            "is_deleted": False}
    return frame(spark, "employees", [{**base, **r} for r in rows])


def resolve(spark, logins, employees, grants=(), roles=(), aliases=(), **kw):
    lg = spark.createDataFrame([(x,) for x in logins], "user_email string")
    al = spark.createDataFrame(list(aliases), "login_email string, hr_email string")
    out = identity.resolve_identity(
        lg, employees, frame(spark, "role_grants", list(grants)), frame(spark, "roles", list(roles)), al, **kw
    )
    return {r.user_email: r for r in out.collect()}


def test_user_types(spark):
    got = resolve(spark, ["sa_job", "sa_backup", "sam.x@example.com", "<system>", None], hr(spark, []))
    assert got["sa_job"].user_type == "service_account"
    assert got["sa_backup"].user_type == "service_account"
    assert got["sam.x@example.com"].user_type == "human"
    assert got["<system>"].user_type == "system"
    assert got[None].user_type == "human" and got[None].employee_name is None


def test_alias_wins_over_bridge_and_roles_follow_login(spark):
    emp = hr(spark, [
        {"primary_work_email": "ann.lee@example.com", "first_name": "Ann", "last_name": "Lee", "full_name": "Ann"},
        {"primary_work_email": "other@example.com", "first_name": "O", "last_name": "T", "full_name": "Other"},
    ])
    grants = [{"subject_user": "ANN.LEE@legacy.example", "role_id": 1},
              {"subject_user": "ann.lee@legacy.example", "role_id": 1},
              {"subject_user": "ann.lee@legacy.example", "role_id": 2},
              {"subject_user": "ann.lee@legacy.example", "role_id": 99}]
    roles = [{"id": 1, "name": "analyst"}, {"id": 2, "name": "Sandbox_User"}]
    got = resolve(spark, ["ann.lee@legacy.example"], emp, grants, roles,
                  aliases=[("ann.lee@legacy.example", "other@example.com")])
    row = got["ann.lee@legacy.example"]
    assert row.hr_email == "other@example.com" and row.employee_name == "Other"
    assert row.roles == ["Sandbox_User", "analyst"]
    bridged = resolve(spark, ["ann.lee@legacy.example"], emp)["ann.lee@legacy.example"]
    assert bridged.hr_email == "ann.lee@example.com" and bridged.employee_name == "Ann" and bridged.roles is None
    plain = resolve(spark, ["ann.lee@legacy.example"], emp, use_aliases=False, use_bridge=False)
    # without the bridge the handle fallback still finds Ann by first.last
    assert plain["ann.lee@legacy.example"].hr_email == "ann.lee@legacy.example"
    assert plain["ann.lee@legacy.example"].employee_name == "Ann"


def test_handle_fallback_is_per_row_and_restrictable(spark):
    emp = hr(spark, [
        {"primary_work_email": "bo.kim@example.com", "first_name": "Bo", "last_name": "Kim", "full_name": "Bo A",
         "cost_center": None},
        {"primary_work_email": "bo.kim2@example.com", "first_name": "Bo", "last_name": "Kim", "full_name": "Bo B",
         "cost_center": "1 - Team"},
    ])
    got = resolve(spark, ["bo.kim@example.com", "bo.kim@guest.example"], emp)
    assert got["bo.kim@example.com"].employee_name == "Bo A" and got["bo.kim@example.com"].cost_center is None
    assert got["bo.kim@guest.example"].employee_name == "Bo A"
    restricted = resolve(spark, ["bo.kim@guest.example"], emp, handle_domains=DEFAULT_CONFIG.handle_domains)
    assert restricted["bo.kim@guest.example"].employee_name is None


def test_active_record_wins_duplicates(spark):
    emp = hr(spark, [
        {"primary_work_email": "Cy.Po@example.com", "first_name": "Cy", "last_name": "Po", "full_name": "A Old",
         "job_title": "old", "active_status": 0},
        {"primary_work_email": "cy.po@example.com", "first_name": "Cy", "last_name": "Po", "full_name": "B New",
         "job_title": "new", "active_status": 1},
        {"primary_work_email": "gone@example.com", "first_name": "G", "last_name": "O", "is_deleted": True},
        {"primary_work_email": "unk@example.com", "first_name": "U", "last_name": "K", "is_deleted": None},
    ])
    d = identity.employee_directory(emp)
    by_email = {r.email: r for r in identity.employees_by_email(d).collect()}
    assert set(by_email) == {"cy.po@example.com"} and by_email["cy.po@example.com"].job_title == "new"


def usage_rows(spark, rows):
    base = {"first_accessed": dt.date(2024, 6, 1), "last_accessed": dt.date(2024, 6, 30), "read_count": 0,
            "write_count": 0, "total_bytes_scanned": 0, "total_rows_scanned": 0, "usage_status": "active",
            "table_exists": True, "is_dbt_model": False}
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in TABLE_USAGE.fields) for r in full], TABLE_USAGE)


def test_score_rounding_and_variants(spark):
    u = usage_rows(spark, [
        {"catalog_name": "c", "schema_name": "s", "table_name": "a", "total_query_count": 7, "unique_users": 1,
         "days_since_last_access": 2},
        {"catalog_name": "c", "schema_name": "s", "table_name": "b", "total_query_count": 7, "unique_users": 1,
         "days_since_last_access": 0},
        {"catalog_name": "c", "schema_name": "s", "table_name": "c", "total_query_count": 23, "unique_users": 1,
         "days_since_last_access": 40, "usage_status": "low_usage"},
    ])
    tiers = {r.table_name: r.priority_score for r in reports.priority_tiers(u).collect()}
    assert tiers == {"a": 3.5, "b": 7.0, "c": 0.58}
    empty_access = spark.createDataFrame([], USER_ACCESS)
    rec = {r.table_name: r.priority_score for r in reports.context_recommendation(u, empty_access).collect()}
    assert rec == {"a": 3.5, "b": 7.0, "c": 0.6}
    act = {r.table_name: r.priority_score for r in reports.active_priority(u).collect()}
    assert act == {"a": 3, "b": 7}


def test_tiers_split_at_50_and_200(spark):
    u = usage_rows(spark, [
        {"catalog_name": "c", "schema_name": "s", "table_name": f"t{i:03d}", "total_query_count": 1000 - i,
         "unique_users": 1, "days_since_last_access": 1}
        for i in range(201)
    ])
    counts = {}
    for r in reports.priority_tiers(u).collect():
        counts[r.ai_context_tier] = counts.get(r.ai_context_tier, 0) + 1
    assert sorted(counts.values()) == [1, 50, 150]


def access_rows(spark, rows):
    base = {"catalog_name": "c", "schema_name": "s", "table_name": "t", "write_count": 0, "read_count": 0,
            "bytes_scanned": 0, "rows_scanned": 0, "user_type": "human", "last_accessed": dt.date(2024, 6, 30)}
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in USER_ACCESS.fields) for r in full], USER_ACCESS)


def test_consumers_keep_nulls_and_repeat_people(spark):
    a = access_rows(spark, [
        {"user_email": "ann@x", "source": "cli", "query_count": 9, "employee_name": "Ann", "cost_center": "1 - A"},
        {"user_email": "ann@x", "source": "bi", "query_count": 8, "employee_name": "Ann", "cost_center": "1 - A"},
        {"user_email": "zed@x", "source": "cli", "query_count": 7, "employee_name": None, "cost_center": None},
        {"user_email": "bo@x", "source": "cli", "query_count": 6, "employee_name": "Bo", "cost_center": "2 - B"},
        {"user_email": "sa_job", "source": "dbt", "query_count": 99, "user_type": "service_account"},
    ])
    u = usage_rows(spark, [{"catalog_name": "c", "schema_name": "s", "table_name": "t", "total_query_count": 5,
                            "unique_users": 4, "days_since_last_access": 1}])
    row = reports.context_recommendation(u, a).collect()[0]
    assert row.top_users == ["Ann", "Ann", None]
    assert row.teams == ["1 - A", None]
    assert row.primary_source == "dbt"
    person = reports.context_recommendation(u, a, per_person=True).collect()[0]
    assert person.top_users == ["Ann", None, "Bo"]


def test_team_cutoff_and_null_team(spark):
    rows = [{"table_name": f"t{i:02d}", "user_email": "ann@x", "source": "cli", "query_count": 100 - i,
             "cost_center": "1 - A"} for i in range(21)]
    rows.append({"table_name": "t00", "user_email": "zed@x", "source": "cli", "query_count": 1, "cost_center": None})
    a = access_rows(spark, rows)
    assert reports.team_top_tables(a).count() == 20
    assert reports.team_totals(a).count() == 22
    shares = reports.cost_by_team(a.withColumn("bytes_scanned", F.lit(10).cast("long"))).collect()
    assert abs(sum(r.bytes_share for r in shares) - 1.0) < 1e-12


def test_upsert_rejects_repeated_keys_and_keeps_the_rest(spark):
    key = ["k"]
    prev = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, v int")
    changes = spark.createDataFrame([("b", 20), (None, 30), ("c", 40)], "k string, v int")
    got = sorted((r.k or "", r.v) for r in upsert(prev, changes, key).collect())
    assert got == [("", 30), ("a", 1), ("b", 20), ("c", 40)]
    with pytest.raises(DuplicateKeyError):
        upsert(prev, changes.unionByName(changes.limit(1)), key)


def test_sync_columns_adds_drops_and_casts(spark):
    from pyspark.sql import types as T

    prev = spark.createDataFrame([("x", 1)], "a string, n int")
    target = T.StructType([T.StructField("n", T.LongType()), T.StructField("b", T.StringType())])
    out = sync_columns(prev, target)
    assert out.schema == target and out.collect()[0].asDict() == {"n": 1, "b": None}


def test_snapshot_picks_latest_on_or_before(spark):
    from querylens.operators.catalog import inventory_changes, snapshot_table_inventory

    inv = frame(spark, "table_inventory", [
        {"table_catalog": "L", "table_schema": "s", "table_name": "a", "snapshot_date": dt.date(2024, 6, 24)},
        {"table_catalog": "l", "table_schema": "S", "table_name": "A", "snapshot_date": dt.date(2024, 7, 1)},
        {"table_catalog": "l", "table_schema": "s", "table_name": "b", "snapshot_date": dt.date(2024, 7, 1)},
        {"table_catalog": "l", "table_schema": "pg_catalog", "table_name": "c", "snapshot_date": dt.date(2024, 7, 1)},
    ])
    assert snapshot_table_inventory(inv, dt.date(2024, 6, 1)).count() == 0
    assert sorted(r.table_name for r in snapshot_table_inventory(inv, dt.date(2024, 6, 30)).collect()) == ["a"]
    changes = {r.table_name: r.change for r in inventory_changes(inv, dt.date(2024, 6, 24), dt.date(2024, 7, 1)).collect()}
    assert changes == {"b": "added"}


def test_union_of_inventories_and_session_catalog(spark):
    from querylens.operators.catalog import inventory_from_catalog, union_inventories

    day = dt.date(2024, 7, 1)
    a = spark.createDataFrame([("lakehouse", "s", "t", day), ("lakehouse", "s", "t", day)], "c string, s string, t string, d date")
    b = spark.createDataFrame([("warehouse", "s", "u", day)], "x string, y string, z string, w date")
    assert union_inventories(a, b).count() == 2
    spark.sql("CREATE DATABASE IF NOT EXISTS inv_test")
    spark.sql("CREATE TABLE IF NOT EXISTS inv_test.sample_table (id INT) USING parquet")
    listed = inventory_from_catalog(spark, "spark_catalog", ["inv_test"], day).collect()
    assert [(r.table_schema, r.table_name) for r in listed] == [("inv_test", "sample_table")]


def test_repeated_alias_does_not_multiply_rows(spark):
    emp = hr(spark, [{"primary_work_email": "a@example.com", "first_name": "A", "last_name": "B"}])
    got = resolve(spark, ["x@example.com"], emp, aliases=[("x@example.com", "b@example.com"),
                                                          ("x@example.com", "a@example.com")])
    assert len(got) == 1 and got["x@example.com"].hr_email == "a@example.com"
