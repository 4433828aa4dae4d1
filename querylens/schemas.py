"""Declared input schemas and the output schemas of the stored models."""

from __future__ import annotations

from pyspark.sql import types as T


_OBJECT_LIST = T.ArrayType(
    T.StructType(
        [T.StructField("object_name", T.StringType()), T.StructField("object_domain", T.StringType())]
    )
)

# Column types used by the declared schemas, by their SQL names.
_TYPES = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "double": T.DoubleType(),
    "array<string>": T.ArrayType(T.StringType()),
    "objects": _OBJECT_LIST,
}


def ddl(spec: str) -> T.StructType:
    """Build a nullable StructType from ``name type, ...`` with the types above."""
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(T.StructField(name, _TYPES[kind], True))
    return T.StructType(fields)


TK = ("catalog_name", "schema_name", "table_name")

MEASURES = (
    "wall_time_ms",
    "cpu_time_ms",
    "queued_time_ms",
    "peak_user_memory_bytes",
    "peak_task_total_memory",
    "completed_splits",
    "total_bytes",
    "output_bytes",
    "total_rows",
)

QUERY_LOG = ddl(
    "query_id string, create_time timestamp, end_time timestamp, usr string, source string, "
    "resource_group_id string, query_state string, "
    + ", ".join(f"{m} bigint" for m in MEASURES)
)

TABLE_ACCESSES = ddl(
    "query_id string, catalog_name string, schema_name string, table_name string, "
    "is_output boolean, physical_bytes bigint, physical_rows bigint"
)

ACCESS_HISTORY = ddl(
    "query_id string, query_start_time timestamp, user_name string, "
    "direct_objects_accessed objects, objects_modified objects"
)

TABLE_INVENTORY = ddl("table_catalog string, table_schema string, table_name string, snapshot_date date")

MODEL_METADATA = ddl(
    "database_name string, schema_name string, alias string, unique_id string, materialization string, "
    "owner string, path string, package_name string, tags array<string>, generated_at timestamp"
)

EMPLOYEES = ddl(
    "primary_work_email string, first_name string, last_name string, full_name string, job_title string, "
    "cost_center string, cost_center_hierarchy string, active_status int, is_deleted boolean"
)

ROLES = ddl("id bigint, name string")
ROLE_GRANTS = ddl("subject_user string, role_id bigint")
LOGIN_ALIASES = ddl("login_email string, hr_email string")

INPUTS = {
    "query_log": QUERY_LOG,
    "table_accesses": TABLE_ACCESSES,
    "access_history": ACCESS_HISTORY,
    "table_inventory": TABLE_INVENTORY,
    "model_metadata": MODEL_METADATA,
    "employees": EMPLOYEES,
    "roles": ROLES,
    "role_grants": ROLE_GRANTS,
    "login_aliases": LOGIN_ALIASES,
}

IDENTITY_COLUMNS = (
    "user_type",
    "employee_name",
    "job_title",
    "cost_center",
    "cost_center_hierarchy",
    "roles",
)

TABLE_USAGE = ddl(
    "catalog_name string, schema_name string, table_name string, first_accessed date, last_accessed date, "
    "total_query_count bigint, unique_users bigint, write_count bigint, read_count bigint, "
    "total_bytes_scanned bigint, total_rows_scanned bigint, days_since_last_access bigint, "
    "usage_status string, table_exists boolean, removed_at date, is_dbt_model boolean, "
    "dbt_unique_id string, dbt_materialization string, dbt_owner string, dbt_tags array<string>, "
    "dbt_path string, dbt_package string"
)
TABLE_USAGE_KEY = TK

USER_ACCESS = ddl(
    "catalog_name string, schema_name string, table_name string, user_email string, source string, "
    "first_accessed date, last_accessed date, last_accessed_ts timestamp, query_count bigint, "
    "write_count bigint, read_count bigint, bytes_scanned bigint, rows_scanned bigint, "
    "user_type string, employee_name string, job_title string, cost_center string, "
    "cost_center_hierarchy string, roles array<string>"
)
USER_ACCESS_KEY = TK + ("user_email", "source")

DAILY_PERFORMANCE = ddl(
    "date date, user_email string, source string, resource_group_id string, query_count bigint, "
    "successful_count bigint, failed_count bigint, sum_wall_ms bigint, sum_cpu_ms bigint, "
    "sum_queued_ms bigint, sum_bytes_scanned bigint, sum_output_bytes bigint, sum_rows_scanned bigint, "
    "max_wall_ms bigint, max_mem_bytes bigint, max_task_mem_bytes bigint, max_queued_ms bigint, "
    "sum_splits bigint, max_splits bigint, p50_wall_ms bigint, p95_wall_ms bigint, p99_wall_ms bigint, "
    "p50_mem_bytes bigint, p95_mem_bytes bigint, p99_mem_bytes bigint, p95_queued_ms bigint, "
    "queries_queued_over_1s bigint, queries_queued_over_10s bigint, first_seen_ts timestamp, "
    "last_seen_ts timestamp, user_type string, employee_name string, job_title string, "
    "cost_center string, cost_center_hierarchy string, roles array<string>"
)
DAILY_PERFORMANCE_KEY = ("date", "user_email", "source", "resource_group_id")

LOGIN_IDENTITY = ddl(
    "user_email string, hr_email string, user_type string, employee_name string, job_title string, "
    "cost_center string, cost_center_hierarchy string, roles array<string>"
)
