"""A live audit trail of who reads and writes tables that are tagged as sensitive.

The log and the accesses are joined as streams. Spark's state store keeps rows
whose partner has not come yet, in either order and however far apart, so no
batch reads earlier input again. The state grows with the number of queries; keep it
in RocksDB (``spark.sql.streaming.stateStore.providerClass``) for a long log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from querylens.functions.columns import login
from querylens.operators.catalog import latest_model_metadata
from querylens.operators.identity import enrich, resolve_identity
from querylens.schemas import TK, ddl
from querylens.sources.store import ModelStore

AUDIT = "sensitive_access"
SENSITIVE_ACCESS = ddl(
    "query_id string, create_time timestamp, query_state string, source string, user_email string, user_type string, "
    "employee_name string, cost_center string, roles array<string>, catalog_name string, schema_name string, "
    "table_name string, is_output boolean, physical_bytes bigint"
)


def sensitive_tables(metadata: DataFrame, tag: str = "pii") -> DataFrame:
    """Lower-cased keys of the tables whose newest model version has ``tag``."""
    tagged = latest_model_metadata(metadata).where(F.array_contains("tags", tag))
    return tagged.select(*(F.col(c).alias(f"sensitive_{k}") for c, k in zip(("database_name", "schema_name", "alias"), TK)))


def audit_sensitive_access(
    log_stream: DataFrame,
    access_stream: DataFrame,
    sensitive: DataFrame,
    employees: DataFrame,
    grants: DataFrame,
    roles: DataFrame,
    aliases: DataFrame | None,
    store: ModelStore,
    checkpoint: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Append each access to a sensitive table, with its query and the person behind it, to the audit table in ``store``.

    Copies of a log row count once, repeated accesses stay repeated. Each batch
    looks up its own logins in the HR data of the moment. A batch that is repeated after a
    stop finds its rows stored and writes nothing.
    """
    queries = log_stream.select("query_id", "create_time", "query_state", "source", login(F.col("usr")).alias("user_email"))
    same = [F.lower(c) == F.col(f"sensitive_{c}") for c in TK]
    accesses = access_stream.select("query_id", *TK, "is_output", "physical_bytes").join(sensitive, same, "left_semi")
    matched = accesses.join(queries.dropDuplicates(["query_id"]), "query_id")

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        if not rows.isEmpty():
            identity = resolve_identity(rows.select("user_email"), employees, grants, roles, aliases)
            store.commit_version(enrich(rows, identity).select(*SENSITIVE_ACCESS.fieldNames()), AUDIT, f"b{batch_id:012d}")
        rows.unpersist()

    writer = matched.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_audit(store: ModelStore) -> DataFrame:
    """All rows of the audit table so far."""
    folders = [store.folder(AUDIT, name) for _, name in store.versions(AUDIT)]
    if not folders:
        return store.spark.createDataFrame([], SENSITIVE_ACCESS)
    return store.spark.read.schema(SENSITIVE_ACCESS).parquet(*folders)
