"""Other platforms' exported query logs, brought to the columns of the query log and its table accesses.

A mapping, plain data that can be kept as JSON, says which of an export's
columns hold what. It is checked against the export and compiled into one
select, without Python functions, so that Spark reads only the columns it names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylens.schemas import TK

# Either one column with a list of objects (object_name, object_domain), whose
# names are CATALOG.SCHEMA.TABLE, or three columns with the parts of one table's name.
LogMapping = Mapping[str, str | Sequence[str]]
TABLES_READ, TABLES_WRITTEN = "tables_read", "tables_written"
MAPPED = ("query_id", "create_time", "usr", TABLES_READ, TABLES_WRITTEN)

ACCESS_HISTORY_MAPPING: LogMapping = {
    "query_id": "query_id",
    "create_time": "query_start_time",
    "usr": "user_name",
    TABLES_READ: "direct_objects_accessed",
    TABLES_WRITTEN: "objects_modified",
}

# A dot followed by an even number of double quotes up to the end of the name
# lies outside any quoted part.
_DOT_OUTSIDE_QUOTES = r"\.(?=(?:[^\"]*\"[^\"]*\")*[^\"]*$)"
_QUOTED = r'^"(.*)"$'


class MappingError(ValueError):
    """A mapping that does not fit its export."""


def check_mapping(export: DataFrame, mapping: LogMapping) -> None:
    """Raise ``MappingError`` unless ``mapping`` has all its entries and names only columns of ``export``."""
    if set(mapping) != set(MAPPED):
        raise MappingError(f"a mapping has the entries {', '.join(MAPPED)}, not {', '.join(mapping)}")
    for entry, columns in mapping.items():
        named = [columns] if isinstance(columns, str) else list(columns)
        if len(named) != (1 if isinstance(columns, str) else len(TK)) or (len(named) > 1 and entry not in (TABLES_READ, TABLES_WRITTEN)):
            raise MappingError(f"{entry} is one column, or for tables the three of catalog, schema and table name")
        missing = [c for c in named if c not in export.columns]
        if missing:
            raise MappingError(f"{entry} names {', '.join(missing)}, which the export lacks; it has {', '.join(export.columns)}")


def _objects(columns: str | Sequence[str], is_output: bool) -> Column:
    """Objects of one direction: a dotted name or the parts of one, the other being NULL."""
    none = F.lit(None).cast("string")

    def item(name: Column, domain: Column, parts: Sequence[Column]) -> Column:
        return F.struct(
            name.alias("name"), domain.alias("object_domain"), *(p.alias(c) for c, p in zip(TK, parts)), F.lit(is_output).alias("is_output")
        )

    if isinstance(columns, str):
        listed = F.transform(F.col(f"`{columns}`"), lambda o: item(o["object_name"], o["object_domain"], [none] * 3))
        return F.coalesce(listed, F.array())
    return F.array(item(none, F.lit("Table"), [F.col(f"`{c}`") for c in columns]))


def _part(raw: Column) -> Column:
    quoted = raw.rlike(_QUOTED)
    return F.when(quoted, F.regexp_extract(raw, _QUOTED, 1)).otherwise(F.lower(raw))


def adapt_log(export: DataFrame, mapping: LogMapping) -> DataFrame:
    """One access row per table read (is_output false) or written (true) by each row of ``export``.

    Logins are lower-cased. A dotted name is split at dots outside double quotes:
    a quoted part keeps its case without the quotes, an unquoted part is lower-cased.
    Names given in three columns stay as they are, and count as tables.
    Names that do not give exactly three non-empty parts drop.
    """
    check_mapping(export, mapping)
    rows = export.select(
        F.col(f"`{mapping['query_id']}`").alias("query_id"),
        F.col(f"`{mapping['create_time']}`").alias("create_time"),
        F.lower(f"`{mapping['usr']}`").alias("usr"),
        F.inline(F.concat(_objects(mapping[TABLES_READ], False), _objects(mapping[TABLES_WRITTEN], True))),
    ).withColumn("parts", F.split("name", _DOT_OUTSIDE_QUOTES, -1))
    dotted = F.col("name").isNotNull()
    return (
        rows.where(~dotted | (F.size("parts") == 3))
        .select(
            "query_id",
            "create_time",
            "usr",
            *(F.when(dotted, _part(F.col("parts")[k])).otherwise(F.col(c)).alias(c) for k, c in enumerate(TK)),
            "is_output",
            "object_domain",
        )
        .where(" AND ".join(f"length({c}) > 0" for c in TK))
    )


def adapt_access_history(history: DataFrame) -> DataFrame:
    """``adapt_log`` for access histories with nested lists of the objects read and written."""
    return adapt_log(history, ACCESS_HISTORY_MAPPING)
