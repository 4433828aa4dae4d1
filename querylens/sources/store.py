"""Stored model states: versioned Parquet folders with an atomic commit marker.

Each run of a model writes its next state to a new folder
``<root>/<model>/<as_of stamp>-<run id>``: all of it, or only what it changed
(``commit_changes``), which readers put together with the versions before. Spark's file committer writes
``_SUCCESS`` only after every task has committed, so a folder without it is an
interrupted run and is never read: a stop before commit leaves the prior state
as the current one. Readers take the complete folder with the latest stamp at
or before (or strictly before) a run clock. Re-running at a stamp that already
has a complete state returns that state instead of writing again, which makes
every daily run idempotent. Nothing is ever overwritten or deleted.

``state_root`` returns the shared folder named by ``spark.checkpoint.dir``; on a
cluster that must be shared storage. Only a local-mode session without the
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.config import as_utc
from querylens.schemas import DAILY_PERFORMANCE, TABLE_USAGE, USER_ACCESS, USER_ACCESS_KEY
from querylens.sources.state import add_up, sync_columns

_SUCCESS = "_SUCCESS"

# Stored tables partitioned by day: the performance model by its date, and
# materialized activity by the UTC day of creation, so time slices prune.
PARTITIONING = {
    "daily_performance": ["date"],
    "user_events": ["event_date"],
    "query_rows": ["event_date"],
    "performance_by_date": ["date"],
}

MODEL_SCHEMAS = {
    "table_usage": TABLE_USAGE,
    "user_access": USER_ACCESS,
    "daily_performance": DAILY_PERFORMANCE,
}

# Models whose runs may store rows to add to those of earlier versions: the key, and how measures add up.
ADDED_UP = {
    "user_access": (
        USER_ACCESS_KEY,
        {"first_accessed": F.min, "last_accessed": F.max, "last_accessed_ts": F.max}
        | dict.fromkeys(("query_count", "write_count", "read_count", "bytes_scanned", "rows_scanned"), F.sum),
    ),
}

# In the folder names of versions that hold only changes.
_CHANGES = "-changes-"


def state_root(spark: SparkSession) -> str:
    """The shared folder for model states and lineage cuts, from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="querylens-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def input_fingerprint(spark: SparkSession, *paths: str) -> str:
    """A version stamp naming exactly these input files (paths, sizes and times).

    Storing a derived table under it makes a rerun over the same files find
    its earlier result instead of writing again.
    """
    import hashlib

    digest = hashlib.sha256()
    for path in paths:
        for name, length, mtime in _Fs(spark, path).file_facts(path):
            digest.update(f"{name}|{length}|{mtime}\n".encode())
    return "in" + digest.hexdigest()[:24]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` once in the shared checkpoint folder and read it from there.

    Used where a small intermediate (a daily delta, recomputed days) feeds two
    branches of a plan: Spark prunes each branch's columns differently, so the
    branches would not share an exchange and the intermediate's whole lineage
    (including the scans of the log and the accesses) would run twice.
    """
    state_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stamp(as_of: datetime) -> str:
    return as_utc(as_of).strftime("%Y%m%dT%H%M%S%f")


class _Fs:
    """Minimal Hadoop FileSystem access for listing and existence checks."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_dir(self, path: str) -> bool:
        p = self._path(path)
        return self._fs.exists(p) and self._fs.getFileStatus(p).isDirectory()

    def file_facts(self, path: str) -> list[tuple[str, int, int]]:
        """(path, length, modification time) of every file under ``path``."""
        found = []
        it = self._fs.listFiles(self._path(path), True)
        while it.hasNext():
            st = it.next()
            found.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
        return sorted(found)

    def size(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getLength()

    def children(self, path: str) -> list[str]:
        p = self._path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (on any Hadoop file system)."""
    return _Fs(spark, path).is_dir(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system Spark takes it to be."""
    return _Fs(spark, path).exists(path)


class ModelStore:
    """Versioned states of the stored models under one root folder."""

    def __init__(self, spark: SparkSession, root: str, partition_by: dict[str, list[str]] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_by = partition_by if partition_by is not None else dict(PARTITIONING)
        self._fs = _Fs(spark, self.root)

    @classmethod
    def in_session(cls, spark: SparkSession, namespace: str | None = None) -> "ModelStore":
        """A store under the session's shared folder, in a fresh namespace if none is given."""
        name = namespace or f"models-{uuid.uuid4().hex[:12]}"
        return cls(spark, f"{state_root(spark)}/{name}")

    def _versions(self, model: str) -> list[tuple[str, str]]:
        base = f"{self.root}/{model}"
        found = []
        for name in self._fs.children(base):
            if "-" not in name:
                continue
            st = name.split("-", 1)[0]
            if self._fs.exists(f"{base}/{name}/{_SUCCESS}"):
                found.append((st, name))
        return sorted(found)

    def location(self, model: str, as_of: datetime, before: bool = False) -> str | None:
        """Folder of the latest complete state at (or strictly before) ``as_of``."""
        limit = stamp(as_of)
        chosen = None
        for st, name in self._versions(model):
            if st < limit or (st == limit and not before):
                if chosen is None or st > chosen[0]:
                    chosen = (st, name)
        return f"{self.root}/{model}/{chosen[1]}" if chosen else None

    def read(
        self, model: str, as_of: datetime, before: bool = False, first_day: date | None = None
    ) -> DataFrame | None:
        """The latest complete state, of a model partitioned by day on request only from ``first_day`` on."""
        loc = self.location(model, as_of, before)
        if loc is None:
            return None
        return self._read_state(model, loc.rsplit("/", 1)[1], first_day=first_day)

    def versions(self, model: str) -> list[tuple[str, str]]:
        """(stamp, folder) of every complete version, one per stamp, in stamp order."""
        first: dict[str, str] = {}
        for st, name in self._versions(model):
            first.setdefault(st, name)
        return sorted(first.items())

    def folder(self, model: str, name: str) -> str:
        return f"{self.root}/{model}/{name}"

    def read_previous(self, model: str, as_of: datetime, first_day: date | None = None) -> DataFrame | None:
        """The state committed by the latest run strictly before ``as_of``."""
        return self.read(model, as_of, before=True, first_day=first_day)

    def committed(self, model: str, as_of: datetime) -> DataFrame | None:
        """The complete state at exactly ``as_of``, if a run has stored one."""
        name = dict(self.versions(model)).get(stamp(as_of))
        return None if name is None else self.read_version(model, name)

    def commit(self, df: DataFrame, model: str, as_of: datetime) -> DataFrame:
        """Store ``df`` as the state at ``as_of`` and return it read back from storage.

        If a complete state at this stamp already exists, it is returned unchanged.
        """
        return self.commit_version(df, model, stamp(as_of))

    def commit_changes(self, df: DataFrame, model: str, as_of: datetime) -> DataFrame:
        """Store only what the run at ``as_of`` changed in the state before it, and return the stored rows.

        In a partitioned model ``df`` has whole partitions, which replace earlier
        ones. In others it has rows to add (``ADDED_UP``). When those of earlier runs
        have outgrown the last whole state, this run stores a whole state again, so
        that readers never open much more than the state.
        """
        versions = [name for st, name in self.versions(model) if st < stamp(as_of)]
        if versions and model in ADDED_UP:
            folders = [self.folder(model, name) for name in self._since_whole(model, versions[-1])]
            whole, *added = map(self._fs.size, folders)
            if sum(added) > whole:
                return self.commit(add_up([*(self._read_at(model, f) for f in folders), df], *ADDED_UP[model]), model, as_of)
        return self.commit_version(df, model, stamp(as_of), changes=bool(versions))

    def commit_version(self, df: DataFrame, model: str, st: str, *, changes: bool = False) -> DataFrame:
        """Store ``df`` under an explicit version stamp (sortable text, no '-')."""
        for s, name in self._versions(model):
            if s == st:
                return self._read_at(model, f"{self.root}/{model}/{name}", df.schema)
        loc = f"{self.root}/{model}/{st}{_CHANGES if changes else '-'}{uuid.uuid4().hex[:12]}"
        parts = self.partition_by.get(model)
        if parts:
            # Few files per partition value, while Spark still deals a large value
            # (a day with many events) out to several tasks.
            gathered = df.hint("rebalance", *map(F.col, parts))
            writer = gathered.write.mode("errorifexists").partitionBy(*parts)
        else:
            writer = df.write.mode("errorifexists")
        writer.parquet(loc)
        return self._read_at(model, loc, df.schema)

    def last_run(self, model: str, as_of: datetime) -> datetime | None:
        """The clock of the latest complete state strictly before ``as_of``."""
        earlier = [st for st, _ in self.versions(model) if st < stamp(as_of)]
        return datetime.strptime(earlier[-1] + "+0000", "%Y%m%dT%H%M%S%f%z") if earlier else None

    def read_since(self, model: str, start: datetime) -> DataFrame | None:
        """The rows of all complete versions from ``start`` on together, for tables that hold only what each run added."""
        folders = [self.folder(model, name) for st, name in self.versions(model) if st >= stamp(start)]
        return self.spark.read.parquet(*folders) if folders else None

    def read_newest_parts(self, model: str, as_of: datetime) -> DataFrame | None:
        """Each partition from the newest version up to ``as_of`` that has it, for tables whose runs write only some partitions."""
        return self._newest_parts(model, [name for st, name in self.versions(model) if st <= stamp(as_of)])

    def _newest_parts(self, model: str, names: list[str], first_day: date | None = None) -> DataFrame | None:
        newest = {}
        for name in names:
            newest |= {part: name for part in self._fs.children(self.folder(model, name)) if "=" in part}
        parts: dict[str, list[str]] = {}
        for part, name in newest.items():
            if first_day is None or part.split("=", 1)[1] >= first_day.isoformat():
                parts.setdefault(self.folder(model, name), []).append(part)
        read = [self.spark.read.option("basePath", f).parquet(*(f"{f}/{p}" for p in ps)) for f, ps in parts.items()]
        if model in MODEL_SCHEMAS:
            read = [sync_columns(part, MODEL_SCHEMAS[model]) for part in read]
        return reduce(DataFrame.unionByName, read) if read else None

    def _since_whole(self, model: str, name: str) -> list[str]:
        """The last version up to ``name`` that is a whole state, and those with the changes since."""
        found = []
        for _, version in reversed(self.versions(model)):
            if version <= name:
                found.append(version)
                if _CHANGES not in version:
                    break
        return found[::-1]

    def _read_state(self, model: str, name: str, schema=None, first_day: date | None = None) -> DataFrame:
        """The whole state at version ``name``, with the earlier versions that it builds on."""
        names = self._since_whole(model, name) if _CHANGES in name else [name]
        if len(names) > 1 and model in ADDED_UP:
            return add_up([self._read_at(model, self.folder(model, n)) for n in names], *ADDED_UP[model])
        if len(names) > 1 or first_day is not None:
            rows = self._newest_parts(model, names, first_day)
            return self.spark.createDataFrame([], MODEL_SCHEMAS[model]) if rows is None else rows
        return self._read_at(model, self.folder(model, name), schema)

    def _read_at(self, model: str, loc: str, schema=None) -> DataFrame:
        """The table stored at ``loc``; a model's state is given the columns of its current layout."""
        # A partitioned table without rows has no files to take columns from.
        no_files = bool(self.partition_by.get(model)) and not self._fs.children(loc)
        if model in MODEL_SCHEMAS and not no_files:
            return sync_columns(self.spark.read.parquet(loc), MODEL_SCHEMAS[model])
        schema = MODEL_SCHEMAS.get(model, schema)
        if schema is not None:
            return self.spark.read.schema(schema).parquet(loc).select(*schema.fieldNames())
        return self.spark.read.parquet(loc)

    def read_version(self, model: str, name: str, schema=None) -> DataFrame:
        return self._read_state(model, name, schema)
