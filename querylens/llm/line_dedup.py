"""Drop lines that earlier documents have, batch by batch, in a way that can be undone.

The index remembers every line of every document it was given, as exact
references from lines to documents. Most lines of a new batch are new, so
looking up each one would read that large table in vain. Cuckoo filters, small
sketches of all lines in the index, name the few that may be in it. Lines are
dealt to shards by their hash, and each shard has its own filters.

A document can be taken out again: its references are cancelled, and a line
without any left leaves its filter, which other sketches of sets cannot do. A later
document with that line then keeps it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.llm.joins import join_counted
from querylens.llm.tables import stored
from querylens.llm.words import mix

SHORTEST = 10  # characters of a line that counts as a repeat
WHITE_SPACE = " \t\n\x0b\x0c\r"
_SLOTS = 4  # fingerprints in a bucket
_SMALLEST = 1 << 12  # buckets
_FULL = 0.85
_ROUNDS = 500


class CuckooFilter:
    """A set of 64-bit hashes, kept as 16-bit fingerprints that each lie in one of two buckets."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells

    @classmethod
    def empty(cls, buckets: int) -> "CuckooFilter":
        return cls(np.zeros((buckets, _SLOTS), dtype=np.uint16))

    def _other(self, bucket: np.ndarray, print_: np.ndarray) -> np.ndarray:
        return bucket ^ (mix(print_.astype(np.uint64)) & np.uint64(len(self.cells) - 1)).astype(np.int64)

    def _place(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Fingerprints (never 0, which marks a free slot) and both buckets."""
        prints = ((hashes >> np.uint64(48)) % np.uint64(65_535) + np.uint64(1)).astype(np.uint16)
        bucket = (hashes & np.uint64(len(self.cells) - 1)).astype(np.int64)
        return prints, bucket, self._other(bucket, prints)

    def has_room(self, n: int) -> bool:
        return np.count_nonzero(self.cells) + n <= _FULL * self.cells.size

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be in the set; always true for those that are."""
        prints, one, other = self._place(hashes)
        return ((self.cells[one] == prints[:, None]) | (self.cells[other] == prints[:, None])).any(axis=1)

    def add(self, hashes: np.ndarray) -> bool:
        """Add all of these different hashes, or none if they find no place."""
        cells = self.cells.copy()
        prints, at, _ = self._place(hashes)
        rng = np.random.default_rng(len(hashes))
        for _ in range(_ROUNDS):
            if not len(at):
                self.cells = cells
                return True
            order = np.argsort(at, kind="stable")
            at, prints = at[order], prints[order]
            first = np.flatnonzero(np.diff(at, prepend=-1))
            nth = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
            taken = cells[at] != 0
            free = _SLOTS - taken.sum(axis=1)
            fits = nth < free
            slot = np.argsort(taken, axis=1, kind="stable")[np.arange(len(at)), np.minimum(nth, _SLOTS - 1)]
            cells[at[fits], slot[fits]] = prints[fits]
            # In a full bucket one newcomer takes another's slot, who moves to its other bucket, as do further newcomers.
            swap = np.flatnonzero(nth == free)
            victim = rng.integers(_SLOTS, size=len(swap))
            moved = cells[at[swap], victim]
            cells[at[swap], victim] = prints[swap]
            prints[swap] = moved
            at, prints = at[~fits], prints[~fits]
            at = self._other(at, prints)
        return False

    def remove(self, hashes: np.ndarray) -> None:
        """Take out hashes that are in the set."""
        for print_, *buckets in zip(*self._place(hashes)):
            for bucket in buckets:
                slots = np.flatnonzero(self.cells[bucket] == print_)
                if len(slots):
                    self.cells[bucket, slots[0]] = 0
                    break


def _hashes(lines: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(lines), dtype="<u8")[::2]


def _known(filters: list[CuckooFilter], hashes: np.ndarray) -> np.ndarray:
    known = np.zeros(len(hashes), dtype=bool)
    for f in filters:
        known |= f.contains(hashes)
    return known


def _add(filters: list[CuckooFilter], hashes: np.ndarray) -> None:
    """Add hashes to the last filter; when it is full, a larger one comes after it."""
    while not (filters and filters[-1].has_room(len(hashes)) and filters[-1].add(hashes)):
        buckets = 2 * len(filters[-1].cells) if filters else _SMALLEST
        while len(hashes) > _FULL * _SLOTS * buckets:
            buckets *= 2
        filters.append(CuckooFilter.empty(buckets))


def _remove(filters: list[CuckooFilter], hashes: np.ndarray) -> None:
    for f in filters:
        found = f.contains(hashes)
        f.remove(hashes[found])
        hashes = hashes[~found]


_FILTERS = "shard int, nth int, buckets int, cells binary"


def _through_filters(lines: DataFrame, filters: DataFrame, schema: str, step: Callable, finish: Callable) -> DataFrame:
    """Read ``lines`` (shard, line) shard by shard, each after its shard's filters.

    ``step(filters, lines)`` is called for some lines at a time, and ``finish(shard,
    filters)`` after a shard's last; both give data frames of ``schema``. A task
    holds one shard's filters and one batch of lines.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, own = None, []
        for batch in batches:
            for shard, rows in batch.groupby("shard", sort=False):
                if shard != current:
                    if current is not None:
                        yield from finish(current, own)
                    current, own = shard, []
                given = rows["cells"].notna()
                for buckets, cells in rows.loc[given, ["buckets", "cells"]].itertuples(index=False):
                    own.append(CuckooFilter(np.frombuffer(cells, np.uint16).reshape(int(buckets), _SLOTS).copy()))
                if not given.all():
                    yield from step(own, rows.loc[~given, "line"])
        if current is not None:
            yield from finish(current, own)

    rows = filters.withColumn("line", F.lit(None).cast("binary")).unionByName(lines, allowMissingColumns=True)
    return rows.repartition("shard").sortWithinPartitions("shard", F.asc_nulls_last("nth")).mapInPandas(run, schema)


def _references(docs: DataFrame) -> DataFrame:
    """(line, doc_id, version, places): each different line of a text that may count as a repeat, and where it stands."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for nth, text in enumerate(batch["text"]):
                places: dict[str, list[int]] = {}
                for place, line in enumerate((text or "").split("\n")):
                    line = line.strip(WHITE_SPACE)
                    if len(line) >= SHORTEST:
                        places.setdefault(line, []).append(place)
                lowered: dict[bytes, list[int]] = {}
                for line, at in places.items():
                    # Of bytes, lower() changes A to Z alone.
                    key = hashlib.blake2b(line.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest()
                    lowered.setdefault(key, []).extend(at)
                rows.extend((key, nth, at) for key, at in lowered.items())
            found = pd.DataFrame(rows, columns=["line", "nth", "places"])
            of = batch.iloc[found.pop("nth").astype(int)]
            yield found.assign(doc_id=of["doc_id"].to_numpy(), version=of["version"].to_numpy())

    texts = docs.select(F.col("doc_id").cast("string"), _version().alias("version"), "text")
    found = texts.mapInPandas(run, "line binary, doc_id string, version long, places array<int>")
    return found.withColumn("doc_id", F.col("doc_id").cast(id_type))


def _version() -> Column:
    """Tells rows apart that repeat an id with another text."""
    return F.xxhash64("text")


def _without(text: pd.Series, places: pd.Series) -> pd.Series:
    """Texts without the lines at these places."""

    def keep(text: str, places: np.ndarray | None) -> str:
        if places is None:
            return text
        gone = set(places.tolist())
        return "\n".join(line for place, line in enumerate(text.split("\n")) if place not in gone)

    return pd.Series([keep(*x) for x in zip(text, places)], dtype=object)


@dataclass(frozen=True)
class LineIndex:
    """The lines of all documents added so far.

    ``references`` has a row (line, doc_id, change) with 1 for each line of an
    added document and -1 for each of a removed one; ``filters`` are the shards'.
    Both are stored tables. An index never changes: ``add`` and ``remove`` return the next one.
    """

    references: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, shards: int = 64, id_type: str = "long") -> "LineIndex":
        """An index without documents. A shard should have at most some ten million lines: a task holds its filters."""
        references = spark.createDataFrame([], f"line binary, doc_id {id_type}, change int")
        return cls(references, spark.createDataFrame([], _FILTERS), shards)

    def _sharded(self, lines: DataFrame) -> DataFrame:
        return lines.select(F.pmod(F.xxhash64("line"), F.lit(self.shards)).cast("int").alias("shard"), "line")

    def _held(self, lines: DataFrame) -> DataFrame:
        """Those of some different lines that documents in the index have."""

        def step(filters: list[CuckooFilter], some: pd.Series) -> Iterator[pd.DataFrame]:
            yield some[_known(filters, _hashes(some))].to_frame("line")

        if self.filters.isEmpty():
            return lines.limit(0).select("line")
        likely = _through_filters(self._sharded(lines), self.filters, "line binary", step, lambda shard, filters: [])
        counted = self.references.join(stored(likely, "likely-lines"), "line", "left_semi").groupBy("line").agg(F.sum("change").alias("n"))
        return counted.where("n > 0").select("line")

    def _refiltered(self, lines: DataFrame, change: Callable[[list[CuckooFilter], np.ndarray], None]) -> DataFrame:
        """The filters after ``change`` by these different lines."""

        def step(filters: list[CuckooFilter], some: pd.Series) -> Iterator[pd.DataFrame]:
            change(filters, _hashes(some))
            return iter(())

        def finish(shard: int, filters: list[CuckooFilter]) -> Iterator[pd.DataFrame]:
            for nth, f in enumerate(filters):
                yield pd.DataFrame({"shard": [shard], "nth": [nth], "buckets": [len(f.cells)], "cells": [f.cells.tobytes()]})

        return stored(_through_filters(self._sharded(lines), self.filters, _FILTERS, step, finish), "line-filters")

    def add(self, docs: DataFrame) -> tuple["LineIndex", DataFrame]:
        """Add documents; return the next index and rows (doc_id, text, n_lines, n_dropped), one for every row of ``docs``.

        Lines are compared without white space at their ends and with A to Z in
        lower case. One of ten characters or more is dropped where a document in
        the index has it, or one of ``docs`` with a smaller id. Rows that repeat an
        id are one document, and so are those without an id, which come last. A
        NULL text is one empty line. Documents that the index has already must be removed first.
        """
        own = stored(_references(docs), "line-references")
        doc = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id")
        lines = stored(
            own.groupBy("line").agg(F.min(doc).alias("first"), F.max(doc).alias("last"), F.count("*").alias("n_rows")), "lines"
        )
        held = stored(self._held(lines).withColumn("held", F.lit(True)), "held-lines")
        judged = lines.join(held, "line", "left").withColumn("held", F.coalesce("held", F.lit(False)))
        repeated = stored(judged.where("held OR first != last").select("line", "first", "held", "n_rows"), "repeated-lines")
        dropped = (
            join_counted(own, repeated, ["line"])
            .where(F.col("held") | (doc != F.col("first")))
            .groupBy("doc_id", "version")
            # Rows that repeat a whole document repeat its places.
            .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"))
            .select(F.col("doc_id").alias("of"), F.col("version").alias("of_version"), "places")
        )
        text = F.coalesce("text", F.lit(""))
        kept = (
            docs.select("doc_id", text.alias("text"), _version().alias("version"))
            .join(dropped, F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version")), "left")
            .select(
                "doc_id",
                F.pandas_udf(_without, "string")("text", "places").alias("text"),
                (F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1).cast("long").alias("n_lines"),
                F.coalesce(F.size("places"), F.lit(0)).cast("long").alias("n_dropped"),
            )
        )
        references = own.select("line", "doc_id", F.lit(1).alias("change")).distinct()
        new = lines.join(held, "line", "left_anti")
        return replace(
            self,
            references=self.references.unionByName(stored(references, "line-changes")),
            filters=self._refiltered(new, _add),
        ), kept

    def remove(self, doc_ids: DataFrame) -> "LineIndex":
        """The index without the documents whose ids are in column doc_id of ``doc_ids``; unknown ones are ignored."""
        left = self.references.join(doc_ids.select("doc_id").distinct(), "doc_id", "left_semi")
        gone = stored(left.groupBy("line", "doc_id").agg(F.sum("change").alias("n")).where("n > 0").selectExpr("line", "doc_id", "-1 AS change"), "line-changes")
        references = self.references.unionByName(gone)
        lines = gone.select("line").distinct()
        counted = references.join(lines, "line", "left_semi").groupBy("line").agg(F.sum("change").alias("n"))
        return replace(self, references=references, filters=self._refiltered(counted.where("n = 0"), _remove))
