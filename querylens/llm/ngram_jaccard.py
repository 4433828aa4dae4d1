"""Similarity join of documents on the Jaccard index of their word n-grams.

Two documents link when their sets of n-grams (shingles) overlap by at least a
threshold. All links follow from one global order of shingles, rarest first:

1. Prefix filter: documents that link share a shingle among the first few of
   each set in that order, so only those prefixes are shuffled and compared.
2. Length filter and positional filter: the sizes, and the places of the shared
   shingle in both sets, bound the overlap that is still possible.
3. Suffix filter: counts of each set's shingles in a few hash ranges bound the
   difference of the two sets.
4. Each pair that is left is verified once, on its texts.

Documents with equal sets form one class, which takes part once. Within the
documents that share a shingle, each is first compared with one leader; what
these links connect needs no further comparison. A closing pass then compares
the pairs that share a shingle but are not connected yet, so no link between
components is lost, while a group of n near copies costs about n comparisons
and not n * n.

The frequencies behind the order are counted over all documents in a table of
fixed size. Its collisions can only make the order less good: any fixed order
gives the same links.
"""

from __future__ import annotations

import zlib
from collections import OrderedDict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from querylens.llm.components import connected_components
from querylens.llm.joins import if_small_broadcast
from querylens.llm.words import mix, shingles
from querylens.sources.store import cut_lineage

# The table of frequencies: 2**22 counts, summed in slices.
_COUNT_BITS = 22
_SLICES = 64
# Rows of one shingle that are compared with one leader, beyond which it gets more leaders.
_ROWS_PER_LEADER = 50_000
# Hash ranges of the suffix filter.
_RANGES = 16


def _signature(grams: np.ndarray) -> int:
    """A 64-bit identity of a set of shingles."""
    total = mix(grams).sum(dtype=np.uint64) + np.uint64(len(grams))
    return int(mix(np.array([total]))[0].view(np.int64))


def _buckets(grams: np.ndarray) -> np.ndarray:
    return (grams >> np.uint64(64 - _COUNT_BITS)).astype(np.int64)


def _pack(counts: np.ndarray) -> bytes:
    """Counts compressed by byte plane: the upper bytes are nearly all zero."""
    return zlib.compress(np.ascontiguousarray(counts.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), dtype=np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(-1)


def _profiles(docs: DataFrame, words: int) -> DataFrame:
    """One row per document (id, signature, size, ranges) and the tasks' frequency tables (slice, counts)."""
    schema = T.StructType(
        [
            T.StructField("id", docs.schema["id"].dataType),
            T.StructField("sig", T.LongType()),
            T.StructField("size", T.LongType()),
            T.StructField("ranges", T.BinaryType()),
            T.StructField("slice", T.IntegerType()),
            T.StructField("counts", T.BinaryType()),
        ]
    )

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << _COUNT_BITS, dtype=np.uint32)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                grams = shingles(text, words)
                if not len(grams):
                    rows.append((None, 0, None))
                    continue
                np.add.at(counts, _buckets(grams), 1)
                ranges = np.bincount((grams & np.uint64(_RANGES - 1)).astype(np.int64), minlength=_RANGES)
                rows.append((_signature(grams), len(grams), ranges.astype(np.int32).tobytes()))
            out = pd.DataFrame(rows, columns=["sig", "size", "ranges"], dtype=object)
            yield out.assign(id=batch["id"].to_numpy(), slice=None, counts=None)[schema.names]
        parts = np.split(counts, _SLICES)
        yield pd.DataFrame(
            {
                "id": None, "sig": None, "size": None, "ranges": None,
                "slice": range(_SLICES), "counts": [_pack(p) for p in parts],
            }
        )

    return docs.select("id", "text").mapInPandas(profile, schema)


def _frequencies(tables: DataFrame) -> np.ndarray:
    """The sum of all tasks' frequency tables: 2**22 numbers however large the input."""
    limit = np.iinfo(np.uint32).max

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for k, counts in zip(batch["slice"], batch["counts"]):
                sums[k] = np.minimum(sums.get(k, 0) + _unpack(counts).astype(np.int64), limit)
        yield pd.DataFrame({"slice": list(sums), "counts": [_pack(v) for v in sums.values()]})

    # Each task adds up the tables of its slices one by one, so it holds one sum per slice.
    summed = tables.select("slice", "counts").repartition("slice").mapInPandas(add, "slice int, counts binary")
    rows = summed.collect()
    out = np.zeros((_SLICES, (1 << _COUNT_BITS) // _SLICES), dtype=np.int64)
    for r in rows:
        out[r["slice"]] = _unpack(r["counts"])
    return out.reshape(-1)


def _prefixes(docs: DataFrame, words: int, num: int, den: int, frequencies: np.ndarray) -> DataFrame:
    """Rows (gram, part, sig, size, pos): the rarest shingles of each set, as many as a link needs.

    ``part`` deals a very frequent shingle's rows out to several leaders; it is
    -1 for all others. A set that a task has met before is left out.
    """
    level = np.minimum(255, np.round(8 * np.log2(frequencies + 1.0))).astype(np.uint8)
    above = np.maximum(0, frequencies - 1.5 * frequencies.mean())
    parts = (1 + above // _ROWS_PER_LEADER).astype(np.int32)
    tables = docs.sparkSession.sparkContext.broadcast((level, parts))

    def prefix(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        level, parts = tables.value
        met: set[int] = set()
        for batch in batches:
            out = []
            for text in batch["text"]:
                grams = shingles(text, words)
                n = len(grams)
                if not n or (sig := _signature(grams)) in met:
                    continue
                met.add(sig)
                length = n - -(-num * n // den) + 1
                bucket = _buckets(grams)
                order = (level[bucket].astype(np.uint64) << np.uint64(56)) | (grams >> np.uint64(8))
                first = np.argpartition(order, length - 1)[:length] if length < n else np.arange(n)
                first = first[np.lexsort((grams[first], order[first]))]
                out.append(
                    (
                        grams[first].view(np.int64),
                        np.where(parts[bucket[first]] > 1, (sig & 0x7FFFFFFF) % parts[bucket[first]], -1),
                        np.full(length, sig),
                        np.full(length, n),
                        np.arange(length),
                    )
                )
            if out:
                columns = [np.concatenate(c) for c in zip(*out)]
                yield pd.DataFrame(dict(zip(("gram", "part", "sig", "size", "pos"), columns)))

    schema = "gram long, part int, sig long, size int, pos int"
    return docs.select("text").mapInPandas(prefix, schema)


def _can_link(one: str, other: str, num: int, den: int):
    """Length and positional filter on two structs (size, pos) of a shared shingle."""
    a, b = F.col(f"{one}.size").cast("long"), F.col(f"{other}.size").cast("long")
    left = F.least(a - F.col(f"{one}.pos"), b - F.col(f"{other}.pos"))
    return (F.least(a, b) * den >= F.greatest(a, b) * num) & (left * (num + den) >= (a + b) * num)


def _suffix_filter(pairs: DataFrame, classes: DataFrame, num: int, den: int) -> DataFrame:
    """The pairs (a, b) whose counts by hash range allow a link, with the ids (id_a, id_b) of their documents."""

    @F.pandas_udf("boolean")
    def close(one: pd.Series, other: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), dtype=np.int32).reshape(-1, _RANGES).astype(np.int64) for s in (one, other))
        total = x.sum(axis=1) + y.sum(axis=1)
        return pd.Series((den + num) * np.abs(x - y).sum(axis=1) <= (den - num) * total)

    classes = classes.select("sig", "id", "ranges")
    return (
        pairs.join(classes.toDF("a", "id_a", "ranges_a"), "a")
        .join(classes.toDF("b", "id_b", "ranges_b"), "b")
        .where(close("ranges_a", "ranges_b"))
        .select("a", "b", "id_a", "id_b")
    )


def _verified(pairs: DataFrame, classes: DataFrame, docs: DataFrame, words: int, num: int, den: int) -> DataFrame:
    """The pairs (a, b) of ``pairs`` whose documents link, compared on their whole texts."""
    pairs = cut_lineage(_suffix_filter(pairs, classes, num, den))
    ends = F.array(*(F.struct(F.col(c).alias("sig"), F.col(f"id_{c}").alias("id")) for c in ("a", "b")))
    wanted = cut_lineage(pairs.select(F.inline(ends)).distinct())
    texts = docs.select("id", "text").join(if_small_broadcast(wanted), "id").select("sig", "text")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: OrderedDict[int, np.ndarray] = OrderedDict()

        def grams_of(sig: int, text: str) -> np.ndarray | None:
            """The shingles of ``text``; None if another row with the same id has the set ``sig``."""
            if sig in kept:
                return kept[sig]
            grams = shingles(text, words)
            if _signature(grams) != sig:
                return None
            kept[sig] = grams
            if len(kept) > 64:
                kept.popitem(last=False)
            return grams

        for batch in batches:
            good = []
            for a, b, one, other in zip(batch["a"], batch["b"], batch["text_a"], batch["text_b"]):
                x, y = grams_of(a, one), grams_of(b, other)
                if x is None or y is None:
                    good.append(False)
                    continue
                shared = len(np.intersect1d(x, y, assume_unique=True))
                good.append((num + den) * shared >= num * (len(x) + len(y)))
            yield batch.loc[good, ["a", "b"]]

    return (
        pairs.select("a", "b")
        .join(texts.toDF("b", "text_b"), "b")
        .join(texts.toDF("a", "text_a"), "a")
        .mapInPandas(verify, "a long, b long")
    )


def _leader_pairs(shared: DataFrame, num: int, den: int) -> DataFrame:
    return (
        shared.where("leader.sig != sig")
        .withColumn("own", F.struct("size", "pos"))
        .where(_can_link("leader", "own", num, den))
        .select(F.least("leader.sig", "sig").alias("a"), F.greatest("leader.sig", "sig").alias("b"))
        .distinct()
    )


def _open_pairs(shared: DataFrame, components: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs that share a prefix shingle and may link, but lie in different components.

    Sets of one component with the same size and place of the shingle pass or
    fail the filters together, so groups of them are joined first and only
    matching groups are expanded.
    """
    members = shared.join(components.toDF("sig", "component"), "sig", "left").select(
        "gram", "sig", "size", "pos", F.coalesce("component", "sig").alias("component")
    )
    alive = members.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x != y")
    members = cut_lineage(members.join(alive.select("gram"), "gram", "left_semi"))
    group = F.struct("component", "size", "pos")
    groups = members.select("gram", group.alias("g")).distinct()
    matched = (
        groups.withColumnRenamed("g", "one")
        .join(groups.withColumnRenamed("g", "other"), "gram")
        .where("one.component < other.component")
        .where(_can_link("one", "other", num, den))
    )
    sets = members.select("gram", group.alias("g"), "sig")
    return (
        matched.join(sets.toDF("gram", "one", "x"), ["gram", "one"])
        .join(sets.toDF("gram", "other", "y"), ["gram", "other"])
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    threshold: tuple[int, int] = (4, 5),
) -> DataFrame:
    """The similarity class of every document: rows (id, n_shingles, component_id).

    A document's set holds its distinct runs of ``words`` words, with ASCII
    letters lower-cased. Documents link when shared / all shingles is at least
    ``threshold``, a fraction (numerator, denominator) up to 1.
    ``component_id`` is the smallest id that links lead to.

    A shorter text counts as one shingle. An empty text, one without words and
    a NULL text have none and are their own class, as is a row without an id.
    Rows that repeat an id are returned as often and compared by their own
    texts. An empty input gives no rows. Other columns are ignored.
    """
    num, den = threshold
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    profiles = cut_lineage(_profiles(docs, words))
    frequencies = _frequencies(profiles.where("slice IS NOT NULL"))
    profiles = profiles.where("slice IS NULL").select("id", "sig", "size", "ranges")
    # first() of equal values: equal sets have equal ranges.
    classes = cut_lineage(
        profiles.where("sig IS NOT NULL AND id IS NOT NULL")
        .groupBy("sig")
        .agg(F.min("id").alias("id"), F.first("ranges").alias("ranges"))
    )
    same = Window.partitionBy("gram", "part")
    shared = cut_lineage(
        _prefixes(docs.where(F.col("id").isNotNull()), words, num, den, frequencies)
        .withColumn("leader", F.min(F.struct("pos", "size", "sig")).over(same))
        .withColumn("last", F.max("sig").over(same))
        .withColumn("first", F.min("sig").over(same))
        .where("part >= 0 OR first != last")
        .select("gram", "sig", "size", "pos", "leader")
    )
    tried = cut_lineage(_leader_pairs(shared, num, den))
    links = cut_lineage(_verified(tried, classes, docs, words, num, den))
    components = connected_components(links)
    rest = cut_lineage(_open_pairs(shared, components, num, den).join(tried, ["a", "b"], "left_anti"))
    more = cut_lineage(_verified(rest, classes, docs, words, num, den))
    if not more.isEmpty():
        components = connected_components(links.unionAll(more))

    rooted = classes.join(components.toDF("sig", "root"), "sig", "left").select(
        "sig", "id", F.coalesce("root", "sig").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    by_class = rooted.join(least, "root").select("sig", "component_id")
    return (
        profiles.withColumn("sig", F.when(F.col("id").isNotNull(), F.col("sig")))
        .join(by_class, "sig", "left")
        .select(
            F.col("id").alias(id_col),
            F.col("size").alias("n_shingles"),
            F.coalesce("component_id", "id").alias("component_id"),
        )
    )
