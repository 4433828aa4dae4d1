"""Mix sources of documents to target weights, dealt out evenly to output shards.

Each source's documents fall into blocks by a hash. A target above a source's
size repeats the source as a whole, and the rest is filled with further blocks
in random order and, of one last block, with single documents. So the words
taken come close to the target, and documents are repeated evenly.

The blocks to draw from every source are then split among the shards by a
tree: at each node the draws of one half are a multivariate hypergeometric
sample of the node's draws. Every shard so gets a random mixture with the right
proportions, and all quotas add up exactly. Each source hands out its draws in
permuted order, and each shard shuffles its documents.

Blocks are of similar size, so their number grows with the corpus. They are
ordered, drawn and dealt out by Spark; its driver sees a row for each source and
splits the tree down to some thousand parts, which tasks split further. Equal
inputs and seeds give equal mixtures.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from querylens.llm.joins import if_small_broadcast
from querylens.operators.ordered import rank_and_running_sum
from querylens.sources.store import cut_lineage

_PARTS = 1024  # parts of the tree, up to twice as many, that the driver makes
_BLOCKS_PER_TASK = 50_000


@dataclass(frozen=True)
class Mixture:
    """Weights for the sources in order (repeated as needed), the most repeats, and sizes in words."""

    weights: tuple[float, ...] = (5, 2, 1)
    most_repeats: int = 3
    block_words: int = 200_000
    shard_words: int = 2_000_000
    seed: int = 17


def count_words(text: Column) -> Column:
    """Runs of characters other than space, tab and line breaks; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: Sequence[int], weights: Sequence[float], most_repeats: int) -> list[float]:
    """Words to take from each source: all words shared by weight, no source above its repeated size.

    What a source cannot take goes to the others by weight, until none is above.
    """
    out = [0.0] * len(sizes)
    left, open_sources = float(sum(sizes)), list(range(len(sizes)))
    while open_sources:
        unit = left / sum(weights[k] for k in open_sources)
        full = [k for k in open_sources if unit * weights[k] >= most_repeats * sizes[k]]
        for k in full or open_sources:
            out[k] = float(most_repeats * sizes[k]) if full else unit * weights[k]
        if not full:
            break
        left -= sum(out[k] for k in full)
        open_sources = [k for k in open_sources if k not in full]
    return out


def _split(own: np.ndarray, low: int, high: int, most: int, seed: int) -> Iterator[tuple[int, int, np.ndarray]]:
    """Split the quotas of the shards from ``low`` up to ``high`` into those of parts with ``most`` shards at most."""
    if high - low <= most:
        yield low, high, own
        return
    middle = (low + high) // 2
    rng = np.random.default_rng((seed, low, high))
    left = rng.multivariate_hypergeometric(own, int(own.sum()) * (middle - low) // (high - low), method="marginals")
    yield from _split(left, low, middle, most, seed)
    yield from _split(own - left, middle, high, most, seed)


def split_quotas(quotas: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Quotas by shard (rows) and source (columns); the columns add up to ``quotas``."""
    return np.array([own for _, _, own in _split(np.asarray(quotas, dtype=np.int64), 0, shards, 1, seed)])


def _shards_of_draws(spark: SparkSession, quotas: np.ndarray, shards: int, seed: int) -> DataFrame:
    """Rows (mix_no, rank, shard): which shard gets each of a source's draws, counted from 1."""
    parts, first = [], np.zeros_like(quotas)
    for low, high, own in _split(quotas, 0, shards, -(-shards // _PARTS), seed):
        parts.append((low, high, own.tolist(), first.tolist()))
        first = first + own

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low, high, own, first in batch.itertuples(index=False):
                first = np.array(first, dtype=np.int64)
                for shard, _, part in _split(np.array(own, dtype=np.int64), low, high, 1, seed):
                    some = np.flatnonzero(part)
                    yield pd.DataFrame({"mix_no": some, "shard": shard, "first": first[some] + 1, "last": first[some] + part[some]})
                    first += part

    # A row for each part.
    table = spark.createDataFrame(parts, "low int, high int, own array<long>, first array<long>")
    runs = table.mapInPandas(deal, "mix_no int, shard int, first long, last long")
    return runs.select("mix_no", "shard", F.explode(F.sequence("first", "last")).alias("rank"))


def _fill(sizes: np.ndarray, room: float) -> np.ndarray:
    """Which documents to take, in their order, so that their sizes come close to ``room``."""
    taken = np.zeros(len(sizes), dtype=bool)
    for k, size in enumerate(sizes):
        if size <= room:
            taken[k] = True
            room -= size
    rest = np.flatnonzero(~taken)
    if len(rest):
        # One more document, alone or in place of a taken one, if that comes closer.
        rest = rest[np.argsort(sizes[rest], kind="stable")]
        out = np.flatnonzero(taken)
        wanted = np.append(sizes[out], 0) + room
        after = np.searchsorted(sizes[rest], wanted)
        near = np.stack([np.maximum(after - 1, 0), np.minimum(after, len(rest) - 1)])
        gaps = np.abs(sizes[rest[near]] - wanted)
        side, k = np.unravel_index(np.argmin(gaps), gaps.shape)
        if gaps[side, k] < room:
            taken[out[k : k + 1]] = False
            taken[rest[near[side, k]]] = True
    return taken


def plan(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """``docs`` with the columns mix_size, mix_source_size, mix_target and mix_shards.

    ``docs`` has doc_id, text and source. ``mix_size`` is the document's number
    of words, ``mix_target`` the number to take from its source, and
    ``mix_shards`` holds a shard for every copy to take: none for a document
    that is left out. Sources are ordered by code point, NULL last (a source of
    its own). A document without words is taken as often as its block. Columns
    whose names start with ``mix_`` are replaced.
    """
    spark = docs.sparkSession
    rows = docs.withColumn("mix_size", count_words(F.col("text")))
    sized = cut_lineage(rows.select("doc_id", "source", "mix_size"))
    totals = {r[0]: r[1] for r in sized.groupBy("source").agg(F.sum("mix_size")).collect()}
    names = sorted(totals, key=lambda s: (s is None, s or ""))
    weights = [mixture.weights[k % len(mixture.weights)] for k in range(len(names))]
    goals = targets([totals[s] for s in names], weights, mixture.most_repeats)
    blocks = [max(1, -(-totals[s] // mixture.block_words)) for s in names]
    # How often each source is taken as a whole, and the words to take beyond that; -1 if it may not be repeated more.
    repeats = [min(mixture.most_repeats, int(goal // totals[s])) if totals[s] else 1 for s, goal in zip(names, goals)]
    rooms = [float(g - r * totals[s]) if r < mixture.most_repeats else -1.0 for s, g, r in zip(names, goals, repeats)]

    # One row per source.
    sources = spark.createDataFrame(
        [(s, k, totals[s], g, b) for k, (s, g, b) in enumerate(zip(names, goals, blocks))],
        "mix_source string, mix_no int, mix_source_size long, mix_target double, mix_blocks long",
    )
    shares = spark.createDataFrame(list(zip(range(len(names)), repeats, rooms)), "mix_no int, repeats int, room double")

    def with_block(df: DataFrame) -> DataFrame:
        joined = df.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("mix_source"))).drop("mix_source")
        return joined.withColumn("mix_block", F.pmod(F.xxhash64(F.lit(mixture.seed), "doc_id"), F.col("mix_blocks"))).drop("mix_blocks")

    key = ["mix_no", "mix_block"]
    sized = with_block(sized).select("doc_id", "mix_size", *key)
    tasks = 1 + sum(blocks) // _BLOCKS_PER_TASK

    def permuted(df: DataFrame, *columns: str) -> DataFrame:
        """``df`` with each row's rank in a random order of its source, and the words up to there."""
        order = [F.xxhash64(F.lit(mixture.seed), *columns), *(F.col(c) for c in columns)]
        return rank_and_running_sum(df, "mix_no", order, "words", running_col="upto", partitions=tasks)

    before = F.col("upto") - F.col("words")
    drawn = cut_lineage(
        permuted(sized.groupBy(*key).agg(F.sum("mix_size").alias("words")), "mix_block")
        .join(F.broadcast(shares), "mix_no")
        .select(
            *key,
            "words",
            (F.col("repeats") + (F.col("upto") <= F.col("room")).cast("int")).alias("whole"),
            # The block that the room ends in is filled document by document.
            F.when((before <= F.col("room")) & (F.col("upto") > F.col("room")), F.col("room") - before).alias("left"),
        )
    )
    copies = F.array_repeat(F.lit(0), F.col("whole") + F.col("left").isNotNull().cast("int"))
    draws = drawn.select(*key, "words", "whole", F.posexplode(copies).alias("copy", "none")).drop("none")
    counts = {r[0]: r[1] for r in draws.groupBy("mix_no").count().collect()}
    quotas = np.array([counts.get(k, 0) for k in range(len(names))], dtype=np.int64)
    shards = _shards_of_draws(spark, quotas, max(1, round(sum(totals.values()) / mixture.shard_words)), mixture.seed)
    partial = F.col("copy") == F.col("whole")
    dealt = cut_lineage(
        permuted(draws, "mix_block", "copy")
        .join(shards, ["mix_no", "rank"])
        .groupBy(*key)
        .agg(
            F.sort_array(F.collect_list(F.when(~partial, F.col("shard")))).alias("mix_whole"),
            F.max(F.when(partial, F.col("shard"))).alias("mix_partial"),
        )
    )

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["order", "doc_id"])
        return group.loc[_fill(group["mix_size"].to_numpy(), group["left"].iloc[0]), ["doc_id"]]

    # One block of each source.
    last = F.broadcast(drawn.where("left IS NOT NULL").select(*key, "left"))
    chosen = cut_lineage(
        sized.join(last, key)
        .withColumn("order", F.xxhash64(F.lit(mixture.seed + 1), "doc_id"))
        .groupBy(*key)
        .applyInPandas(choose, T.StructType([docs.schema["doc_id"]]))
        .distinct()
        .select(F.col("doc_id").alias("mix_id"))
    )
    whole = F.coalesce("mix_whole", F.array().cast("array<int>"))
    also = F.col("mix_id").isNotNull() & F.col("mix_partial").isNotNull()
    return (
        with_block(rows)
        .join(if_small_broadcast(dealt), key, "left")
        .join(if_small_broadcast(chosen), F.col("doc_id") == F.col("mix_id"), "left")
        .withColumn("mix_shards", F.when(also, F.concat(whole, F.array("mix_partial"))).otherwise(whole))
        .drop("mix_whole", "mix_partial", "mix_id", *key)
    )


def mix(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """The mixture itself: the rows of ``docs`` as often as they are taken, by shard and shuffled within it."""
    copies = plan(docs, mixture).select(*docs.columns, F.posexplode("mix_shards").alias("mix_copy", "mix_shard"))
    place = F.xxhash64(F.lit(mixture.seed), "doc_id", "mix_copy")
    return copies.repartition("mix_shard").sortWithinPartitions("mix_shard", place).select(*docs.columns)
