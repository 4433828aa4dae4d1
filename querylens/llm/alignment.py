"""Align the tokens that two tokenizers give the same text, and find which tokens go together.

Both token sequences end at places in the text's bytes. Where both end, the text
can be cut. The search for these cuts divides and conquers: a cut near the middle of
an interval, found by bisection, splits it into halves that are searched in turn. An
interval without a cut inside is a group: its tokens of both sides belong together.
All intervals of many texts are searched at once.

Two tokens are linked where they share a group. A pair of ids that many texts
link is likely a real correspondence between the vocabularies.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from querylens.llm.joins import MOST_ROWS, join_counted
from querylens.llm.tables import stored

# How byte-level vocabularies split a text before they merge bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SLICE = 1 << 20  # characters of text that are aligned together
_MANY_PAIRS = 1 << 12  # larger groups count equal ids before they pair them


@dataclass
class ByteTokenizer:
    """A byte-level vocabulary file (JSON) whose ids are in the order of its merges. Special tokens are plain text."""

    path: str

    @cached_property
    def texts(self) -> list[bytes]:
        """Every id's bytes."""
        with open(self.path, encoding="utf-8") as file:
            stored = json.load(file)
        special = {t["id"] for t in stored["added_tokens"]}
        # Printable bytes stand for themselves, the others for the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in plain)}
        vocabulary = stored["model"]["vocab"]
        texts = [b""] * (max(*vocabulary.values(), *special) + 1)
        for token, i in vocabulary.items():
            if i not in special:
                texts[i] = bytes(byte_of[c] for c in token)
        return texts

    @cached_property
    def _encoding(self) -> Any:
        from tiktoken import Encoding

        return Encoding("bytes", pat_str=_SPLIT, mergeable_ranks={t: i for i, t in enumerate(self.texts) if t}, special_tokens={})

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of a space and each text."""
        return [self._encoding.encode_to_numpy(" " + t, disallowed_special=()).astype(np.int32) for t in texts]

    def __getstate__(self) -> dict:
        return {"path": self.path}


@dataclass
class PieceTokenizer:
    """A SentencePiece model file that puts a space before every text."""

    path: str

    @cached_property
    def _model(self) -> Any:
        from sentencepiece import SentencePieceProcessor

        return SentencePieceProcessor(model_file=self.path)

    @cached_property
    def texts(self) -> list[bytes]:
        """Every id's bytes."""
        ids = range(self._model.get_piece_size())
        names = [self._model.id_to_piece(i) for i in ids]
        return [
            bytes([int(names[i][3:5], 16)]) if self._model.is_byte(i) else names[i].replace("▁", " ").encode() for i in ids
        ]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, dtype=np.int32) for ids in self._model.encode(texts, num_threads=1)]

    def __getstate__(self) -> dict:
        return {"path": self.path}


def default_tokenizers() -> tuple[ByteTokenizer, PieceTokenizer]:
    """The byte-level and the SentencePiece vocabulary in the folder that TOKENIZER_DIR names."""
    folder = os.environ["TOKENIZER_DIR"]
    return ByteTokenizer(os.path.join(folder, "byte_bpe_50k.json")), PieceTokenizer(os.path.join(folder, "piece_bpe_32k.model"))


def _near_middle(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """For each interval of places ``low`` to ``high`` - 1 in ``a``, the one nearest to its middle whose end ``b`` has, or -1."""
    found, open_ = np.full(len(low), -1), np.arange(len(low))
    middle, step = (low + high) // 2, 0
    while len(open_):
        at = middle + step
        inside = at < high
        ends = a.take(np.where(inside, at, low))
        hit = inside & (b.take(np.searchsorted(b, ends)) == ends)
        found[open_[hit]] = at[hit]
        # The middle is never nearer to the low end, so an interval ends there last.
        step = -step if step > 0 else 1 - step
        left = np.flatnonzero(~hit & (middle - abs(step) >= low))
        open_, middle, low, high = open_[left], middle[left], low[left], high[left]
    return found


def shared_cuts(a: np.ndarray, b: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The places in ``a`` whose ends ``b`` has, too, in order.

    ``a`` and ``b`` are ascending ends of tokens, counted through all texts;
    ``starts`` has each text's first place in ``a`` and, last, the length of ``a``.
    """
    cuts = [starts[1:] - 1]
    low, high = starts[:-1], starts[1:] - 1
    while (low < high).any():
        low, high = low[low < high], high[low < high]
        at = _near_middle(a, b, low, high)
        low, at, high = low[at >= 0], at[at >= 0], high[at >= 0]
        cuts.append(at)
        # Both halves side by side: neighbours in the text stay neighbours here, which keeps bisection fast.
        low, high = np.column_stack([low, at + 1]).ravel(), np.column_stack([at, high]).ravel()
    return np.sort(np.concatenate(cuts))


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


class _Aligner:
    """Aligns many texts at once."""

    def __init__(self, one: ByteTokenizer | PieceTokenizer, other: ByteTokenizer | PieceTokenizer):
        self.sides = one, other
        self.sizes = [np.array([len(t) for t in side.texts]) for side in self.sides]
        self.most = max(map(len, self.sizes))
        # Numbers with what may follow them.
        self.names = [f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.most)]

    def align(self, texts: list[str | None]) -> tuple[list[Any], ...]:
        """Columns of ``align``'s result for these texts."""
        filled = [t or "" for t in texts]
        tokens = [side.encode(filled) for side in self.sides]
        whole = [
            bool(t) and all(b"".join(map(side.texts.__getitem__, ids[k].tolist())) == b" " + t.encode() for side, ids in zip(self.sides, tokens))
            for k, t in enumerate(filled)
        ]
        which = np.flatnonzero(whole)
        counts = np.zeros((4, len(texts)), dtype=np.int64)
        groups, links = [""] * len(texts), (np.zeros(0, np.int64),) * 2
        if len(which):
            tokens = [[ids[k] for k in which] for ids in tokens]
            counts[:2, which] = [[len(ids) for ids in side] for side in tokens]
            a, b = (np.concatenate(side) for side in tokens)
            a_ends, b_ends = (np.cumsum(sizes[ids]) for sizes, ids in zip(self.sizes, (a, b)))
            starts = _offsets(counts[0, which])
            cuts = shared_cuts(a_ends, b_ends, starts)
            a_stops, b_stops = _offsets(np.diff(cuts, prepend=-1)), np.concatenate([[0], np.searchsorted(b_ends, a_ends[cuts]) + 1])
            text_of = np.repeat(which, np.diff(np.searchsorted(cuts, starts)))
            counts[2] = np.bincount(text_of, minlength=len(texts))
            for k, text in zip(which, self._groups(a, b, a_stops, b_stops, counts[:2, which].sum(axis=0))):
                groups[k] = text
            links = self._links(a, b, a_stops, b_stops, text_of)
        keys, n = links
        width = self.most * self.most
        ends = np.searchsorted(keys, np.arange(len(texts) + 1) * width)
        counts[3] = np.diff(_offsets(n)[ends])
        pairs = keys % width
        fields = [pa.array(x, pa.int32()) for x in (pairs // self.most, pairs % self.most)] + [pa.array(n, pa.int64())]
        linked = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["a", "b", "n"]))
        return *map(pa.array, counts), pa.array(groups), linked

    def _groups(self, a, b, a_stops, b_stops, sizes) -> Iterator[str]:
        """Each text's groups as text: ids of both sides in order, as in '5,7|12;9|3,4'."""
        group_a, group_b = (np.repeat(np.arange(len(s) - 1), np.diff(s)) for s in (a_stops, b_stops))
        names = np.empty(len(a) + len(b), dtype=np.int64)
        a, b = a.astype(np.int64), b.astype(np.int64)
        a[a_stops[1:] - 1] += self.most
        b[b_stops[1:] - 1] += 2 * self.most
        names[np.arange(len(a)) + b_stops[group_a]] = a
        names[np.arange(len(b)) + a_stops[1:][group_b]] = b
        ends = _offsets(sizes)
        names[ends[1:] - 1] += self.most
        for start, end in zip(ends, ends[1:]):
            yield "".join(map(self.names.__getitem__, names[start:end].tolist()))

    def _links(self, a, b, a_stops, b_stops, text_of) -> tuple[np.ndarray, np.ndarray]:
        """(text, id of a, id of b) as one number each, ascending, and how many pairs of tokens it links."""
        n_a, n_b = np.diff(a_stops), np.diff(b_stops)
        many = n_a * n_b > _MANY_PAIRS
        group = np.repeat(np.arange(len(n_a)), n_a)
        partners = np.where(many, 0, n_b)[group]
        left = np.repeat(text_of[group] * self.most + a, partners)
        nth = np.arange(len(left)) - np.repeat(_offsets(partners)[:-1] - b_stops[:-1][group], partners)
        keys = np.sort(left * self.most + b[nth])
        last = np.flatnonzero(np.append(keys[1:] != keys[:-1], True)[: len(keys)])
        keys, n = keys[last], np.diff(last, prepend=-1)
        if many.any():
            parts = [(keys, n)]
            for g in np.flatnonzero(many):
                (x, n_x), (y, n_y) = (
                    np.unique(ids[stops[g] : stops[g + 1]], return_counts=True) for ids, stops in ((a, a_stops), (b, b_stops))
                )
                parts.append((((text_of[g] * self.most + x)[:, None] * self.most + y).ravel(), np.outer(n_x, n_y).ravel()))
            keys, each = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            n = np.bincount(each, np.concatenate([p[1] for p in parts])).astype(np.int64)
        return keys, n


_ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a int, b int, n long>>"


def align(docs: DataFrame, one: ByteTokenizer | PieceTokenizer, other: ByteTokenizer | PieceTokenizer) -> DataFrame:
    """Rows (doc_id, n_a, n_b, n_groups, n_links, groups, links) for every row of ``docs``, from its whole text.

    ``groups`` lists the ids of both tokenizers group by group, as in
    '5,7|12;9|3,4'. ``links`` has each pair of ids that share a group, and
    how many pairs of tokens that makes; ``n_links`` is their sum. NULL, empty
    texts, and texts that a tokenizer does not keep byte for byte have no tokens.
    Repeated rows stay repeated.
    """
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_ALIGNED}"
    # A worker keeps the value, and with it the vocabularies it has read, for later tasks.
    shared = docs.sparkSession.sparkContext.broadcast({"sides": (one, other)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "aligner" not in shared.value:
            shared.value["aligner"] = _Aligner(*shared.value["sides"])
        aligner = shared.value["aligner"]
        for batch in batches:
            sizes = pa.compute.fill_null(pa.compute.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False)
            part = np.cumsum(sizes) // _SLICE
            edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            for start, end in zip(edges, edges[1:]):
                rows = batch.slice(start, end - start)
                columns = [rows.column("doc_id"), *aligner.align(rows.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def with_support(aligned: DataFrame, most_rows: int = MOST_ROWS) -> DataFrame:
    """``aligned`` without its links, but with how well all texts support them: (n_best, support).

    A pair's support is the number of texts that link it. ``n_best`` counts the
    links whose pair has the highest support of all with its id of the first
    tokenizer, equal ones included; ``support`` sums over all links.
    """
    table = stored(aligned.withColumn("row", F.monotonically_increasing_id()), "aligned")
    links = table.select("row", F.inline("links"))
    counts = stored(links.groupBy("a", "b").agg(F.count("*").alias("n_rows")), "pairs")
    most = counts.groupBy("a").agg(F.max("n_rows").alias("most"))
    judged = counts.join(most, "a").select("a", "b", "n_rows", (F.col("n_rows") == F.col("most")).alias("best"))
    known = join_counted(links, judged, ["a", "b"], most_rows)
    sums = known.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("n_rows")).alias("support")
    )
    return (
        table.drop("links")
        .join(sums, "row", "left")
        .withColumns({c: F.coalesce(c, F.lit(0)).cast("long") for c in ("n_best", "support")})
        .drop("row")
    )
