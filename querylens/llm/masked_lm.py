"""Score texts by a masked language model: how well each word follows from both its sides.

A small network predicts every word from the two before and the two after it.
The sum of the words' conditional log-probabilities (pseudo-likelihood) scores
a text: fluent texts score high per word, shuffled or foreign ones low.

Every word that the corpus has at least five times is a token of its own, so the
vocabulary grows with the corpus. Rarer words share tokens by their hash. The
probability of a token is that of all turns on its way down a binary tree
(hierarchical softmax). Common tokens lie near the top, so a word costs about a
dozen turns however large the vocabulary is.

The network starts with every token as likely as it is common. Every task trains
it on its own documents, and each vector that tasks changed is averaged by how
much they learned about it: one pass over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from querylens.llm.words import word_spans
from querylens.sources.store import cut_lineage

OWN_TOKEN = 5  # occurrences from which a word has a token of its own
_SHARING = 16  # rarer words to a token, on average
_LEAST_SHARED = 1024
_UNITS = 16
_SIDES = np.array([-2, -1, 1, 2])
_MIXING = len(_SIDES) * _UNITS
_UPPER = 2047  # inner nodes nearest to the root, whose products are made branch by branch
_FORKS = 63  # those of them at which the branches part
_BATCH = 4096
_SCORED = 16_384  # words whose likelihoods are computed together
_SLICE = 1024  # vectors that are averaged together
_WORDS_PER_TOKEN = 12  # words that a task trains on at least, for each token of the vocabulary


def _words(texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashed words of all texts in a row, and how many each text has."""
    data = [(t or "").encode("utf-8", "surrogatepass").lower().translate(None, b".,;:!?\"()") for t in texts]
    hashes, starts, _ = word_spans(b"\n".join(data))
    ends = np.cumsum([len(d) + 1 for d in data], dtype=np.int64)
    return hashes, np.diff(np.searchsorted(starts, ends), prepend=0)


def _tree(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The Huffman tree of tokens with these counts: (parent, 1 for a right child or -1, log-odds of turning right).

    Places 0 to n - 1 are the tokens, the others inner nodes, the last one the root.
    """
    n = len(counts)
    weight = np.concatenate([counts, np.zeros(n - 1)])
    parent, turn, odds = np.zeros(2 * n - 1, np.int32), np.full(2 * n - 1, -1, np.float32), np.zeros(2 * n - 1, np.float32)
    left, made = np.argsort(counts, kind="stable"), n
    while len(left) > 1:
        # No new node is lighter than the two lightest together, so all below that pair up at once.
        pairs = np.searchsorted(weight[left], weight[left[:2]].sum()) // 2
        one, two, new = left[: 2 * pairs : 2], left[1 : 2 * pairs : 2], np.arange(made, made + pairs)
        parent[one], parent[two], turn[two] = new, new, 1
        weight[new], odds[new] = weight[one] + weight[two], np.log(weight[two] / weight[one])
        left = np.concatenate([new, left[2 * pairs :]])
        left, made = left[np.argsort(weight[left], kind="stable")], made + pairs
    return parent, turn, odds


@dataclass(frozen=True)
class Vocabulary:
    """Token 0 marks a text's border; then come the words of ``own`` (sorted hashes) and ``shared`` tokens for all others."""

    own: np.ndarray
    shared: int
    parent: np.ndarray
    turn: np.ndarray
    odds: np.ndarray

    @classmethod
    def of(cls, own: np.ndarray, counts: np.ndarray, rare: int, rare_words: int) -> "Vocabulary":
        """``counts`` belong to ``own``; the corpus has ``rare_words`` other words, ``rare`` times in all."""
        order = np.argsort(own)
        shared = max(_LEAST_SHARED, rare_words // _SHARING)
        # Words that the corpus lacks keep a small chance.
        each = np.full(shared, rare / shared + 0.01)
        return cls(own[order], shared, *_tree(np.concatenate([[0.01], counts[order], each])))

    def tokenize(self, text: str | None) -> np.ndarray:
        return self.tokenize_all([text])[0]

    def tokenize_all(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The tokens of each text. Every different word is looked up once."""
        hashes, sizes = _words(texts)
        words, which = np.unique(hashes, return_inverse=True)
        tokens = 1 + len(self.own) + (words % np.uint64(self.shared)).astype(np.int64)
        if len(self.own):
            at = np.minimum(np.searchsorted(self.own, words), len(self.own) - 1)
            tokens = np.where(self.own[at] == words, at + 1, tokens)
        return np.split(tokens.take(which), np.cumsum(sizes)[:-1])


def _sequence(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All tokens in a row with two border tokens around each text, and the places of the real ones."""
    border = np.zeros(2, dtype=np.int64)
    row = np.concatenate([border, *(x for t in texts for x in (t, border))])
    return row, np.flatnonzero(row)


def _sums(keys: np.ndarray, rows: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys, and the sum of each one's ``rows``. ``order`` sorts the keys."""
    keys = keys.take(order)
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    sizes = np.diff(starts, append=len(keys))
    longest = np.argsort(-sizes)
    starts, sizes = starts.take(longest), sizes.take(longest)
    total = rows.take(order.take(starts), axis=0)
    # Most keys have few rows: all second ones are added at once, then all third ones, and so on.
    done, more = 1, np.searchsorted(-sizes, -1)
    while more > 32:
        total[:more] += rows.take(order.take(starts[:more] + done), axis=0)
        done += 1
        more = np.searchsorted(-sizes, -done)
    for k in range(more):
        total[k] += rows.take(order[starts[k] + done : starts[k] + sizes[k]], axis=0).sum(axis=0)
    return keys.take(starts), total


@dataclass
class Network:
    """Vectors of the network, in one table: those that mix the sides, then one for each place of the tree.

    A token's vector stands for it as a neighbour. An inner node's is multiplied
    with the hidden values, the first of which is always 1, for the log-odds of
    turning right.
    """

    words: Vocabulary
    vectors: np.ndarray

    @classmethod
    def start(cls, words: Vocabulary, seed: int = 5) -> "Network":
        tokens = (len(words.parent) + 1) // 2
        vectors = np.zeros((_MIXING + len(words.parent), _UNITS), dtype=np.float32)
        np.random.default_rng(seed).standard_normal(dtype=np.float32, out=vectors[: _MIXING + tokens])
        vectors[: _MIXING + tokens] *= 0.3
        vectors[_MIXING + tokens :, 0] = words.odds[tokens:]
        return cls(words, vectors)

    def hidden(self, row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The neighbours' vectors, side by side, and the hidden values."""
        first = at.min() - 2
        near = self.vectors.take(_MIXING + row[first : at.max() + 3], axis=0)
        inputs = near.take(at[:, None] + (_SIDES - first), axis=0).reshape(len(at), _MIXING)
        hidden = np.tanh(inputs @ self.vectors[:_MIXING])
        hidden[:, 0] = 1
        return inputs, hidden

    @property
    def upper(self) -> np.ndarray:
        """The vectors of the tree's upper part."""
        return self.vectors[-min(_UPPER, len(self.words.parent) // 2) :]

    @cached_property
    def _ways(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All tokens' turns in a row: where each token's start, where those in the upper part do, and their nodes.

        Nodes count from 1 and are negative where the way turns left. Four bytes
        a turn, filled in level by level, keep this smaller than the network itself.
        """
        parent, turn = self.words.parent, self.words.turn
        root, tokens = len(parent) - 1, (len(parent) + 1) // 2
        below, depths = np.zeros(tokens, np.int64), np.zeros(tokens, np.int64)
        at = which = np.arange(tokens, dtype=np.int32)
        while len(at):
            keep = at != root
            at, which = parent[at[keep]], which[keep]
            depths[which] += 1
            below[which] += at <= root - _UPPER
        starts = np.concatenate([[0], np.cumsum(depths)])
        nodes = np.empty(starts[-1], np.int32)
        at, place = np.arange(tokens, dtype=np.int32), starts[:-1]
        while len(at):
            keep = at != root
            at, place = at[keep], place[keep]
            nodes[place] = (parent[at] + 1) * turn[at].astype(np.int32)
            at, place = parent[at], place + 1
        return starts, starts[:-1] + below, nodes

    def _turns(self, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The turns from ``first`` to ``end`` of each token, as (which token, its node's row in the table, 1 for right or -1)."""
        sizes = end - first
        which = np.repeat(np.arange(len(sizes)), sizes)
        node = self._ways[2].take(np.arange(len(which)) + (first - np.cumsum(sizes) + sizes).take(which))
        return which, np.abs(node) + np.int32(_MIXING - 1), np.sign(node).astype(np.float32)

    def ways(self, tokens: np.ndarray) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
        """The turns of ``tokens``, in their order: first those below the upper part, then those in it."""
        starts, uppers, _ = self._ways
        upper = uppers.take(tokens)
        return self._turns(starts.take(tokens), upper), self._turns(upper, starts.take(tokens + 1))

    @cached_property
    def _branches(self) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
        """The upper part of the tree, by the branches that part at its first forks.

        Where each token leaves it, as a number; each branch's first such number;
        and the branches: their nodes, root included, counted from the upper
        part's first, and the turns at them (0 for none) on the way to each
        place where tokens leave.
        """
        _, uppers, nodes = self._ways
        _, some, leaves = np.unique(nodes[uppers], return_index=True, return_inverse=True)
        which, rows, turns = self.ways(some)[1]
        # A way's last turn at a fork tells its branch.
        forks = np.flatnonzero(rows >= len(self.vectors) - _FORKS)
        last = forks[np.flatnonzero(np.diff(which[forks], prepend=-1))]
        branch = np.unique(rows[last] * turns[last].astype(np.int64), return_inverse=True)[1]
        order = np.argsort(branch, kind="stable")
        number = np.empty(len(order), np.int32)
        number[order] = np.arange(len(order))
        firsts = np.searchsorted(branch[order], np.arange(branch.max() + 1))
        parts = []
        for k, first in enumerate(firsts):
            own = branch[which] == k
            kept, column = np.unique(rows[own], return_inverse=True)
            table = np.zeros((np.count_nonzero(branch == k), len(kept)), np.float32)
            table[number[which[own]] - first, column] = turns[own]
            parts.append((kept - (len(self.vectors) - len(self.upper)), table))
        return number[leaves], firsts, parts

    def by_branch(self, row: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, np.ndarray, np.ndarray]]]:
        """The places ``at`` in the order of their tokens' branches, and each branch's part of them, nodes and turns."""
        leaves, firsts, parts = self._branches
        left = leaves.take(row[at])
        order = np.argsort(left)
        left = left.take(order)
        bounds = np.append(np.searchsorted(left, firsts), len(at))
        return at.take(order), [
            (slice(a, b), nodes, turns.take(left[a:b] - first, axis=0))
            for a, b, first, (nodes, turns) in zip(bounds[:-1], bounds[1:], firsts, parts)
            if a < b
        ]

    def below(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The turns of ``tokens`` below the upper part."""
        return self._turns(self._ways[0].take(tokens), self._ways[1].take(tokens))

    def log_probabilities(self, row: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The log-probability of each token at ``places``, given its neighbours."""
        total = np.zeros(len(row))
        for k in range(0, len(places), _SCORED):
            at, branches = self.by_branch(row, places[k : k + _SCORED])
            hidden, loss = self.hidden(row, at)[1], np.empty(len(at))
            for part, nodes, turns in branches:
                odds = hidden[part] @ self.upper.take(nodes, axis=0).T
                loss[part] = np.einsum("ij,ij->i", np.log1p(np.exp(np.minimum(-turns * odds, 80))), np.abs(turns))
            which, rows, turn = self.below(row[at])
            odds = np.einsum("ij,ij->i", hidden.take(which, axis=0), self.vectors.take(rows, axis=0))
            loss += np.bincount(which, np.log1p(np.exp(np.minimum(-turn * odds, 80))), len(at))
            total[at] = -loss
        return total[places]


class _Trainer:
    """Steps on a network's vectors, smaller the more a vector has learned (Adagrad)."""

    def __init__(self, network: Network, rate: float = 0.3):
        self.network, self.rate = network, rate
        self.learned = np.zeros(len(network.vectors), dtype=np.float32)

    def _add(self, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Move each of the vectors in ``rows`` by the sum of its slopes."""
        rows, slopes = _sums(rows, slopes, np.argsort(rows))
        learned = self.learned.take(rows)
        vectors = self.network.vectors.take(rows, axis=0)
        self._move(vectors, learned, slopes)
        self.learned[rows], self.network.vectors[rows] = learned, vectors

    def _move(self, vectors: np.ndarray, learned: np.ndarray, slopes: np.ndarray) -> None:
        """Change ``vectors`` and what they have learned in place."""
        learned += np.einsum("ij,ij->i", slopes, slopes) / _UNITS
        vectors += slopes * (self.rate / np.sqrt(1 + learned))[:, None]

    def step(self, row: np.ndarray, at: np.ndarray) -> None:
        vectors = self.network.vectors
        first, end = at[0] - 2, at[-1] + 3
        at, branches = self.network.by_branch(row, at)
        inputs, hidden = self.network.hidden(row, at)
        back, upper = np.empty_like(hidden), self.network.upper
        # Nodes of the upper part are on the way of many tokens: their products are made for all tokens of a branch at once.
        nodes = np.concatenate([nodes for _, nodes, _ in branches])
        halves, doubled = upper.take(nodes, axis=0) / 2, np.empty((len(nodes), _UNITS), dtype=np.float32)
        ends = np.cumsum([len(nodes) for _, nodes, _ in branches])[:-1]
        for (part, _, turns), half, found in zip(branches, np.split(halves, ends), np.split(doubled, ends)):
            values = hidden[part]
            # turn / (1 + exp(turn * odds)), doubled
            slopes = np.tanh(values @ half.T)
            slopes *= turns
            np.subtract(1, slopes, out=slopes)
            slopes *= turns
            np.matmul(slopes, half, out=back[part])
            np.matmul(slopes.T, values, out=found)
        which, rows, turn = self.network.below(row[at])
        own, node = hidden.take(which, axis=0), vectors.take(rows, axis=0)
        slope = (turn / (1 + np.exp(np.minimum(turn * np.einsum("ij,ij->i", own, node), 80))))[:, None]
        words, sums = _sums(which, slope * node, np.arange(len(which)))
        back[words] += sums
        back *= 1 - hidden * hidden  # 0 for the first value
        # A word is a neighbour of up to four others.
        spread = np.zeros((end - first, _UNITS), dtype=np.float32)
        spread[at - first] = back
        outer = (spread[2:-2] @ vectors[:_MIXING].T).reshape(-1, len(_SIDES), _UNITS)
        near = np.zeros_like(spread)
        for k, side in enumerate(_SIDES):
            near[2 + side : len(near) - 2 + side] += outer[:, k]
        self._move(vectors[:_MIXING], self.learned[:_MIXING], inputs.T @ back)
        self._add(
            np.concatenate([_MIXING + row[first:end], rows, nodes + (len(vectors) - len(upper))]),
            np.concatenate([near, slope * own, doubled / 2]),
        )


def _vocabulary(docs: DataFrame) -> tuple[Vocabulary, int]:
    """The words of all documents, counted, and how many there are, repeats included."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            # Some texts at a time, as each step copies them.
            parts = [_words(batch["text"].iloc[at : at + 500])[0] for at in range(0, len(batch), 500)]
            words = np.concatenate([np.zeros(0, np.uint64), *parts])
            del parts
            words.sort()
            starts = np.flatnonzero(np.append(True, words[1:] != words[:-1])[: len(words)])
            yield pd.DataFrame({"word": words[starts].view(np.int64), "n": np.diff(starts, append=len(words))})

    counted = docs.select("text").mapInPandas(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # All rare words make one row, that of NULL.
    own = F.when(F.col("n") >= OWN_TOKEN, F.col("word")).alias("own")
    rows = counted.groupBy(own).agg(F.sum("n").alias("n"), F.count("*").alias("words")).toArrow()
    rare, words = rows["own"].is_null().to_numpy(), rows["own"].fill_null(0).to_numpy().view(np.uint64)
    n, distinct = rows["n"].to_numpy(), rows["words"].to_numpy()
    return Vocabulary.of(words[~rare], n[~rare], int(n[rare].sum()), int(distinct[rare].sum())), int(n.sum())


def fit(docs: DataFrame) -> Network:
    """Train on all texts of ``docs``. Without any text the model stays as it starts.

    Every training task gives out all vectors that it changed. So there are only as
    many tasks as have enough text each: their number grows with the corpus,
    but what they shuffle stays in proportion to it.
    """
    docs = docs.where("text IS NOT NULL")
    words, total = _vocabulary(docs)
    tasks = max(1, total // (_WORDS_PER_TOKEN * (1 + len(words.own) + words.shared)))
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trainer = None
        for batch in batches:
            trainer = trainer or _Trainer(Network.start(shared.value))
            for at in range(0, len(batch), 500):
                row, places = _sequence(shared.value.tokenize_all(batch["text"].iloc[at : at + 500]))
                for k in range(0, len(places), _BATCH):
                    trainer.step(row, places[k : k + _BATCH])
        if trainer:
            # Only vectors that changed, some slices at a time.
            for at in range(0, len(trainer.learned), 64 * _SLICE):
                parts = []
                for k in range(at, min(at + 64 * _SLICE, len(trainer.learned)), _SLICE):
                    learned = trainer.learned[k : k + _SLICE]
                    rows = np.flatnonzero(learned).astype(np.int32)
                    vectors = trainer.network.vectors[k + rows].astype(np.float16)
                    parts.append((k // _SLICE, rows.tobytes(), learned[rows].tobytes(), vectors.tobytes()))
                yield pd.DataFrame(parts, columns=["slice", "rows", "learned", "vectors"])

    def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for k, rows, learned, vectors in batch.itertuples(index=False):
                weight, total = totals.setdefault(k, (np.zeros(_SLICE), np.zeros((_SLICE, _UNITS))))
                at, own = np.frombuffer(rows, np.int32), np.frombuffer(learned, np.float32).astype(np.float64)
                weight[at] += own
                total[at] += own[:, None] * np.frombuffer(vectors, np.float16).reshape(-1, _UNITS)
        for k, (weight, total) in totals.items():
            rows = np.flatnonzero(weight).astype(np.int32)
            mean = (total[rows] / weight[rows, None]).astype(np.float32)
            yield pd.DataFrame({"slice": [k], "rows": [rows.tobytes()], "vectors": [mean.tobytes()]})

    parts = docs.select("text").coalesce(tasks).mapInPandas(train, "slice int, rows binary, learned binary, vectors binary")
    model = Network.start(words)
    # A few slices to a task, as one comes from every task that trained.
    dealt = parts.repartition(1 + len(model.vectors) // (4 * _SLICE), "slice")
    means = cut_lineage(dealt.mapInPandas(average, "slice int, rows binary, vectors binary"))
    for k, rows, vectors in means.toLocalIterator(prefetchPartitions=True):
        at = k * _SLICE + np.frombuffer(rows, np.int32)
        model.vectors[at] = np.frombuffer(vectors, np.float32).reshape(-1, _UNITS)
    return model


def score(docs: DataFrame, model: Network) -> DataFrame:
    """Rows (doc_id, n_tokens, log_likelihood, per_token) for every row of ``docs``, from its whole text.

    ``log_likelihood`` is the sum of the tokens' log-probabilities given their
    neighbours; ``per_token`` its mean, NULL for a text without words and a
    NULL text. Repeated rows stay repeated.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("log_likelihood", T.DoubleType()),
            T.StructField("per_token", T.DoubleType()),
        ]
    )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = shared.value
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                texts = model.words.tokenize_all(part["text"])
                sizes = np.array([len(t) for t in texts])
                row, places = _sequence(texts)
                each = model.log_probabilities(row, places)
                total = np.bincount(np.repeat(np.arange(len(texts)), sizes), each, len(texts))
                mean = pd.Series(total / np.maximum(sizes, 1)).where(sizes > 0, None)
                yield pd.DataFrame(
                    {"doc_id": part["doc_id"].to_numpy(), "n_tokens": sizes, "log_likelihood": total, "per_token": mean}
                )

    return docs.select("doc_id", "text").mapInPandas(run, schema)
