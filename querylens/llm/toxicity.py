"""Toxicity by a chain of classifiers.

Categories are predicted one after the other. Each link of the chain is a
linear (logistic) model over the words and word beginnings of a text and the
probabilities of all earlier categories, so a category can build on what was
found before. In training, these earlier probabilities are out-of-fold: they
come from models that have not seen the row, as in later use.

Word beginnings catch inflected and compounded forms. The features are those
that tell the categories apart best in the training sample.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from querylens.sources.store import cut_lineage

_WORD = re.compile(r"[^\W\d_]+")
_BEGINNINGS = (4, 6)


def terms(text: str | None) -> set[str]:
    """The distinct words of a text in lower case, and the beginnings of longer ones.

    A beginning is marked by ``*``, and once more by ``**`` if several words have it.
    """
    words = set(_WORD.findall((text or "").lower()))
    found = set(words)
    for size in _BEGINNINGS:
        for word in words:
            if len(word) > size:
                start = word[:size] + "*"
                found.add(start + "*" if start in found else start)
    return found


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a ridge logistic regression by Newton's method, the last one being the bias."""
    x = np.column_stack([x, np.ones(len(x))])
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _probability(x[:, :-1], w)
        curve = np.maximum(p * (1 - p), 1e-6)
        move = np.linalg.solve((x * curve[:, None]).T @ x + np.diag(ridge), x.T @ (p - y) + ridge * w)
        w -= move
        if np.abs(move).max() < 1e-4:
            break
    return w


@dataclass(frozen=True)
class ChainModel:
    """The features' places, and for each category its name, weights and decision threshold."""

    places: dict[str, int]
    categories: tuple[str, ...]
    weights: tuple[np.ndarray, ...]
    thresholds: tuple[float, ...]

    def probabilities(self, texts: Sequence[str | None]) -> np.ndarray:
        """One row per text, one column per category, filled along the chain."""
        x = np.zeros((len(texts), len(self.places)))
        for row, text in enumerate(texts):
            x[row, [self.places[t] for t in terms(text) & self.places.keys()]] = 1
        for weights in self.weights:
            x = np.column_stack([x, _probability(x, weights)])
        return x[:, len(self.places) :]


def _best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    """The probability from which on a row counts as positive: the best F1 out of fold."""
    order = np.argsort(-p, kind="stable")
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(p) + 1) + max(1, y.sum()))
    last = np.append(np.diff(p[order]) != 0, True)  # equal probabilities fall on one side
    best = int(np.argmax(np.where(last, f1, -1)))
    below = p[order][best + 1] if best + 1 < len(p) else 0.0
    return float((p[order][best] + below) / 2)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    *,
    max_rows: int = 12_000,
    features_per_category: int = 150,
    folds: int = 5,
) -> ChainModel:
    """Train the chain on ``docs`` (doc_id, text) and ``labels`` (doc_id and a 0/1 column per category).

    ``categories`` gives the chain's order. At most ``max_rows`` labelled rows
    are used, chosen by a hash of the id. Rows with a NULL label are left out;
    of labels that repeat an id the greatest counts. A category without both
    kinds of rows is never predicted.
    """
    usable = labels.dropna(subset=["doc_id", *categories]).select("doc_id", *categories)
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    chosen = chosen.groupBy("doc_id").agg(*(F.max(c).alias(c) for c in categories))
    found = F.udf(lambda text: list(terms(text)), T.ArrayType(T.StringType()), useArrow=True)
    # At most max_rows ids are broadcast.
    rows = cut_lineage(
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", *categories, found("text").alias("terms"))
    )
    total = rows.agg(F.count("*"), *(F.sum(c) for c in categories)).first()
    n, positives = total[0], total[1:]
    never = [k for k, p in zip(categories, positives) if not p or p == n]
    if not n or len(never) == len(categories):
        return ChainModel({}, tuple(categories), tuple(np.append(np.zeros(k), -30.0) for k in range(len(categories))), (0.5,) * len(categories))

    counts = rows.select(*categories, F.explode("terms").alias("term")).groupBy("term").agg(
        F.count("*").alias("n"), *(F.sum(c).alias(f"n_{c}") for c in categories)
    ).where(F.col("n") >= max(3, n // 2000))
    places: dict[str, int] = {}
    for c, p in zip(categories, positives):
        if c in never:
            continue
        expected = F.col("n") * F.lit(p / n)
        score = F.pow(F.col(f"n_{c}") - expected, F.lit(2)) / (expected * F.lit(1 - p / n))
        for r in counts.orderBy(score.desc(), "term").limit(features_per_category).collect():
            places.setdefault(r["term"], len(places))

    kept = rows.select("doc_id", *categories, F.array_intersect("terms", F.array(*map(F.lit, places))).alias("terms"))
    sample = kept.orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    x = np.zeros((len(sample), len(places)))
    for row, r in enumerate(sample):
        x[row, [places[t] for t in r["terms"]]] = 1
    fold = np.arange(len(sample)) % folds
    weights, thresholds = [], []
    for c in categories:
        y = np.array([float(r[c]) for r in sample])
        if c in never:
            p, w = np.zeros(len(y)), np.append(np.zeros(x.shape[1]), -30.0)
        else:
            p = np.zeros(len(y))
            for k in range(folds):
                p[fold == k] = _probability(x[fold == k], _logistic(x[fold != k], y[fold != k]))
            w = _logistic(x, y)
        weights.append(w)
        thresholds.append(0.5 if c in never else _best_threshold(p, y))
        x = np.column_stack([x, p])
    return ChainModel(places, tuple(categories), tuple(weights), tuple(thresholds))


def score(docs: DataFrame, model: ChainModel) -> DataFrame:
    """Rows (doc_id, p_<category>, is_<category>, ...) for every row of ``docs``, from its whole text.

    A NULL text counts as empty. Repeated rows stay repeated.
    """
    fields = [T.StructField("doc_id", docs.schema["doc_id"].dataType)]
    for c in model.categories:
        fields += [T.StructField(f"p_{c}", T.DoubleType()), T.StructField(f"is_{c}", T.BooleanType())]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            p = shared.value.probabilities(batch["text"].tolist())
            out = {"doc_id": batch["doc_id"]}
            for k, c in enumerate(shared.value.categories):
                out |= {f"p_{c}": p[:, k], f"is_{c}": p[:, k] >= shared.value.thresholds[k]}
            yield pd.DataFrame(out)

    return docs.select("doc_id", "text").mapInPandas(predict, T.StructType(fields))


def without_toxic(docs: DataFrame, model: ChainModel, category: str = "toxic") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text the chain does not put in ``category``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def is_clean(texts: pd.Series) -> pd.Series:
        k = shared.value.categories.index(category)
        return pd.Series(shared.value.probabilities(texts.tolist())[:, k] < shared.value.thresholds[k])

    return docs.where(is_clean("text"))
