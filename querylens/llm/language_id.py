"""Language identification in two steps: the language family, then the language within it.

Families differ widely, so one linear support vector machine per family (one
against the rest) finds the family. Within a family the languages are close,
and every pair of them has its own machine, trained on these two alone; the
language that wins most pairs is the answer.

A text is described by its byte n-grams (one to three bytes of the lower-cased
text), hashed into a vector of fixed length. Training takes a bounded number of
texts per language; prediction reads every text as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Languages of a family that are often mixed up, by ISO 639-1 code. A language
# that is listed nowhere is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af", "lb"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "bg", "mk", "sr", "hr", "bs", "sl", "cs", "sk", "pl"),
    "uralic": ("fi", "et", "hu"),
    "baltic": ("lt", "lv"),
    "indic": ("hi", "mr", "ne", "bn", "gu", "pa", "ur"),
    "turkic": ("tr", "az", "kk", "uz", "ky"),
}

UNDETERMINED = "und"

_DIMENSIONS = 1 << 12
_BLOCK = 1 << 20


def features(text: str) -> np.ndarray:
    """The text's n-gram vector: square roots of shares, so its length is 1 and long texts don't dominate."""
    codes = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), dtype=np.uint8)
    counts = np.zeros(_DIMENSIONS, dtype=np.int64)
    for at in range(0, len(codes), _BLOCK):
        # Two bytes of overlap: no n-gram is lost between blocks.
        block = codes[max(0, at - 2) : at + _BLOCK].astype(np.uint32)
        gram = np.zeros(len(block), dtype=np.uint32)
        for size in (1, 2, 3):
            if len(block) < size:
                break
            gram = (gram[: len(block) - size + 1] << np.uint32(8)) | block[size - 1 :]
            mixed = (gram + np.uint32(size << 28)) * np.uint32(2654435761)
            counts += np.bincount(mixed >> np.uint32(32 - 12), minlength=_DIMENSIONS)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def _machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 200) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss), the last one being the bias."""
    y = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum())).astype(np.float32)
    center = x.mean(axis=0)
    scale = 10.0
    w, ahead = np.zeros(x.shape[1], np.float32), np.zeros(x.shape[1], np.float32)
    b = ahead_b = 0.0
    rate = 1 / (2 * scale * scale * 0.5 + 2)
    for step in range(steps):
        margin = scale * (x @ ahead - center @ ahead) + ahead_b
        slope = -2 * share * y * np.maximum(0, 1 - y * margin)
        new_w = ahead - rate * (scale * (slope @ x - slope.sum() * center) + penalty * ahead)
        new_b = ahead_b - rate * float(slope.sum())
        push = step / (step + 3)
        ahead, ahead_b = new_w + push * (new_w - w), new_b + push * (new_b - b)
        w, b = new_w, new_b
    return np.append(scale * w, b - scale * float(center @ w)).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Families with their languages, one machine per family and one per pair of languages in it."""

    families: tuple[tuple[str, ...], ...]
    family_weights: np.ndarray
    pairs: tuple[tuple[str, str], ...]
    pair_weights: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and a confidence from 0 to 1; ``und`` without letters."""
        if not self.families or not text or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        x = np.append(features(text), np.float32(1))
        by_family = self.family_weights @ x
        best = int(np.argmax(by_family))
        languages = self.families[best]
        sure = _sigmoid(by_family[best]) if len(self.families) > 1 else 1.0
        if len(languages) == 1:
            return languages[0], sure
        wins = {k: [0, 0.0] for k in languages}
        for (one, other), margin in zip(self.pairs, self.pair_weights @ x):
            if one in wins:
                winner = one if margin >= 0 else other
                wins[winner][0] += 1
                wins[winner][1] += abs(float(margin))
        chosen = max(sorted(wins), key=lambda k: wins[k])
        return chosen, sure * _sigmoid(wins[chosen][1] / max(1, wins[chosen][0]))


def _sigmoid(x: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(3 * x, -30, 30))))


def fit(
    labelled: DataFrame, *, texts_per_language: int = 1000, families: Mapping[str, Sequence[str]] = FAMILIES
) -> LanguageModel:
    """Train on rows (doc_id, text, lang): about ``texts_per_language`` of each language, chosen by a hash of the id.

    Rows whose text or language is NULL are left out. Without any rows the
    model answers ``und``.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["n"] for r in usable.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return LanguageModel((), np.zeros((0, 1)), (), np.zeros((0, 1)))
    keep = F.lit(False)
    for lang, n in sizes.items():
        # Hashes are signed 64-bit numbers, fine enough for a small share of any number of texts.
        low = F.lit(True) if n <= texts_per_language else F.xxhash64("doc_id") < -(2**63) + 2**64 * texts_per_language // n
        keep |= (F.col("lang") == lang) & low

    @F.pandas_udf("binary")
    def vector(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: features(t).astype(np.float16).tobytes())

    rows = usable.where(keep).select("lang", vector("text").alias("x")).collect()
    x = np.frombuffer(b"".join(r["x"] for r in rows), dtype=np.float16).reshape(-1, _DIMENSIONS).astype(np.float32)
    lang = np.array([r["lang"] for r in rows])
    known = sorted(set(lang))
    family_of = {k: next((f for f, members in families.items() if k in members), k) for k in known}
    names = sorted(set(family_of.values()))
    groups = tuple(tuple(k for k in known if family_of[k] == f) for f in names)
    pairs = tuple(p for g in groups for p in combinations(g, 2))
    by_family = [_machine(x, np.isin(lang, g)) for g in groups]
    by_pair = []
    for one, other in pairs:
        own = np.isin(lang, (one, other))
        by_pair.append(_machine(x[own], lang[own] == one))
    return LanguageModel(groups, np.array(by_family), pairs, np.array(by_pair).reshape(-1, _DIMENSIONS + 1))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows (doc_id, lang_pred, score) for every row of ``docs``; only its text is read.

    A NULL text and one without letters are ``und`` with score 0. Repeated rows
    stay repeated.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("lang_pred", T.StringType()),
            T.StructField("score", T.DoubleType()),
        ]
    )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shared.value.predict(t) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": [x for x, _ in found], "score": [s for _, s in found]})

    return docs.select("doc_id", "text").mapInPandas(predict, schema)
