"""Quality rules: how far a text's make-up lies from the usual make-up of its language.

Two histograms describe a text: its characters by class, and its words by
"which of the language's commonest words, or none of them". The reference of a
language is the sum of these histograms over all of its documents. A text fails
when the Jensen-Shannon distance (base 2, from 0 to 1) of a histogram to the
reference exceeds its limit. Short texts scatter widely around any reference,
so each rule applies from a minimum length on.

Plain counts (words, symbols, repeated lines, repeated five-word windows) come
with it, as two fixed rules need them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from querylens.llm.words import WORD_BREAKS, windows, word_hashes
from querylens.sources.store import cut_lineage

SYMBOLS = b"#*$%&|<>"
CLASSES = ("lower", "upper", "digit", "space", "line end", "stop", "symbol", "other ascii", "not ascii")


def _class_table() -> np.ndarray:
    table = np.full(256, CLASSES.index("other ascii"), dtype=np.uint8)
    table[128:] = CLASSES.index("not ascii")
    for name, chars in {
        "lower": range(97, 123), "upper": range(65, 91), "digit": range(48, 58),
        "space": b" \t\x0b\x0c\r", "line end": b"\n", "stop": b".,;:!?'\"()-", "symbol": SYMBOLS,
    }.items():
        table[list(chars)] = CLASSES.index(name)
    return table


_CLASS_OF_BYTE = _class_table()


@dataclass(frozen=True)
class Limits:
    """What a text may reach at most, and from which length on each distance counts."""

    min_words: int = 10
    repeat_percent: int = 20
    common_words: int = 50
    char_distance: float = 0.28
    char_min_chars: int = 200
    word_distance: float = 0.45
    word_min_words: int = 30


def _plain_words(data: bytes) -> np.ndarray:
    """Hashes of the words in lower case without stops, for the common-word histogram."""
    return word_hashes(data.lower().translate(None, b".,;:!?\"()"))


def _class_counts(data: bytes) -> np.ndarray:
    """Characters by class; a character outside ASCII counts once, by its first byte."""
    codes = np.frombuffer(data, dtype=np.uint8)
    counts = np.bincount(_CLASS_OF_BYTE[codes], minlength=len(CLASSES))
    counts[-1] -= np.count_nonzero((codes & 0xC0) == 0x80)
    return counts


def _repeated_words(data: bytes, size: int = 5) -> int:
    """Words that lie in a run of ``size`` words found at least twice in the text."""
    runs = windows(word_hashes(data), size)
    if len(runs) < 2:
        return 0
    _, index, counts = np.unique(runs, return_inverse=True, return_counts=True)
    if counts.max() == 1:
        return 0
    starts = (counts[index] > 1).astype(np.int64)
    change = np.zeros(len(runs) + size, dtype=np.int64)
    change[: len(runs)] += starts
    change[size:] -= starts
    return int(np.count_nonzero(np.cumsum(change)[:-1]))


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """(words, characters in words, symbols, repeated lines, words in repeated windows) of a text."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    breaks = len(data) - len(data.translate(None, WORD_BREAKS))
    lines = [x for x in data.split(b"\n") if x.strip(WORD_BREAKS)]
    return (
        len(words),
        len(text or "") - breaks,
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(data),
    )


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of a histogram to each row of ``q``."""
    p = p / max(p.sum(), 1)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        left = np.where(p > 0, p * np.log2(p / m), 0).sum(axis=-1)
        right = np.where(q > 0, q * np.log2(q / m), 0).sum(axis=-1)
    return np.sqrt(np.clip((left + right) / 2, 0, 1))


@dataclass(frozen=True)
class References:
    """By language: shares of character classes, its common words' hashes (sorted) and their shares."""

    languages: tuple[str, ...]
    classes: np.ndarray
    words: tuple[np.ndarray, ...]
    shares: tuple[np.ndarray, ...]

    def distances(self, text: str, lang: str | None) -> tuple[str | None, float, float, int]:
        """(language, character distance, word distance, words); the nearest one if ``lang`` has no reference."""
        data = text.encode("utf-8", "surrogatepass")
        words = _plain_words(data)
        if not self.languages:
            return None, 0.0, 0.0, len(words)
        counts = _class_counts(data)
        known = [self.languages.index(lang)] if lang in self.languages else range(len(self.languages))
        found = []
        for k in known:
            at = np.minimum(np.searchsorted(self.words[k], words), len(self.words[k]) - 1)
            hit = self.words[k][at] == words
            histogram = np.bincount(at[hit], minlength=len(self.words[k]) + 1)
            histogram[-1] = len(words) - hit.sum()
            found.append((float(_distance(histogram, self.shares[k])), float(_distance(counts, self.classes[k])), k))
        word, char, k = min(found)
        return self.languages[k], char, word, len(words)


def references(docs: DataFrame, common_words: int = Limits.common_words) -> References:
    """Reference histograms of every language in ``docs`` (lang, text), over all of its documents.

    Words are counted within each task first. The result has a fixed size for
    each language; rows without a language or text don't count.
    """
    schema = "lang string, word long, n long"
    n_classes = len(CLASSES)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                data = "\n".join(texts).encode("utf-8", "surrogatepass")
                words, n = np.unique(_plain_words(data), return_counts=True)
                classes = _class_counts(data)
                yield pd.DataFrame({"lang": lang, "word": words.view(np.int64), "n": n, "kind": 1})
                yield pd.DataFrame({"lang": lang, "word": range(n_classes), "n": classes, "kind": 0})

    counted = cut_lineage(
        docs.where("lang IS NOT NULL AND text IS NOT NULL")
        .select("lang", "text")
        .mapInPandas(count, schema + ", kind int")
        .groupBy("lang", "kind", "word")
        .agg(F.sum("n").alias("n"))
    )
    classes = {(r["lang"], r["word"]): r["n"] for r in counted.where("kind = 0").collect()}
    words = counted.where("kind = 1")
    totals = {r["lang"]: r["n"] for r in words.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    languages = tuple(sorted(totals))
    top = {
        k: words.where(F.col("lang") == k).orderBy(F.desc("n"), "word").limit(common_words).collect()
        for k in languages
    }
    shares, hashes = [], []
    for k in languages:
        rows = sorted((np.int64(r["word"]).view(np.uint64), r["n"]) for r in top[k])
        hashes.append(np.array([h for h, _ in rows], dtype=np.uint64))
        counts = np.array([n for _, n in rows] + [totals[k] - sum(n for _, n in rows)], dtype=float)
        shares.append(counts / counts.sum())
    table = np.array([[classes.get((k, c), 0) for c in range(n_classes)] for k in languages], dtype=float)
    table /= np.maximum(table.sum(axis=1, keepdims=True), 1) if len(table) else 1
    return References(languages, table, tuple(hashes), tuple(shares))


def judge(docs: DataFrame, refs: References, limits: Limits = Limits()) -> DataFrame:
    """Each document's counts, distances and verdict, with its ``doc_id``.

    ``base_failed``: fewer than ``min_words`` words, or more than
    ``repeat_percent`` % of them in repeated five-word windows. ``kept``: passes
    those rules and both distances. A document whose language is NULL or has no
    reference is held against the nearest one. A NULL text counts as empty.
    """
    schema = T.StructType(
        [T.StructField("doc_id", docs.schema["doc_id"].dataType)]
        + [T.StructField(c, T.LongType()) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        + [T.StructField("base_failed", T.BooleanType()), T.StructField("kept", T.BooleanType())]
        + [T.StructField("reference", T.StringType())]
        + [T.StructField(c, T.DoubleType()) for c in ("char_distance", "word_distance")]
    )
    shared = docs.sparkSession.sparkContext.broadcast(refs)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, lang in zip(batch["doc_id"], batch["text"], batch["lang"]):
                text = text or ""
                counts = text_counts(text)
                n, repeated = counts[0], counts[4]
                failed = n < limits.min_words or 100 * repeated > limits.repeat_percent * n
                reference, char, word, n = shared.value.distances(text, lang)
                far = (len(text) >= limits.char_min_chars and char > limits.char_distance) or (
                    n >= limits.word_min_words and word > limits.word_distance
                )
                rows.append((doc_id, *counts, failed, not failed and not far, reference, char, word))
            yield pd.DataFrame(rows, columns=schema.names)

    return docs.select("doc_id", "text", "lang").mapInPandas(score, schema)
