"""Encode texts to the pieces of a SentencePiece vocabulary, and decode them again.

The segmentation with the highest total score is found by a Viterbi search that
reads a text once. It keeps the last boundaries, as many as the longest piece
has characters: every later piece starts at one of them. As soon as the best
paths to all of them run through one common boundary, the ids up to it are
final and leave the window, so memory does not grow with the text.

In most vocabularies no piece goes on after a word's or line's end, which makes
every such place a common boundary. The words between them are searched on their own
and remembered, as most words of a corpus occur often.

Spaces become the mark U+2581, with one more in front of the text. Characters
that the vocabulary lacks become the pieces of their bytes, and so does a mark
in the text itself, so decoding restores every text exactly.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

SPACE = "▁"
# Words of one generation; a worker remembers two.
_REMEMBERED = 250_000
_LONGEST_REMEMBERED = 64


@dataclass(frozen=True)
class Vocabulary:
    """Ids and scores of text pieces, the ids of the 256 byte pieces, and every id's bytes.

    ``scores`` also holds the beginnings of pieces, as impossible ones.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: tuple[int, ...]
    texts: tuple[bytes, ...]
    byte_score: float
    longest: int
    ends_with_words: bool

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Read a SentencePiece model file with byte pieces.

        Merge-based models hold ranks, not probabilities. The piece of rank k
        then gets the score -log(k + 2): frequencies fall about as 1 / k.
        """
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        names = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        given = [model.get_score(i) for i in plain]
        ranks = sorted(range(len(plain)), key=lambda k: (-given[k], k))
        merges = all(float(s).is_integer() for s in given)
        own = {names[plain[k]]: -math.log(rank + 2) if merges else given[k] for rank, k in enumerate(ranks)}
        scores = {p[:n]: -math.inf for p in own for n in range(1, len(p))} | own
        of_byte = {int(names[i][3:5], 16): i for i in ids if model.is_byte(i)}
        if len(of_byte) < 256:
            raise ValueError(f"{path} has no byte pieces, so it cannot encode every text")
        value = {i: b for b, i in of_byte.items()}
        texts = tuple(
            bytes([value[i]]) if i in value else names[i].replace(SPACE, " ").encode() if names[i] in own else b""
            for i in ids
        )
        return cls(
            {names[i]: i for i in plain},
            scores,
            tuple(of_byte[b] for b in range(256)),
            texts,
            -math.log(len(names) + 2) if merges else min(given) - 10,
            max(map(len, own)),
            not any(re.search(f"[^{SPACE}]{SPACE}|.\n|\n.", p, re.DOTALL) for p in own),
        )


def search(text: str, vocabulary: Vocabulary) -> Iterator[int]:
    """The ids of the best segmentation, given out as soon as they are final."""
    scores, longest = vocabulary.scores, vocabulary.longest
    none = -math.inf
    first = 0  # the boundary that best[0] and back[0] belong to
    due = 4 * longest
    best, back = [0.0] + [none] * longest, [0] * (longest + 1)

    def path(low: int, high: int) -> list[int]:
        ids: list[int] = []
        while high > low:
            start = back[high - first]
            piece = text[start:high]
            if piece in vocabulary.ids:
                ids.append(vocabulary.ids[piece])
            else:
                ids.extend(vocabulary.byte_ids[b] for b in reversed(piece.encode("utf-8", "surrogatepass")))
            high = start
        return ids[::-1]

    for start in range(len(text)):
        here = best[start - first]
        if here > none:
            for end in range(start + 1, min(start + longest, len(text)) + 1):
                score = scores.get(text[start:end])
                if score is None:
                    break
                if here + score > best[end - first]:
                    best[end - first], back[end - first] = here + score, start
            char = text[start]
            if char not in vocabulary.ids:
                by_bytes = here + vocabulary.byte_score * len(char.encode("utf-8", "surrogatepass"))
                if by_bytes > best[start + 1 - first]:
                    best[start + 1 - first], back[start + 1 - first] = by_bytes, start
        best.append(none)
        back.append(0)
        if start - first >= due:
            # Every later piece starts at one of these boundaries.
            alive = {b for b in range(start + 1, start + longest + 1) if best[b - first] > none}
            while len(alive) > 1:
                latest = max(alive)
                alive.remove(latest)
                alive.add(back[latest - first])
            common = alive.pop()
            if first < common <= start:
                yield from path(first, common)
                del best[: common - first], back[: common - first]
                first = common
            # Where paths run side by side for long, as in 'xxxx...', look again ever later.
            due = max(4 * longest, 2 * (start - first))
    yield from path(first, len(text))


class _Remembered(dict):
    """Ids of words as bytes of 32-bit numbers, searched when first asked for.

    A full generation of words becomes the older one, and the one before it is
    forgotten. Words asked for again move on, so frequent ones always stay.
    """

    def __init__(self, vocabulary: Vocabulary):
        super().__init__()
        self.vocabulary = vocabulary
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = np.fromiter(search(word, self.vocabulary), dtype=np.int32).tobytes()
        if len(word) <= _LONGEST_REMEMBERED:
            if len(self) >= _REMEMBERED:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids


_WORDS = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")


@dataclass
class Codec:
    """Encodes and decodes texts with one vocabulary."""

    vocabulary: Vocabulary
    _known: _Remembered = field(init=False, repr=False)

    def __post_init__(self) -> None:
        self._known = _Remembered(self.vocabulary)

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a text; none for an empty text and NULL."""
        if not text:
            return np.zeros(0, dtype=np.int32)
        mark = np.array([self.vocabulary.byte_ids[b] for b in SPACE.encode()], dtype=np.int32).tobytes()
        parts = []
        for part in (" " + text).split(SPACE):
            part = part.replace(" ", SPACE)
            words = _WORDS.findall(part) if self.vocabulary.ends_with_words else [part]
            parts.append(b"".join(map(self._known.__getitem__, words)))
        return np.frombuffer(mark.join(parts), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids: what ``encode`` was given."""
        data = b"".join(map(self.vocabulary.texts.__getitem__, ids.tolist()))
        return data.decode("utf-8", "surrogatepass" if b"\xed" in data else "replace").removeprefix(" ")


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Rows (doc_id, ids, n_ids, restored) for every row of ``docs``, from its whole text.

    ``restored`` tells whether decoding the ids gives the text again. A NULL
    text counts as empty and has no ids. Repeated rows stay repeated.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", docs.schema["doc_id"].dataType),
            T.StructField("ids", T.ArrayType(T.IntegerType())),
            T.StructField("n_ids", T.LongType()),
            T.StructField("restored", T.BooleanType()),
        ]
    )
    # A worker process keeps the value, and with it the words it has met in earlier tasks.
    shared = docs.sparkSession.sparkContext.broadcast(Codec(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = shared.value
        for batch in batches:
            # Small steps: only their texts and ids are held as Python objects.
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = part.column("text").to_pylist()
                ids = [codec.encode(t) for t in texts]
                same = [codec.decode(i) == (t or "") for i, t in zip(ids, texts)]
                lengths = np.array([len(i) for i in ids], dtype=np.int64)
                ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(lengths), pa.array(same)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)
