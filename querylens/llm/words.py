"""Words and word shingles of a text as 64-bit hashes, computed over its bytes with numpy.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return. Every word's hash is a difference of prefix sums, so
a text of n bytes costs a few array passes however many words it has. Hashes
depend on the bytes alone: they agree between processes and machines.
"""

from __future__ import annotations

import numpy as np

_BLOCK = 1 << 18
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[9, 10, 11, 12, 13, 32]] = True
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

WORD_BREAKS = b" \t\n\x0b\x0c\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (an invertible mapping)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_tables: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the odd base and of its inverse, modulo 2**64."""
    if "up" not in _tables or len(_tables["up"]) <= n:
        size = max(_BLOCK, n) + 1
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(size, base & _MASK, dtype=np.uint64)
            factors[0] = 1
            _tables[name] = np.multiply.accumulate(factors)
    return _tables["up"], _tables["down"]


def _blocks(data: bytes):
    """Pieces of about ``_BLOCK`` bytes that end between words, with their offsets."""
    at = 0
    while len(data) - at > _BLOCK:
        end = max(data.rfind(bytes([b]), at, at + _BLOCK) for b in WORD_BREAKS)
        if end <= at:
            later = [p for p in (data.find(bytes([b]), at + _BLOCK) for b in WORD_BREAKS) if p >= 0]
            end = min(later, default=len(data))
        yield at, data[at:end]
        at = end
    yield at, data[at:]


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, starts, ends) of the words of ``data``, starts and ends in bytes."""
    parts = []
    for offset, block in _blocks(data):
        codes = np.frombuffer(block, dtype=np.uint8)
        inside = np.zeros(len(codes) + 2, dtype=bool)
        np.logical_not(_SPACES[codes], out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        up, down = _powers(len(codes))
        sums = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_CODES[codes] * up[: len(codes)], out=sums[1:])
        parts.append((mix((sums[ends] - sums[starts]) * down[starts]), starts + offset, ends + offset))
    if len(parts) == 1:
        return parts[0]
    return tuple(np.concatenate(x) for x in zip(*parts))


def word_hashes(data: bytes) -> np.ndarray:
    return word_spans(data)[0]


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for every run of ``size`` consecutive words, in order; none if there are fewer."""
    if len(words) < size:
        return words[:0]
    n = len(words) - size + 1
    total = words[:n].copy()
    for k in range(1, size):
        total = total * np.uint64(_BASE) + words[k : k + n]
    return mix(total)


def shingles(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct shingles of ``size`` words of a text, ASCII letters lower-cased.

    A text with fewer words has its whole word sequence as its one shingle; a
    text without words, or None, has none.
    """
    if not text:
        return np.zeros(0, dtype=np.uint64)
    words = word_hashes(text.encode("utf-8", "surrogatepass").lower())
    if 0 < len(words) < size:
        return windows(words, len(words))
    return np.unique(windows(words, size))
