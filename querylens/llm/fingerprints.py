"""Document fingerprints that keep a fixed fraction of all shingle hashes.

A shingle is a run of five words in lower case. A text's sketch holds the
hashes of its shingles below a fixed threshold, one in eight. As the threshold
is the same for every text, sketches can be merged (by union) and show how much
one text shares with another even if one of them is far longer.

A text of up to 256 different shingles keeps them all, as an eighth of a few
would tell little, however often it repeats them. Compared with a longer text, only those below the threshold count.

Only Spark's own functions are used. They refer to their arguments many times,
so store words and sketches in columns before passing them on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
ONE_IN = 8
KEPT_WHOLE = 256
# Hashes are signed 64-bit numbers.
_THRESHOLD = -(2**63) + 2**64 // ONE_IN


def words(text: Column) -> Column:
    """The words of a text in lower case: runs of characters other than space, tab and line breaks."""
    return F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda w: w != "")


def sketch(words: Column) -> Column:
    """The sketch of an array of words: sorted distinct hashes, after a first element that tells whether all were kept.

    The first element is 1 if all were kept and else 0. Fewer than five words
    form one shingle; no words, or NULL, give no hashes.
    """
    words = F.coalesce(words, F.array().cast("array<string>"))
    count = F.size(words)
    places = F.sequence(F.lit(0), count - SHINGLE_WORDS)
    each = F.transform(places, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(SHINGLE_WORDS))))
    hashes = (
        F.when(count == 0, F.array().cast("array<long>"))
        .when(count < SHINGLE_WORDS, F.array(F.xxhash64(words)))
        .otherwise(F.array_distinct(each))
    )

    def keep(hashes: Column) -> Column:
        whole = F.size(hashes) <= KEPT_WHOLE
        kept = F.when(whole, hashes).otherwise(F.filter(hashes, lambda h: h < _THRESHOLD))
        return F.concat(F.array(whole.cast("long")), F.array_sort(kept))

    # As the only element of an array, the hashes are computed once for all uses.
    return F.get(F.transform(F.array(hashes), keep), F.lit(0))


def _hashes(own: Column, other: Column) -> Column:
    """The hashes of ``own`` that ``other`` would have kept as well."""
    hashes = F.slice(own, F.lit(2), F.size(own))
    return F.when(F.get(own, F.lit(0)) <= F.get(other, F.lit(0)), hashes).otherwise(
        F.filter(hashes, lambda h: h < _THRESHOLD)
    )


def likeness(one: Column, other: Column) -> Column:
    """The estimated share of shingles that two texts have in common (Jaccard index), from 0 to 1."""
    a, b = _hashes(one, other), _hashes(other, one)
    shared, total = F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)
    return F.when(one == other, 1.0).when(total == 0, 0.0).otherwise(shared / (total - shared))


def containment(part: Column, whole: Column) -> Column:
    """The estimated share of the shingles of ``part`` that ``whole`` has too, from 0 to 1."""
    own = _hashes(part, whole)
    shared = F.size(F.array_intersect(own, _hashes(whole, part)))
    return F.when(F.size(own) == 0, 0.0).otherwise(shared / F.size(own))


def merge(one: Column, other: Column) -> Column:
    """The sketch of the union of two texts' shingles."""
    both_whole = F.least(F.get(one, F.lit(0)), F.get(other, F.lit(0)))
    return F.concat(F.array(both_whole), F.array_sort(F.array_union(_hashes(one, other), _hashes(other, one))))


def as_text(sketch: Column) -> Column:
    """A sketch as text: the hashes in hexadecimal, joined by commas."""
    return F.array_join(F.transform(sketch, lambda h: F.hex(h)), ",")
