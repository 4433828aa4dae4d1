"""Line removal against a plain loop over documents, and its undoing."""

import random

import numpy as np

from querylens.llm.line_dedup import CuckooFilter, LineIndex

# Made-up lines; some differ only in case or white space at their ends.
LINES = ["", "short", "A line of text", " a LINE of text\t", "Another line of text", "ünï CODE line ß", "ÜNÏ code line ß", "exactly 10", "only nine", "\r"]


def key(line):
    line = line.strip(" \t\n\x0b\x0c\r")
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line) if len(line) >= 10 else None


def expected(docs, held=()):
    """{doc_id: (text, lines, dropped)} when documents come by ascending id."""
    seen, out = set(held), {}
    for k, text in sorted(docs.items()):
        lines = (text or "").split("\n")
        kept = [x for x in lines if key(x) is None or key(x) not in seen]
        seen |= {key(x) for x in lines}
        out[k] = ("\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def texts(seed, n):
    rng = random.Random(seed)
    return ["\n".join(rng.choice([*LINES, f"line of its own {seed} {k}"]) for _ in range(rng.randrange(1, 6))) for k in range(n)]


def rows(kept):
    return {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in kept.collect()}


def test_batches_and_removal(spark):
    def frame(docs):
        return spark.createDataFrame([(k, t, 0) for k, t in docs.items()], "doc_id long, text string, places int")

    first = dict(enumerate([None, *texts(1, 60)]))
    second = {k + 1000: t for k, t in enumerate(texts(2, 40))}
    index, kept = LineIndex.empty(spark, shards=3).add(frame(first))
    assert rows(kept) == expected(first)
    held = {key(x) for t in first.values() for x in (t or "").split("\n")}
    both, kept = index.add(frame(second))
    assert rows(kept) == expected(second, held)
    # After half of the first batch is removed, its lines count only where others have them.
    gone = [k for k in first if k % 2]
    fewer = both.remove(frame({k: None for k in [*gone, *second, 77_777]}))
    held = {key(x) for k, t in first.items() if k not in gone for x in (t or "").split("\n")}
    again, kept = fewer.add(frame(second))
    assert rows(kept) == expected(second, held)
    none_left = again.remove(frame({k: None for k in [*first, *second]}))
    assert all(not any(r["cells"]) for r in none_left.filters.collect())


def test_odd_rows(spark, odd_docs, no_docs):
    index, kept = LineIndex.empty(spark).add(no_docs)
    assert kept.count() == 0
    got = index.add(odd_docs)[1].collect()
    assert len(got) == odd_docs.count()
    # Documents 1 and 2 have one text; both rows of document 8 are one document.
    assert {r["doc_id"]: r["n_dropped"] for r in got} == {k: int(k == 2) for k in range(1, 11)}
    # Made up: rows without an id, and an id with two texts.
    docs = [(None, "a line to keep\nshared by them"), (7, "shared by them\nx"), (7, "other text\nSHARED by them"), (None, "shared by them")]
    kept = index.add(spark.createDataFrame(docs, "doc_id long, text string"))[1]
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == [
        (0, ""), (0, "a line to keep"), (7, "other text\nSHARED by them"), (7, "shared by them\nx"),
    ]


def test_filter_finds_all_it_was_given():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 2**64, size=60_000, dtype=np.uint64)
    inside, outside = hashes[:27_000], hashes[27_000:]
    f = CuckooFilter.empty(8192)
    assert f.has_room(27_000) and f.add(inside[:13_000]) and f.add(inside[13_000:])
    assert f.contains(inside).all() and f.contains(outside).mean() < 0.001
    f.remove(inside[:20_000])
    assert f.contains(inside[20_000:]).all() and f.contains(inside[:20_000]).mean() < 0.001
    # More than fits is refused as a whole.
    assert not f.add(hashes[:40_000]) and np.count_nonzero(f.cells) == 7_000
