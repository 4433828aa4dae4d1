"""Token alignment against a plain merge of both token sequences, one text at a time."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

from llm.conftest import prose
from querylens.llm import alignment

TEXTS = [
    None, "", "a", "  ", " two  words ", prose(2, 300), "日本語 テスト 𝔘ñ", "x" * 30_000, "a▁b", "<s> </s><|endoftext|>\n\n\t", "é" * 3_000, "\x00\x01 z",
]


@pytest.fixture(scope="module")
def sides():
    return alignment.default_tokenizers()


def merged(text, sides):
    """Groups of token ids, found by reading both sequences side by side."""
    if not text:
        return []
    left, right = (list(side.encode([text])[0]) for side in sides)
    whole = (" " + text).encode()
    if any(b"".join(side.texts[i] for i in ids) != whole for side, ids in zip(sides, (left, right))):
        return []
    groups, tokens, ends = [], (iter(left), iter(right)), [0, 0]
    while min(ends) < len(whole):
        if ends[0] == ends[1]:
            groups.append(([], []))
        behind = int(ends[0] > ends[1])
        token = int(next(tokens[behind]))
        groups[-1][behind].append(token)
        ends[behind] += len(sides[behind].texts[token])
    return groups


def test_groups_and_support(spark, sides):
    docs = spark.createDataFrame([(k, t, 0, 0) for k, t in enumerate([*TEXTS, "two words"])], "doc_id long, text string, links int, row int")
    want = {k: merged(t, sides) for k, t in enumerate([*TEXTS, "two words"])}
    weights = {k: Counter() for k in want}
    for k, g in want.items():
        for a, b in g:
            for x, n in Counter(a).items():
                for y, m in Counter(b).items():
                    weights[k][x, y] += n * m
    support = Counter(pair for each in weights.values() for pair in each)
    most = Counter()
    for (x, _), n in support.items():
        most[x] = max(most[x], n)
    aligned = alignment.align(docs, *sides)
    for most_rows in (1_000_000, 20):
        rows = {r["doc_id"]: r for r in alignment.with_support(aligned, most_rows).collect()}
        assert rows.keys() == want.keys()
        for k, groups in want.items():
            row = rows[k]
            assert row["groups"] == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
            assert (row["n_a"], row["n_b"], row["n_groups"]) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
            assert row["n_links"] == sum(weights[k].values())
            assert row["n_best"] == sum(n for pair, n in weights[k].items() if support[pair] == most[pair[0]])
            assert row["support"] == sum(n * support[pair] for pair, n in weights[k].items())


def test_byte_vocabulary_gives_the_ids_of_its_own_library(sides):
    own = Tokenizer.from_file(sides[0].path)
    own.encode_special_tokens = True
    for text in filter(None, TEXTS):
        assert sides[0].encode([text])[0].tolist() == own.encode(" " + text, add_special_tokens=False).ids


def test_no_documents_and_repeated_rows(spark, sides, odd_docs, no_docs):
    assert alignment.with_support(alignment.align(no_docs, *sides)).count() == 0
    assert alignment.with_support(alignment.align(odd_docs, *sides)).count() == odd_docs.count()
