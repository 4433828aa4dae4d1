import pytest

WORDS = "the river runs past old mill and small stone bridge where children play in summer near green fields".split()


def prose(k, n=40):
    """Made-up text: ``n`` words in an order that depends on ``k``."""
    return " ".join(WORDS[(k * 7 + i * (3 + k % 5) + i * i * k) % len(WORDS)] for i in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with NULLs, empty and long texts, repeats, and columns whose names operators might use."""
    rows = [
        (1, prose(1), "en", "a"), (2, prose(1), "en", "a"), (3, None, "en", None), (4, "", None, "b"),
        (5, " \n\t ", "en", "b"), (6, "one", "en", "b"), (7, prose(3, 30_000), None, "a"), (8, prose(4), "en", None),
        (8, prose(4), "en", None), (9, "x" * 200_000, "en", "a"), (10, "ünï ▁ <|im_end|> 𝔘", "en", "a"),
    ]
    return spark.createDataFrame(
        [(*r, 0, 0, 0, 0, 0) for r in rows],
        "doc_id long, text string, lang string, source string, id int, sig int, size int, block int, partial int",
    )


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
