import random

import pytest

SCHEMA = "doc_id long, text string, source string, node string"


def _prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def prose():
    """Made-up text of so many words, the same for the same seed."""
    return lambda seed, words: _prose(random.Random(seed), words)


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """Nulls, empty and very long texts, repeated rows and ids, and a column named like a working column."""
    shared = prose(1, 90)
    rows = [
        (1, shared, "a", "x"),
        (2, shared, "a", None),
        (2, shared, "a", None),
        (3, None, None, "x"),
        (4, "", "b", "x"),
        (None, prose(2, 60), "b", "x"),
        (None, prose(3, 60), None, "x"),
        (5, prose(4, 40) + "\n" + shared + "\n" + prose(5, 40), "a", "x"),
        (5, "same id,  other text \t\n with   spaces ", "c", "x"),
        (6, "The " * 30_000, "a", "x"),
        (7, prose(6, 20_000), "b", "x"),
        (8, "ñandú € 😀   \x1c one two", "a", "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def texts_of():
    return lambda frame: [(row["doc_id"], row["text"] or "") for row in frame.collect()]
