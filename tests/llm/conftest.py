"""Odd texts that the tests of all operators share."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, row string, n long, hits string, measured string, source string"


def made_up_texts() -> list[str | None]:
    """Invented words: copies, near copies, shared passages, odd white space and empty texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeñ日", k=rng.randint(1, 7))) for _ in range(400)]

    def prose(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    base, passage = prose(120), prose(60)
    near = [[w if rng.random() > 0.02 else "edit" for w in base] for _ in range(30)]
    shared = [prose(rng.randint(0, 80)) + passage + prose(rng.randint(0, 80)) for _ in range(20)]
    texts = [" ".join(t) for t in [*near, base, base, *shared, *(prose(70) for _ in range(20))]]
    odd = [None, "", " \n\t ", "one", "two words", "a a a a a a a a a a", "x" * 5000, "ab" * 700, "\x00" * 150]
    return [*texts, *odd, "Line one\nLine one\n\n" * 40, texts[0].upper(), " ".join(base)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with extra columns whose names the operators use themselves."""
    rows = [(i, t, "r", i, None, "m", None) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)
