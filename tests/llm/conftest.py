"""Rows shared by the tests: odd ones first, then texts with many common words and copies."""

from __future__ import annotations

import random

import pytest


def made_up_texts(n: int = 300, seed: int = 1) -> list[str | None]:
    """Invented texts: nulls, blanks, copies, near copies, repeated words, one very long text."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)] + ["É", "día", "the", "The", "of"] * 20
    texts: list[str | None] = [None, "", " ", "\n\t", "one", "one two", "One two", "one two three", "a\x00b", "x" * 5000, "&&& %%%"]
    while len(texts) < n:
        kind = pick.random()
        old = pick.choice(texts)
        if kind < 0.15:
            texts.append(old)
        elif kind < 0.45 and old and len(old.split()) > 3:
            words = old.split(" ")
            for _ in range(pick.randint(1, 3)):
                words[pick.randrange(len(words))] = pick.choice(vocabulary)
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(pick.choices(vocabulary, k=pick.choice([3, 10, 12, 40, 150]))))
    texts.append(" ".join(pick.choices(vocabulary, k=30_000)))
    return texts


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table, with columns whose names the operators use inside."""
    rows = [(i * 3, t, "x", 1.5, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, digest string, score double, part string").repartition(5)
