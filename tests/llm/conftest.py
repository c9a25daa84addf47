"""Documents that the corpus tests build themselves; all texts are made up."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, h1 string, component string"


@pytest.fixture(scope="session")
def prose():
    """A maker of texts: ``prose(seed, words)`` is the same made-up text each time."""
    letters = "abcdefghijklmnoprstuvw"

    def make(seed: int, words: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def documents(spark):
    """Turns (doc_id, text) pairs into a table with two more columns whose names operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCUMENTS).repartition(3)

    return make
