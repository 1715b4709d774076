"""Rows for the corpus tests. All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re", "sa", "no", "vi") for b in ("dan", "per", "sto", "lim", "gra", "fen", "bor", "")]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(words))


@pytest.fixture(scope="session")
def texts():
    """Copies, near copies, shared passages, and odd rows: NULL, empty, blank, long, periodic."""
    one, passage = prose(1, 120), prose(2, 60)
    return {
        1: one, 2: one, 3: one.replace(one.split()[50], "changed", 1), 4: prose(3, 80) + " " + passage + " " + prose(4, 30),
        5: passage + "\n" + prose(5, 50), 6: None, 7: "", 8: " \t\n", 9: "word", 10: "Two words", 11: "a" * 700, 12: "la la " * 60,
        13: prose(6, 3000), 14: "é" * 150 + prose(7, 40), 15: "é" * 150 + prose(8, 40), 16: "two WORDS",
    }


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with an extra column whose name an operator also returns."""
    rows = [(i, t, "kept", 0) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, score int").repartition(4)
