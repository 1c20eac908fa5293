"""Small tables that the operator tests share; all texts are made up for the tests."""

from __future__ import annotations

import pytest

WORDS = "the stock room holds green tea and black coffee for every shop in town".split()


def prose(seed: int, n: int) -> str:
    """Made-up words in an order that depends on ``seed``."""
    return " ".join(WORDS[(seed * 7 + k * k * (seed + 3) + k) % len(WORDS)] + str(seed * k % 11) for k in range(n))


@pytest.fixture(scope="session")
def texts():
    """Odd and plain texts by id: NULL, empty, copies, edits, long runs, other scripts."""
    base = prose(1, 120)
    return {
        1: None,
        2: "",
        3: base,
        4: base,
        5: base.replace("tea", "tee", 1),
        6: prose(2, 300) + " " + base[100:400],
        7: "a" * 9000,
        8: "Ünïcode  \n\t 中文 text with <|endoftext|> marks 🙂",
        9: " \n ",
        10: "short",
    }


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table, with columns whose names operators use inside."""
    rows = [(i, t, "x", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, words string, n long")
