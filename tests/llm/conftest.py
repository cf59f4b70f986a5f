"""Small invented documents with odd rows: nulls, blanks, repeats, ties and very long texts."""

from __future__ import annotations

import random

import pytest

WORDS = ("harbour lantern meadow copper violin drizzle orchard saddle pepper glacier timber velvet "
         "canyon ribbon mitten falcon bakery anchor tunnel quarry").split()


def prose(seed: int, words: int) -> str:
    """Made-up text; the same seed gives the same text."""
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "", ",", "."]) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    long = prose(1, 6000)
    return {
        1: None, 2: "", 3: " \t\n ", 4: "one", 5: "Two\twords", 6: "two  words", 7: "two words",
        8: long, 9: long + " end", 10: long, 11: "é ß 漢字 😀 " * 9, 12: "x" * 5000,
        13: prose(2, 60), 14: prose(2, 60).replace(" ", "\n"), 15: prose(3, 400), 16: prose(3, 400) + "\nextra",
        17: "Under the MIT License. " * 3, 18: "apache-license, version 2.0 and under teh mit license",
        19: "CC BY-NC 4.0", 20: "a|b #c\n\na|b #c\nA|b #c\n", 21: "!!! ... 123",
        **{n: prose(n, 30) for n in range(22, 60)},
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with columns whose names clash, also in other cases, with those that operators add."""
    rows = [(i, t, "en", 0.5, "kept") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, Score double, kept string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")
