import pytest

from cinefold.llm import bpe

WORDS = [f"w{i}" for i in range(4000)]


@pytest.fixture(scope="session")
def vocabulary():
    return bpe.load(bpe.default_vocabulary())


def prose(start: int, n: int = 120) -> str:
    """Made-up text whose words do not recur elsewhere."""
    return " ".join(WORDS[start : start + n])


@pytest.fixture()
def documents(spark):
    """Made-up rows with nulls, empty and long texts, ties, repeated rows and columns named like those of the operators."""
    rows = [
        (1, prose(0), "en", "a", 1),
        (2, prose(0).replace(" ", "\n\t", 5), "en", "a", 1),
        (3, prose(0) + " tail", "en", "b", 1),
        (4, None, None, None, None),
        (5, "", "en", "b", 2),
        (6, " ", "de", "b", 2),
        (7, "word " * 50_000, "en", "c", 3),
        (8, prose(500, 30) + " " + prose(1000, 60) + " " + prose(600, 30), "en", "a", 4),
        (9, prose(700, 30) + " " + prose(1000, 60) + " " + prose(800, 30), "en", "a", 4),
        (9, prose(700, 30) + " " + prose(1000, 60) + " " + prose(800, 30), "en", "a", 4),
        (None, "no id <|endoftext|> é", "en", "a", 5),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept long")
