"""Small tables with odd rows, all made up for the tests."""

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, copy string, band string, word string, component string"


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choice(("ka", "lo", "mi", "ne", "ru", "é", "Ö")) for _ in range(rng.randint(1, 5))) for _ in range(count)]


def odd_texts() -> list[str | None]:
    """Null, empty, blank, one word, control characters, other scripts, a very long text, and repeats."""
    rng = random.Random(3)
    return [None, "", " \n\t ", "one", "a\x00b \x0b c\x1f", "日本語 の 文 です 。", " ".join(words(rng, 30_000)), "same text here\nagain", "same text here\nagain", "\n\n"]


def documents(spark, texts, first=0):
    """Documents with extra columns, whose names the operators use themselves; ids go up by one."""
    rows = [(first + i, x, None if i % 3 else "en", "s", "c", "b", "w", "x") for i, x in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS)
