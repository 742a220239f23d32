"""Small tables that the tests of this folder build."""

from __future__ import annotations

import random

SYLLABLES = "ka mo ri te lu san del por vin gra sto pel nor ish".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented words in a fixed order."""
    draw = random.Random(seed)
    return " ".join(draw.choice(("the", "of", "".join(draw.choices(SYLLABLES, k=3)), "".join(draw.choices(SYLLABLES, k=2)))) for _ in range(words))


def documents(spark, texts, sources=("a", "b", None)):
    rows = [(i, t, "en", sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark):
    """Nulls in every column, empty and blank texts, repeated rows and ids, and one long text."""
    base = prose(1, 130)
    rows = [
        (0, base, "en", "a", len(base)),
        (0, base, "en", "a", len(base)),
        (1, base + " more", None, "b", None),
        (2, None, None, None, None),
        (3, "", "en", "a", 0),
        (4, " \n\t ", "en", "a", 4),
        (5, "word", "en", None, 4),
        (5, prose(2, 90), "en", "b", 9),
        (None, base, "en", "b", 9),
        (None, None, None, None, None),
        (7, prose(3, 30_000), "en", "b", 9),
        (8, "Été l'été ÑANDÚ über 東京 😀 é", "fr", "a", 9),
        (-3, prose(4, 60) + " " + base, "en", "b", 9),
    ]
    return spark.createDataFrame(rows, SCHEMA)
