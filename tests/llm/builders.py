"""Small document tables for the tests; all texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in "ba ko li mu ne ro sa ti vu ze".split() for b in "dan fel gor hin jup kam lor".split()]


def prose(seed, n):
    """``n`` made-up words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, rows):
    """Rows of ``(doc_id, text, source)`` or ``(doc_id, text, source, lang)``."""
    full = [(r[0], r[1], r[3] if len(r) > 3 else "en", r[2], len(r[1] or "")) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def odd_documents(spark):
    """Nulls in every column, empty and long texts, ties, repeated rows."""
    return documents(spark, [
        (1, None, "a"), (2, "", "a", None), (3, "one", None), (3, "one", None), (None, "two words", "b"),
        (None, None, None, None), (4, prose(4, 5000), "b"), (5, prose(5, 40), "c"), (6, prose(5, 40), "c"),
        (7, "\n\t  ", "c"), (8, "x" * 30000, "d", "de"), (9, "é ü 漢字 😀", "d", "fr")])
