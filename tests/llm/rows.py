"""Small documents for tests, all made up, odd ones included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int, vocabulary: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def documents(spark, texts):
    """A documents table; texts maps ids to texts, or lists rows of (id, text)."""
    rows = texts.items() if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "en", f"src{(i or 0) % 3}", None if t is None else len(t)) for i, t in rows], SCHEMA)


ODD = [None, "", "   \n\t ", "one", "é" * 300, "a b c d", "x " * 500, "\n\n\n", "Ünï cödé 漢字 漢字", "w1 w2 w3\x0bw4\x0cw5\rw6", "." * 1000, "A-B_c 12,5"]
