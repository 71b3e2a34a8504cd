"""The lexicon automaton against edit distances, and accuracy on held-out labels."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents
from tickwise.llm.toxicity import FUZZY_LENGTH, Lexicon, score_toxicity

TERMS = {"grumble": 2.0, "grump": 1.0, "bog": 3.0, "élan": 1.0}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_accepts_words_within_one_edit():
    rng, words = random.Random(3), ["grumble", "GRUMP", "Élan", "漢字", "bogg", "bog", "𝒳bog"]
    for _ in range(3000):
        word = list(rng.choice(list(TERMS)))
        for _ in range(rng.randrange(3)):
            k = rng.randrange(len(word) + 1)
            word[k:k + rng.randrange(2)] = rng.choice(["", "g", "r", "z", "é"])
        words.append("".join(word) or "a")
    found = dict(zip(*[x.tolist() for x in Lexicon(TERMS).find(" ".join(words))[::2]], strict=True))
    at = 0
    for word in words:
        best = min((d for t in TERMS if (d := distance(word.lower(), t)) <= (len(t) >= FUZZY_LENGTH)), default=None)
        assert found.get(at) == best, word
        at += len(word) + 1


def test_accuracy_on_held_out_labels(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    got = score_toxicity(docs, labels.where("doc_id % 4 != 2")).join(labels.where("doc_id % 4 = 2 and toxic is not null"), "doc_id")
    right = got.agg(F.avg(F.when(F.col("toxic") == 1, (F.col("score") >= 0.3).cast("int"))), F.avg(F.when(F.col("toxic") == 0, (F.col("score") >= 0.3).cast("int")))).first()
    assert right[0] > 0.85 and right[1] < 0.01


def test_odd_rows_and_no_labels(spark):
    docs = documents(spark, [*enumerate(ODD), (None, "x"), (1, "y")])
    labels = spark.createDataFrame([(1, 1), (1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    for given in (labels, labels.limit(0)):
        scores = score_toxicity(docs, given)
        assert scores.where("score between 0 and 1").count() == len(ODD) + 2
    assert score_toxicity(docs.limit(0), labels).count() == 0
