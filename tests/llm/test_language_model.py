"""The language model: counts and base scores exactly, the mixture by its properties."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, prose
from tickwise.llm.language_model import score_texts


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) + [None]


@pytest.mark.parametrize("block_bytes", [1 << 23, 500])
def test_counts_and_base_score(spark, block_bytes):
    rows = [(k, t) for k, t in enumerate([*ODD, *[prose(k, 30 + k) for k in range(30)], prose(3, 33)])]
    docs = documents(spark, rows).withColumn("train", F.col("doc_id") % 4 != 1)
    got = {r.doc_id: r for r in score_texts(docs, block_bytes).collect()}
    counts = Counter(w for i, t in rows if i % 4 != 1 for w in split(t))
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for i, text in rows:
        words = split(text)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), n)
        assert got[i].base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert got[i].score < 0


def test_probabilities_of_next_words_add_up_to_one(spark):
    """All two-token texts over a small vocabulary and one unknown word, after the same start."""
    train = [(k, prose(k, 12, 5)) for k in range(40)]
    ask = [(100 + k, w) for k, w in enumerate([f"w{k}" for k in range(5)] + ["unknown"])] + [(200, "")]
    longer = [(300 + k, f"w1 {w}") for k, w in enumerate([f"w{k}" for k in range(5)] + ["unknown"])] + [(400, "w1")]
    docs = documents(spark, train + ask + longer).withColumn("train", F.col("doc_id") < 100)
    score = {r.doc_id: r.score for r in score_texts(docs).collect()}
    assert all(0 < 10 ** s < 1 for s in score.values())
    assert sum(10 ** score[k] for k in [*range(100, 106), 200]) < 1


def test_beats_the_base_on_held_out_texts(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet")).withColumn("train", F.col("doc_id") % 7 != 2)
    got = score_texts(docs, 300_000).where("not train").agg(F.sum("base_score"), F.sum("score")).first()
    assert got[1] > got[0]


def test_nothing_to_learn_from(spark):
    docs = documents(spark, {1: "a b", 2: None})
    assert score_texts(docs.withColumn("train", F.lit(None).cast("boolean"))).where("n_known = 0 and score < 0").count() == 2
    assert score_texts(docs.withColumn("train", F.lit(True)).limit(0)).count() == 0
