"""Importance resampling against a direct computation from every word run."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, prose
from tickwise.llm.checksums import running, word_runs
from tickwise.llm.resampling import draw_documents, rank_by_score, weigh_documents


def features(text, longest):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)
    return len(words), [crc32(" ".join(words[i:i + n]).encode()) % 10000 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def direct(texts, target, longest, percent, min_words):
    held, wanted = Counter(), Counter()
    for _, text in texts:
        held.update(features(text, longest)[1])
    for text in target:
        wanted.update(features(text, longest)[1])
    n_held, n_wanted = sum(held.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (n_held + 10000) / ((held[b] + 1) * (n_wanted + 10000))))
    rows = []
    for doc_id, text in texts:
        n_words, own = features(text, longest)
        weight = sum(map(gain, own)) // len(own) if own else 0
        drawn = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, n_words, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296)))])
    able = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0] is None, r[0] or 0))
    for k, row in enumerate(able[:len(able) * percent // 100]):
        row.append(k + 1)
    return sorted(([*r, None][:6] for r in rows), key=repr)


@pytest.mark.parametrize("longest", [1, 3])
def test_equals_direct_computation(spark, longest):
    texts = [*enumerate(ODD), (None, prose(1, 30)), (None, None)] + [(100 + k, prose(k % 40, 5 + k % 50, 25 + k % 90)) for k in range(300)]
    target = [prose(3, 400, 30), "W1, w2; ünï", None, ""]
    items = spark.createDataFrame([(t,) for t in target], "text string")
    got = rank_by_score(weigh_documents(documents(spark, texts), items, longest), percent=30, min_words=10)
    assert sorted((list(r) for r in got.select("doc_id", "n_words", "n_features", "weight", "score", "rank").collect()), key=repr) == direct(texts, target, longest, 30, 10)


def test_checksums_of_word_runs():
    words = [b"a", "漢字".encode(), b"x" * 5000, b"bc", b"0"] * 3
    ends = np.concatenate(([0], np.cumsum([len(w) + 1 for w in words])))
    for n in range(1, 17):
        assert word_runs(running(words), ends, n).tolist() == [crc32(b" ".join(words[i:i + n])) for i in range(len(words) - n + 1)]


def test_drawn_documents_resemble_the_target(spark):
    docs = documents(spark, {k: prose(k, 60, 50) if k % 2 else prose(k, 60, 50).replace("w", "v") for k in range(400)}).withColumn("score", F.lit("a column named like a result"))
    drawn = draw_documents(docs, spark.createDataFrame([(prose(5000, 5000, 50),)], "text string"))
    assert drawn.schema == docs.schema
    ids = [r.doc_id for r in drawn.collect()]
    assert len(ids) == 40 and sum(i % 2 for i in ids) >= 32


def test_empty_tables(spark):
    docs, none = documents(spark, {1: prose(1, 30), 2: None}), spark.createDataFrame([], "text string")
    assert weigh_documents(docs.limit(0), none).count() == 0
    assert rank_by_score(weigh_documents(docs.limit(0), none)).count() == 0
    assert [r["rank"] for r in rank_by_score(weigh_documents(docs, none), percent=100).orderBy("doc_id").collect()] == [1, None]
