"""Collocations against a direct count of every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD, documents, prose
from tickwise.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string"


def direct(rows, min_count, longest, best, covered):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        ranked = []
        for p, a in often.items():
            if any(len(q) > len(p) and 100 * b >= covered * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in often.items()):
                continue
            score, _, left, right = min((1000000 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, totals[lang], -score) for k, (score, a, p, left, right) in enumerate(sorted(ranked)[:best])]
    return sorted(out)


@pytest.mark.parametrize(("block_bytes", "longest"), [(1 << 23, 3), (20_000, 3), (20_000, 4), (3_000, 2)])
def test_equals_direct_count(spark, block_bytes, longest):
    rows = [(k, t, None) for k, t in enumerate(ODD)] + [(None, None, None), (None, "New York, new york", "en")]
    rows += [(100 + k, (prose(k, 80, 25) + " New York city. " + prose(k, 9, 9) + ", Ünï cödé\tx").replace("w1 ", "w1, "), ("en", "de", None)[k % 3]) for k in range(150)]
    docs = spark.createDataFrame([(*r, "a column named like a result") for r in rows], SCHEMA)
    got = collocations(docs, min_count=7, longest=longest, best=60, block_bytes=block_bytes)
    assert sorted(map(tuple, got.collect())) == direct(rows, 7, longest, 60, 50)


def test_counts_whose_products_pass_64_bits(spark):
    from tickwise.llm.phrases import weakest_cuts
    counts = spark.createDataFrame([("en", "a b", 2, 3_000_000_000_000), ("en", "a", 1, 5_000_000_000_000), ("en", "b", 1, 7_000_000_000_001)], "lang string, phrase string, size int, n long")
    assert weakest_cuts(counts).first().score == 1_000_000 * 3_000_000_000_000 ** 2 // (5_000_000_000_000 * 7_000_000_000_001)


def test_empty_tables(spark):
    docs = documents(spark, {1: None, 2: ""})
    assert collocations(docs.limit(0)).count() == 0 and collocations(docs).count() == 0
    assert collocations(docs.withColumn("text", F.lit("to be " * 20)).limit(1)).first().phrase == "be to be"
