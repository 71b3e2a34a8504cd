"""Repeated passages against a direct comparison of all windows."""

from __future__ import annotations

import os
import re

import pytest

from tests.llm.rows import ODD, documents, prose
from tickwise.llm.repeats import remove_repeats


def direct(rows, size=13):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    least = {}
    for i, own in words:
        for k in range(len(own) - size + 1):
            key = tuple(own[k:k + size])
            least[key] = min(least.get(key, float("inf")), float("inf") if i is None else i)
    out = []
    for i, own in words:
        gone = set()
        for k in range(len(own) - size + 1):
            if least[tuple(own[k:k + size])] < (float("inf") if i is None else i):
                gone.update(range(k, k + size))
        out.append((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return out


def compare(got, rows, size=13):
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, direct(rows, size)))


@pytest.mark.parametrize("block_bytes", [1 << 23, 400])
@pytest.mark.parametrize("size", [13, 8])
def test_equals_direct_comparison(spark, block_bytes, size):
    shared = [prose(k, 13 + k) for k in range(8)]
    rows = [(k, t) for k, t in enumerate(ODD)]
    for k in range(40):  # passages start at every alignment
        rows.append((100 + k, f"{prose(1000 + k, k % 9)} {shared[k % 8]}\n{prose(2000 + k, k % 5)} {shared[(k * 3) % 8][1:]}"))
    rows += [(100, rows[-1][1]), (None, rows[-2][1]), (None, shared[0]), (7, "x " * 40), (500, "x " * 12), (501, " ".join(shared[2].split()[:12]))]
    compare(remove_repeats(documents(spark, rows), size, block_bytes), rows, size)


def test_whole_table(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    compare(remove_repeats(docs, block_bytes=200_000), [(r.doc_id, r.text) for r in docs.collect()])


def test_empty_table(spark):
    assert remove_repeats(documents(spark, {1: "a"}).limit(0)).count() == 0
