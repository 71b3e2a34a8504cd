"""Benchmark search against a direct search for every window."""

from __future__ import annotations

import re

import pytest

from tests.llm.rows import ODD, documents, prose
from tickwise.llm.decontaminate import drop_contaminated, find_benchmark_text


def split(text):
    folded = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


def direct(text, items, size=10):
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        own = split(passage)
        n = min(size, len(own))
        wanted = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if own else set()
        for k in range(len(words) - n + 1):
            if tuple(words[k:k + n]) in wanted:
                hit.update(range(k, k + n))
                found.add("" if item is None else str(item))
    return len(words), len(hit), sorted(found)


ITEMS = [(1, prose(1, 30)), (2, "Short one, here"), (3, None), (4, ""), (5, "x x x x x x x x x x x x x"), (None, prose(9, 14)), (6, prose(1, 30)), (7, "漢字")]


@pytest.mark.parametrize("part_bytes", [1 << 24, 150])
def test_matches_equal_direct_search(spark, part_bytes):
    inside = prose(1, 30).split()
    texts = [(k, t) for k, t in enumerate(ODD)]
    texts += [(50, prose(50, 40) + " " + " ".join(inside[5:25]).upper() + " " + prose(51, 9)), (51, " ".join(inside[:9])), (52, "a short, ONE here b"), (53, " ".join(inside[:12]) + " | " + " ".join(inside[3:30])), (53, prose(9, 14)), (None, prose(1, 30))]
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = find_benchmark_text(documents(spark, texts), items, part_bytes=part_bytes).collect()
    want = [(i, *direct(t, ITEMS)) for i, t in texts]
    assert sorted(map(repr, ((r.doc_id, r.n_words, r.n_hit, sorted({m.item_id for m in r.matches})) for r in got))) == sorted(map(repr, want))


def test_reports_longest_matches_with_places(spark):
    text = "zz yy " + prose(1, 30) + " zz"
    row = find_benchmark_text(documents(spark, {1: text}), spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")).first()
    assert [(m.item_id, m.first_word, m.n_words) for m in row.matches] == [("1", 2, 30)]


def test_drops_documents_and_keeps_columns(spark):
    docs = documents(spark, [(1, prose(1, 30)), (2, "clean"), (3, None), (3, None)])
    items = spark.createDataFrame([(1, prose(1, 30))], "item_id long, text string")
    clean = drop_contaminated(docs, items)
    assert clean.schema == docs.schema
    assert sorted(r.doc_id for r in clean.collect()) == [2, 3, 3]
    assert drop_contaminated(docs, items.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), items).count() == 0
