"""Near-copies: signatures estimate the similarity, classes equal a comparison of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import ODD, documents, prose
from tickwise.llm.groups import components
from tickwise.llm.near_duplicates import keep_one_of_each_class, near_duplicates, throw_darts


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(5)
    keys = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    a, b = rng.uniform(0, 3, 300), rng.uniform(0, 3, 300)
    b[:200] = a[:200]
    a[250:] = 0
    true = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    text = np.repeat([0, 1], [250, 300])
    signature = throw_darts(text, np.concatenate((keys[:250], keys)), np.concatenate((a[:250], b)), 2, 4000)
    assert (signature[0] == signature[1]).mean() == pytest.approx(true, abs=0.03)


def shingled(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return Counter(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else Counter()


def direct(rows, threshold=0.8):
    sets, root = [shingled(t) for _, t in rows], list(range(len(rows)))
    def find(k):
        while root[k] != k:
            k = root[k]
        return k
    for i in range(len(rows)):
        for j in range(i):
            both, either = sum((sets[i] & sets[j]).values()), sum((sets[i] | sets[j]).values())
            if both and both >= threshold * either:
                root[find(i)] = find(j)
    least = {}
    for k, (i, _) in enumerate(rows):
        least[find(k)] = min(least.get(find(k), i), i)
    return sorted((i, least[find(k)]) for k, (i, _) in enumerate(rows))


def edited(text, seed, edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"e{rng.randrange(10**6)}"
    return " ".join(words)


def test_classes_equal_comparison_of_all_pairs(spark):
    rows = list(enumerate(ODD))
    for k in range(12):
        base = prose(k, 150, 5000)
        rows += [(1000 - 20 * k - c, edited(base, c, c % 3)) for c in range(7)]
    rows += [(5, "a b c d"), (2000, "A  b\nc D"), (2001, prose(1, 149, 5000)), (2002, prose(99, 300, 9000))]
    assert sorted(map(tuple, near_duplicates(documents(spark, rows)).collect())) == direct(rows)


def test_large_family_of_edited_copies(spark):
    """Copies are alike to the original but not always to one another."""
    base = prose(7, 200, 5000)
    rows = [(0, prose(8, 90, 5000)), (700, base)] + [(k, edited(base, k, 3)) for k in range(1, 600)]
    classes = Counter(r.class_id for r in near_duplicates(documents(spark, rows)).collect())
    assert classes == {0: 1, 1: 600}


def test_one_of_each_class_stays(spark):
    docs = documents(spark, [(3, prose(1, 50)), (2, prose(1, 50)), (2, prose(1, 50)), (4, None), (5, ""), (6, "else")])
    kept = keep_one_of_each_class(docs)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [2, 4, 5, 6]
    assert keep_one_of_each_class(docs.limit(0)).count() == 0


def test_every_class_keeps_a_document_without_ids_or_with_shared_ids(spark):
    texts = [prose(k, 50, 4000) for k in range(5)]
    docs = documents(spark, [(None, texts[0]), (None, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (None, texts[4]), (8, texts[4])])
    assert sorted((r.text, r.doc_id) for r in keep_one_of_each_class(docs).collect() if r.doc_id) == sorted([(texts[2], 7), (texts[3], 7), (texts[4], 8)])
    assert sorted(r.text for r in keep_one_of_each_class(docs).collect()) == sorted(texts)


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7)]
    roots = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert roots == {k: 0 for k in range(1, 41)} | {k: 100 for k in range(101, 160)}
