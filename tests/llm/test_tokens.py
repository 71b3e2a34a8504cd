"""Token counts by section against one encoding and a token-by-token allocation."""

from __future__ import annotations

import base64
import os

import pytest

from tests.llm.rows import ODD, documents
from tickwise.llm.tokens import PATTERN, count_tokens

TEXTS = {k: t for k, t in enumerate([*ODD, "Hello world\nsecond line\n", "a\n\n\nb", "no end \n of line \n\n  x", "漢字\n漢字漢字 ok"])}


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def spans(vocabulary, text):
    import tiktoken

    with open(vocabulary, "rb") as file:
        ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, file)}
    at, out = 0, []
    for token in tiktoken.Encoding("t", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary(text):
        size = len(next(t for t, r in ranks.items() if r == token))
        out.append((at, at + size))
        at += size
    return out


@pytest.mark.parametrize("rule", ["most", "first", "share"])
def test_sections_add_up_to_the_document(spark, vocabulary, rule):
    rows = count_tokens(documents(spark, TEXTS), vocabulary, rule).collect()
    for doc_id, text in TEXTS.items():
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.section)
        text = text or ""
        assert "".join(text[r.start:r.end] for r in own) == text
        assert len(own) == max(1, text.count("\n") + (not text.endswith("\n")))
        assert sum(r.tokens for r in own) == pytest.approx(own[0].doc_tokens) == len(spans(vocabulary, text))


def test_a_token_across_a_boundary_follows_the_rule(spark, vocabulary):
    docs = spark.createDataFrame([(1, "international trade", [5]), (2, "ab", [0, 9, -1]), (3, "a\nb", None)], "doc_id long, text string, section_ends array<int>")
    (start, end), *rest = spans(vocabulary, "international trade")
    assert end > 5 and len(rest) == 1  # the first token crosses the boundary
    counts = {rule: [r.tokens for r in count_tokens(docs, vocabulary, rule).where("doc_id = 1").orderBy("section").collect()] for rule in ("most", "first", "share")}
    assert counts["first"] == [1, 1]
    assert counts["most"] == ([1, 1] if 5 >= end - 5 else [0, 2])
    assert counts["share"] == pytest.approx([5 / end, 1 + (end - 5) / end])
    assert count_tokens(docs, vocabulary).where("doc_id > 1").groupBy("doc_id").count().orderBy("doc_id").collect() == [(2, 1), (3, 2)]


def test_empty_table_and_unknown_rule(spark, vocabulary):
    assert count_tokens(documents(spark, TEXTS).limit(0), vocabulary).count() == 0
    with pytest.raises(ValueError):
        count_tokens(documents(spark, TEXTS), vocabulary, "last")
