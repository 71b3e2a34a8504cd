"""Quality measures against plain Python, and the verdict on made-up hosts."""

from __future__ import annotations

import os
import re

from tests.llm.rows import ODD, documents, prose
from tickwise.llm.quality import apply_quality_rules, common_lines, judge


def direct(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    repeated = {k + i for k, w in enumerate(windows) if seen[w] > 1 for i in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed


def test_measures_equal_plain_python(spark, data_root):
    rows = [*ODD, "a b c a b c", "a a a a", "x y z q x y z\nx\n\nx\n y", prose(4, 400, 9), "# * $|<>&% #", " lead", "trail ", "\x85a\xa0b c"]
    table = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).collect()]
    for part in (list(enumerate(rows)), table):
        docs = documents(spark, part)
        got = judge(docs, common_lines(docs)).drop("row_key", "kept").collect()
        assert sorted(map(repr, map(tuple, got))) == sorted(repr((i, *direct(t))) for i, t in part)


def hosts():
    """Fifty pages of one host with the same long footer, copies of one document, and two stubs."""
    footer = " ".join(f"Footer{k}" for k in range(60))
    pages = [(3 * k, f"{prose(k, 80, 4000)}\n{footer}!") for k in range(50)]
    copies = [(3000 + 3 * k, f"{prose(999, 60, 4000)}\n{prose(998, 60, 4000)}") for k in range(40)]
    stubs = [(6000, f"{prose(777, 20)}\n{footer.upper()}"), (6003, f"{prose(778, 15)}\n{footer}")]
    return pages, copies, stubs


def test_common_lines_go_and_depleted_documents_with_them(spark):
    pages, copies, stubs = hosts()
    docs = documents(spark, pages + copies + stubs + [(1, None), (2, "short")])
    kept = apply_quality_rules(docs)
    assert kept.schema == docs.schema
    got = {r.doc_id: r for r in kept.collect()}
    assert set(got) == {i for i, _ in pages + copies}
    assert all(got[i].text == t.split("\n")[0] and got[i].n_chars == len(got[i].text) for i, t in pages)
    assert all(got[i].text == t for i, t in copies)


def test_menus_of_many_lines_go_whichever_lines_they_hold(spark):
    menus = {h: "\n".join(f"menu {h} entry {k}" for k in range(20)) for h in range(3)}
    docs = documents(spark, [(3 * k + h, f"{menus[h]}\n{prose(3 * k + h, 150, 4000)}") for h in menus for k in range(60)])
    assert {r.text for r in apply_quality_rules(docs).collect()} == {prose(k, 150, 4000) for k in range(180)}


def test_empty_table(spark):
    assert apply_quality_rules(documents(spark, {1: "a"}).limit(0)).count() == 0
