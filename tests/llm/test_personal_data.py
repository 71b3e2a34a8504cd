"""Personal data by pattern against plain regular expressions, and revealing terms. All data is made up."""

from __future__ import annotations

import re

from tests.llm.rows import ODD, documents, prose
from tickwise.llm.personal_data import KINDS, find_base, find_personal_data, luhn

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def direct(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"\D", "", m[0])
            if {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0, "card": 12 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]:
                out.append((m.start(), KINDS.index(kind), m.end()))
    return sorted(out)


TEXTS = [
    "write to ann.b+c@mail.example.com, or a@b@c.dd and @x.com@y.org a@b.c@d.e", "1.2.3.4.5.6.7.8 and 256.1.1.1 0010.0.0.1 9.9.9", "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111 1111 1111 1111 0",
    "+1 (017) 555-7713 or +49 30 12345678 +1 2", "é" * 70 + "x" * 300 + "@long.example.com", "9" * 5000 + " 1.1.1.1", "漢字 a@b.cd\n+12 345 678 901",
]


def test_base_equals_regular_expressions():
    for text in [t or "" for t in ODD] + TEXTS:
        assert find_base(text) == direct(text)


def test_terms_that_reveal_an_entity_are_marked(spark):
    mail = "jo@corp.example.com"
    rows = [(k, f"{prose(k, 9)} Zeborah {prose(50 + k, 2)} qq{chr(97 + k)}word {mail} {prose(k, 5)}") for k in range(4)]
    rows += [(10 + k, f"{prose(k, 9)} sincerely unique{chr(97 + k)} u{k}@corp.example.com") for k in range(9)]
    rows += [(30, "here ZEBORAH again"), (31, None), (32, "")] + [(40 + k, "copied surroundings only@corp.example.com") for k in range(6)]
    got = {r.doc_id: [(s.kind, (dict(rows)[r.doc_id] or "")[s.start:s.end]) for s in r.spans] for r in find_personal_data(documents(spark, rows)).collect()}
    assert got[30] == [("term", "ZEBORAH")] and got[31] == got[32] == []
    assert all(got[k] == [("term", "Zeborah"), ("email", mail)] for k in range(4))
    assert all(len(got[k]) == 1 for k in [*range(10, 19), *range(40, 46)])


def test_copies_count_once_and_short_names_reveal_too(spark):
    rows = [(k, f"{prose(k, 9)} {name} w1 jo{n}@corp.example.com {prose(k, 20 + k)} q{chr(97 + k)}") for n, name in enumerate(["Kim", "王伟", "Zeborah"]) for k in range(10 * n, 10 * n + 4)]
    rows = [(i, t.replace(" w1 jo", f" {chr(97 + i % 10) * 5} jo")) for i, t in rows]
    rows += [(100 + k, rows[0][1]) for k in range(30)] + [(200 + k, rows[8][1]) for k in range(30)] + [(300, "“Kim”，王伟。zeborah")]
    got = {r.doc_id: r.spans for r in find_personal_data(documents(spark, rows)).collect()}
    assert [(s.kind, rows[-1][1][s.start:s.end]) for s in got[300]] == [("term", "Kim"), ("term", "王伟"), ("term", "zeborah")]


def test_clean_text_holds_no_personal_data(spark):
    rows = [(k, f"{prose(k, 9)} Kim {chr(97 + k) * 5} jo@corp.example.com {prose(k, 9)}") for k in range(4)]
    rows += [(10, "é Kim: +49 30 1.1.1.1 555, or 1.2.3.4"), (11, None), (12, ""), (13, "none here")]
    got = {r.doc_id: r.clean_text for r in find_personal_data(documents(spark, rows)).collect()}
    assert got == {k: t and t.replace("Kim", "[TERM]").replace("jo@corp.example.com", "[EMAIL]").replace("+49 30 1.1.1.1 555", "[PHONE]").replace("1.2.3.4", "[IP]") for k, t in rows}


def test_empty_table(spark):
    assert find_personal_data(documents(spark, {1: "a"}).limit(0)).count() == 0


def test_entities_of_the_same_words_in_another_order_differ():
    from tickwise.llm.personal_data import hash_of
    assert hash_of("1.2.3.4") != hash_of("4.3.2.1") and hash_of("a.b@c.de") != hash_of("b.a@de.c")
    assert hash_of("A.b@c.de") == hash_of("a.B@C.DE") and hash_of("+49 30") == hash_of("+49-30")
