"""Personal data: fixed forms against plain patterns, and identifiers that only their context gives away.

All addresses and numbers here are made up for the tests."""

import random
import re

from courtline.llm.personal_data import KINDS, fixed_forms, luhn, with_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text):
    spans = []
    for k, kind in enumerate(KINDS):
        for m in re.finditer(PATTERNS[kind], text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]
            if fits:
                spans.append((k, m.start(), m.end()))
    return spans


def test_luhn():
    assert luhn("4111111111111111") and not luhn("4111111111111112")


def test_fixed_forms_match_plain_patterns():
    rng = random.Random(2)
    pieces = ["a@b.co", "x.y+z@mail-1.example.org", "@", ".", "..", "a@b", "10.0.0.1", "1.2.3.4.5.6.7.8", "300.1.1.1", "0255.01.1.1", "4111 1111 1111 1111",
              "4111-1111-1111-1111", "+49 (30) 123-4567", "+1", "+", "12", " ", "-", "é", "🙂", "\n", "word", "%", "@@", "a@b.c@d.e"]
    for _ in range(4000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 9)))
        assert fixed_forms(text) == plain(text), text


def test_context_reveals_unseen_identifiers(make_docs):
    rows = [(i, f"Hello, please call me at +49 30 5550{i:04d} today") for i in range(40)]
    rows += [(100, "Hello, please call me at 030-5551234 today"), (104, "Hello, please call me at 030 555 1234 today"), (105, "Hello, please call me at (030) 555-12 34."),
             (101, "There were 15000 people"), (102, None), (103, ""), (101, "There were 15000 people")]
    got = with_personal_data(make_docs(rows)).collect()
    assert len(got) == len(rows)
    learnt = {r.doc_id: [(KINDS[s.kind], s.start, s.end) for s in r.learnt] for r in got}
    assert learnt[100] == [("phone", 25, 36)]
    assert learnt[104] == [("phone", 25, 37)]
    assert learnt[105] == [("phone", 25, 40)]
    assert not any(v for k, v in learnt.items() if k not in (100, 104, 105))
    assert all([tuple(s) for s in r.known] == [(3, 25, 40)] for r in got if r.doc_id < 40)


def test_revealed_identifiers_lead_to_further_patterns(make_docs):
    """No number of a fixed form follows "desk line"; the numbers after it are known from "call me at" alone."""
    rows = [(i, f"Please call me at +49 30 5550{i:04d} today") for i in range(60)]
    rows += [(100 + i, f"Please call me at 030-555{i:04d} today") for i in range(6)]
    rows += [(200 + i, f"Her desk line 030-555{i:04d} is free") for i in range(7)]
    learnt = {r.doc_id: [(KINDS[s.kind], s.start, s.end) for s in r.learnt] for r in with_personal_data(make_docs(rows)).collect()}
    assert all(learnt[200 + i] == [("phone", 14, 25)] for i in range(7))


def test_empty_table_and_clashing_columns(make_docs):
    assert with_personal_data(make_docs([])).count() == 0
    docs = make_docs([(1, "mail a@b.example now")]).selectExpr("*", "1 AS known", "2 AS mentions", "3 AS learnt", "4 AS pattern", "5 AS kind")
    row = with_personal_data(docs).first()
    assert [tuple(s) for s in row.known] == [(0, 5, 16)] and row.learnt == [] and row.kind == 5
