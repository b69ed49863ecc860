"""Secrets: known forms against plain patterns, and random strings told from ordinary identifiers.

All keys and passwords here are made up for the tests."""

import random
import re
import string

from courtline.llm.secret_scan import KINDS, with_secrets

PATTERNS = (
    (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    (re.compile(r"[0-9a-f]+"), 0, 32),
)


def plain(text):
    spans = [(m.start(), k, m.end()) for k, (p, group, least) in enumerate(PATTERNS) for m in p.finditer(text or "") if len(m[group]) >= least]
    return [(KINDS[k], a, b) for a, k, b in sorted(spans)]


def test_known_forms_match_plain_patterns(make_docs):
    rng = random.Random(4)
    pieces = ["password", "Secret", "API_KEY", "apikey", "token", "=", ": ", " ", "'", '"', "AKIA", "ABCD1234EFGH", "0123456789abcdef", "deadbeefdeadbeef",
              "hunter2", "s3cr3t+/_.x", "é", "🙂", "\n", "the", "-"]
    rows = [(i, "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))) for i in range(1500)] + [(9000, None), (9001, ""), (5, "twice")]
    got = with_secrets(make_docs(rows)).collect()
    assert len(got) == len(rows)
    want = {}
    for i, t in rows:
        want.setdefault(i, []).append(plain(t))
    for r in got:
        assert [(s.kind, s.start, s.end) for s in r.known_secrets] in want[r.doc_id], r.text


def test_random_strings_are_told_from_identifiers(make_docs):
    rng = random.Random(6)
    key = lambda n: "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(n))
    names = ["get", "user", "name", "load", "file", "table", "count", "value", "index", "parse", "window", "number", "total", "report"]
    name = lambda: "_".join(rng.sample(names, 4))
    rows = [(i, f"token = {key(40)} and {name()} or {name()}") for i in range(300)]
    rows += [(1000 + i, f"found {key(40)} here") for i in range(50)] + [(2000 + i, f"see {name()}_{i} here") for i in range(50)]
    found = {r.doc_id: len(r.random_secrets) for r in with_secrets(make_docs(rows)).collect()}
    assert sum(found[1000 + i] for i in range(50)) >= 45
    assert sum(found[2000 + i] for i in range(50)) <= 2
    assert not any(found[i] for i in range(300))


def test_empty_table(make_docs):
    assert with_secrets(make_docs([])).count() == 0
