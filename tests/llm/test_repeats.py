"""Removal of repeated passages against a direct reading of every 50-byte string."""

import random

from courtline.llm.repeats import LENGTH, without_earlier_passages


def expected(rows):
    texts = {(i, t): (t or "").encode() for i, t in rows}
    out = {}
    for (i, t), data in texts.items():
        earlier = {d[a : a + LENGTH] for (j, _), d in texts.items() if j is not None and (i is None or j < i)
                   for a in range(len(d) - LENGTH + 1)}
        gone = [False] * len(data)
        for a in range(len(data) - LENGTH + 1):
            if data[a : a + LENGTH] in earlier:
                gone[a : a + LENGTH] = [True] * LENGTH
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i, t] = (bytes(b for b, g in zip(data, gone) if not g), len(data), sum(gone), spans)
    return out


def check(docs, rows):
    got = without_earlier_passages(docs).collect()
    want = expected(rows)
    assert len(got) == len(rows)
    by_id = {i: [w for (j, _), w in want.items() if j == i] for i, _ in rows}
    for r in got:
        assert (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) in by_id[r.doc_id]


def test_matches_every_window_compared(make_docs):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(1, 7)))
    pool = [" ".join(word() for _ in range(30)) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [rng.choice(pool)[rng.randint(0, 40):][: rng.randint(20, 160)] if rng.random() < 0.5 else word() * rng.randint(1, 9)
                 for _ in range(rng.randint(0, 8))]
        rows.append((i * 3, " ".join(parts)))
    rows += [(1000, "x" * 400), (1001, "x" * 49), (1002, "x" * 50), (1003, "ab" * 300), (1004, "ba" * 25), (5, None), (7, "")]
    check(make_docs(rows), rows)


def test_nulls_repeated_rows_and_ties(make_docs):
    passage = "the quick brown fox jumps over the lazy dog while nobody is looking at it"
    rows = [(2, passage), (2, passage), (None, passage), (None, passage + " again"), (1, "short"), (3, None), (2, "other " + passage)]
    check(make_docs(rows), rows)


def test_empty_table(make_docs):
    assert without_earlier_passages(make_docs([])).collect() == []


def test_long_text_with_clashing_column(make_docs):
    rng = random.Random(5)
    long = "".join(rng.choice("abcdefgh ") for _ in range(400_000))
    rows = [(1, long), (2, "start " + long[1000:300_000] + " end")]
    got = {r.doc_id: r for r in without_earlier_passages(make_docs(rows).selectExpr("*", "'x' AS row_", "7 AS n_removed")).collect()}
    assert got[1].n_removed == 0
    assert got[2].n_removed >= 299_000 and got[2].n_spans == 1
