import hashlib
from fractions import Fraction

import numpy as np
import pytest

from courtline.llm import periodic


def lyndon_by_hand(symbols):
    """Longest Lyndon word at each position: up to the next smaller suffix."""
    n = len(symbols)
    return [next((j for j in range(i + 1, n) if symbols[j:] < symbols[i:]), n) - i for i in range(n)]


def runs_by_hand(words, least=24, periods=3):
    """All runs, by trying every period at every place."""
    found, n = {}, len(words)
    for period in range(1, n // periods + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(least, periods * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted(((s, length, p) for (s, length), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_lyndon_lengths(letters):
    rng = np.random.default_rng(letters)
    for size in [*range(1, 12), 60, 200]:
        for _ in range(20):
            symbols = rng.integers(0, letters, size).tolist()
            assert periodic.lyndon_lengths(symbols) == lyndon_by_hand(symbols)


def made_up_texts():
    rng = np.random.default_rng(3)
    texts = [[], [b"a"] * 23, [b"a"] * 24, [b"a"] * 5000, [b"a", b"b"] * 12, ([b"a"] * 9 + [b"b"]) * 7, [b"%d" % i for i in range(300)]]
    for _ in range(300):
        words = [b"%d" % x for x in rng.integers(0, rng.choice([2, 3, 40]), rng.integers(0, 90))]
        for _ in range(rng.integers(0, 3)):
            period = [b"%d" % x for x in rng.integers(0, rng.choice([2, 40]), rng.integers(1, 30))]
            words += (period * 9)[: rng.integers(1, 9 * len(period) + 1)]
        texts.append(words + [b"%d" % x for x in rng.integers(0, 3, rng.integers(0, 40))])
    return texts


def test_runs_equal_all_periods_at_all_places():
    texts = made_up_texts()
    found = periodic.periodic_runs(texts)
    assert sum(map(len, found)) > 100
    assert found == [runs_by_hand(t) for t in texts]
    for words, runs in zip(texts, found):
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert periodic.first_periods(words, runs) == [w for i, w in enumerate(words) if i not in gone]


def test_report(spark, make_docs):
    texts = {i: b" ".join(t).decode() for i, t in enumerate(made_up_texts())}
    texts |= {1000: None, 1001: " \n", 1002: "x\x0b" * 30 + "\x1c y", None: "Né né " * 12}
    rows = [*texts.items(), (1002, texts[1002])]
    docs = make_docs(rows).withColumnRenamed("lang", "runs")
    got = periodic.run_report(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        words = (texts[r.doc_id] or "").encode().split()
        runs = runs_by_hand(words)
        best = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=None)
        assert r.n_runs == len(runs) and (r.start, r.length, r.period) == (best or (None,) * 3)
        assert r.exponent_milli == (best and 1000 * best[1] // best[2])
        assert r.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert r.collapsed_sha256 == hashlib.sha256(b" ".join(w for i, w in enumerate(words) if i not in gone)).hexdigest()
    assert periodic.run_report(docs.limit(0)).count() == 0
    kept = periodic.with_periodic_runs(docs)
    assert kept.columns == ["doc_id", "source", "n_chars", "runs", "collapsed"]
