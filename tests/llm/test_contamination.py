"""Benchmark items inside long documents are found; documents without them are left alone."""

import random

import pytest

from courtline.llm.contamination import contained_items, drop_contaminated

WORDS = [f"{a}{b}" for a in ("ta", "ri", "mo", "sel", "ku", "ven", "pla", "dor") for b in ("n", "ck", "st", "ra", "lo", "mi", "gu", "te", "x", "pp")]


@pytest.fixture(scope="module")
def items(spark):
    rng = random.Random(8)
    texts = [" ".join(rng.choice(WORDS) for _ in range(n)) for n in (5, 6, 7, 9, 12, 17, 25, 40, 64, 90, 150, 400) for _ in range(5)]
    rows = [*enumerate(texts), (0, texts[0]), (900, None), (901, ""), (902, "too few words"), (None, None)]
    return texts, spark.createDataFrame(rows, "item_id long, text string")


def test_planted_items_are_found(make_docs, items):
    texts, table = items
    rng = random.Random(9)
    filler = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    rows = [(i, f"{filler(rng.randint(0, 3000))} {t.upper()}. {filler(rng.randint(0, 3000))}") for i, t in enumerate(texts)]
    rows += [(1000 + i, filler(500)) for i in range(40)] + [(2000, None), (2001, ""), (3, rows[3][1])]
    found = contained_items(make_docs(rows), table, ["doc_id"])
    pairs = {(r.doc_id, r.item_id): r.containment for r in found.collect()}
    assert len(pairs) == found.count()
    assert {(i, i) for i in range(len(texts))} <= set(pairs)
    assert all(pairs[i, i] == 1 for i in range(len(texts)))
    assert not any(d >= 1000 for d, _ in pairs)
    kept = drop_contaminated(make_docs(rows), table)
    assert sorted(r.doc_id for r in kept.collect()) == [*range(1000, 1040), 2000, 2001]
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_item_with_one_word_changed(make_docs, items):
    texts, table = items
    words = texts[-1].split()
    words[200] = "other"
    pairs = contained_items(make_docs([(1, "before " + " ".join(words) + " after")]), table, ["doc_id"]).collect()
    assert [(r.item_id, r.containment > 0.95) for r in pairs] == [(len(texts) - 1, True)]


def test_empty_tables(make_docs, items):
    assert contained_items(make_docs([]), items[1], ["doc_id"]).count() == 0
    docs = make_docs([(1, "some text of more than five words"), (None, None)])
    assert drop_contaminated(docs, items[1].limit(0)).count() == 2
