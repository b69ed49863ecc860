"""Merkle trees: equal roots for equal texts, located edits, likeness, and the next document in order."""

import random

from pyspark.sql import functions as F

from courtline.llm.merkle import changed_paragraphs, likeness, with_next, with_tree


def compare(spark, a, b):
    df = spark.createDataFrame([(a, b)], "a string, b string")
    both = with_tree(with_tree(df, "a", "ta"), "b", "tb")
    ta, tb = F.col("ta"), F.col("tb")
    return both.select((ta["root"] == tb["root"]).alias("equal"), likeness(ta, tb).alias("near"), changed_paragraphs(ta, tb).alias("changed")).first()


def test_equal_and_empty_texts(spark):
    for text in ("", "one line", "a\nb\n\nc", "\n\n\n", "é" * 5000):
        assert compare(spark, text, text)[:] == (True, 1.0, [])
    assert compare(spark, None, "").equal
    assert not compare(spark, "a\n\nb", "a\nb").equal


def test_edit_is_located(spark):
    rng = random.Random(0)
    lines = [" ".join(rng.choice(["red", "green", "blue", "grey"]) + str(rng.randint(0, 999)) for _ in range(30)) for _ in range(20)]
    edited = [*lines[:7], lines[7] + " more", *lines[8:]]
    found = compare(spark, "\n".join(lines), "\n".join(edited))
    assert found.changed == [7] and not found.equal and found.near > 0.9
    assert compare(spark, "\n".join(lines), "nothing of this kind").near == 0


def test_next_by_descending_key(spark, make_docs):
    ids = random.Random(1).sample(range(100_000), 700)
    rows = {r.doc_id: r.next.text for r in with_next(make_docs([(i, f"t{i}") for i in ids]), "doc_id", ["text"]).collect()}
    ordered = sorted(ids, reverse=True)
    assert rows == {a: f"t{b}" for a, b in zip(ordered, ordered[1:] + ordered[:1])}


def test_next_with_ties_nulls_and_single_rows(make_docs):
    rows = [(5, "a"), (5, "a"), (5, "b"), (None, "n"), (None, None), (2, "c")]
    got = with_next(make_docs(rows), "doc_id", ["text"]).collect()
    assert len(got) == 6
    assert sorted(str(r.next.text) for r in got) == sorted(str(t) for _, t in rows)
    assert with_next(make_docs([(1, "only")]), "doc_id", ["text"]).first().next.text == "only"
    assert with_next(make_docs([]), "doc_id", ["text"]).count() == 0
