"""Toxicity scores: accuracy on texts that weren't learnt from, and misspellings. All insults are invented words."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from courtline.llm.toxicity import BUCKETS, Model, column_scores, drop_toxic, held_out, learn, model_from_labels, with_toxicity

INSULTS = ["grobnik", "schmuzzler", "dorkwaffle", "stinkelbrod"]
WORDS = [f"{a}{b}" for a in ("ta", "ri", "mo", "sel", "ku", "ven", "pla", "dor", "chi", "ba") for b in ("n", "ck", "st", "ra", "lo", "mi", "gu", "te")]


def corpus(seed, count):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        words = [rng.choice(WORDS) for _ in range(rng.randint(10, 200))]
        toxic = i % 3 == 0
        if toxic:
            at = rng.randrange(len(words))
            words[at:at] = ["you", rng.choice(INSULTS), "and", rng.choice(INSULTS)]
        rows.append((i, " ".join(words), int(toxic)))
    return rows


@pytest.fixture(scope="module")
def tables(spark, make_docs):
    rows = corpus(0, 600)
    labels = spark.createDataFrame([(i, 1, t) for i, _, t in rows] + [(0, 1, None), (None, 0, 1), (99999, 0, 1)], "doc_id long, quality int, toxic int")
    return rows, make_docs([(i, t) for i, t, _ in rows]), labels


def test_held_out_accuracy(tables):
    rows, docs, labels = tables
    scored = with_toxicity(docs, model_from_labels(docs, labels)).where(held_out()).collect()
    right = [(r.toxicity >= 0.5) == bool(rows[r.doc_id][2]) for r in scored]
    assert len(right) > 80 and sum(right) / len(right) > 0.95


def test_misspelt_insults_share_ngrams():
    rows = corpus(1, 600)
    model = learn([t for _, t, _ in rows], [k for _, _, k in rows])
    scores = model.scores(["tan you grobnikk and schmuzler mora", "tan mora kust velo rist molo", "", "!!!"])
    assert scores[0] > 0.5 > scores[1] and scores[0] > scores[2] and all(0 <= s <= 1 for s in scores)


def test_toxic_documents_go_and_odd_rows_have_a_score(tables, make_docs, spark):
    rows, docs, labels = tables
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert abs(kept.count() - 400) < 12
    odd = make_docs([(1, None), (2, ""), (None, "tan " * 50_000), (1, None)]).selectExpr("*", "'x' AS Toxicity")
    assert [0 <= r.toxicity <= 1 for r in with_toxicity(odd, model_from_labels(docs, labels)).collect()] == [True] * 4
    assert drop_toxic(docs, labels.limit(0)).count() == len(rows)
    assert drop_toxic(make_docs([]), labels).count() == 0


def test_scoring_takes_little_memory():
    model = Model(np.random.default_rng(0).normal(size=BUCKETS), 0.1)
    texts = [" ".join(random.Random(i).choices(WORDS, k=1000)) for i in range(2000)]
    tracemalloc.start()
    scores = np.concatenate(list(column_scores(model, pa.array(texts))))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100e6
    np.testing.assert_allclose(scores[::200], model.scores(texts[::200]))
