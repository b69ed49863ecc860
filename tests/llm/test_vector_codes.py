import os

import numpy as np
import pytest

from courtline.llm import vector_codes
from tests.conftest import tables_dir


def by_hand(rows, parts=16, entries=64):
    """Codes, errors, label errors and codebooks of (vec_id, vector, label) rows, one distance after the other."""
    kept = sorted((i, [int(np.floor(256 * float(x))) for x in v], label) for i, v, label in rows
                  if v is not None and all(x is not None and np.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = lambda v: [tuple(v[p * width : (p + 1) * width]) for p in range(parts)]
    books = [[cut(v)[p] for _, v, _ in kept[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), k) for k, e in enumerate(book))

    for _ in range(2):
        members = [[[] for _ in b] for b in books]
        for _, v, _ in kept:
            for p, part in enumerate(cut(v)):
                members[p][nearest(part, books[p])[1]].append(part)
        books = [[tuple(sum(c) // len(m) for c in zip(*m)) if m else e for e, m in zip(b, ms)] for b, ms in zip(books, members)]
    out = {}
    for i, v, label in kept:
        found = [nearest(part, books[p]) for p, part in enumerate(cut(v))]
        out[i] = ("".join(f"{k:02x}" for _, k in found), sum(d for d, _ in found), label)
    totals = {}
    for _, error, label in out.values():
        totals[label] = totals.get(label, 0) + error
    return {i: (code, error, totals[label]) for i, (code, error, label) in out.items()}, books


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_equals_one_distance_after_the_other(spark, scale):
    d = tables_dir(scale)
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(d, "embeddings.parquet")).select("vec_id", "embedding", "label").collect()]
    want, books = by_hand(rows)
    got = vector_codes.compressed_vectors(spark, d).collect()
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == want
    assert {r.codebooks_sha256 for r in got} == {vector_codes.codebooks_digest(np.array(books, np.float64))}


def test_odd_vectors_and_columns(spark):
    # Made-up vectors: copies, equally near entries, and ones that can't be used.
    rows = [(1, [0.0, 0.0], "a", 7), (2, [1.0, 1.0], "b", 7), (3, [1.0, 1.0], None, 7), (4, None, "a", 7), (5, [1.0, None], "a", 7),
            (6, [float("nan"), 0.0], "a", 7), (7, [float("inf"), 0.0], "a", 7), (8, [], "a", 7), (9, [1.0], "a", 7), (None, [0.5, 0.5], "a", 7)]
    df = spark.createDataFrame(rows, "id long, v array<float>, code string, other int")
    books = vector_codes.learn_codebooks(df, "v", "id", parts=2, entries=2, rounds=0)
    assert books.tolist() == [[[0], [256]], [[0], [256]]]
    got = vector_codes.encode_vectors(df, books, "v")
    assert got.columns == ["id", "other", "code", "error"]
    found = {r.id: (r.code and bytes(r.code), r.error) for r in got.collect()}
    assert found == {1: (b"\0\0", 0), 2: (b"\1\1", 0), 3: (b"\1\1", 0), None: (b"\0\0", 2 * 128**2), **{i: (None, None) for i in range(4, 10)}}
    empty = df.limit(0)
    assert vector_codes.encode_vectors(empty, vector_codes.learn_codebooks(empty, "v", "id"), "v").count() == 0


def test_deep_walk_equals_all_distances(monkeypatch):
    monkeypatch.setattr(vector_codes, "LEAVES_AT_ONCE", 3)
    rng = np.random.default_rng(1)
    parts, entries = rng.integers(-4, 5, (500, 4)).astype(float), rng.integers(-4, 5, (9, 4)).astype(float)
    leaves, leaf = vector_codes.distinct_parts(parts)
    nearest, distance = vector_codes.nearest_entries(leaves, entries)
    every = ((parts[:, None] - entries) ** 2).sum(axis=2)
    assert (leaves[leaf] == parts).all() and (nearest[leaf] == every.argmin(axis=1)).all() and (distance[leaf] == every.min(axis=1)).all()
