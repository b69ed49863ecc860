"""SimHash groups against all pairs of fingerprints computed one by one."""

import random

import pytest
import xxhash

from courtline.llm.simhash import drop_near_copies, fingerprint_links, simhashes, with_groups, with_simhash
from tests.llm.conftest import groups


def plain_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def texts(seed, count):
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    out = [None, "", " \t\n", "One", "one", "ONE two", "É é", "a b c"]
    while len(out) < count:
        if rng.random() < 0.5 and len(out) > 20:
            near = (rng.choice(out[8:]) or "x").split()
            near[rng.randrange(len(near))] = rng.choice(words)
            out.append(" ".join(near))
        else:
            out.append(" ".join(rng.choice(words) for _ in range(rng.randint(1, 250))))
    return out


def test_fingerprints():
    sample = texts(1, 80)
    assert simhashes([t or "" for t in sample]).tolist() == [plain_fingerprint(t) for t in sample]


def test_groups_match_all_pairs(make_docs):
    rows = [(i * 7 % 311, t) for i, t in enumerate(texts(2, 300))]
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = groups(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 2)
    got = {r.doc_id: r.component_id for r in with_groups(with_simhash(make_docs(rows))).collect()}
    assert got == want


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_links_of_every_distance(spark, bits):
    rng = random.Random(bits)
    codes = {rng.getrandbits(63) for _ in range(10)}
    for _ in range(60):
        code = rng.choice(sorted(codes))
        for _ in range(rng.randint(1, 4)):
            code ^= 1 << rng.randrange(63)
        codes.add(code)
    links = {(r.a, r.b) for r in fingerprint_links(spark.createDataFrame([(c,) for c in codes], "code long"), bits).collect()}
    assert all((a ^ b).bit_count() <= bits for a, b in links)
    want = groups(codes, lambda a, b: (a ^ b).bit_count() <= bits)
    assert groups(codes, lambda a, b: (a, b) in links or (b, a) in links) == want


def test_one_of_each_group_stays(make_docs):
    long = " ".join(f"word{i}" for i in range(900))
    rows = [(4, long), (2, long), (2, long), (9, "something else entirely here"), (None, long), (None, "only without an id"), (7, None), (8, "")]
    kept = drop_near_copies(make_docs(rows))
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect() if r.text) == [(0, "only without an id"), (2, long), (9, "something else entirely here")]
    assert kept.where("doc_id IN (7, 8)").count() == 1
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert drop_near_copies(make_docs([])).count() == 0
