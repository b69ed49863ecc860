"""The reports over whole document tables against plain Python, value by value."""

import hashlib
import zlib

import numpy as np
import pytest
import tiktoken
import xxhash

from courtline.llm import personal_data, simhash, tokens, toxicity
from tests.conftest import tables_dir
from tests.llm.conftest import groups
from tests.llm.test_personal_data import plain

sha = lambda data: hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return tables_dir(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_personal_data(spark, folder, texts):
    rows = personal_data.document_personal_data(spark, folder).collect()
    assert {r.doc_id for r in rows} == texts.keys()
    counts = set()
    for r in rows:
        spans = plain(texts[r.doc_id])
        own = tuple(sum(k == i for k, _, _ in spans) for i in range(4))
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == own
        listed = [f"{personal_data.KINDS[k]}:{a}:{b}" for k, a, b in spans]
        assert r.base_sha256 == sha(",".join(listed).encode()) and set(listed) <= set(r.spans.split(","))
        counts.add(own)
    assert len({c for c in counts if len(set(c)) > 1}) > 1  # the kinds' counts differ


def test_token_round_trip(spark, folder, texts):
    with open(tokens.default_ranks_path(), "rb") as f:
        library = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=tokens.token_ids_of(f.read()), special_tokens={})
    for r in tokens.token_round_trip(spark, folder).collect():
        ids = library.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(texts[r.doc_id].encode()))


def test_toxicity_holds_a_fifth_out(spark, folder, texts):
    rows = toxicity.document_toxicity(spark, folder).collect()
    assert {r.doc_id for r in rows} == texts.keys()
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)


def test_near_copies(spark, folder, texts):
    def fingerprint(text):
        words = text.encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = groups(set(prints.values()), lambda a, b: (a ^ b).bit_count() <= 2)
    first = {}
    for i, p in sorted(prints.items()):
        first.setdefault(group[p], i)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_copy_groups(spark, folder).collect()}
    assert got == {i: (f"{p:016x}", first[group[p]]) for i, p in prints.items()}
