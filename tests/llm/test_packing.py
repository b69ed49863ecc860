import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from courtline.llm import packing
from tests.conftest import tables_dir


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(packing.read_tokenizer())


def test_word_ids_are_the_librarys(tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "KNOWN_WORDS", 20)
    # Made-up texts with white space, marks and control characters that tokenizers treat in their own ways.
    texts = ["It's  'sound, don't!\nNEW\tLine", "", " ", "a b c\x1fd \x1c e\x00f \x00 g", "<|endoftext|> x<|startoftext|>y", "ΣΑΣ ς é ́x İI",
             "12 3a4 \U0001f600 中文 字", "word, word. (word) wörd\r\n" * 50, "\x85a\xa0b　c", "a\x0bb\x0cc", "it 's it'S", "x" * 3000] * 2
    rng = random.Random(5)
    signs = [*"abcXYZ.,'\"-!<|>()", *map(chr, range(0xC0, 0x180)), *map(chr, range(0x3F0, 0x470)), " "]
    texts += ["".join(rng.choice(signs) for _ in range(80)) for _ in range(400)]
    texts += ["".join(w + rng.choice(["", ".", ",", "'", "'s", "?!", "'."]) + " " for w in ("Élan", "Да", "WE", "ſo", "İt", "ŉ")) for _ in range(40)]
    known = packing.WordIds(packing.read_tokenizer())
    for part in (texts[:5], texts[5:], texts):
        ids, counts = known.of(part)
        want = [[*tokenizer.encode(t, add_special_tokens=False).ids, packing.END_ID] for t in part]
        assert counts.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


@pytest.mark.parametrize("lengths", [[1], [2048], [2049, 1], [5000, 1, 1, 1, 700, 300], [1] * 3000, [1500] * 7, [1030] * 40 + [3] * 9])
def test_windows_are_full_and_every_token_has_a_place(lengths):
    pieces, sizes = packing.packed_pieces(np.array(lengths))
    by_document, by_sequence = {}, {}
    for document, start, length, sequence, offset in pieces.tolist():
        assert length > 0
        by_document.setdefault(document, []).append((start, start + length))
        by_sequence.setdefault(sequence, []).append((offset, offset + length))
    joined = lambda spans: all(a[1] == b[0] for a, b in zip(spans, spans[1:])) and spans[0][0] == 0 and spans[-1][1]
    assert {d: joined(sorted(s)) for d, s in by_document.items()} == dict(enumerate(lengths))
    assert {d: joined(sorted(s)) for d, s in by_sequence.items()} == dict(enumerate(sizes.tolist()))
    assert sum(s < packing.CONTEXTS[-1] for s in sizes.tolist()) <= 8 and all(s & (s - 1) == 0 for s in sizes.tolist())
    # Documents of random lengths are rarely cut: a window cuts one at most, besides whole windows.
    assert len(pieces) <= len(lengths) + len(sizes)


def test_step_groups_are_even():
    sizes = np.array([2048] * 100 + [1024] * 33 + [512] * 7 + [256] * 5 + [1])
    tokens = np.bincount(packing.step_groups(sizes, 1 << 14), sizes)
    assert len(tokens) == 15 and tokens.max() - tokens.min() <= 2048


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pieces_of_documents(spark, tokenizer, scale):
    d = tables_dir(scale)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{d}/documents.parquet").collect()}
    rows = packing.packed_documents(spark, d).collect()
    found, sequences = {}, {}
    for r in rows:
        found.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length, r.context))
    assert found.keys() == texts.keys()
    for i, pieces in found.items():
        ids = np.array([*tokenizer.encode(texts[i], add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces, key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for offset, length, context in sorted(parts):
            assert offset == at
            at += length
        assert at == context


def test_odd_documents(spark, make_docs):
    docs = make_docs([(1, None), (1, None), (2, ""), (None, "one two"), (3, "word " * 9000)]).withColumnRenamed("source", "offset")
    rows = packing.pack_documents(docs, packing.read_tokenizer()).collect()
    tokens = {}
    for r in rows:
        tokens[r.doc_id] = tokens.get(r.doc_id, 0) + r.length
        assert len(r.ids) == 4 * r.length
    assert tokens == {1: 2, 2: 1, None: 3, 3: 9001}
    assert packing.pack_documents(docs.limit(0), packing.read_tokenizer()).count() == 0
