"""Byte-level BPE against the tiktoken library, and the round trip back to the text."""

import os
import random

import numpy as np
import pytest
import tiktoken

from courtline.llm.tokens import SPLIT_PATTERN, decode_documents, default_ranks_path, encode_documents, token_ids_of

ODD = [
    None, "", " ", "   \n\n\t x", "don't we'll I'D 'S", "naïve café 北京市 москва 🙂🙂 ​﻿", "a" * 5000, "ab" * 3000, " " * 999,
    "1234567890 ١٢٣", "<|endoftext|> text", "\x00\x01\x7f", "x y　z\x85w\x1cq\x1fr", "word\r\n\r\nword  two   three", "!!!???...", "éé",
]


@pytest.fixture(scope="module")
def library():
    with open(default_ranks_path(), "rb") as f:
        return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ids_of(f.read()), special_tokens={})


def test_same_ids_as_the_library_and_back(make_docs, library):
    rng = random.Random(1)
    signs = "abcdefghij   ABC'\n\t.,0123éßжи中  "
    texts = ODD + ["".join(rng.choice(signs) for _ in range(rng.randint(1, 300))) for _ in range(300)]
    texts += ["".join(chr(rng.choice([rng.randint(1, 0x2FF), rng.randint(0x2000, 0x30FF), rng.randint(0x1F300, 0x1F600)])) for _ in range(80)) for _ in range(200)]
    docs = make_docs(list(enumerate(texts)) + [(0, None)]).selectExpr("*", "'kept' AS n_TOKENS")
    path = default_ranks_path()
    rows = decode_documents(encode_documents(docs, path), path).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        text = texts[r.doc_id] or ""
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert ids == library.encode_ordinary(text), text[:80]
        assert r.n_tokens == len(ids)
        assert bytes(r.decoded) == text.encode()


def test_other_vocabulary_and_empty_table(make_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        other = tiktoken.Encoding("other", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ids_of(f.read()), special_tokens={})
    text = "Interesting tokenization of unbelievable words, isn't it?"
    row = encode_documents(make_docs([(1, text)]), path).first()
    assert np.frombuffer(row.token_ids, "<u4").tolist() == other.encode_ordinary(text)
    assert encode_documents(make_docs([]), path).count() == 0
