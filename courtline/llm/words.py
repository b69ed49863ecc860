"""Hashes of the words of many texts at once."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtline.functions.shipping import ship_with_jobs
from courtline.llm.numbering import Numbered

ship_with_jobs(__name__)

_WORDS = re.compile(r"\w+")
#: Words of a shingle, for operators that compare texts by shingles.
SHINGLE_WORDS = 5


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, text by text, and the number of words of each text. Case and marks don't count."""
    import xxhash

    numbered = Numbered()
    words = [np.array(list(map(numbered.__getitem__, _WORDS.findall(t.lower()))), np.int64) for t in texts]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, numbered), np.uint64, len(numbered))
    return hashes[np.concatenate([*words, np.array([], np.int64)])], np.fromiter(map(len, words), np.int64, len(words))


def mixed(codes: np.ndarray) -> np.ndarray:
    """Spread what tells the codes apart over all their bits."""
    codes = (codes ^ (codes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return codes ^ (codes >> np.uint64(29))


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all runs of SHINGLE_WORDS words, text by text, and each text's number of them."""
    words, counts = word_hashes(texts)
    size = max(0, len(words) - SHINGLE_WORDS + 1)
    codes = np.zeros(size, np.uint64)
    for i in range(SHINGLE_WORDS):
        codes = mixed(codes + words[i : i + size])
    text = np.repeat(np.arange(len(texts)), counts)
    inside = text[:size] == text[len(words) - size :]
    return codes[inside], np.maximum(0, counts - SHINGLE_WORDS + 1)


def with_row_key(df: DataFrame, into: str = "\0row", columns: tuple[str, ...] = ("doc_id", "text")) -> DataFrame:
    """Add 128 bits that tell documents apart by id and text, also those with nulls; repeated rows share them."""
    return df.withColumn(into, F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *reversed(columns)).alias("b")))
