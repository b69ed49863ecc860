"""Near-duplicate documents by SimHash fingerprints that differ in a few bits, found over their neighbours.

For each fingerprint the keys that differ from it in one bit are listed, over all 64 bits, and each key is an entry of a
table. Two fingerprints within the distance meet in at least one entry, and those that meet are within it, so an
entry's rows needn't be paired with each other: each is linked to the lowest of them. The work grows with the
fingerprints, not with the square of a group."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.shipping import ship_with_jobs
from courtline.llm.components import components
from courtline.llm.frames import checkpointed, documents, text_slices, with_arrow_columns

ship_with_jobs(__name__)

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Shingle hashes whose bits are counted at once.
HASHES_AT_ONCE = 1 << 18


def simhashes(texts: list[str], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit fingerprints: a bit is set if it is in over half the hashes of the text's word shingles.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer words is one shingle; without words
    the fingerprint is 0.
    """
    import xxhash

    digest = xxhash.xxh64_intdigest
    prints = np.zeros(len(texts), np.uint64)
    counts, hashes, rows = [], [], []

    def settle() -> None:
        """Count the bits of the hashes gathered so far."""
        if rows:
            bits = np.unpackbits(np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            starts = np.cumsum([0, *counts[:-1]])
            ones = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)
            prints[rows] = np.packbits(2 * ones > np.array(counts)[:, None], axis=1, bitorder="little").view(np.uint64)[:, 0]
            counts.clear(), hashes.clear(), rows.clear()

    for row, text in enumerate(texts):
        words = text.encode().lower().split()
        if not words:
            continue
        line = b" ".join(words)
        size = min(shingle_words, len(words))
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.r_[0, ends[: len(words) - size] + 1].tolist()
        hashes += [digest(line[a:b], SEED) for a, b in zip(starts, ends[size - 1 :].tolist())]
        rows.append(row)
        counts.append(len(starts))
        if len(hashes) >= HASHES_AT_ONCE:
            settle()
    settle()
    return prints


def with_simhash(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS, into: str = "simhash",
                 keep: bool = True) -> DataFrame:
    """Add the text's fingerprint (long, its bits as they are), replacing a column of that name; null texts have 0.

    With `keep` false the text is left out."""
    def compute(column: pa.Array) -> Iterator[list[np.ndarray]]:
        for texts in text_slices(column):
            yield [simhashes(texts, shingle_words).view(np.int64)]

    return with_arrow_columns(docs, text, {into: T.LongType()}, compute, keep)


def table_keys(code: Column, max_bits: int) -> Column:
    """Table entries of a fingerprint: array of structs (key, hidden bit or -1).

    Up to two bits are bridged by two balls of radius 1 that touch, another one by hiding a bit from the key.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError(f"max_bits must be from 0 to 3, not {max_bits}")
    bits = F.lit([1 << i if i < 63 else -(1 << 63) for i in range(64)])
    keys = F.array(code)
    if max_bits >= 2:
        keys = F.concat(keys, F.transform(bits, lambda bit: code.bitwiseXOR(bit)))
    if max_bits % 2:
        hidden = lambda key: F.transform(bits, lambda bit, i: F.struct(key.bitwiseAND(F.bitwise_not(bit)).alias("key"), i.alias("hidden")))
        return F.flatten(F.transform(keys, hidden))
    return F.transform(keys, lambda key: F.struct(key.alias("key"), F.lit(-1).alias("hidden")))


def fingerprint_links(codes: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between fingerprints of column `code` that differ in `max_bits` bits or fewer.

    They join all such fingerprints, directly or over others. An entry holds some dozens of fingerprints at most,
    as there are no more around one key.
    """
    entries = codes.where("code IS NOT NULL").distinct().select("code", F.inline(table_keys(F.col("code"), max_bits)))
    lowest = F.min("code").over(Window.partitionBy("key", "hidden"))
    links = entries.select(lowest.alias("a"), F.col("code").alias("b")).where("a <> b")
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def with_groups(prints: DataFrame, max_bits: int = MAX_BITS, key: str = "doc_id") -> DataFrame:
    """Add `component_id`, the smallest key that a row reaches over fingerprints (column `simhash`) that link.

    Rows with equal fingerprints are in one group. Null keys are never the smallest; a group without any other
    has a null one. `prints` is read twice: write it down first if it is costly to make.
    """
    firsts = prints.groupBy(F.col("simhash").alias("node")).agg(F.min(key).alias("first"))
    parts = components(fingerprint_links(firsts.select(F.col("node").alias("code")), max_bits))
    known = firsts.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = known.join(smallest, "component").select(F.col("node").alias("simhash"), "component_id")
    return prints.join(groups, "simhash")


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group, that with the smallest doc_id, and all columns.

    Rows that repeat both doc_id and text are one document. Null texts count as empty, and empty ones as copies of
    each other. Documents without a doc_id stay only if their group has no other, one of them.
    """
    same = [F.xxhash64("doc_id", "text"), F.xxhash64("text", F.lit(1), "doc_id")]  # null ids and texts too
    marked = docs.select("*", same[0].alias("\0row"), same[1].alias("\0row2"))
    prints = checkpointed(with_simhash(marked.select("doc_id", "\0row", "\0row2", "text"), "text", shingle_words, keep=False))
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "\0row", "\0row2")
    groups = with_groups(prints.withColumn("rank", rank), max_bits, "rank")
    stay = groups.where("rank = component_id").select("\0row", "\0row2").distinct()
    return marked.join(stay, ["\0row", "\0row2"], "left_semi").dropDuplicates(["\0row", "\0row2"]).select(*docs.columns)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id of its group of near copies."""
    prints = checkpointed(with_simhash(documents(spark, tables_dir).select("doc_id", "text"), keep=False))
    code = F.lower(F.lpad(F.hex("simhash"), 16, "0"))
    return with_groups(prints).select("doc_id", code.alias("fingerprint"), "component_id")
