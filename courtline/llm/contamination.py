"""Finding benchmark items inside long documents by MinHash containment, and checking what is found exactly.

A short item has little in common with a long document as a whole, so items are parted by size, and for each size
documents are cut into windows little longer than its items. An item is then a good part of the window that it lies
in, and their MinHash signatures agree in several places. Windows that do are joined with the items, and the
share of the item's shingles in the window decides."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.shipping import ship_with_jobs
from courtline.llm.frames import documents, text_slices, with_arrow_columns
from courtline.llm.words import shingle_hashes, with_row_key
from courtline.sources.tables import read_table

ship_with_jobs(__name__)

LEAST_CONTAINMENT = 0.8
#: Hash functions of a signature, and how many must agree for a window to be looked at.
FUNCTIONS = 64
LEAST_AGREEING = 2
#: Size of the filter, in bits, that spares windows without any item's values from being moved. It doesn't grow.
FILTER_BITS = 1 << 23
_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 31, FUNCTIONS, np.uint32) * np.uint32(2) + np.uint32(1)

_FOUND = T.ArrayType(T.StructType([
    T.StructField("size_class", T.IntegerType()), T.StructField("values", T.ArrayType(T.LongType())),
    T.StructField("shingles", T.ArrayType(T.LongType()))]))


def signatures(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each run of shingles and each function, the least hash (one row per run)."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat(m * (low ^ (low >> np.uint32(15))), starts) for m in _MULTIPLIERS], axis=1)


def slots(values: np.ndarray) -> np.ndarray:
    """A signature's values, each told apart by its function."""
    return values.astype(np.int64) * FUNCTIONS + np.arange(FUNCTIONS)


def with_signature(items: DataFrame, text: str = "text") -> DataFrame:
    """Add `size_class` (the power of two at or below the number of shingles), `shingles` and `values`."""
    def compute(column: pa.Array) -> Iterator[list[list]]:
        for texts in text_slices(column):
            shingles, counts = shingle_hashes(texts)
            ends = np.cumsum(counts)
            parts = [shingles[e - n : e] for e, n in zip(ends, counts)]
            yield [
                [int(n).bit_length() - 1 for n in counts],
                [np.unique(p).view(np.int64) for p in parts],
                [slots(signatures(p, np.array([0])))[0] if len(p) else [] for p in parts],
            ]

    kinds = {"size_class": T.IntegerType(), "shingles": T.ArrayType(T.LongType()), "values": T.ArrayType(T.LongType())}
    return with_arrow_columns(items, text, kinds, compute)


def alike_windows(texts: list[str], classes: list[int], known: np.ndarray) -> list[list[dict]]:
    """For each text the windows with LEAST_AGREEING values or more that the filter `known` has.

    For sizes from 2^c a window is two neighbouring blocks of 2^(c+1) shingles, so any item of that size lies in one.
    """
    found: list[list[dict]] = [[] for _ in texts]
    shingles, counts = shingle_hashes(texts)
    if not len(shingles) or not classes:
        return found
    text_ends = np.cumsum(counts)
    level, per_text, values = -1, counts, shingles
    for c in range(classes[0], classes[-1] + 1):
        size = 2 << c
        blocks = -(-counts // size)
        text = np.repeat(np.arange(len(texts)), blocks)
        number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        if level < 0:
            values = signatures(shingles, (text_ends - counts)[text] + number * size)
        else:  # two blocks of the size before
            values = np.minimum.reduceat(values, (np.cumsum(per_text) - per_text)[text] + 2 * number, axis=0)
        level, per_text = c, blocks
        if c not in classes:
            continue
        last = np.r_[text[1:] != text[:-1], True]
        window = np.where(last[:, None], values, np.minimum(values, np.roll(values, -1, axis=0)))
        place = slots(window)
        at = place % FILTER_BITS
        agree = (known[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        for i in np.flatnonzero(agree.sum(axis=1) >= LEAST_AGREEING).tolist():
            t = int(text[i])
            start = int(text_ends[t] - counts[t] + number[i] * size)
            part = np.unique(shingles[start : min(start + 2 * size, int(text_ends[t]))]).view(np.int64)
            found[t].append({"size_class": c, "values": place[i][agree[i]].tolist(), "shingles": part.tolist()})
    return found


def contained_items(docs: DataFrame, items: DataFrame, keep: list[str]) -> DataFrame:
    """Pairs of a document (columns `keep`) and an item (`item_id`) of which it has LEAST_CONTAINMENT of the shingles
    in one window, with that share as `containment`; one row per pair.

    Null texts have no shingles and match nothing; nor do items with fewer than five words, which can't be told
    from common phrases. Repeated rows count once.
    """
    signed = with_signature(items.select("item_id", "text")).where("size_class >= 0").distinct().drop("text")
    entries = signed.select("item_id", "size_class", F.explode("values").alias("value"))
    classes = sorted(r[0] for r in entries.select("size_class").distinct().collect())  # some dozens at most
    used = entries.select(F.pmod("value", F.lit(FILTER_BITS)).cast("int").alias("bit")).distinct()
    bytes_ = used.groupBy(F.shiftright("bit", 3).alias("at")).agg(F.sum(F.expr("1 << (bit & 7)")).alias("byte"))
    known = np.zeros(FILTER_BITS // 8, np.uint8)
    for at, byte in bytes_.toLocalIterator():  # as many rows as the filter has bytes, at most
        known[at] = byte
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def compute(column: pa.Array) -> Iterator[list[list]]:
        for texts in text_slices(column):
            yield [alike_windows(texts, classes, shared.value)]

    looked = with_arrow_columns(docs.select(*keep, "text"), "text", {"windows": _FOUND}, compute, keep=False)
    windows = looked.where(F.size("windows") > 0).select(*keep, F.inline("windows"))
    hits = windows.select(*keep, "size_class", "shingles", F.explode("values").alias("value"))
    pairs = hits.join(entries, ["size_class", "value"]).groupBy(*keep, "item_id", "shingles").count()
    share = F.size(F.array_intersect("shingles", "wanted")) / F.size("wanted")
    checked = pairs.where(F.col("count") >= LEAST_AGREEING).join(signed.select("item_id", F.col("shingles").alias("wanted")), "item_id")
    return checked.select(*keep, "item_id", share.alias("containment")).where(F.col("containment") >= LEAST_CONTAINMENT).groupBy(
        *keep, "item_id").agg(F.max("containment").alias("containment"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep the documents that contain no item, with all their columns and repeated rows."""
    marked = with_row_key(docs)
    return marked.join(contained_items(marked, items, ["\0row"]).select("\0row").distinct(), "\0row", "left_anti").select(*docs.columns)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they have."""
    return contained_items(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"), ["doc_id"])
