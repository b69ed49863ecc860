"""Compressing vectors: each is cut into parts, and of each part only the number of a similar codebook entry is kept.

Vectors are made of whole numbers first. A task sorts the different parts at one position, which makes them the leaves
of a trie with one component a level. It is walked depth first, and each node adds the distances of its component to
those that came with its prefix, for all entries of the codebook at once. So parts that begin alike share that work,
and copies cost nothing. At a leaf the least distance tells the entry, and the leaf's copies weigh the entry's new mean.
Only sums by entry leave a task: vectors never move, however many are alike."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.shipping import ship_with_jobs
from courtline.llm.frames import checkpointed, with_arrow_columns
from courtline.sources.tables import read_table

ship_with_jobs(__name__)

#: Parts of a vector, and entries of each part's codebook; an entry's number fits one byte.
PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Whole numbers that a component of 1 is cut into.
SCALE = 256
#: Leaves below a node from which on its levels are worked out together, one after the other.
LEAVES_AT_ONCE = 2048
_SUMS = "part int, entry int, place int, total long, members long"


def whole(column: Column | str) -> Column:
    """True for vectors with components, all of them finite."""
    vector = F.col(column) if isinstance(column, str) else column
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~broken, F.lit(False))


def nearest_entries(leaves: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each leaf (a different part; in order, component by component) the nearest entry and its squared distance.

    Of equally near entries the first is taken. Distances are exact for components up to 2**24."""
    nearest, distance = np.empty(len(leaves), np.int64), np.empty(len(leaves))
    open_nodes = [(0, len(leaves), 0, np.zeros(len(entries)))] if len(leaves) else []
    while open_nodes:
        first, last, depth, reached = open_nodes.pop()
        below = leaves[first:last]
        if last - first > LEAVES_AT_ONCE:
            starts = np.flatnonzero(np.r_[True, below[1:, depth] != below[:-1, depth]])
            for a, b in zip(starts[::-1].tolist(), np.r_[starts[1:], last - first][::-1].tolist()):
                open_nodes.append((first + a, first + b, depth + 1, reached + (below[a, depth] - entries[:, depth]) ** 2))
            continue
        node, sums = np.zeros(last - first, np.int64), reached[None]
        for level in range(depth, leaves.shape[1]):
            new = np.r_[True, (node[1:] != node[:-1]) | (below[1:, level] != below[:-1, level])]
            heads = np.flatnonzero(new)
            sums = sums[node[heads]] + (below[heads, level][:, None] - entries[:, level]) ** 2
            node = np.cumsum(new) - 1
        best = sums.argmin(axis=1)
        nearest[first:last], distance[first:last] = best[node], sums[np.arange(len(sums)), best][node]
    return nearest, distance


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows in order, and for each row the number of its own."""
    order = np.lexsort(parts.T[::-1])
    sorted_parts = parts[order]
    new = np.r_[True, (sorted_parts[1:] != sorted_parts[:-1]).any(axis=1)] if len(parts) else np.array([], bool)
    leaf = np.empty(len(parts), np.int64)
    leaf[order] = np.cumsum(new) - 1
    return sorted_parts[new], leaf


def whole_numbers(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have `size` components, and these vectors, scaled and rounded down."""
    usable = np.asarray(column.value_lengths().fill_null(0)) == size
    values = column.filter(pa.array(usable)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return usable, np.floor(values * SCALE).reshape(-1, size)


def first_codebooks(vectors: DataFrame, column: str, key: str, parts: int, entries: int) -> np.ndarray:
    """Codebooks (part, entry, place) made of the vectors with the smallest keys; ties go by the components."""
    rows = vectors.orderBy(F.asc_nulls_last(key), column).select(column).limit(entries).collect()  # `entries` vectors at most
    size = len(rows[0][0]) if rows else parts
    if size % parts:
        raise ValueError(f"vectors of {size} components can't be cut into {parts} equal parts")
    firsts = np.floor(np.array([r[0] for r in rows if len(r[0]) == size], np.float64).reshape(-1, size) * SCALE)
    return firsts.reshape(len(firsts), parts, size // parts).transpose(1, 0, 2)


def entry_means(vectors: DataFrame, column: str, codebooks: np.ndarray) -> np.ndarray:
    """New codebooks: each entry is the mean, rounded down, of the parts nearest to it; unused entries stay."""
    parts, entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, members = np.zeros(codebooks.shape, np.int64), np.zeros(codebooks.shape[:2], np.int64)
        for batch in batches:
            _, numbers = whole_numbers(batch.column(0), parts * width)
            for part in range(parts):
                leaves, leaf = distinct_parts(numbers[:, part * width : (part + 1) * width])
                nearest, _ = nearest_entries(leaves, codebooks[part])
                copies = np.bincount(leaf, minlength=len(leaves))
                members[part] += np.bincount(nearest, copies, entries).astype(np.int64)
                for place in range(width):
                    totals[part, :, place] += np.bincount(nearest, copies * leaves[:, place], entries).astype(np.int64)
        part, entry, place = np.indices(codebooks.shape).reshape(3, -1)
        used = members[part, entry] > 0
        arrays = [part, entry, place, totals.ravel(), members[part, entry]]
        kinds = [pa.int32()] * 3 + [pa.int64()] * 2
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[used], k) for x, k in zip(arrays, kinds)], names=["part", "entry", "place", "total", "members"])

    sums = vectors.select(column).mapInArrow(add_up, _SUMS).groupBy("part", "entry", "place").agg(
        F.sum("total").alias("total"), F.sum("members").alias("members"))
    means = codebooks.copy()
    for r in sums.collect():  # one row for each number in the codebooks at most
        means[r.part, r.entry, r.place] = r.total // r.members
    return means


def learn_codebooks(vectors: DataFrame, column: str = "embedding", key: str = "vec_id", parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, place) of whole numbers, fitted to all vectors.

    Vectors without components or with null or infinite ones don't count, nor do those whose length isn't that of the
    first. With fewer vectors than `entries` the codebooks are shorter, and without any they are empty.
    """
    usable = vectors.where(whole(column))
    codebooks = first_codebooks(usable, column, key, parts, entries)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = entry_means(usable, column, codebooks)
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, column: str = "embedding") -> DataFrame:
    """Put `code` (binary, one entry number a part) and `error` (squared distance) in the place of the vector.

    Both are null for null vectors, and for those with another length than the codebooks' or with components that
    aren't finite. Input columns of these names are replaced; all other columns and all rows stay, repeated ones too.
    """
    parts, entries, width = codebooks.shape

    def compute(vectors: pa.Array) -> Iterator[list]:
        usable, numbers = whole_numbers(vectors, parts * width)
        codes, error = np.zeros((len(numbers), parts), np.uint8), np.zeros(len(numbers))
        for part in range(parts if entries else 0):
            leaves, leaf = distinct_parts(numbers[:, part * width : (part + 1) * width])
            nearest, distance = nearest_entries(leaves, codebooks[part])
            codes[:, part] = nearest[leaf]
            error += distance[leaf]
        place = np.where(usable & bool(entries), np.cumsum(usable) - 1, -1).tolist()
        yield [[codes[i].tobytes() if i >= 0 else None for i in place], [int(error[i]) if i >= 0 else None for i in place]]

    vector = "\0vector"
    marked = vectors.withColumn(vector, F.when(whole(column), F.col(column))).drop(column)
    return with_arrow_columns(marked, vector, {"code": T.BinaryType(), "error": T.LongType()}, compute, keep=False)


def codebooks_digest(codebooks: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, codebooks.astype(np.int64).ravel().tolist())).encode()).hexdigest()


def compressed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's code and error, the error of all vectors with its label, and a digest of the codebooks."""
    vectors = read_table(spark, tables_dir, "embeddings").where(whole("embedding")).select("vec_id", "label", "embedding")
    codebooks = learn_codebooks(vectors)
    coded = checkpointed(encode_vectors(vectors, codebooks))
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256"))
