"""Removing passages that stand in an earlier document already, byte for byte.

Every run of LENGTH bytes (a window) is filed under the least hash of the short grams in it. Neighbouring windows
mostly share that gram, so they travel together as one stretch of text, and equal windows always meet in the same
task. There the windows, which are suffixes cut to LENGTH, are sorted, and those that an earlier document has are
marked. Documents of any length take the same few steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.shipping import ship_with_jobs
from courtline.llm.frames import documents, packed, text_of, unpack, with_arrow_columns, written
from courtline.llm.words import mixed, with_row_key

ship_with_jobs(__name__)

LENGTH = 50
GRAM = 16
#: Windows of a stretch at most, and bytes of text that a task cuts into stretches at once.
STRETCH = 64
CUT_BYTES = 4 << 20
#: The windows are compared in so many goes, by their gram; only one go's stretches take disk at a time.
GOES = 2
NO_ID = (1 << 63) - 1
_STRETCHES = T.StructType([
    T.StructField("gram", T.LongType()), T.StructField("turn", T.LongType()), T.StructField("row", T.BinaryType()),
    T.StructField("start", T.LongType()), T.StructField("part", T.BinaryType())])
_MARKED = T.StructType([
    T.StructField("row", T.BinaryType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])


def at_each_byte(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one number."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", data.tobytes(), strides=(1,)).astype(np.uint64)


def window_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hashes of the LENGTH bytes from each start on: differences of one running sum over all bytes."""
    base = 0x9E3779B97F4A7C15
    values = np.random.default_rng(0).integers(0, 1 << 64, 256, np.uint64)
    up, down = (np.cumprod(np.r_[np.uint64(1), np.full(len(data), b, np.uint64)]) for b in (base, pow(base, -1, 1 << 64)))
    running = np.r_[np.uint64(0), np.cumsum(values[data] * up[:-1])]
    return (running[starts + LENGTH] - running[starts]) * down[starts]


def stretches(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts' bytes, and of each stretch the text, its first and last window in those bytes, and the gram hash."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    count = max(0, len(data) - LENGTH + 1)
    eight = at_each_byte(data)
    least, span = mixed(mixed(eight[: max(0, len(eight) - 8)]) + eight[8:]), 1
    grams = LENGTH - GRAM + 1
    while 2 * span <= grams:
        least, span = np.minimum(least[: len(least) - span], least[span:]), 2 * span
    least = np.minimum(least[:count], least[grams - span : grams - span + count])
    whole = np.ones(count, bool)
    for end in np.cumsum(lengths)[:-1].tolist():
        whole[max(0, end - LENGTH + 1) : end] = False
    places = np.flatnonzero(whole)
    if not len(places):
        return data, *[np.array([], np.int64)] * 4
    new = np.r_[True, (np.diff(least[places]) != 0) | (np.diff(places) != 1)]
    starts = np.flatnonzero(new)
    new |= (np.arange(len(places)) - np.repeat(starts, np.diff(np.r_[starts, len(places)]))) % STRETCH == 0
    first = places[new]
    last = places[np.r_[np.flatnonzero(new)[1:], len(places)] - 1]
    return data, np.searchsorted(np.cumsum(lengths), first, "right"), first, last, least[first].view(np.int64)


def cutter(go: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes the stretches of one go out of documents given as (turn, row, text)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, rows = batch.column(0).to_numpy(), batch.column(1)
            start = 0
            while start < len(batch):
                texts, size = [], 0
                while start + len(texts) < len(batch) and (not texts or size < CUT_BYTES):
                    texts.append((batch.column(2)[start + len(texts)].as_py() or "").encode())
                    size += len(texts[-1])
                data, *found = stretches(texts)
                mine = found[3] % GOES == go
                text, first, last, gram = (x[mine] for x in found)
                begins = np.cumsum([0, *map(len, texts[:-1])])
                sizes = last - first + LENGTH
                for a in range(0, len(first), 200_000):
                    n = sizes[a : a + 200_000]
                    ends = np.cumsum(n)
                    picked = data[np.repeat(first[a : a + 200_000] - (ends - n), n) + np.arange(ends[-1])]
                    parts = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(np.r_[0, ends].astype(np.int32)), pa.py_buffer(picked)])
                    t = text[a : a + 200_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(gram[a : a + 200_000]), pa.array(turns[start + t]), rows.take(pa.array(start + t)),
                         pa.array(first[a : a + 200_000] - begins[t]), parts], names=_STRETCHES.names)
                start += len(texts)

    return cut


def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Byte ranges whose windows an earlier document has, from stretches sorted by gram and turn.

    Windows seen are kept for one gram at a time, each once, so copies take no memory.
    """
    seen, seen_turns, open_gram = np.array([], np.uint64), np.array([], np.int64), None
    for batch in batches:
        if not len(batch):
            continue
        gram, turn, start = (batch.column(i).to_numpy() for i in (0, 1, 3))
        parts = batch.column(4)
        offsets = np.frombuffer(parts.buffers()[1], np.int32, len(parts) + 1, 4 * parts.offset).astype(np.int64)
        data = np.frombuffer(parts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        if open_gram != gram[0]:
            seen, seen_turns = seen[:0], seen_turns[:0]
        open_gram = gram[-1]
        # A gram that stands in one stretch alone has nothing to be compared with.
        as_next = gram[1:] == gram[:-1]
        met = np.r_[as_next, True] | np.r_[len(seen) > 0, as_next]
        rows = np.flatnonzero(met)
        windows = np.diff(offsets)[rows] - LENGTH + 1
        owner = np.repeat(rows, windows)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        own = mixed(window_hashes(data, offsets[owner] + place) + gram[owner].view(np.uint64))
        keys, turns = np.concatenate([seen, own]), np.concatenate([seen_turns, turn[owner]])
        order = np.argsort(keys)
        new = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0])
        least = np.minimum.reduceat(turns[order], new)
        first = np.empty(len(order), np.int64)
        first[order] = np.repeat(least, np.diff(np.r_[new, len(order)]))
        hit = np.flatnonzero((first < turns)[len(seen) :])
        of_open = np.r_[np.full(len(seen), gram[0] == open_gram), gram[owner] == open_gram][order[new]]
        seen, seen_turns = keys[order[new]][of_open], least[of_open]
        if len(hit):
            cut_at = np.r_[True, (np.diff(hit) != 1) | (np.diff(owner[hit]) != 0)]
            begin, end = hit[cut_at], hit[np.r_[np.flatnonzero(cut_at)[1:], len(hit)] - 1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(2).take(pa.array(owner[begin])), pa.array(start[owner[begin]] + place[begin]),
                 pa.array(start[owner[end]] + place[end] + LENGTH)], names=_MARKED.names)


def without_earlier_passages(docs: DataFrame) -> DataFrame:
    """Put `kept` (binary), `n_bytes`, `n_removed` and `n_spans` in the place of the text.

    A byte goes if a run of LENGTH bytes over it also starts in a document with a smaller doc_id, as the texts were
    given; runs don't reach over the end of a text. Documents without doc_id come after all others, and none is
    earlier than another of the same id. Null texts are empty. Other columns and all rows stay.
    """
    row = F.to_binary(F.concat(F.lpad(F.hex("row.a"), 16, "0"), F.lpad(F.hex("row.b"), 16, "0")), F.lit("hex"))
    marked = with_row_key(docs, "row").withColumn("row", row)
    turns = marked.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("turn"), "row", text_of().alias("text"))
    repeated = [
        written(turns.mapInArrow(cutter(go), _STRETCHES).repartition("gram").sortWithinPartitions("gram", "turn").mapInArrow(mark, _MARKED), "repeats")
        for go in range(GOES)]
    ranges = reduce(DataFrame.unionByName, repeated).groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("ranges"))
    both = packed(marked).join(ranges, "row", "left").withColumn("both", F.struct("packed", "ranges")).drop("packed", "ranges", "row")

    def compute(column: pa.StructArray) -> Iterator[list[list]]:
        done = 0
        for texts in unpack(column.field(0)):
            made: list[list] = [[], [], [], []]
            for text, ranges in zip(texts, column.field(1).slice(done, len(texts))):
                text, pieces, end, spans = text or b"", [], 0, 0
                for r in ranges.as_py() or []:
                    if r["start"] > end or not spans:
                        pieces.append(text[end : r["start"]])
                        spans += 1
                    end = max(end, r["end"])
                kept = b"".join([*pieces, text[end:]])
                for values, value in zip(made, (kept, len(text), len(text) - len(kept), spans)):
                    values.append(value)
            done += len(texts)
            yield made

    kinds = {"kept": T.BinaryType(), "n_bytes": T.LongType(), "n_removed": T.LongType(), "n_spans": T.LongType()}
    return with_arrow_columns(both, "both", kinds, compute, keep=False)


def first_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its bytes repeat earlier documents, in how many places, and a digest of the rest."""
    cleaned = without_earlier_passages(documents(spark, tables_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
