"""Packing tokenised documents into training sequences of several lengths, without padding.

Contexts halve from tier to tier. A document first fills whole windows of the longest context; what is left of it goes
to the shortest tier that holds it. From the longest tier down, each such rest opens a window, and the gap behind it is
filled from the shorter tiers, shortest documents first, cutting the last one. Only documents that no gap has taken come
to their own tier. The few tokens left at the end fill windows of ever smaller powers of two. Every window is full.

Each task packs the documents that it reads, so no text moves, however long or frequent it is."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.shipping import ship_with_jobs
from courtline.llm.frames import documents, text_slices
from courtline.llm.numbering import Numbered, Remembered

ship_with_jobs(__name__)

CONTEXTS = (2048, 1024, 512, 256)
#: Tokens of a step group: sequences that one training step takes together.
STEP_TOKENS = 1 << 16
#: Id that follows each document.
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Characters that are packed together, and different words that a task remembers the ids of.
PACKED_CHARACTERS = 4 << 20
KNOWN_WORDS = 1 << 19
#: Stands between words that are encoded in one go. It has an id of its own, and words with it are encoded alone.
_BETWEEN = "\0"
#: How tokens end that end a word.
_WORD_END = "</w>"
#: Letters of European languages that neither composing nor lower case turns into anything but one letter, then marks.
_PARTS = re.compile(r"(?:([A-Za-zÀ-ÖØ-öø-įĲ-ňŊ-žЀ-џ]+)([!-/:-@\[-`{-~]*)|(.+))\n").findall


class WordIds:
    """Ids of texts by a tokenizer that ends its tokens at white space, worked out once for each different word."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers

        tokenizer, plain = Tokenizer.from_str(tokenizer_json), Tokenizer.from_str(tokenizer_json)
        self.encode = tokenizer.encode_batch
        # For lower-case letters alone or marks alone: the same merges without the search for words.
        plain.normalizer = None
        plain.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.encode_simple = plain.encode_batch_fast
        self.between = self.encode([_BETWEEN], add_special_tokens=False)[0].ids[0]
        self.ends_word = np.zeros(tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in tokenizer.get_vocab().items() if token.endswith(_WORD_END)]] = True
        self.known = Remembered(self.of_words, KNOWN_WORDS)

    def of_joined(self, texts: list[str], between: str, encode: Callable) -> np.ndarray:
        """Ids of many short texts with something between them, some at a time, as the library's results are large."""
        parts = [np.array([], np.uint32)]
        for a in range(0, len(texts), 8192):
            rows = [between.join(texts[i : i + 256]) + between for i in range(a, min(a + 8192, len(texts)), 256)]
            parts += [np.array(e.ids, np.uint32) for e in encode(rows, add_special_tokens=False)]
        return np.concatenate(parts)

    def of_whole(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words of any kind, and how many each has."""
        odd = [i for i, w in enumerate(words) if _BETWEEN in w]
        alone = [np.array(e.ids, np.uint32) for e in self.encode([words[i] for i in odd], add_special_tokens=False)]
        for i in odd:
            words[i] = ""
        ids = self.of_joined(words, f" {_BETWEEN} ", self.encode)
        ends = np.flatnonzero(ids == self.between)
        counts = np.diff(ends, prepend=-1) - 1
        ids = np.delete(ids, ends)
        if odd:
            sizes = np.array(list(map(len, alone)))
            ids = np.insert(ids, np.repeat((np.cumsum(counts) - counts)[odd], sizes), np.concatenate(alone))
            counts[odd] = sizes
        return ids, counts

    def of_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words, and how many each has.

        Most are letters with marks behind them or not. The tokenizer takes letters alone, or marks alone, for one token
        word, so these are encoded once however they come together, and what ends a token word tells them apart."""
        letters, marks, whole = zip(*_PARTS(b"\n".join([*words, b""]).decode()))
        simple = Numbered({"": 0})
        runs = np.stack([np.fromiter(map(simple.__getitem__, x), np.int64, len(words)) for x in (map(str.lower, letters), marks)], axis=1)
        ids = self.of_joined(list(simple)[1:], " ", self.encode_simple)
        others = np.flatnonzero(np.fromiter(map(bool, whole), bool, len(words)))
        more_ids, more_counts = self.of_whole([whole[i] for i in others])
        runs[others, 0] = len(simple) + np.arange(len(others))
        counts = np.concatenate([[0], np.diff(np.flatnonzero(self.ends_word[ids]), prepend=-1), more_counts])
        order = runs.ravel()
        n = counts[order]
        picked = np.repeat((np.cumsum(counts) - counts)[order] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return np.concatenate([ids, more_ids])[picked], n.reshape(-1, 2).sum(axis=1)

    def of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids one after the other, each text's followed by END_ID, and how many ids each text has then."""
        # bytes are split at six kinds of white space that part tokens anyway; others stay inside a word and are left
        # to the tokenizer.
        ids, counts = self.known.joined(t.encode().split() for t in texts)
        return np.insert(ids, np.cumsum(counts), END_ID), counts + 1


def packed_pieces(lengths: np.ndarray, contexts: tuple[int, ...] = CONTEXTS) -> tuple[np.ndarray, np.ndarray]:
    """Cut documents into pieces: rows (document, start, length, sequence, offset), and each sequence's length."""
    pieces, sizes = [], []
    made = 0

    def place(document: np.ndarray, start: np.ndarray, length: np.ndarray, sequence: np.ndarray, offset: np.ndarray) -> None:
        pieces.append(np.stack([document, start, length, sequence, offset], axis=1))

    document, start, left = np.arange(len(lengths)), np.zeros(len(lengths), np.int64), lengths.astype(np.int64)
    smaller = [1 << i for i in reversed(range(contexts[-1].bit_length() - 1))]
    for context in (*contexts, *smaller):
        whole = left // context
        owner = np.repeat(np.arange(len(left)), whole)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(whole) - whole, whole)
        place(document[owner], start[owner] + nth * context, np.full(len(owner), context), made + np.arange(len(owner)), np.zeros(len(owner), np.int64))
        made += len(owner)
        start, left = start + whole * context, left % context
        order = np.flatnonzero(left)[np.argsort(left[left > 0], kind="stable")]
        document, start, left = document[order], start[order], left[order]
        windows = int(left.sum()) // context
        if context > contexts[-1]:
            windows = min(windows, int((left > context // 2).sum()))
        if windows:
            # The longest rests open the windows; the others, put in a row, fill the gaps in turn.
            hosts = len(left) - windows
            place(document[hosts:], start[hosts:], left[hosts:], made + np.arange(windows), np.zeros(windows, np.int64))
            gap_ends, ends = np.cumsum(context - left[hosts:]), np.cumsum(left[:hosts])
            cuts = np.unique(np.concatenate([[0], ends[ends < gap_ends[-1]], gap_ends]))
            begin, length = cuts[:-1], np.diff(cuts)
            filler, gap = np.searchsorted(ends, begin, "right"), np.searchsorted(gap_ends, begin, "right")
            into = begin - (ends - left[:hosts])[filler]
            place(document[filler], start[filler] + into, length, made + gap, context - (gap_ends[gap] - begin))
            made += windows
            used = np.clip(gap_ends[-1] - (ends - left[:hosts]), 0, left[:hosts])
            document, start, left = document[:hosts], start[:hosts] + used, left[:hosts] - used
        sizes.append(np.full(made - sum(map(len, sizes)), context))
    return np.concatenate(pieces), np.concatenate(sizes)


def step_groups(sizes: np.ndarray, step_tokens: int = STEP_TOKENS) -> np.ndarray:
    """Deal sequences to groups of about `step_tokens` tokens, longest first, so that each has its share of every tier."""
    groups = max(1, round(int(sizes.sum()) / step_tokens))
    step = np.empty(len(sizes), np.int64)
    step[np.argsort(-sizes, kind="stable")] = np.arange(len(sizes)) % groups
    return step


def pack_documents(docs: DataFrame, tokenizer_json: str, contexts: tuple[int, ...] = CONTEXTS, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """Cut each document's ids into pieces that fill sequences; one row a piece, every id in exactly one.

    `tokenizer_json` is the text of a tokenizer's file, and `contexts` are powers of two, each half of the one before.
    Columns: the key; `start`, the ids of the document before the piece; `length`; `ids` (binary, little-endian unsigned
    32-bit); `document_tokens`, with the END_ID that follows each document; `sequence` and `offset` there; `context`,
    the sequence's length; and `step`, its step group. Null and empty texts are an END_ID alone. Repeated rows are
    packed each for itself. Sequences are as full as can be if `docs` is read from storage in few tasks; each task, and
    each PACKED_CHARACTERS of its texts, leaves at most one sequence of each power of two below the shortest context.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary file: fixed size
    numbers = ["start", "length", "document_tokens", "sequence", "offset", "context", "step"]
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("ids", T.BinaryType()),
                           *[T.StructField(n, T.LongType()) for n in numbers]])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        word_ids = None
        sequences = steps = TaskContext.get().partitionId() << 33  # as far apart as monotonically_increasing_id
        for batch in batches:
            word_ids = word_ids or WordIds(shared.value)
            row = 0
            for texts in text_slices(batch.column(1), PACKED_CHARACTERS):
                ids, lengths = word_ids.of(texts)
                pieces, sizes = packed_pieces(lengths, contexts)
                pieces = pieces[np.lexsort(pieces[:, 1::-1].T)]
                document, start, length, sequence, offset = pieces.T
                step = step_groups(sizes)
                # By document and start the pieces are all ids in their order.
                ends = np.r_[0, np.cumsum(length) * 4].astype(np.int32)
                binary = pa.Array.from_buffers(pa.binary(), len(pieces), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<u4"))])
                columns = [start, length, lengths[document], sequences + sequence, offset, sizes[sequence], steps + step[sequence]]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row + document)), binary, *map(pa.array, columns)], names=schema.names)
                row, sequences, steps = row + len(texts), sequences + len(sizes), steps + int(step.max()) + 1

    return docs.select(key, text).mapInArrow(pack, schema)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer's file from a folder, that in TOKENIZER_DIR unless given."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(documents(spark, tables_dir), read_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), F.col("document_tokens").alias("doc_tokens"),
        F.col("sequence").alias("sequence_id"), "offset", "context", "step")
