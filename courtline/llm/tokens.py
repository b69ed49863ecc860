"""Byte-level BPE encoding and decoding of whole corpora by replaying the merges over many words at once.

A task collects the distinct words that it hasn't met yet and lays their bytes out as one sequence of symbols. An inverted index leads from each merge to the positions where its pair stands. Merges are applied in
rank order, each to all of its positions together, and only the pairs beside a merged one are looked up again.
Words don't influence each other, so the result is the same however Spark cuts the corpus into tasks."""

from __future__ import annotations

import base64
import heapq
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.shipping import ship_with_jobs
from courtline.llm.frames import documents, text_slices, with_arrow_columns
from courtline.llm.numbering import Remembered

ship_with_jobs(__name__)

#: How the vocabularies' texts are split into words before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_SPACE = "\t-\r \x85\xa0  -     　"
#: White space and what follows it up to the next white space. No word reaches over the end of such a piece.
_PIECES = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Characters encoded, and rows decoded, between two results of a task.
ENCODED_CHARACTERS = 2 << 20
DECODED_ROWS = 500
#: Different pieces that a task remembers the ids of.
KNOWN_PIECES = 1 << 19


def default_ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def token_ids_of(ranks: bytes) -> dict[bytes, int]:
    """Ids by token, from the text of a rank file."""
    return {base64.b64decode(t): int(i) for t, i in (line.split() for line in ranks.splitlines() if line)}


class Vocabulary:
    """Tokens by id, and for each pair of tokens that joins to a token, the id (which is the merge's rank)."""

    def __init__(self, ranks: bytes):
        self.ids = token_ids_of(ranks)
        pairs: dict[int, int] = {}
        self.early: set[int] = set()
        for token, rank in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
                    # After such a merge a pair of lower rank can stand beside it and must come first.
                    self.early.update(part for part, size in ((left, cut), (right, len(token) - cut)) if size > 1 and part > rank)
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.pairs.tolist()], np.int64)
        self.single = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids that the pairs join to, -1 where they don't."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All words' ids one after the other, and the number of ids of each word."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.single[np.frombuffer(b"".join(words), np.uint8)]
        size = len(symbols)
        word = np.repeat(np.arange(len(words)), lengths)
        after = np.arange(1, size + 1)
        before = np.arange(-1, size - 1)
        ends = np.cumsum(lengths) - 1
        after[ends], before[ends - lengths + 1] = -1, -1
        joined = np.full(size, -1, np.int64)
        inner = np.flatnonzero(after >= 0)
        joined[inner] = self.join(symbols[inner], symbols[inner + 1])
        index: dict[int, list[np.ndarray]] = {}
        queue: list[int] = []

        def note(places: np.ndarray) -> None:
            """Enter positions in the index under the merge that now applies to them."""
            places = places[joined[places] >= 0]
            if len(places):
                ranks = joined[places]
                order = np.argsort(ranks, kind="stable")
                places, ranks = places[order], ranks[order]
                cuts = np.flatnonzero(np.diff(ranks)) + 1
                for rank, group in zip(ranks[np.r_[0, cuts]].tolist(), np.split(places, cuts)):
                    if rank not in index:
                        index[rank] = []
                        heapq.heappush(queue, rank)
                    index[rank].append(group)

        note(inner)
        while queue:
            rank = heapq.heappop(queue)
            groups = index.pop(rank)
            places = np.sort(np.concatenate(groups))
            places = places[(joined[places] == rank) & np.r_[True, places[1:] != places[:-1]]]
            if not len(places):
                continue
            if rank in self.early:
                first = np.r_[True, np.diff(word[places]) > 0]
                later, places = places[~first], places[first]
                note(later)
            elif (chained := places[1:] == after[places[:-1]]).any():
                # Pairs that share a symbol: from the left, every other one of a chain is merged.
                starts = np.flatnonzero(np.r_[True, ~chained])
                in_chain = np.arange(len(places)) - np.repeat(starts, np.diff(np.r_[starts, len(places)]))
                places = places[in_chain % 2 == 0]
            gone = after[places]
            follow = after[gone]
            symbols[places] = rank
            symbols[gone] = joined[gone] = -1
            after[places] = follow
            linked = follow >= 0
            before[follow[linked]] = places[linked]
            joined[places[~linked]] = -1
            left = before[places]
            touched = np.concatenate([places[linked], left[left >= 0]])
            joined[touched] = self.join(symbols[touched], symbols[after[touched]])
            note(touched)
        kept = symbols >= 0
        return symbols[kept], np.bincount(word[kept], minlength=len(words))


class Runs:
    """Runs of values stored one after the other, to be strung together in any order."""

    def __init__(self, values: np.ndarray, lengths: np.ndarray):
        self.values, self.lengths, self.starts = values, lengths, np.cumsum(lengths) - lengths

    def joined(self, picked: np.ndarray) -> bytes:
        n = self.lengths[picked]
        return self.values[np.repeat(self.starts[picked] - (np.cumsum(n) - n), n) + np.arange(n.sum())].tobytes()


def words_of(piece: str, split) -> list[str]:
    """The words of a piece; letters, with a blank before them or not, are one word as they stand."""
    return [piece] if (piece[1:] if piece[0] == " " else piece).isalpha() else split(piece)


class Encoder:
    """Ids of texts; the merges are replayed over all words at once that the texts before them didn't have."""

    def __init__(self, ranks: bytes):
        import regex

        self.vocabulary, self.split = Vocabulary(ranks), regex.compile(SPLIT_PATTERN).findall
        self.known = Remembered(self.of_pieces, KNOWN_PIECES)

    def of_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        by_piece = [words_of(p, self.split) for p in pieces]
        ids, counts = self.vocabulary.replay([w.encode() for words in by_piece for w in words])
        of_piece = np.repeat(np.arange(len(by_piece)), np.fromiter(map(len, by_piece), np.int64, len(by_piece)))
        return ids, np.bincount(of_piece, weights=counts, minlength=len(by_piece)).astype(np.int64)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        ids, counts = self.known.joined(map(_PIECES.findall, texts))
        joined, ends = memoryview(ids.astype("<u4").tobytes()), (4 * np.cumsum(counts)).tolist()
        return [bytes(joined[a:b]) for a, b in zip([0, *ends], ends)]


class Decoder:
    """Bytes that ids stand for; unknown ids stand for none."""

    def __init__(self, ranks: bytes):
        by_id = {i: t for t, i in token_ids_of(ranks).items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.runs = Runs(np.frombuffer(b"".join(tokens), np.uint8), np.fromiter(map(len, tokens), np.int64, len(tokens)))

    def decode(self, ids: bytes | None) -> bytes:
        return self.runs.joined(np.frombuffer(ids or b"", "<u4"))


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text", keep: bool = True, decode: bool = False) -> DataFrame:
    """Add `token_ids` (binary: little-endian unsigned 32-bit ids) and `n_tokens` to every row.

    Special tokens have no meaning here; their strings are ordinary text. Null and empty texts get no ids.
    Repeated rows are encoded alike. Input columns named like the new ones are replaced, and with `keep` false the text
    is left out. With `decode` the ids are decoded at once, which adds `decoded` (binary).
    """
    with open(ranks_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())  # a vocabulary file: fixed size
    task: list = []  # what a task has made ready; its batches share it

    def compute(column: pa.Array) -> Iterator[list[list]]:
        if not task:
            task.extend([Encoder(ranks.value), Decoder(ranks.value)])
        encoder, decoder = task
        for texts in text_slices(column, ENCODED_CHARACTERS):
            ids = encoder.encode(texts)
            yield [ids, [len(x) // 4 for x in ids], *([list(map(decoder.decode, ids))] if decode else [])]

    new = {"token_ids": T.BinaryType(), "n_tokens": T.LongType()} | ({"decoded": T.BinaryType()} if decode else {})
    return with_arrow_columns(docs, text, new, compute, keep)


def decode_documents(encoded: DataFrame, ranks_path: str, token_ids: str = "token_ids") -> DataFrame:
    """Add `decoded` (binary), the bytes that the ids stand for; null ids stand for none."""
    with open(ranks_path, "rb") as f:
        ranks = encoded.sparkSession.sparkContext.broadcast(f.read())

    def compute(column: pa.Array) -> Iterator[list[list]]:
        decoder = Decoder(ranks.value)
        for start in range(0, len(column), DECODED_ROWS):
            yield [[decoder.decode(x.as_py()) for x in column.slice(start, DECODED_ROWS)]]

    return with_arrow_columns(encoded, token_ids, {"decoded": T.BinaryType()}, compute)


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many ids its text has, and digests of the ids and of what they decode to."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return encode_documents(docs, default_ranks_path(), keep=False, decode=True).select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )
