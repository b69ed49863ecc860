"""Scoring texts for toxicity with embeddings of character n-grams, averaged into a linear softmax.

A word is the bag of its n-grams and itself, so a misspelt word keeps most of the vectors of the right one. The
embeddings and the softmax are learnt together, in numpy, on a bounded sample of labelled documents. A few words
make a document toxic however long it is, so passages are averaged and the document has its worst passage's score."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.shipping import ship_with_jobs
from courtline.llm.frames import documents, text_slices, with_arrow_columns
from courtline.llm.numbering import Numbered
from courtline.sources.tables import read_table

ship_with_jobs(__name__)

BUCKETS = 1 << 18
DIMENSIONS = 8
NGRAMS = (3, 4, 5)
PASSAGE_WORDS = 8
#: Bounds of the sample to learn from: documents of each label, and bytes of a document's text.
SAMPLE_DOCS = 2_000
SAMPLE_BYTES = 20_000
#: Times that the worst passages are picked anew, and gradient steps between.
ROUNDS = 12
STEPS = 8
#: Characters that are scored at once, unless a single text is longer; each takes some 40 bytes of memory.
SCORED_CHARACTERS = 1 << 20
_WORDS = re.compile(r"\w+")


@dataclass
class Features:
    """Words of some texts: the embedding rows of each different word, and each text's words in order."""

    rows: np.ndarray
    row_counts: np.ndarray
    words: np.ndarray
    word_counts: np.ndarray


def features(texts: list[str]) -> Features:
    numbered = Numbered()
    words = [np.array(list(map(numbered.__getitem__, _WORDS.findall(t.lower()))), np.int64) for t in texts]
    different = [f"<{w}>".encode() for w in numbered]
    lengths = np.fromiter(map(len, different), np.int64, len(different))
    data = np.frombuffer(b"".join(different), np.uint8).astype(np.uint32)
    owner = np.repeat(np.arange(len(different), dtype=np.int32), lengths)
    rows = [np.fromiter(map(zlib.crc32, different), np.uint32, len(different)) % BUCKETS]
    owners = [np.arange(len(different), dtype=np.int32)]
    for n in NGRAMS:
        size = max(0, len(data) - n + 1)
        code = np.full(size, n, np.uint32)
        for i in range(n):
            code = (code ^ data[i : i + size]) * np.uint32(16777619)
        inside = owner[:size] == owner[n - 1 : n - 1 + size]
        rows.append((code[inside] >> 7) % BUCKETS)
        owners.append(owner[:size][inside])
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return Features(
        np.concatenate(rows)[order].astype(np.int32), np.bincount(owners, minlength=len(different)),
        np.concatenate([*words, np.array([], np.int64)]), np.fromiter(map(len, words), np.int64, len(words)))


def sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of values; an empty run has 0."""
    out = np.zeros((len(counts), *values.shape[1:]), np.float64)
    full = np.flatnonzero(counts)
    if len(full):
        out[full] = np.add.reduceat(values, (np.cumsum(counts) - counts)[full], axis=0)
    return out


@dataclass
class Model:
    """What each embedding row adds to the log odds of being toxic when averaged, and where they start."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Chance that a text is toxic: that of its worst run of PASSAGE_WORDS words, or of its only one."""
        f = features(texts)
        word = np.stack([sums(self.weights[f.rows], f.row_counts), f.row_counts], axis=1)
        total = np.concatenate([np.zeros((1, 2)), np.cumsum(word[f.words], axis=0)])
        odds = np.full(len(texts), self.bias)
        size = np.minimum(f.word_counts, PASSAGE_WORDS)
        first = np.cumsum(f.word_counts) - f.word_counts
        passages = np.where(f.word_counts > 0, f.word_counts - size + 1, 0)
        rows = np.flatnonzero(passages)
        if len(rows):
            at = np.repeat(first[rows] - (np.cumsum(passages[rows]) - passages[rows]), passages[rows]) + np.arange(passages.sum())
            part = total[at + np.repeat(size[rows], passages[rows])] - total[at]
            odds[rows] += np.maximum.reduceat(part[:, 0] / part[:, 1], np.cumsum(passages[rows]) - passages[rows])
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions start, start + 1, ... of each run, one run after the other."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())


def learn(texts: list[str], toxic: list[int]) -> Model:
    """Fit embeddings and softmax together by gradient steps (Adam).

    In each round every text is stood for by its passage that looks worst so far. The first embedding value starts
    as the log ratio of how often toxic and clean texts have the n-gram, so the first passages are well picked. Both labels weigh the same. With a single label there is nothing to tell apart
    and every text gets it; without any text, every one counts as clean.
    """
    label = np.array(toxic, np.float64)
    if len(set(toxic)) < 2:
        return Model(np.zeros(BUCKETS), 20.0 if toxic and toxic[0] else -20.0)
    f = features(texts)
    place = spread(np.zeros(len(texts), np.int64), f.word_counts)
    starts = np.flatnonzero(place % PASSAGE_WORDS == 0)
    words_in = np.diff(np.r_[starts, len(place)])
    bag = sums(f.row_counts[f.words], words_in)
    passage_text = np.repeat(np.arange(len(texts)), f.word_counts)[starts]
    text_starts = np.flatnonzero(np.r_[True, np.diff(passage_text) != 0])
    row_starts = np.cumsum(f.row_counts) - f.row_counts

    pairs = np.unique(np.repeat(np.arange(len(texts)), f.word_counts) * len(f.row_counts) + f.words)
    text, word = pairs // len(f.row_counts), pairs % len(f.row_counts)
    share = [np.bincount(word, (label[text] == k) / (label == k).sum(), len(f.row_counts)) for k in (0, 1)]
    seen = [np.bincount(f.rows, np.repeat(s, f.row_counts), BUCKETS) for s in share]

    random = np.random.default_rng(0)
    state = [random.normal(0, 0.1, (BUCKETS, DIMENSIONS)), random.normal(0, 0.1, (DIMENSIONS, 2)), np.zeros(2)]
    state[0][:, 0], state[1][0] = np.log((seen[1] + 0.01) / (seen[0] + 0.01)), [-1, 1]
    first, second = [np.zeros_like(x) for x in state], [np.zeros_like(x) for x in state]
    step = 0
    for _ in range(ROUNDS):
        weights = state[0] @ (state[1][:, 1] - state[1][:, 0])
        odds = sums(sums(weights[f.rows], f.row_counts)[f.words], words_in) / bag
        order = np.lexsort([-odds, passage_text])
        worst = order[text_starts]
        words = f.words[spread(starts[worst], words_in[worst])]
        rows = f.rows[spread(row_starts[words], f.row_counts[words])]
        used, row = np.unique(rows, return_inverse=True)
        of_passage = np.repeat(np.arange(len(worst)), bag[worst].astype(np.int64))
        by_row, uses, target = np.argsort(row, kind="stable"), np.bincount(row), label[passage_text[worst]]
        balance = np.where(target > 0, 0.5 / max(1, target.sum()), 0.5 / max(1, (1 - target).sum()))
        for _ in range(STEPS):
            step += 1
            mean = sums(state[0][rows], bag[worst].astype(np.int64)) / bag[worst][:, None]
            logits = mean @ state[1] + state[2]
            error = (1 / (1 + np.exp(np.clip(logits[:, 0] - logits[:, 1], -500, 500))) - target) * balance
            d_logits = np.stack([-error, error], axis=1)
            d_mean = d_logits @ state[1].T / bag[worst][:, None]
            gradients = [sums(d_mean[of_passage[by_row]], uses), mean.T @ d_logits, d_logits.sum(axis=0)]
            for i, (g, at) in enumerate(zip(gradients, (used, slice(None), slice(None)))):
                first[i][at] = 0.9 * first[i][at] + 0.1 * g
                second[i][at] = 0.999 * second[i][at] + 0.001 * g * g
                state[i][at] -= 0.05 * (first[i][at] / (1 - 0.9**step)) / (np.sqrt(second[i][at] / (1 - 0.999**step)) + 1e-8)
    return Model(state[0] @ (state[1][:, 1] - state[1][:, 0]), float(state[2][1] - state[2][0]))


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the documents, by a hash of the id, whose labels are never learnt from."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 5 == 0


def model_from_labels(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from the texts of labelled documents that aren't held out.

    Up to SAMPLE_DOCS documents of each label are taken, by a hash of their ids, none of them over SAMPLE_BYTES
    long. Labels that are null or of unknown documents teach nothing.
    """
    known = labels.where(~held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    small = docs.where(F.octet_length("text") <= SAMPLE_BYTES).select("doc_id")
    usable = known.join(small, "doc_id", "left_semi")
    picked = [usable.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS) for k in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").where(
        F.octet_length("text") <= SAMPLE_BYTES).dropDuplicates(["doc_id"]).orderBy("doc_id")
    rows = sample.select("text", "toxic").collect()  # 2 * SAMPLE_DOCS short texts at most
    return learn([r.text for r in rows], [r.toxic for r in rows])


def column_scores(model: Model, column: pa.Array) -> Iterator[np.ndarray]:
    """Scores of a column of texts, in order, some texts at a time."""
    for texts in text_slices(column, SCORED_CHARACTERS):
        yield model.scores(texts)


def with_toxicity(docs: DataFrame, model: Model, text: str = "text", into: str = "toxicity", keep: bool = True) -> DataFrame:
    """Add the chance (0 to 1) that the text is toxic, replacing a column of that name.

    A null text counts as empty, and one without words gets the model's starting odds. Equal texts score alike.
    With `keep` false the text is left out.
    """
    # BUCKETS numbers; plain values, as workers need no copy of this package to read them.
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.bias))

    def compute(column: pa.Array) -> Iterator[list[np.ndarray]]:
        for scores in column_scores(Model(*shared.value), column):
            yield [scores]

    return with_arrow_columns(docs, text, {into: T.DoubleType()}, compute, keep)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the documents that are likelier clean than toxic, with all their columns."""
    score = "\0toxicity"
    return with_toxicity(docs, model_from_labels(docs, labels), into=score).where(F.col(score) < 0.5).select(*docs.columns)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's toxicity score and the label it suggests; held-out documents' labels weren't learnt from."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    scored = with_toxicity(docs, model_from_labels(docs, read_table(spark, tables_dir, "labels")), keep=False)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
