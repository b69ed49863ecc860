"""Finding passages that repeat over and over within a text, as periodic runs of words.

A run is a longest stretch in which words a period apart are equal. In each run, by the order of words or by the reverse
one, the longest Lyndon word from some position on is as long as the period and stands there twice in a row. The first
phase of Baier's suffix sorting groups positions by exactly these words, so it is run under both orders, and where a
word is followed by itself, comparing the text with itself one period on tells how far the run reaches."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtline.functions.shipping import ship_with_jobs
from courtline.llm.frames import text_slices, with_arrow_columns
from courtline.llm.numbering import Numbered
from courtline.llm.words import mixed

ship_with_jobs(__name__)

#: Words of a run at least, and how many times its period must fit into it.
LEAST_WORDS = 24
LEAST_PERIODS = 3
#: Words in a row that a run must hold twice: each of them stands again one period before or after.
GRAM = LEAST_WORDS // LEAST_PERIODS
#: Characters whose words are looked at together.
CHARACTERS_AT_ONCE = 4 << 20

Run = tuple[int, int, int]  # start, length and period, in words
_RUNS = T.ArrayType(T.StructType([T.StructField(n, T.LongType()) for n in ("start", "length", "period")]))


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """For each position the length of the longest Lyndon word that starts there.

    Phase one of Baier's suffix sorting. Positions are grouped by the Lyndon word known so far, and groups are done
    from the greatest down. Each position of a group hangs its word on the nearest earlier position of a lower group;
    those that got the same number of words form a new group right above their old one.
    """
    count = len(symbols)
    placed = sorted(range(count), key=symbols.__getitem__)  # positions by group; a group is named by its first place
    place, group, size, length = [0] * count, [0] * count, [0] * count, [1] * count
    first = 0
    for at, position in enumerate(placed):
        if symbols[position] != symbols[placed[first]]:
            first = at
        place[position], group[position] = at, first
        size[first] += 1
    before = [-1] * count
    end = count
    while end:
        name = group[placed[end - 1]]
        word = length[placed[name]]
        hung: dict[int, int] = {}
        for position in sorted(placed[name:end]):
            earlier = position - 1
            while earlier >= 0 and group[earlier] >= name:
                earlier = before[earlier]
            before[position] = earlier
            if earlier >= 0:
                hung[earlier] = hung.get(earlier, 0) + 1
        alike: dict[int, list[int]] = {}
        for position, words in hung.items():
            alike.setdefault(words, []).append(position)
        for words in sorted(alike, reverse=True):
            moved: dict[int, int] = {}
            for position in alike[words]:
                old = group[position]
                size[old] -= 1
                here, there = place[position], old + size[old]
                other = placed[there]
                placed[here], placed[there], place[other], place[position] = other, position, here, there
                length[position] += words * word
                moved[old] = moved.get(old, 0) + 1
            for position in alike[words]:
                group[position] += size[group[position]]
            for old, many in moved.items():
                size[old + size[old]] = many
        end = name
    return length


def equal_words(words: np.ndarray, a: int, b: int) -> int:
    """How many words are equal from positions a and b (the later one) on."""
    done, step = 0, 32
    while b + done < len(words):
        other = words[b + done : b + done + step]
        differ = np.flatnonzero(words[a + done : a + done + len(other)] != other)
        if len(differ):
            return done + int(differ[0])
        done, step = done + len(other), 4 * step
    return done


def runs_within(words: np.ndarray, first: int, last: int) -> set[Run]:
    """Runs of `words` that lie from `first` to `last` as a whole, and perhaps others."""
    _, symbols = np.unique(words[first:last], return_inverse=True)
    backwards = words[::-1]
    found = set()
    for order in (symbols, -symbols):
        length = np.array(lyndon_lengths(order.tolist()))
        following = np.arange(len(length)) + length
        inside = np.flatnonzero(following < len(length))
        again = inside[(length[following[inside]] == length[inside]) & (symbols[following[inside]] == symbols[inside])]
        known: dict[int, int] = {}
        for position, period in zip((first + again).tolist(), length[again].tolist()):
            if position + 2 * period <= known.get(period, 0):
                continue  # the same run, some periods on
            end = position + period + equal_words(words, position, position + period)
            start = position - equal_words(backwards, len(words) - position - period, len(words) - position)
            if end - start >= 2 * period:
                known[period] = end
                if end - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                    found.add((start, end - start, period))
    return found


@dataclass
class Words:
    """The words of some texts, as numbers, text by text."""

    numbers: np.ndarray
    counts: np.ndarray

    def repeating_stretches(self) -> Iterator[tuple[int, int, int]]:
        """Stretches (text, first, last) that hold all runs: each GRAM words in a row stand in the text once more."""
        text = np.repeat(np.arange(len(self.counts)), self.counts)
        codes, span = mixed(self.numbers.astype(np.uint64)), 1
        while span < GRAM:
            codes, span = mixed(codes[:-span] * np.uint64(3) + codes[span:]), 2 * span
        codes = codes[text[: len(codes)] == text[len(text) - len(codes) :]] if len(codes) else codes
        grams = np.maximum(self.counts - GRAM + 1, 0)
        owner = np.repeat(np.arange(len(grams)), grams)
        codes = codes ^ mixed(owner.astype(np.uint64) + np.uint64(1))
        order = np.argsort(codes)
        same = codes[order[1:]] == codes[order[:-1]]
        repeated = np.zeros(len(codes), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        places = np.flatnonzero(repeated)
        if len(places):
            cuts = np.flatnonzero((np.diff(places) != 1) | (np.diff(owner[places]) != 0)) + 1
            begin = np.cumsum(grams) - grams
            for a, b in zip(places[np.r_[0, cuts]].tolist(), places[np.r_[cuts - 1, len(places) - 1]].tolist()):
                if b - a + GRAM >= LEAST_WORDS:
                    yield int(owner[a]), int(a - begin[owner[a]]), int(b - begin[owner[a]]) + GRAM


def periodic_runs(texts: list[list[bytes]]) -> list[list[Run]]:
    """Each text's runs by start and period; texts are given as lists of words."""
    numbered = Numbered()
    parts = [np.array(list(map(numbered.__getitem__, words)), np.int64) for words in texts]
    words = Words(np.concatenate([*parts, np.array([], np.int64)]), np.fromiter(map(len, parts), np.int64, len(parts)))
    found: dict[int, set[Run]] = {}
    for text, first, last in words.repeating_stretches():
        found.setdefault(text, set()).update(runs_within(parts[text], first, last))
    return [sorted(found.get(i, ()), key=lambda run: (run[0], run[2])) for i in range(len(texts))]


def first_periods(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words that no run repeats: of each run its first period stays, unless another run has it later on."""
    kept, done = [], 0
    for start, end in sorted((start + period, start + length) for start, length, period in runs):
        kept += words[done:start]
        done = max(done, end)
    return kept + words[done:]


def with_periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Put `runs` (array of start, length and period, in words) and `collapsed` in the place of the text.

    Words end at ASCII white space. A run has LEAST_WORDS words or more and holds its smallest period LEAST_PERIODS
    times; no word beside it continues it. `collapsed` has the words that aren't a run's repetition, one blank between
    them. Null and empty texts have no runs and an empty `collapsed`. Input columns of these names are replaced; all
    other columns and all rows stay, repeated ones too.
    """
    def compute(column: pa.Array) -> Iterator[list[list]]:
        for texts in text_slices(column, CHARACTERS_AT_ONCE):
            words = [t.encode().split() for t in texts]
            runs = periodic_runs(words)
            yield [runs, [b" ".join(first_periods(w, r) if r else w) for w, r in zip(words, runs)]]

    return with_arrow_columns(docs, text, {"runs": _RUNS, "collapsed": T.StringType()}, compute, keep=False)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: its runs' number and digest, the run with most periods, and a digest of the collapsed text."""
    order = lambda r: F.struct((r["length"] / r["period"]).alias("periods"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    found = with_periodic_runs(docs.select("doc_id", "text")).withColumn("best", F.array_max(F.transform("runs", order)))
    length, period = F.col("best.length"), -F.col("best.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
