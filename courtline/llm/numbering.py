"""Numbers for words and other keys that are met again and again, and what was worked out for them."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np

from courtline.functions.shipping import ship_with_jobs

ship_with_jobs(__name__)


class Numbered(dict):
    """Numbers its keys from 0 in the order in which they are first asked for."""

    def __missing__(self, key: str) -> int:
        number = self[key] = len(self)
        return number


class Remembered:
    """Strings together runs of values that belong to keys, and works each key out once.

    `work_out` gets a list of new keys and returns their values, one run after the other, and the runs' lengths. Beyond
    `most` keys all are forgotten, which bounds the memory and changes no result.
    """

    def __init__(self, work_out: Callable[[list], tuple[np.ndarray, np.ndarray]], most: int):
        self.work_out, self.most = work_out, most
        self.forget()

    def forget(self) -> None:
        self.keys, self.values, self.lengths = Numbered(), np.array([], np.uint32), np.array([], np.int64)

    def joined(self, texts: Iterable[list]) -> tuple[np.ndarray, np.ndarray]:
        """The values of all texts, given as lists of keys, one after the other, and how many each text has."""
        if len(self.keys) > self.most:
            self.forget()
        known, number = len(self.keys), self.keys.__getitem__
        picked = [np.array(list(map(number, keys)), np.int32) for keys in texts]
        if len(self.keys) > known:
            values, lengths = self.work_out(list(self.keys)[known:])
            self.values = np.concatenate([self.values, values.astype(np.uint32)])
            self.lengths = np.concatenate([self.lengths, lengths])
        flat = np.concatenate([*picked, np.array([], np.int32)])
        n = self.lengths[flat]
        ends = np.cumsum(n)
        starts = np.cumsum(self.lengths) - self.lengths
        values = self.values[np.repeat(starts[flat] - (ends - n), n) + np.arange(n.sum())]
        text_ends = np.r_[0, ends][np.cumsum(np.fromiter(map(len, picked), np.int64, len(picked)))]
        return values, np.diff(text_ends, prepend=0)
