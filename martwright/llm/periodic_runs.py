"""Stretches of a text that repeat a few words over and over.

A run is a stretch of words with a smallest period q (words q apart are the
same) that cannot be made longer.  ``SquareCatcher`` finds runs while words are
appended.  Every completed block whose length b is a power of two gets a
catcher, which waits for the block's words to come again b to 2b words later.
Two equal blocks hold a square; comparing the words before and after both
merges it into its run, which then grows with the text.

A run of three periods or more holds, in its first part, a whole block of the
level that watches its period, so none is missed.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words and repeats its period this often.
LEAST_WORDS = 24
LEAST_REPEATS = 3
#: Length of the smallest blocks, which also watch all shorter periods.
FIRST_BLOCK = 8

_FOUND = "runs array<struct<start: long, length: long, period: long>>, top struct<start: long, length: long, period: long>, collapsed string"


class Growing:
    """An array that rows are appended to in amortised constant time."""

    def __init__(self, dtype: type):
        self.data, self.n = np.empty(64, dtype), 0

    def extend(self, rows: np.ndarray) -> None:
        if self.n + len(rows) > len(self.data):
            self.data = np.concatenate([self.data[: self.n], np.empty(self.n + 2 * len(rows), self.data.dtype)])
        self.data[self.n : self.n + len(rows)] = rows
        self.n += len(rows)

    @property
    def rows(self) -> np.ndarray:
        return self.data[: self.n]


def inside(first: np.ndarray, end: np.ndarray, known: list[tuple[int, int]]) -> np.ndarray:
    """Which of the stretches lie in one of the ``known`` ones."""
    if not known:
        return np.zeros(len(first), bool)
    starts, ends = np.array(sorted(known)).T
    at = np.searchsorted(starts, first, "right") - 1
    return (at >= 0) & (np.maximum.accumulate(ends)[at] >= end)


class SquareCatcher:
    """Finds the runs of a growing sequence of integers."""

    def __init__(self, least_words: int = LEAST_WORDS, least_repeats: int = LEAST_REPEATS):
        if least_words < LEAST_WORDS or least_repeats < LEAST_REPEATS:
            raise ValueError(f"runs have at least {LEAST_WORDS} words and {LEAST_REPEATS} repeats")
        self.least_words, self.least_repeats = least_words, least_repeats
        self.words = Growing(np.int64)
        #: Fingerprints of all windows of 1, 2, 4, ... words.
        self.prints = [Growing(np.uint64)]
        #: Windows of each level that its catchers have compared.
        self.compared: dict[int, int] = {}
        #: (start, end, period) of all repetitions found so far, short ones included.
        self.found: list[tuple[int, int, int]] = []

    def append(self, words: np.ndarray) -> None:
        """Add words and advance every open comparison."""
        before = self.words.n
        self.words.extend(np.asarray(words, dtype=np.int64))
        self.prints[0].extend(self.words.rows[before:].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        self.found = [(s, e + self._agree(e - q, e, 1), q) if e == before else (s, e, q) for s, e, q in self.found]
        level, block = 0, 1
        while self.words.n >= max(self.least_words, 3 * block):
            if block >= FIRST_BLOCK:
                self._catch(level, block)
            level, block = level + 1, 2 * block
            self._double(level, block)

    def _double(self, level: int, block: int) -> None:
        """Fingerprints of the windows of ``block`` words that are complete now."""
        if level == len(self.prints):
            self.prints.append(Growing(np.uint64))
        half, mine = self.prints[level - 1].rows, self.prints[level]
        later = half[mine.n + block // 2 :]
        if len(later):
            mine.extend(half[mine.n : mine.n + len(later)] * np.uint64(0xC2B2AE3D27D4EB4F) + (later ^ later >> np.uint64(29)))

    def _agree(self, i: int, j: int, step: int) -> int:
        """How many words from ``i`` and ``j`` on are the same, forwards or backwards."""
        words, same, part = self.words.rows, 0, 32
        most = len(words) - j if step > 0 else i + 1
        while same < most:
            part = min(2 * part, most - same)
            if step > 0:
                equal = words[i + same : i + same + part] == words[j + same : j + same + part]
            else:
                equal = (words[i - same - part + 1 : i - same + 1] == words[j - same - part + 1 : j - same + 1])[::-1]
            if not equal.all():
                return same + int(equal.argmin())
            same += part
        return same

    def _catch(self, level: int, block: int) -> None:
        """Compare the windows completed since the last time with the blocks that wait for them."""
        prints = self.prints[level].rows
        at = np.arange(self.compared.get(level, 0), len(prints))
        self.compared[level] = len(prints)
        starts = [at // block * block - block] + ([at // block * block] if block == FIRST_BLOCK else [])
        hits = [(s[k], at[k]) for s in starts if len(k := np.flatnonzero((s >= 0) & (s < at) & (prints[np.maximum(s, 0)] == prints[at])))]
        if not hits:
            return
        first, second = (np.concatenate(x) for x in zip(*hits))
        end = second + block
        # A square inside a repetition of a shorter period has a part of that period as its own.
        new = ~inside(first, end, [(s, e) for s, e, q in self.found if q < block])
        first, end = first[new], end[new]
        order = np.lexsort((first, end - first))
        first, period = first[order], (end - first)[order] - block
        known = defaultdict(list)
        for s, e, q in self.found:
            known[q].append((s, e))
        edges = [0, *(np.flatnonzero(np.diff(period)) + 1).tolist(), len(first)]
        for i, j in zip(edges, edges[1:]):
            if i < j:
                q, firsts = int(period[i]), first[i:j]
                near = known[q] if block > FIRST_BLOCK else [(s, e) for s, e, p in self.found if p == q or p < q and p <= block]
                self._merge(q, firsts[~inside(firsts, firsts + q + block, near)], block)

    def _merge(self, q: int, firsts: np.ndarray, block: int) -> None:
        """Turn squares of period ``q``, from blocks at ``firsts``, into repetitions."""
        i = 0
        while i < len(firsts):
            p = int(firsts[i])
            end = p + q + self._agree(p, p + q, 1)
            if end >= p + q + block:  # else two different blocks share a fingerprint
                self.found.append((p - self._agree(p - 1, p + q - 1, -1), end, q))
            i = int(np.searchsorted(firsts, max(p, end - q - block), "right"))

    def runs(self) -> list[tuple[int, int, int]]:
        """``(start, length, period)`` of every run so far, by start, then period."""
        least: dict[tuple[int, int], int] = {}
        for s, e, q in self.found:
            if e - s >= max(self.least_words, self.least_repeats * q):
                least[s, e] = min(q, least.get((s, e), q))
        return sorted((s, e - s, q) for (s, e), q in least.items())


def runs_of(words: list) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of the runs in a list of words."""
    if len(words) < LEAST_WORDS:
        return []
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    catcher = SquareCatcher()
    catcher.append(np.fromiter(map(number.__getitem__, words), np.int64, len(words)))
    return catcher.runs()


def collapsed(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run repeats after its first period."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


def _most_repeated(runs: list[tuple[int, int, int]]) -> tuple[int, int, int] | None:
    top = None
    for run in runs:  # by start, then period, so that ties keep the first
        if top is None or run[1] * top[2] > top[1] * run[2]:
            top = run
    return top


def repetitions(text: Column) -> Column:
    """What a text repeats: ``runs``, the ``top`` run and the ``collapsed`` text.

    Words are separated by ASCII white space.  The top run has the greatest
    length in periods (ties: the first, then the shorter period); the collapsed
    text keeps each run's first period and joins the words by single spaces.
    """

    @F.pandas_udf(_FOUND)
    def run(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = (text or "").encode().split()
            found = runs_of(words)
            rows.append((found, _most_repeated(found), b" ".join(collapsed(words, found)).decode()))
        return pd.DataFrame(rows, columns=["runs", "top", "collapsed"], dtype=object)

    return run(text)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``runs``, ``top`` and ``collapsed`` of every document.

    Null, empty and short texts have no run, a null ``top`` and keep their
    words; repeated rows give a row each, further columns are not read, and an
    empty table gives none.
    """
    return docs.select("doc_id", repetitions(F.col("text")).alias("r")).select("doc_id", "r.*")


def run_digests(found: DataFrame) -> DataFrame:
    """Counts, the top run and digests of what ``repeated_stretches`` returns."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.*",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
