"""Benchmark passages in documents, found by greedy string tiling.

A document and a benchmark item are compared only where they share seeds of
five words.  Tiling then marks the longest match that overlaps no earlier one,
again and again, with substring hashes by Karp and Rabin, down to five words.
The tiles may lie in any order, so a passage whose sentences were moved around
is covered like an exact copy.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.common import saved, unused_name

SEED_WORDS = 5
MIN_COVERAGE = 0.8
#: Most seeds of benchmark items, of 24 bytes each, that are broadcast; more are joined by a shuffle.
BROADCAST_SEEDS = 2_000_000
#: The same for pairs of a text and an item.
BROADCAST_PAIRS = 1_000_000

_WORD = re.compile(r"\w+")
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _hashes(ids: np.ndarray, length: int) -> np.ndarray:
    """Karp-Rabin hashes of all windows of ``length`` ids."""
    if len(ids) < length:
        return np.array([], dtype=np.uint64)
    h = np.zeros(len(ids) - length + 1, dtype=np.uint64)
    for i in range(length):
        h = h * _BASE + ids[i : i + len(h)]
    return h


def tiles(item: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (item position, text position, length) of each tile.

    Id 0 in ``text`` stands for a word that the item lacks.  The search length
    starts at the item's and is halved down to ``least``; a match is extended as
    far as it goes, and longer matches are marked first.
    """
    item_free, text_free = np.ones(len(item), bool), text != 0
    found: list[tuple[int, int, int]] = []
    length = len(item)
    while length >= least:
        places = defaultdict(list)
        open_text = np.flatnonzero(np.convolve(text_free, np.ones(length, int), "valid") == length) if len(text) >= length else []
        text_hashes = _hashes(text, length)
        for t in open_text:
            places[text_hashes[t]].append(t)
        matches = []
        item_hashes = _hashes(item, length)
        for p in np.flatnonzero(np.convolve(item_free, np.ones(length, int), "valid") == length) if places else []:
            for t in places.get(item_hashes[p], ()):
                n = min(len(item) - p, len(text) - t)
                same = (item[p : p + n] == text[t : t + n]) & item_free[p : p + n] & text_free[t : t + n]
                n = n if same.all() else int(np.argmin(same))
                if n >= length:
                    matches.append((-n, int(p), int(t)))
        for n, p, t in sorted(matches):
            if item_free[p : p - n].all() and text_free[t : t - n].all():
                item_free[p : p - n] = text_free[t : t - n] = False
                found.append((p, t, -n))
        again = any(item_free[p : p + length].all() and text_free[t : t + length].all() for _, p, t in matches)
        length = length if again else length - 1 if length <= 2 * least or length == least else max(least, length // 2)
    return found


class Benchmark:
    """The seeds of some benchmark items."""

    def __init__(self, items: list[tuple[int, str]]):
        self.vocabulary: dict[str, int] = {}
        self.items = []
        seeds = defaultdict(list)
        for item_id, text in items:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in _WORD.findall(text.lower())], dtype=np.uint64)
            least = min(SEED_WORDS, len(ids))
            if least:
                for at, h in enumerate(_hashes(ids, least).tolist()):
                    seeds[least, h].append((len(self.items), at))
                self.items.append((item_id, ids))
        self.seeds = {n: {h: places for (m, h), places in seeds.items() if m == n} for n in {n for n, _ in seeds}}
        self.sorted = {n: np.sort(np.array(list(found), dtype=np.uint64)) for n, found in self.seeds.items()}

    def matches(self, text: str | None, min_coverage: float) -> list[tuple[int, float, int, int]]:
        known = self.vocabulary.get
        ids = np.array([known(w, 0) for w in _WORD.findall((text or "").lower())], dtype=np.uint64)
        covered: dict[int, np.ndarray] = {}
        near: dict[int, np.ndarray] = {}
        for n, seeds in self.seeds.items():
            hashes = _hashes(ids, n)
            at = np.flatnonzero(self._all_known(ids, n))
            order = self.sorted[n]
            at = at[order[np.minimum(np.searchsorted(order, hashes[at]), len(order) - 1)] == hashes[at]]
            for t in at.tolist():
                for i, p in seeds[int(hashes[t])]:
                    if i not in covered:
                        covered[i], near[i] = np.zeros(len(self.items[i][1]), bool), np.zeros(len(ids), bool)
                    covered[i][p : p + n] = near[i][t : t + n] = True
        found = []
        for i, c in covered.items():
            if c.mean() >= min_coverage:  # tiles consist of seeds, so they cover no more than these
                item_id, item = self.items[i]
                at = np.flatnonzero(near[i] | np.roll(near[i], 1))
                marked = tiles(item, np.where(near[i], ids, 0)[at], min(SEED_WORDS, len(item)))
                coverage = sum(n for _, _, n in marked) / len(item)
                if coverage >= min_coverage:
                    found.append((item_id, coverage, len(marked), int(at[min(t for _, t, _ in marked)])))
        return found

    @staticmethod
    def _all_known(ids: np.ndarray, n: int) -> np.ndarray:
        known = np.ones(max(0, len(ids) - n + 1), bool)
        for i in range(n):
            known &= ids[i : i + len(known)] != 0
        return known


def _word_count(text: Column) -> Column:
    @F.pandas_udf("int")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([len(_WORD.findall(t.lower())) for t in texts], dtype="int32")

    return run(text)


def _seeds(text: Column, length: int) -> Column:
    """Hashes of all runs of ``length`` words of a text, in order."""

    def hashes(t: str | None) -> np.ndarray:
        ids = np.fromiter((zlib.crc32(w[0].encode("utf-8", "replace")) for w in _WORD.finditer((t or "").lower())), dtype=np.uint64)
        return _hashes(ids, length).view(np.int64)

    @F.pandas_udf("array<long>")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(hashes)

    return run(text)


def _small(df: DataFrame, most: int) -> DataFrame:
    """Broadcast a saved table of at most ``most`` rows; leave a larger one to a shuffled join."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


def _text_key() -> Column:
    """Equal texts have the same matches."""
    return F.struct(F.xxhash64("text").alias("a"), F.hash("text").alias("b"))


def _candidates(docs: DataFrame, items: DataFrame, min_coverage: float) -> DataFrame:
    """``key`` of a text and ``item`` of those that share enough seeds: tiles consist of seeds, so they cover no more."""
    spark = docs.sparkSession
    found = spark.createDataFrame([], "key struct<a: long, b: int>, item long")
    for length in sorted(r["least"] for r in items.select("least").distinct().collect()):
        of_items = items.where(F.col("least") == length).select("item", F.posexplode(_seeds(F.col("text"), length)).alias("at", "seed"))
        of_docs = docs.select(_text_key().alias("key"), F.explode(_seeds(F.col("text"), length)).alias("seed"))
        shared = of_docs.join(_small(saved(of_items), BROADCAST_SEEDS), "seed").groupBy("key", "item").agg(F.collect_set("at").alias("at"))
        words = F.size(F.array_distinct(F.flatten(F.transform("at", lambda p: F.sequence(p, p + length - 1)))))
        enough = shared.select("key", "item", words.alias("covered")).join(_small(items.select("item", "n_words"), BROADCAST_PAIRS), "item")
        found = found.unionByName(enough.where(F.col("covered") >= F.col("n_words") * min_coverage).select("key", "item"))
    return saved(found)


def _tiled(text: Column, item: Column, min_coverage: float) -> Column:
    @F.pandas_udf("coverage double, tiles int, first_word int")
    def run(texts: pd.Series, items: pd.Series) -> pd.DataFrame:
        found = [next(iter(Benchmark([(0, i)]).matches(t, min_coverage)), (0, None, None, None))[1:] for t, i in zip(texts, items)]
        return pd.DataFrame(found, columns=["coverage", "tiles", "first_word"]).astype({"coverage": "float64", "tiles": "Int32", "first_word": "Int32"})

    return run(text, item)


def _matches(docs: DataFrame, benchmark: DataFrame, min_coverage: float) -> DataFrame:
    """``key``, ``doc_id`` and match of each document and item that tiles cover far enough."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    n_words = _word_count(F.col("text"))
    items = items.select("item_id", "text", n_words.alias("n_words")).where("n_words > 0")
    items = saved(items.select("*", F.least("n_words", F.lit(SEED_WORDS)).alias("least"), F.xxhash64("item_id", "text").alias("item")))
    pairs = _small(_candidates(docs, items, min_coverage), BROADCAST_PAIRS)
    texts = docs.select("doc_id", "text", _text_key().alias("key")).join(pairs, "key")
    both = texts.join(items.select("item", "item_id", F.col("text").alias("item_text")), "item")
    tiled = both.select("key", "doc_id", "item_id", _tiled(F.col("text"), F.col("item_text"), min_coverage).alias("match"))
    return tiled.where("match.coverage is not null").select("key", "doc_id", "item_id", "match.*")


def contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row for each document and benchmark item that it contains.

    Each has ``doc_id``, ``item_id``, the share of the item's words that tiles
    cover, the number of tiles and the document's word where the first begins.
    Words are compared in lower case without punctuation.  Items with fewer than
    five words must occur whole; null and empty texts and items match nothing.
    Repeated documents have a row each, repeated items one.  Seeds of documents
    and items meet in a join, and only the pairs that it finds are tiled.
    """
    return _matches(docs, benchmark, min_coverage).drop("key")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    found = saved(_matches(docs, benchmark, min_coverage).select(F.col("key").alias(unused_name(docs, "key"))).distinct())
    return docs.join(_small(found, BROADCAST_PAIRS), _text_key() == found[found.columns[0]], "left_anti")
