"""SimHash near-duplicates, with candidates pruned by the pigeonring principle.

The 64 bits of a fingerprint form a ring of equal segments.  If two
fingerprints differ in at most d bits, then from some segment on every chain
of l consecutive segments differs in at most l * d / m bits, m being the number
of segments.  Fingerprints therefore meet only where the start of such a chain
agrees, and a pair is dropped at the first chain that is over its budget,
before the full distance is taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain as chained

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.common import saved, unused_name
from martwright.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEGMENTS = 8
#: Fingerprints of one key that a task compares at a time; more are split into pairs of pieces.
PIECE = 20_000
#: Runs up to this length are compared pair by pair, longer ones leave a spanning forest.
SHORT_RUN = 32


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, 0 without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(shingle_words)))) if len(found) >= shingle_words else [b" ".join(found)]
    hashes = np.array([xxhash.xxh64_intdigest(s, 42) for s in shingles], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first : first + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64))

    return run(text)


class Ring:
    """The chains of a ring of segments and how many bits each may differ in."""

    def __init__(self, max_bits: int = MAX_BITS, segments: int = SEGMENTS):
        edges = [64 * i // segments for i in range(segments + 1)]
        masks = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(segments)]
        budget = [length * max_bits // segments for length in range(segments + 1)]
        equal = max(length for length in range(segments + 1) if budget[length] == 0)
        nearly = max(length for length in range(segments + 1) if budget[length] <= 1)
        self.keys: list[int] = []
        checks = []
        for start in range(segments):
            turn = [masks[(start + i) % segments] for i in range(segments)]
            for spared in range(equal, nearly) if nearly > equal else [segments]:
                self.keys.append(sum(turn[i] for i in range(nearly) if i != spared))
                checks.append([sum(turn[:length]) for length in range(equal + 1, segments + 1)])
        self.checks = np.array(checks, dtype=np.uint64).reshape(len(self.keys), -1)
        self.budgets = budget[equal + 1 :] if equal < segments else []

    def near(self, differing: np.ndarray, key: np.ndarray) -> np.ndarray:
        """Which pairs keep within every budget; ``differing`` holds their differing bits."""
        left = np.arange(len(differing))
        for i, most in enumerate(self.budgets):
            left = left[np.bitwise_count(differing[left] & self.checks[key[left], i]) <= most]
        return left


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _forest(prints: np.ndarray, key: int, ring: Ring) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is connected among ``prints``."""
    left, reached = prints, []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        one = reached.pop()
        near = ring.near(left ^ one, np.full(len(left), key))
        if len(near):
            yield np.full(len(near), one), left[near]
            reached.extend(left[near])
            left = np.delete(left, near)


def _links(ring: Ring):
    def of(rows: pd.DataFrame) -> pd.DataFrame:
        prints, keys = rows["print"].to_numpy(np.int64).view(np.uint64), rows["key"].to_numpy()
        run = _runs(rows)
        size = np.bincount(run, minlength=1)[run] if len(run) else run
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for step in range(1, SHORT_RUN):
            i = np.flatnonzero((run[step:] == run[:-step]) & (size[step:] <= SHORT_RUN))
            if not len(i):
                break
            i = i[ring.near(prints[i] ^ prints[i + step], keys[i])]
            found.append((prints[i], prints[i + step]))
        starts = np.flatnonzero(np.diff(run, prepend=-1))
        for first in starts[size[starts] > SHORT_RUN]:
            found.extend(_forest(prints[first : first + size[first]], keys[first], ring))
        a, b = (np.concatenate(x) if found else np.array([], np.uint64) for x in (zip(*found) if found else ([], [])))
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in chained(batches, [None]):
            rows = batch if rest is None else rest if batch is None else pd.concat([rest, batch], ignore_index=True)
            if rows is None or rows.empty:
                continue
            whole = len(rows) if batch is None else int(np.searchsorted(_runs(rows), _runs(rows)[-1]))
            if whole:
                yield of(rows.iloc[:whole])
            rest = rows.iloc[whole:]

    return run


def _runs(rows: pd.DataFrame) -> np.ndarray:
    """Numbers from 0 for the runs of rows that share a key, its bits and a pair of pieces."""
    new = np.zeros(len(rows), dtype=bool)
    for c in ("key", "bits", "one", "other"):
        values = rows[c].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.cumsum(new)


def near_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, segments: int = SEGMENTS, piece: int = PIECE) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct fingerprints ``print`` with at most ``max_bits`` differing bits.

    Where many fingerprints share a key, the links form a spanning forest
    instead of all pairs, so components are whole but pairs within them are not
    all listed.  A key with more than ``piece`` fingerprints is cut into pieces
    and every pair of pieces is compared by a task of its own.
    """
    ring = Ring(max_bits, segments)
    keyed = prints.select("print", F.inline(F.array(*[F.struct(F.lit(i).alias("key"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("bits")) for i, m in enumerate(ring.keys)])))
    crowded = keyed.groupBy("key", "bits").count().where(F.col("count") > piece)
    pieces = F.coalesce(F.ceil(F.col("count") / piece), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("print"), "pieces").cast("int")
    dealt = (
        keyed.join(crowded, ["key", "bits"], "left")
        .select("key", "bits", "print", pieces.alias("pieces"))
        .select("key", "bits", "print", F.inline(F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda i: F.struct(F.least(i, own).alias("one"), F.greatest(i, own).alias("other")))))
    )
    at = ["key", "bits", "one", "other"]
    return dealt.repartition(*at).sortWithinPartitions(*at, "print").mapInPandas(_links(ring), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``print`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints with at most ``max_bits`` differing bits.  Null and blank texts
    have fingerprint 0 and link like any other.  Null ids count as no id, rows
    that repeat stay, and an empty table gives an empty result.
    """
    printed = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")))
    first = saved(printed.groupBy("print").agg(F.min("doc_id").alias("first")))
    found = connected_components(near_fingerprints(first.select("print"), max_bits))
    classes = first.join(found.withColumnRenamed("node", "print"), "print", "left").select("print", "first", F.coalesce("component", "print").alias("component"))
    classes = saved(classes)
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    return printed.join(classes.join(smallest, "component").select("print", "component_id"), "print").select("doc_id", "print", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with the document of smallest id from every component of near-duplicates.

    Of rows that repeat an id one stays.  Rows with a null id stay, since
    nothing tells them apart.
    """
    from pyspark.sql.window import Window

    found = near_duplicates(docs, shingle_words, max_bits)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    turn = unused_name(docs, "turn")
    named = docs.join(first, docs["doc_id"] == first["_first"], "left_semi")
    named = named.withColumn(turn, F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))).where(F.col(turn) == 1).drop(turn)
    return named.unionByName(docs.where("doc_id is null"))
