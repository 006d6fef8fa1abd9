"""Removal of long strings that already occur earlier, with suffix arrays.

Every string of ``length`` bytes belongs to one anchor: the k-gram in it with
the smallest hash.  Equal strings have equal anchors, so documents are cut into
segments, one for each anchor, and only segments with the same anchor can share
a string.  A segment that occurs again as a whole repeats all its strings.
Segments that share an anchor but differ go to a shard, which sorts their
suffixes by the refinement of Larsson and Sadakane, takes common prefixes after
Kasai and finds the strings that occur earlier.  An anchor with too many
different segments for one shard has its strings compared by their digests.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martwright.llm.common import read_back

LENGTH = 100
ANCHOR = 16
#: Bytes of text that one suffix array covers, more or less.
SHARD_BYTES = 4_000_000
#: Segments of one anchor beyond which its strings are dealt out by their hashes.
CROWDED = 20_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_SEGMENT = "anchor long, segment long, doc long, tie int, start int, n int, settled boolean"


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Places of all suffixes of a byte array, in order.

    The first pass sorts by eight bytes.  Each further pass doubles the prefix
    and sorts only groups that are still tied, by the rank of what follows.
    """
    n = len(text)
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = key << np.uint64(8) | padded[i : i + n]
    order = np.argsort(key, kind="stable")
    key = key[order]
    head = np.ones(n, bool)
    head[1:] = key[1:] != key[:-1]
    rank = np.empty(n + 1, np.int64)
    rank[n] = -1
    rank[order] = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    done = 8
    while len(tied := np.flatnonzero(~head | ~np.append(head[1:], True))):
        places = order[tied]
        first, then = rank[places], rank[np.minimum(places + done, n)]
        turn = np.lexsort((then, first))
        places, first, then = places[turn], first[turn], then[turn]
        order[tied] = places
        new = np.ones(len(tied), bool)
        new[1:] = (first[1:] != first[:-1]) | (then[1:] != then[:-1])
        head[tied] = new
        rank[places] = np.maximum.accumulate(np.where(new, tied, 0))
        done *= 2
    return order


def common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """How many bytes, up to ``most``, each suffix shares with the one before it in ``order``.

    Going through the text, the shared length falls by one at most from each
    place to the next.  So every 64th place is compared first, and the places
    between start from what their neighbour leaves them.
    """
    n = len(text)
    before = np.full(n, n)
    before[order[1:]] = order[:-1]
    ends = np.concatenate([text.astype(np.int16), np.full(most + 1, -1, np.int16)])
    other = np.concatenate([text.astype(np.int16), np.full(most + 1, -2, np.int16)])
    shared = np.zeros(n, np.int64)
    step, places = 64, np.arange(0, n, 64)
    while True:
        open_ = places
        while len(open_):
            at = shared[open_]
            open_ = open_[(at < most) & (ends[open_ + at] == other[before[open_] + at])]
            shared[open_] += 1
        if step == 1:
            return shared[order]
        step //= 2
        places = np.arange(step, n, 2 * step)
        shared[places] = np.maximum(0, np.where(before[places] < n, shared[places - step] - step, 0))


def segments(text: bytes, length: int = LENGTH, k: int = ANCHOR) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, first string and number of strings of each segment of a text."""
    data = np.frombuffer(text, np.uint8)
    n = len(data) - length + 1
    if n < 1:
        return np.array([], np.uint64), np.array([], np.int64), np.array([], np.int64)
    h, width, power = data.astype(np.uint64) + np.uint64(1), 1, int(_BASE)
    while width < k:  # k is a power of two
        h = h[:-width] * np.uint64(power) + h[width:]
        width, power = 2 * width, power * power % (1 << 64)
    h ^= h >> np.uint64(31)
    h *= _BASE
    least, width = (h >> np.uint64(32) << np.uint64(32)) | np.arange(len(h), dtype=np.uint64), 1
    while 2 * width <= length - k + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = length - k + 1 - width
    least = np.minimum(least[:n], least[rest : rest + n])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    start = np.flatnonzero(np.diff(at, prepend=-1))
    return h[at[start]], start, np.diff(start, append=n)


def _segment_rows(length: int, k: int):
    """Segments of all texts; those that repeat an earlier one of the same batch are settled at once."""

    def of(batch: pd.DataFrame) -> pd.DataFrame:
        anchors, hashes, starts, counts, sizes = [], [], [], [], []
        for text in batch["text"]:
            text = text.encode()
            a, start, n = segments(text, length, k)
            anchors.append(a)
            starts.append(start)
            counts.append(n)
            sizes.append(len(a))
            hashes.extend([xxhash.xxh3_64_intdigest(text[i:j]) for i, j in zip(start.tolist(), (start + n + length - 1).tolist())])
        rows = pd.DataFrame({
            "anchor": np.concatenate(anchors).view(np.int64), "segment": np.array(hashes, np.uint64).view(np.int64), "doc": np.repeat(batch["doc"].to_numpy(), sizes),
            "tie": np.repeat(batch["tie"].to_numpy(), sizes), "start": np.concatenate(starts).astype(np.int32), "n": np.concatenate(counts).astype(np.int32),
        })
        rows = rows.iloc[np.lexsort([rows[c] for c in ("start", "tie", "doc", "segment", "anchor")])].drop_duplicates(["anchor", "segment", "doc", "tie", "start"])
        rows["settled"] = rows.duplicated(["anchor", "segment"])
        rows["anchor"] = np.where(rows["settled"], rows["doc"] * 1_000_003 + rows["start"], rows["anchor"])
        return rows

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), 2_000):
                yield of(batch.iloc[first : first + 2_000])

    return run


def _shard(length: int):
    """Strings of a shard's segments that occur earlier in it, as ranges of bytes."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["doc", "tie", "start"])
        sizes = rows["text"].map(len).to_numpy()
        text = np.frombuffer(b"".join(rows["text"]), np.uint8)
        row = np.repeat(np.arange(len(rows)), sizes)
        at = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order = suffix_array(text)
        group = np.cumsum(common_prefixes(text, order, length) < length)
        whole = (at + length <= sizes[row])[order]
        order, group = order[whole], group[whole]
        doc, tie, start = rows["doc"].to_numpy()[row[order]], rows["tie"].to_numpy()[row[order]], rows["start"].to_numpy()[row[order]] + at[order]
        turn = np.lexsort((start, tie, doc, group))
        again = np.zeros(len(turn), bool)
        again[1:] = group[turn][1:] == group[turn][:-1]
        places = np.sort(order[turn[again]])
        new = np.ones(len(places), bool)
        new[1:] = (np.diff(places) != 1) | (row[places][1:] != row[places][:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(places)) - 1
        of, begin = row[places[first]], rows["start"].to_numpy()[row[places[first]]] + at[places[first]]
        return pd.DataFrame({"doc": rows["doc"].to_numpy()[of], "tie": rows["tie"].to_numpy()[of], "start": begin, "end": begin + places[last] - places[first] + length})

    return run


def _left(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
    """What is left of each text without its ranges, which may overlap or touch."""
    out = []
    for text, found in zip(texts, ranges):
        data, kept, at, removed, spans = text.encode(), [], 0, 0, 0
        for start, end in [] if found is None else sorted((r["start"], r["end"]) for r in found):
            if start > at or not spans:
                kept.append(data[at:start])
                spans, removed, at = spans + 1, removed + end - start, end
            elif end > at:
                removed, at = removed + end - at, end
        kept.append(data[at:])
        out.append((len(data), removed, spans, b"".join(kept)))
    return pd.DataFrame(out, columns=["n_bytes", "n_removed", "n_spans", "kept"])


def repeated_ranges(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Byte ranges (``start``, ``end``) of texts that are covered by strings which occur earlier.

    ``docs`` has ``doc``, ``tie`` and ``text``; ``doc`` and ``tie`` give the order.
    """
    found = docs.where(F.octet_length("text") >= length).mapInPandas(_segment_rows(length, ANCHOR), _SEGMENT)
    same = Window.partitionBy("anchor")
    place = F.struct("doc", "tie", "start")
    before = lambda value: F.lag(value).over(same.orderBy("segment", "doc", "tie", "start"))
    again = before(F.col("segment")).eqNullSafe(F.col("segment")) & (before(place) != place)
    found = found.select("*", again.alias("again"), (F.min("segment").over(same) != F.max("segment").over(same)).alias("several"))
    found = read_back(found.where("settled or again or several").select("anchor", "doc", "tie", "start", "n", (F.col("settled") | F.col("again")).alias("again")), "segments")
    whole = found.where("again").select("doc", "tie", "start", (F.col("start") + F.col("n") + length - 1).alias("end"))

    differing = found.where("not again")
    total = differing.agg(F.coalesce(F.sum(F.col("n") + length - 1), F.lit(0))).first()[0]
    crowded = differing.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor", F.lit(True).alias("crowded"))
    piece = F.substring(F.col("text").cast("binary"), F.col("start") + 1, F.col("n") + length - 1)
    pieces = differing.join(docs, ["doc", "tie"]).select("anchor", "doc", "tie", "start", piece.alias("text")).join(crowded, "anchor", "left")
    pieces = read_back(pieces, "pieces")
    shards = F.pmod(F.xxhash64("anchor"), F.lit(max(1, total // SHARD_BYTES)))
    sorted_ = pieces.where("crowded is null").groupBy(shards.alias("shard")).applyInPandas(_shard(length), "doc long, tie int, start int, end int")
    return whole.unionByName(sorted_).unionByName(_by_string(pieces.where("crowded"), length))


def _by_string(pieces: DataFrame, length: int) -> DataFrame:
    """The same for anchors that no shard holds: every string meets its equals by its digest."""
    strings = F.transform(F.sequence(F.lit(0), F.octet_length("text") - length), lambda i: F.struct((F.col("start") + i).alias("start"), F.unhex(F.md5(F.substring(F.col("text"), i + 1, F.lit(length)))).alias("string")))
    each = pieces.select("doc", "tie", F.inline(strings))
    first = each.groupBy("string").agg(F.min(F.struct("doc", "tie", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return each.join(first, "string").where(F.struct("doc", "tie", "start") != F.col("first")).select("doc", "tie", "start", (F.col("start") + length).alias("end"))


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte that a string of ``length`` bytes covers which starts earlier too.

    Earlier means in a document with smaller ``doc_id`` or further up in the
    same one.  Strings are judged on the texts as given.  Returns ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` and the binary rest ``kept``.  A null
    text counts as empty, a null id comes first, different texts with one id
    are ordered by a hash, and rows that repeat id and text count as one
    document, so that one copy of everything stays.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("doc"), F.hash(text).alias("tie"), text.alias("text"), "doc_id")
    ranges = repeated_ranges(texts.select("doc", "tie", "text"), length).groupBy("doc", "tie").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))
    left = F.pandas_udf(_left, "n_bytes long, n_removed long, n_spans long, kept binary")
    return texts.join(ranges, ["doc", "tie"], "left").select("doc_id", left(F.col("text"), F.col("ranges")).alias("left")).select("doc_id", "left.*")
