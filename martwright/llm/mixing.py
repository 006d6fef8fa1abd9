"""Mixing sources to target weights by a hypergeometric splitting tree.

Every source gets a target number of words.  Its documents are put in a random
order given by a hash, cut into blocks, and read through as often as the
target asks, so that a source's share is an exact quota of blocks.  A tree
splits the quotas over the output shards: each node draws how many blocks of
every source go left from the multivariate hypergeometric distribution, as if
all blocks had been shuffled together.  The leaves then own disjoint runs of
each source's blocks and shuffle them locally.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martwright.llm.common import let, read_back, saved, unused_name, words

WEIGHTS = (5, 2, 1)
#: A source is read through this often at most.
MOST_PASSES = 3
BLOCK_WORDS = 100_000
#: Words of the mix that one output shard gets, more or less.
SHARD_WORDS = 10_000_000
#: Plans of more sources than this are joined by a shuffle.
BROADCAST_SOURCES = 10_000

_PLAN = "source string, source_size long, target double, passes int, cut long, blocks long, starts array<long>"


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS, most: float = MOST_PASSES) -> dict[str | None, float]:
    """Share the total size among the sources by weight.

    Weights repeat over the sources in code-point order, null last.  A target
    stops at ``most`` times its source's size, and the excess is shared again
    by weight until no target is above that.
    """
    order = sorted((s for s in sizes if s is not None)) + [s for s in sizes if s is None]
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target: dict[str | None, float] = {}
    left, open_sources = float(sum(sizes.values())), order
    while open_sources:
        whole = sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if left * weight[s] / whole > most * sizes[s]]
        if not full:
            return target | {s: left * weight[s] / whole for s in open_sources}
        target |= {s: float(most * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        open_sources = [s for s in open_sources if s not in target]
    return target


def split_quotas(quotas: np.ndarray, n_shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of every source for every shard, rows being shards."""
    if n_shards == 1:
        return quotas[None, :]
    left = n_shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // n_shards, method="marginals")
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, n_shards - left, rng)])


def _place(seed: int) -> Column:
    """A document's place in its source's random order, from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def _block(place: Column, blocks: Column) -> Column:
    return F.floor(F.shiftright(place, 43) * blocks / F.lit(1 << 20)).cast("long")


def _count_up_to(ordered: Column, value: Column, length: int) -> Column:
    """How many of the ``length`` ascending numbers are at most ``value``, by halving steps."""
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(length.bit_length()))]).cast("array<int>")
    further = lambda n, step: F.when((n + step <= length) & (F.try_element_at(ordered, n + step) <= value), n + step).otherwise(n)
    return F.aggregate(steps, F.lit(0), further)


@dataclass(frozen=True)
class Mix:
    """One row for each source: its size, target, passes and shard quotas."""

    plan: DataFrame
    n_sources: int
    n_shards: int
    seed: int


def sized_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and ``place`` of each document."""
    return docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size"), _place(seed).alias("place"))


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, n_shards: int | None = None, block_words: int = BLOCK_WORDS, seed: int = 0) -> Mix:
    """Decide how often each source is read, where its last pass ends and which shard gets which blocks.

    ``sized`` comes from :func:`sized_documents` and should be saved.  The
    driver handles one row for each source.  The last pass ends at the document
    whose middle is nearest to the target, found through sums over 4,096 ranges
    of places and then over the documents of one range.
    """
    spark = sized.sparkSession
    ranges = saved(sized.groupBy("source", F.shiftright("place", 51).alias("range")).agg(F.sum("size").alias("size")))
    sizes = {r["source"]: r["size"] for r in ranges.groupBy("source").agg(F.sum("size").alias("size")).toLocalIterator()}
    target = targets(sizes, weights)
    n_shards = n_shards or max(16, int(sum(target.values()) // SHARD_WORDS))
    passes = {s: int(target[s] // sizes[s]) if sizes[s] else 0 for s in sizes}
    rest = spark.createDataFrame([(s, float(target[s] - passes[s] * sizes[s])) for s in sizes], "of string, rest double")
    rest = F.broadcast(rest) if len(sizes) <= BROADCAST_SOURCES else rest
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        ranges.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(rest, F.col("source").eqNullSafe(F.col("of")))
        .where("before < rest and rest <= before + size")
        .select("of", F.col("range").alias("in_range"), "before", "rest")
    )
    within = Window.partitionBy("of").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (
        sized.join(F.broadcast(last) if len(sizes) <= BROADCAST_SOURCES else last, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("place", 51) == F.col("in_range")))
        .groupBy("of", "place", "in_range", "before", "rest")
        .agg(F.sum("size").alias("size"))
        .withColumn("middle", F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0)) + F.col("size") / 2)
        .groupBy("of", "in_range")
        .agg(F.max(F.when(F.col("middle") <= F.col("rest"), F.col("place"))).alias("cut"))
    )
    cut = {r["of"]: r["cut"] if r["cut"] is not None else (r["in_range"] << 51) - 1 for r in cuts.toLocalIterator()}
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    blocks = {s: min(1 << 20, max(1, -(-sizes[s] // block_words))) for s in order}
    used = [passes[s] * blocks[s] + (((cut[s] >> 43) * blocks[s] >> 20) + 1 if cut.get(s, -1) >= 0 else 0) for s in order]
    shares = split_quotas(np.array(used, dtype=np.int64), n_shards, np.random.default_rng(seed)) if order else np.zeros((n_shards, 0), dtype=np.int64)
    starts = np.cumsum(shares, axis=0)[:-1]
    rows = [(s, int(sizes[s]), target[s], passes[s], cut.get(s, -1), blocks[s], [int(x) for x in starts[:, i]]) for i, s in enumerate(order)]
    return Mix(spark.createDataFrame(rows, _PLAN), len(rows), n_shards, seed)


def draw(docs: DataFrame, mix: Mix, place: str | None = None) -> DataFrame:
    """Add the source's plan and ``copies``: the shard of every copy of the document in the mix."""
    at = F.col(place) if place else _place(mix.seed)
    plan = mix.plan.select(F.struct(*mix.plan.columns).alias(unused_name(docs, "mix")))
    name = plan.columns[0]
    p = F.col(name)
    joined = docs.join(F.broadcast(plan) if mix.n_sources <= BROADCAST_SOURCES else plan, F.col("source").eqNullSafe(p["source"]), "left")
    n = p["passes"] + F.when(at <= p["cut"], 1).otherwise(0)
    shard = lambda block: _count_up_to(p["starts"], block, mix.n_shards - 1)
    shards = lambda block: F.transform(F.sequence(F.lit(0), n - 1), lambda i: let(i * p["blocks"] + block, shard))
    copies = F.when(n > 0, let(_block(at, p["blocks"]), shards)).otherwise(F.array().cast("array<int>"))
    return joined.withColumn(unused_name(joined, "copies"), copies)


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, n_shards: int | None = None, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, shuffled, with the columns of ``docs``.

    Each shard is one run of rows in random order.  A null text has no words;
    a source without words is left out.  Repeated rows are drawn alike, and an
    empty table gives an empty mix.
    """
    return deal(docs, plan_mix(saved(sized_documents(docs, seed)), weights, n_shards, seed=seed))


def deal(docs: DataFrame, mix: Mix) -> DataFrame:
    """Every copy that ``mix`` takes of the documents, moved to its shard and shuffled there."""
    drawn = draw(docs, mix)
    copies = drawn.columns[-1]
    shard, turn = unused_name(drawn, "shard"), unused_name(drawn, "turn")
    dealt = drawn.select(*[drawn[c] for c in docs.columns], F.posexplode(copies).alias(turn, shard))
    return dealt.repartition(mix.n_shards, shard).sortWithinPartitions(shard, F.xxhash64(F.lit(mix.seed + 1), turn, "doc_id"), "doc_id").drop(shard, turn)


def words_taken(docs: DataFrame) -> DataFrame:
    """Write the mix of ``docs``, read it back and count the words it took of each document.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (the source's) and
    ``taken``.  Repeated rows are drawn alike and share what was taken evenly.
    """
    sized = saved(sized_documents(docs))
    mix = plan_mix(sized)
    written = read_back(deal(docs.select("doc_id", "source", "text"), mix), "mix")
    taken = sized_documents(written, mix.seed).groupBy(F.col("source").alias("from"), F.col("place").alias("at")).agg(F.sum("size").alias("taken"))
    rows = sized.groupBy("doc_id", "source", "size", "place").agg(F.count(F.lit(1)).alias("rows"))
    plan = mix.plan.select(F.col("source").alias("of"), "source_size", "target")
    plan = F.broadcast(plan) if mix.n_sources <= BROADCAST_SOURCES else plan
    found = rows.join(taken, (F.col("place") == F.col("at")) & F.col("source").eqNullSafe(F.col("from")), "left").join(plan, F.col("source").eqNullSafe(F.col("of")))
    each = F.coalesce((F.col("taken") / F.col("rows")).cast("long"), F.lit(0).cast("long"))
    return found.select("doc_id", "size", "source_size", "target", each.alias("taken"), F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).drop("col")
