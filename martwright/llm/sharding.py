"""Byte-balanced shards by Karmarkar-Karp differencing.

Documents with equal texts form an indivisible group.  Differencing starts
from partial partitions that hold one group each and repeatedly combines the
two with the largest spread in opposite order, so that large sums meet small
ones.  Tasks difference buckets of groups, and the partial partitions that
they leave are combined by the same rule; the driver sees one row of sums for
each bucket, never the groups.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martwright.llm.common import numbered_within, saved

#: Groups that one task differences at a time.
GROUPS_PER_BUCKET = 20_000


def difference(partials: list[list[int]]) -> list[list[int]]:
    """Combine partial partitions by largest differencing.

    Every partial holds one sum for each of the k parts.  Returns, for every
    partial, the part of the whole that each of its sums went to.
    """
    if not partials:
        return []
    k = len(partials[0])
    heap = []
    for i, sums in enumerate(partials):
        order = sorted(range(k), key=lambda j: -sums[j])
        heap.append((sums[order[-1]] - sums[order[0]], i, [sums[j] for j in order], [i * k + j for j in order]))
    parent = [-1] * (len(partials) * k)
    heapq.heapify(heap)
    serial = len(partials)
    while len(heap) > 1:
        _, _, a, a_nodes = heapq.heappop(heap)
        _, _, b, b_nodes = heapq.heappop(heap)
        joined = sorted(((a[j] + b[k - 1 - j], j) for j in range(k)), key=lambda x: (-x[0], x[1]))
        first = len(parent)
        for place, (_, j) in enumerate(joined):
            parent[a_nodes[j]] = parent[b_nodes[k - 1 - j]] = first + place
        parent.extend([-1] * k)
        sums = [s for s, _ in joined]
        heapq.heappush(heap, (sums[-1] - sums[0], serial, sums, list(range(first, first + k))))
        serial += 1
    part = [0] * len(parent)
    for place, node in enumerate(heap[0][3]):
        part[node] = place
    for node in range(len(parent) - 1, -1, -1):
        if parent[node] >= 0:
            part[node] = part[parent[node]]
    return [part[i * k : (i + 1) * k] for i in range(len(partials))]


def _difference_bucket(n_shards: int):
    def run(groups: pd.DataFrame) -> pd.DataFrame:
        groups = groups.sort_values(["_bytes", "_group"], ascending=[False, True])
        placed = difference([[int(b)] + [0] * (n_shards - 1) for b in groups["_bytes"]])
        return groups.assign(_part=[p[0] for p in placed])[["_group", "_bucket", "_bytes", "_part"]]

    return run


def balanced_shards(docs: DataFrame, n_shards: int = 8, groups_per_bucket: int = GROUPS_PER_BUCKET) -> DataFrame:
    """Put every document into one of ``n_shards`` of nearly equal bytes.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and
    ``slot`` (gapless from 0 in each shard), and two hashes of the row's id and text.
    Equal texts share a shard, null and empty texts count as equal.  A group
    larger than an even share fills its shard alone.  Repeated rows and null
    ids keep a slot each; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = saved(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.xxhash64(text).alias("_group"), _row_key()))
    groups = saved(sized.groupBy("_group").agg(F.sum("size").alias("_bytes"), F.count("*").alias("_rows")))
    n_groups, n_rows = groups.agg(F.count("*"), F.coalesce(F.sum("_rows"), F.lit(0))).first()
    buckets = max(1, -(-n_groups // groups_per_bucket))
    parts = saved(
        groups.select("_group", "_bytes", F.pmod(F.xxhash64("_group"), F.lit(buckets)).cast("int").alias("_bucket"))
        .groupBy("_bucket")
        .applyInPandas(_difference_bucket(n_shards), "_group long, _bucket int, _bytes long, _part int")
    )
    sums: dict[int, list[int]] = {}
    for bucket, part, total in parts.groupBy("_bucket", "_part").agg(F.sum("_bytes")).toLocalIterator():
        sums.setdefault(bucket, [0] * n_shards)[part] = total
    order = sorted(sums)
    shard_of = [(b, p, shard) for b, placed in zip(order, difference([sums[b] for b in order])) for p, shard in enumerate(placed)]
    shards = docs.sparkSession.createDataFrame(shard_of, "_bucket int, _part int, shard int")
    placed = saved(sized.join(parts.join(shards, ["_bucket", "_part"]).select("_group", "shard"), "_group"))
    return numbered_within(placed, "shard", ["doc_id", "_group", "_row"], "slot", n_rows).select("doc_id", "size", "shard", "slot", "_group", "_row")


def _row_key() -> Column:
    return F.xxhash64(F.lit(1), F.coalesce(F.col("text"), F.lit("")), F.col("doc_id").isNull(), "doc_id").alias("_row")


def write_shards(docs: DataFrame, path: str, n_shards: int = 8) -> None:
    """Write the documents to ``path``, one folder for each balanced shard.

    ``docs`` has ``doc_id`` and ``text``; ``slot`` is added.  Texts move once, to
    meet their places; copies of one row take neighbouring slots in any order.
    """
    keys = ["_group", "_row"]
    places = balanced_shards(docs, n_shards).groupBy(*keys, "shard").agg(F.min("slot").alias("first"))
    copy = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0))) - 1
    rows = docs.select("doc_id", "text", F.xxhash64(F.coalesce(F.col("text"), F.lit(""))).alias("_group"), _row_key())
    placed = rows.join(places, keys).withColumn("slot", (F.col("first") + copy).cast("long"))
    placed.select("doc_id", "text", "slot", "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents of all written shards with their ``shard`` and ``slot``."""
    return spark.read.schema("doc_id long, text string, slot long, shard int").parquet(path)
