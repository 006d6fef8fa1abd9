"""The exact best matches of many query vectors, by a three-phase uniform threshold.

A score is an inner product, so it is the sum of partial scores over slices of
the dimensions, and every slice gives a ranking of its own:

1. Each slice lists its best candidates for a query.  The k-th best whole score
   among all that are listed is a safe cutoff: the final k reach it.
2. A candidate that reaches the cutoff has a partial score of at least the
   cutoff divided by the number of slices in one slice or more.  These entries
   are collected.
3. The whole scores of the collected entries are resolved, and the k best stay.

Queries meet candidates in blocks that are joined by their numbers, so no task
holds more than one block of each at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martwright.llm.common import saved

SLICES = 4
QUERY_BLOCK = 1024
CANDIDATE_BLOCK = 2048
#: Components end here, so that scores over a hundred dimensions fit 64 bits.
LARGEST = 2**28
#: Sums of products up to this size are exact as doubles.
EXACT = 2**53
#: Less than any score.
NO_SCORE = -(2**63)


def quantized(vector: Column, scale: int = 64) -> Column:
    """The components times ``scale``, rounded down; null if one is null or not finite.

    Components beyond ``LARGEST`` count as that.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    within = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x))
    return F.when(~bad, F.transform(vector, lambda x: F.floor(within(x.cast("double") * scale)).cast("int")))


def inner_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of integer rows."""
    most = lambda x: int(np.abs(x.astype(np.int64)).max(initial=0))
    fits = most(queries) * most(candidates) * queries.shape[1] < EXACT
    number = float if fits else np.int64  # products of doubles are much faster
    return (queries.astype(number) @ candidates.astype(number).T).astype(np.int64)


def _rows(batch: pa.RecordBatch, name: str, width: int) -> np.ndarray:
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _partial_scores(batch: pa.RecordBatch, width: int, slices: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ids of queries and candidates, and their partial scores by slice."""
    query_ids, ids = (batch.column(c).flatten().to_numpy() for c in ("query_ids", "vec_ids"))
    queries, candidates = _rows(batch, "queries", width), _rows(batch, "vectors", width)
    edges = np.linspace(0, width, slices + 1).astype(int)
    return query_ids, ids, np.stack([inner_products(queries[:, i:j], candidates[:, i:j]) for i, j in zip(edges, edges[1:])])


def _listed(k: int, width: int, slices: int):
    """Phase 1: whole scores of the best candidates of every slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for all_pairs in batches:
            for i in range(all_pairs.num_rows):
                query_ids, ids, parts = _partial_scores(all_pairs.slice(i, 1), width, slices)
                total, own = parts.sum(axis=0), query_ids[:, None] == ids
                best = np.zeros(total.shape, bool)
                for part in parts:
                    top = np.argpartition(part, max(0, len(ids) - k - 1), axis=1)[:, -k - 1 :]
                    np.put_along_axis(best, top, True, axis=1)
                total[~best | own] = NO_SCORE
                top = np.partition(total, max(0, len(ids) - k), axis=1)[:, -k:]
                q, c = np.nonzero(top > NO_SCORE)
                yield pa.record_batch({"query_id": query_ids[q], "score": top[q, c]})

    return run


def _resolved(k: int, width: int, slices: int):
    """Phases 2 and 3: entries over a slice's share of the cutoff, and of these the best by whole score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for all_pairs in batches:
            for i in range(all_pairs.num_rows):
                pair = all_pairs.slice(i, 1)
                query_ids, ids, parts = _partial_scores(pair, width, slices)
                cutoff = pair.column("cutoffs").flatten().to_numpy()
                enough = (parts >= (cutoff // slices)[:, None]).any(axis=0)
                q, c = np.nonzero(enough & (query_ids[:, None] != ids))
                score = parts[:, q, c].sum(axis=0)
                kept = score >= cutoff[q]
                q, c, score = q[kept], c[kept], score[kept]
                order = np.lexsort((ids[c], -score, q))
                q, c, score = q[order], c[order], score[order]
                first = np.searchsorted(q, q, "left")
                best = np.arange(len(q)) - first < k
                yield pa.record_batch({"query_id": query_ids[q[best]], "vec_id": ids[c[best]], "score": score[best]})

    return run


def _packed(rows: DataFrame, size: int, n: int, block: str, columns: dict[str, str]) -> DataFrame:
    """Blocks of about ``size`` of the ``n`` rows, one array for each column."""
    numbered = rows.withColumn(block, F.pmod(F.xxhash64("vec_id"), F.lit(-(-n // size))).cast("int"))
    packed = numbered.groupBy(block).agg(F.collect_list(F.struct(*columns)).alias("rows"))
    return packed.select(block, *[(F.flatten(f"rows.{c}") if c == "vector" else F.col(f"rows.{c}")).alias(name) for c, name in columns.items()])


def best_matches(vectors: DataFrame, is_query: Column, k: int = 20, slices: int = SLICES, query_block: int = QUERY_BLOCK, candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """The ``k`` vectors with the greatest inner product for every query.

    ``vectors`` has ``vec_id`` and ``vector``, an array of 32-bit integers; rows where
    ``is_query`` holds are queries too, and never match themselves.  Ties go to
    the smaller ``vec_id``; with fewer than ``k`` other vectors all are returned.
    Null ids and vectors take no part, shorter vectors count as filled up with
    zeros, of rows that share an id the greatest vector counts, further columns are
    not read, and an empty table gives no rows.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct("vector", F.coalesce(is_query, F.lit(False)).alias("is_query")).alias("row"))
    rows = rows.where("vec_id is not null and row.vector is not null").groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")
    width = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 0)
    padded = F.concat("vector", F.array_repeat(F.lit(0), F.lit(width) - F.size("vector")))
    rows = saved(rows.withColumn("vector", padded))
    # Of equal vectors only the first k can match, and one more if one of them is the query itself.
    same = Window.partitionBy("vector").orderBy("vec_id")
    candidates = saved(rows.withColumn("place", F.row_number().over(same)).where(F.col("place") <= k + 1).select("vec_id", "vector"))
    queries = rows.where("is_query")
    n_candidates, n_queries = max(1, candidates.count()), max(1, queries.count())
    n_blocks, n_query_blocks = -(-n_candidates // candidate_block), -(-n_queries // query_block)

    blocks = _packed(candidates, candidate_block, n_candidates, "block", {"vec_id": "vec_ids", "vector": "vectors"})
    blocks = saved(blocks).withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(n_query_blocks - 1))))

    def pairs(queries: DataFrame, columns: dict[str, str]) -> DataFrame:
        packed = _packed(queries, query_block, n_queries, "query_block", columns)
        spread = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
        return blocks.join(spread, ["block", "query_block"])

    def best(found: DataFrame, *order: Column) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("rank") <= k)

    of_query = {"vec_id": "query_ids", "vector": "queries"}
    listed = pairs(queries, of_query).mapInArrow(_listed(k, width, slices), "query_id long, score long")
    cutoffs = best(listed, F.desc("score")).groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("cutoff"))
    known = queries.join(cutoffs.withColumnRenamed("query_id", "vec_id"), "vec_id", "left").withColumn("cutoff", F.coalesce("cutoff", F.lit(NO_SCORE)))
    found = pairs(known, of_query | {"cutoff": "cutoffs"}).mapInArrow(_resolved(k, width, slices), "query_id long, vec_id long, score long")
    return best(found, F.desc("score"), F.col("vec_id")).select("query_id", "rank", "vec_id", "score")
