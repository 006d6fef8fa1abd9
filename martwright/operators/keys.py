"""Surrogate keys that are unique and stable across incremental loads.

A global ``row_number`` would sort every new member in one task, and
``monotonically_increasing_id`` changes when a task is recomputed.  Instead
new members are spread over ``(first_batch_at, bucket)`` groups, where the
bucket is a hash of the natural key.  The group sizes form a small table (at
most batches x buckets rows) whose running sum gives each group an offset;
within a group members are numbered by natural key.  Every step is a
deterministic function of the data, so a recomputed task yields the same keys,
and no group holds more than its share of a hot batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DEFAULT_BUCKETS = 64


def assign_surrogate_keys(
    members: DataFrame,
    natural_key: str,
    key_col: str,
    order_col: str = "first_batch_at",
    start: int | Column = 0,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Number new dimension members ``start + 1, start + 2, ...``.

    ``members`` has one row per natural key that is not yet in the dimension,
    with the landing batch that introduced it in ``order_col``.  Members of
    earlier batches get smaller keys; the numbering within a batch is fixed by
    the natural keys alone.  Returns ``members`` with ``key_col`` added.
    """
    bucketed = members.withColumn("_bucket", F.pmod(F.xxhash64(F.col(natural_key)), F.lit(buckets)))
    sizes = bucketed.groupBy(order_col, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # The size table is bounded by batches x buckets, not by the member count,
    # so ordering it in one partition is cheap.
    before = Window.orderBy(order_col, "_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        order_col, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    within = Window.partitionBy(order_col, "_bucket").orderBy(natural_key)
    ranked = bucketed.withColumn("_rank", F.row_number().over(within))
    base = start if isinstance(start, Column) else F.lit(start)
    return (
        ranked.join(offsets, [order_col, "_bucket"], "inner")
        .withColumn(key_col, (base + F.col("_offset") + F.col("_rank")).cast("bigint"))
        .drop("_bucket", "_offset", "_rank")
    )


def max_key(dim: DataFrame, key_col: str) -> int:
    """Largest key already given in a dimension (0 when empty): one scalar."""
    value = dim.agg(F.max(key_col)).first()[0]
    return int(value) if value is not None else 0
