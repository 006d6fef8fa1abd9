"""Account for every landed row: rejected, repeated, overwritten later, or standing in the fact."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martwright.functions.columns import packed_id
from martwright.operators.star import BATCH, valid_transactions
from martwright.plans import pipeline
from martwright.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

#: Relative difference in revenue that the order of adding up can cause.
ROUNDING = 1e-9


def landing_ledger(landed: DataFrame) -> DataFrame:
    """Per batch, the rows of each fate and the revenue replaced and standing.

    One shuffle by id serves both the sums of an id in a batch and the choice
    of its last batch.  Of the representative only the leading fields travel,
    which decide its revenue.
    """
    valid = valid_transactions(landed).select(packed_id().alias("transaction_id"), BATCH, "date", "revenue_usd")
    sent = valid.repartition("transaction_id").groupBy("transaction_id", BATCH).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("revenue_usd").alias("revenue"), F.max(F.struct("date", "revenue_usd")).alias("rep")
    )
    last = F.col(BATCH) == F.max(BATCH).over(Window.partitionBy("transaction_id"))
    fates = sent.select(BATCH, "rows", "revenue", F.col("rep.revenue_usd").alias("standing"), last.alias("last"))
    per_batch = fates.groupBy(BATCH).agg(
        F.sum("rows").alias("valid"),
        F.count(F.lit(1)).alias("ids"),
        F.count_if("last").alias("standing_rows"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.when(F.col("last"), F.col("standing"))).alias("standing_revenue"),
    )
    rows = landed.groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows_landed")).join(per_batch, BATCH, "left").na.fill(0)
    count = lambda value, name: value.cast("bigint").alias(name)
    return rows.select(
        F.col(BATCH).alias("batch_at"),
        "rows_landed",
        count(F.col("rows_landed") - F.col("valid"), "rejected_rows"),
        count(F.col("valid") - F.col("ids"), "repeated_rows"),
        count(F.col("ids") - F.col("standing_rows"), "overwritten_rows"),
        "standing_rows",
        (F.col("revenue") - F.col("standing_revenue")).alias("replaced_revenue"),
        "standing_revenue",
    )


def _totals(df: DataFrame, rows: Column, revenue: str) -> tuple[int, float]:
    n, total = df.agg(rows, F.sum(revenue)).first()
    return n or 0, total or 0.0


def unaccounted(wh: Warehouse, ledger: DataFrame) -> tuple[int, float]:
    """Rows and revenue that the stored fact has beyond what the ledger says stands; logged when not zero."""
    rows, revenue = _totals(pipeline.read_mart(wh).fact, F.count(F.lit(1)), "revenue_usd")
    want_rows, want_revenue = _totals(ledger, F.sum("standing_rows"), "standing_revenue")
    difference = revenue - want_revenue
    if abs(difference) <= ROUNDING * max(abs(revenue), abs(want_revenue)):
        difference = 0.0
    if rows != want_rows or difference:
        log.warning("the fact differs from what landed by %d rows and %.2f of revenue", rows - want_rows, difference)
    return rows - want_rows, difference
