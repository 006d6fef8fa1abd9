"""Health analytics over the ingestion and validation logs.

Logs are small next to the sales, but they grow with every run, so every
summary here is a grouped aggregate with partial aggregation; no log is read
on the driver.  Text compares exactly: a trailing space or a NULL source is a
group of its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import as_of_midnight, failure_rate, to_date


def _failed() -> Column:
    return F.coalesce(F.col("status").startswith("Failed"), F.lit(False))


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def daily_ingestion_volume(log: DataFrame) -> DataFrame:
    """Loads, records and failures per calendar day and feed."""
    return log.groupBy(F.to_date("run_timestamp").alias("day"), "source").agg(
        F.count(F.lit(1)).alias("runs"),
        F.coalesce(F.sum("records_loaded"), F.lit(0)).cast("bigint").alias("records"),
        _count_if(_failed()).alias("failed_runs"),
    )


def ingestion_failures_by_source(log: DataFrame) -> DataFrame:
    """Monthly share of failed load attempts per feed (NULL source skipped)."""
    per_month = log.where(F.col("source").isNotNull()).groupBy(
        "source",
        F.year("run_timestamp").cast("int").alias("year"),
        F.month("run_timestamp").cast("int").alias("month"),
    ).agg(F.count(F.lit(1)).alias("attempts"), _count_if(_failed()).alias("failures"))
    return per_month.withColumn("failure_pct", failure_rate("failures", "attempts"))


def feed_freshness(log: DataFrame, as_of: dt.datetime | dt.date | str) -> DataFrame:
    """Per feed: last successful load before ``as_of`` and whole hours since.

    Success is ``status`` equal to ``Success`` ignoring case.  Every non-NULL
    source appears, with NULLs when it has no qualifying row.
    """
    cutoff = _timestamp(as_of)
    before = F.col("run_timestamp") < cutoff
    ok = before & (F.lower(F.col("status")) == "success")
    out = log.where(F.col("source").isNotNull()).groupBy("source").agg(
        F.max(F.when(ok, F.col("run_timestamp"))).alias("last_success_at"),
        F.max(F.when(before, F.col("run_timestamp"))).alias("last_attempt_at"),
    )
    hours = F.expr(f"timestampdiff(HOUR, last_success_at, {_sql_ts(as_of)})")
    return out.select("source", "last_success_at", hours.cast("bigint").alias("hours_since"), "last_attempt_at")


def _timestamp(value: dt.datetime | dt.date | str) -> Column:
    return F.expr(_sql_ts(value))


def _sql_ts(value: dt.datetime | dt.date | str) -> str:
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value) if len(str(value)) > 10 else f"{value} 00:00:00"
    return f"TIMESTAMP_NTZ '{text}'"


def validation_trend_by_check(vlog: DataFrame) -> DataFrame:
    """Monthly failure trend of each quality check."""
    return vlog.groupBy(
        "check_name",
        F.year("run_at").cast("int").alias("year"),
        F.month("run_at").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("check_rows"),
        F.sum("records_checked").cast("bigint").alias("total_checked"),
        F.coalesce(F.sum("records_failed"), F.lit(0)).cast("bigint").alias("total_failed"),
        F.avg("failure_rate").alias("avg_failure_rate"),
    )


def _score() -> Column:
    """Average share of records passing, 100 when no rate is logged."""
    return F.coalesce(F.avg(F.lit(100.0) - F.col("failure_rate")), F.lit(100.0))


def quality_score_by_day(vlog: DataFrame) -> DataFrame:
    """The data-quality score of every day with validation results."""
    return vlog.groupBy(F.to_date("run_at").alias("day")).agg(
        F.count(F.lit(1)).alias("check_rows"), _score().alias("quality_score")
    )


def data_quality_score(vlog: DataFrame, as_of: dt.date | str) -> DataFrame:
    """One day's score: unweighted mean of ``100 - failure_rate`` over its rows."""
    day = to_date(as_of)
    start, end = as_of_midnight(day), as_of_midnight(day + dt.timedelta(days=1))
    rows = vlog.where((F.col("run_at") >= start) & (F.col("run_at") < end))
    return rows.agg(_score().alias("quality_score"))


def records_ingested_today(
    log: DataFrame, as_of: dt.date | str, source: str = "pos_transactions", target: int = 5000
) -> DataFrame:
    """Records one feed loaded on ``as_of`` (0 if none) and the gap to target."""
    day = to_date(as_of)
    start, end = as_of_midnight(day), as_of_midnight(day + dt.timedelta(days=1))
    rows = log.where(
        (F.col("source") == source) & (F.col("run_timestamp") >= start) & (F.col("run_timestamp") < end)
    )
    total = rows.agg(F.coalesce(F.sum("records_loaded"), F.lit(0)).cast("bigint").alias("records"))
    return total.withColumn("vs_target", F.col("records") - F.lit(target))
