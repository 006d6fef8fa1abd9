"""Profiles of the landed feeds: batch volume and lateness, re-sent sales,
conflicting customer attributes, spelling variants and restated prices.

A landing batch is the set of rows sharing ``ingested_at``; every summary
here groups by it (or by an id) instead of looping over batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martwright.functions.columns import naive_seconds, REPRESENTATIVE_FIELDS, is_valid_sale
from martwright.functions.text import normal_form
from martwright.operators.star import batch_representatives

BATCH = "ingested_at"


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def batch_volume_alerts(raw: DataFrame, expected: int = 5000) -> DataFrame:
    """Landing batches with fewer rows than ``expected`` (every row counts)."""
    sizes = raw.groupBy(F.col(BATCH).alias("batch_at")).agg(F.count(F.lit(1)).alias("rows_landed"))
    return sizes.where(F.col("rows_landed") < expected).withColumn(
        "shortfall", (F.lit(expected) - F.col("rows_landed")).cast("bigint")
    )


def batch_lateness_profile(raw: DataFrame) -> DataFrame:
    """How late or early each batch's sales are relative to its landing time.

    ``late_rows`` are dated before midnight of the day before landing;
    ``max_lag_seconds`` is the largest landing-minus-sale gap, rounded down.
    """
    landed_day = F.to_date(F.col(BATCH))
    lag = naive_seconds(BATCH) - naive_seconds("date")
    per_batch = raw.groupBy(F.col(BATCH).alias("batch_at")).agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count("date").alias("rows_with_date"),
        _count_if(F.col("date") > F.col(BATCH)).alias("future_rows"),
        _count_if(F.col("date") < F.date_sub(landed_day, 1).cast("timestamp_ntz")).alias("late_rows"),
        F.max(lag).alias("_max_lag"),
    )
    return per_batch.withColumn("max_lag_seconds", F.floor("_max_lag").cast("bigint")).drop("_max_lag")


def transaction_corrections(raw: DataFrame) -> DataFrame:
    """Ids with valid rows in two or more batches, and how their revenue moved.

    Representatives are those of the fact load; ``attributes_changed``
    compares the first and last batch's representative NULL-safely.
    """
    reps = batch_representatives(raw.where(is_valid_sale()))
    tagged = F.struct(F.col(BATCH).alias("at"), F.col("rep"))
    per_id = reps.groupBy("transaction_id").agg(
        F.min(tagged).alias("f"), F.max(tagged).alias("l"), F.count(F.lit(1)).alias("batches")
    )
    attrs = [c for c in REPRESENTATIVE_FIELDS if c not in ("revenue_usd", "units_sold")]
    same = F.lit(True)
    for c in attrs:
        same = same & F.col(f"f.rep.{c}").eqNullSafe(F.col(f"l.rep.{c}"))
    return per_id.where(F.col("batches") >= 2).select(
        "transaction_id",
        F.col("f.at").alias("first_batch_at"),
        F.col("l.at").alias("last_batch_at"),
        "batches",
        F.col("f.rep.revenue_usd").alias("first_revenue"),
        F.col("l.rep.revenue_usd").alias("final_revenue"),
        (~same).alias("attributes_changed"),
    )


def customer_attribute_conflicts(raw: DataFrame) -> DataFrame:
    """Customers whose valid sales carry several regions or several channels.

    The sets collected per customer are bounded by the number of region and
    channel spellings, not by the customer's sales, so even the walk-in
    account folds to a few values in each map task.
    """
    valid = raw.where(is_valid_sale() & F.col("customer_id").isNotNull())
    per = valid.groupBy("customer_id").agg(
        F.size(F.collect_set("region")).cast("bigint").alias("distinct_regions"),
        F.size(F.collect_set("channel")).cast("bigint").alias("distinct_channels"),
        F.count(F.lit(1)).alias("valid_rows"),
    )
    return per.where((F.col("distinct_regions") > 1) | (F.col("distinct_channels") > 1))


SPELLING_COLUMNS = ("customer_id", "product_sku", "region", "channel")


def spelling_variants(raw: DataFrame, columns: tuple[str, ...] = SPELLING_COLUMNS) -> DataFrame:
    """Values that differ only in case, surrounding white space or Unicode form.

    Rows are first folded to (column, value, rows) with partial aggregation,
    so the Python normal form runs once per distinct value.
    """
    pairs = raw.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        )
    ).where(F.col("value").isNotNull())
    vocab = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    normed = vocab.withColumn("normal_form", normal_form(F.col("value"))).where(F.col("normal_form") != "")
    grouped = normed.groupBy("column_name", "normal_form").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("rows")
    )
    return grouped.where(F.col("spellings") >= 2)


def quote_restatements(quote_rows: DataFrame) -> DataFrame:
    """Trading days whose close differs between accepted fetches of a symbol.

    ``quote_rows`` is the flattened quote table (one row per fetch and day,
    with ``fetched_at``).
    """
    per_day = quote_rows.groupBy("symbol", "date").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return per_day.where((F.col("fetches") >= 2) & (F.col("min_close") != F.col("max_close")))


def late_arrival_backfill_report(raw: DataFrame, max_days_late: int = 7) -> DataFrame:
    """Valid sales a late-tolerant stream drops, per landing batch.

    ``late_*`` counts valid rows dated more than ``max_days_late`` calendar
    days before the landing day; ``future_*`` counts valid rows dated after the
    landing time.  ``oldest_day`` is the earliest late sale day.  Only batches
    that drop something appear; these rows are what a batch backfill reloads.
    """
    landed_day = F.to_date(F.col(BATCH))
    valid = raw.where(is_valid_sale())
    late = F.to_date("date") < F.date_sub(landed_day, max_days_late)
    future = F.col("date") > F.col(BATCH)
    per_batch = valid.where(late | future).groupBy(F.col(BATCH).alias("batch_at")).agg(
        _count_if(late).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("revenue_usd"))), F.lit(0.0)).alias("late_revenue"),
        _count_if(future).alias("future_rows"),
        F.coalesce(F.sum(F.when(future, F.col("revenue_usd"))), F.lit(0.0)).alias("future_revenue"),
        F.min(F.when(late, F.to_date("date"))).alias("oldest_day"),
    )
    return per_batch


def customer_attribute_history(raw: DataFrame) -> DataFrame:
    """Type-2 history of each customer's region and channel across batches.

    Per landing batch a customer's attributes are the greatest non-NULL region
    and channel among its valid rows, as the dimension computes them for the
    first batch.  A new version starts whenever they differ (NULL-safely) from
    the customer's previous batch; ``valid_to`` is the start of the next
    version, NULL for the current one.  The window runs over one row per
    (customer, batch), so even the walk-in account has one row per batch.
    """
    per_batch = (
        raw.where(is_valid_sale() & F.col("customer_id").isNotNull())
        .groupBy("customer_id", BATCH)
        .agg(F.max("region").alias("region"), F.max("channel").alias("acquisition_channel"))
    )
    by_time = Window.partitionBy("customer_id").orderBy(BATCH)
    prev_region = F.lag("region").over(by_time)
    prev_channel = F.lag("acquisition_channel").over(by_time)
    first = F.row_number().over(by_time) == 1
    changed = per_batch.withColumn(
        "_new",
        first | ~F.col("region").eqNullSafe(prev_region) | ~F.col("acquisition_channel").eqNullSafe(prev_channel),
    ).where("_new")
    versions = changed.withColumn("valid_to", F.lead(BATCH).over(by_time))
    return versions.select(
        "customer_id",
        "region",
        "acquisition_channel",
        F.col(BATCH).alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def quote_price_series(quote_rows: DataFrame) -> DataFrame:
    """Every trading day of every symbol, priced from its latest accepted fetch.

    A replace-by-symbol table keeps only the latest response's days; this
    series keeps every day any accepted fetch carried, taking each day's
    prices from the latest fetch (by fetched_at, then fetch_id) that has it,
    and marks days whose close was restated between fetches.
    """
    latest = F.max(
        F.struct("fetched_at", "fetch_id", "open", "high", "low", "close", "volume")
    ).alias("_l")
    per_day = quote_rows.groupBy("symbol", "date").agg(
        latest,
        F.count(F.lit(1)).alias("fetches"),
        (F.min("close") != F.max("close")).alias("restated"),
    )
    return per_day.select(
        "symbol",
        "date",
        *[F.col(f"_l.{c}").alias(c) for c in ("open", "high", "low", "close", "volume")],
        "fetches",
        "restated",
    )


def month_close_restatement(raw: DataFrame) -> DataFrame:
    """How much each sale month's revenue changed after the month had closed.

    A month closes as the next one begins.  What had landed by then is compared
    with the fact of all batches, split into late sales and corrections.  A sale
    stays in the month of its first load, so one pass over each id's batches
    finds both values.
    """
    reps = batch_representatives(raw.where(is_valid_sale()))
    per_id = reps.groupBy("transaction_id").agg(
        F.min_by("rep.date", BATCH).alias("date"),
        F.max_by("rep.revenue_usd", BATCH).alias("final"),
        F.sort_array(F.collect_list(F.struct(F.col(BATCH).alias("at"), F.col("rep.revenue_usd").alias("revenue")))).alias("loads"),
    )
    close = F.add_months(F.trunc("date", "month"), 1).cast("timestamp_ntz")
    by_close = per_id.withColumn("close", close).withColumn("closed", F.expr("try_element_at(filter(loads, l -> l.at < close), -1).revenue"))
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0.0)).alias(name)
    months = by_close.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        total(F.col("closed"), "revenue_at_close"),
        total(F.when(F.col("closed").isNull(), F.col("final")), "late_revenue"),
        total(F.col("final") - F.col("closed"), "correction_revenue"),
        total(F.col("final"), "final_revenue"),
    )
    at_close = F.col("revenue_at_close")
    return months.withColumn("change_pct", F.when(at_close != 0, (F.col("final_revenue") - at_close) / at_close * 100))
