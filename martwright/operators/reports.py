"""Report queries behind the dashboard: filter domains, KPIs and charts.

Each report takes the filters the dashboard applies to it.  Filters are
``Column`` predicates, so Catalyst pushes them below the joins and, for the
date range, down to the fact scan as a ``date_key`` range.  An empty list
matches nothing.  Ranked results break ties by name so they are repeatable.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martwright.functions.columns import to_date
from martwright.operators.star import LandedSales, Mart
from martwright.operators.views import customer_lifetime_value_summary, top_products_by_quarter, year_month

UNKNOWN = "Unknown"
EARLIEST = dt.date(1900, 1, 1)
LATEST = dt.date(2100, 1, 1)


def _in(col: str, values: Sequence[str] | None) -> Column:
    """Membership filter; an empty list matches nothing.

    ``None`` selects every filter option, as the dashboard does by default:
    all regions but ``Unknown``, all non-NULL channels, all categories but
    ``Unknown``.
    """
    if values is None:
        if col in ("region_name", "category"):
            return F.col(col).isNotNull() & (F.col(col) != UNKNOWN)
        return F.col(col).isNotNull()
    if len(values) == 0:
        return F.lit(False)
    return F.col(col).isin(list(values))


def _day_range(start: dt.date | str | None, end: dt.date | str | None) -> Column:
    """Inclusive calendar-day range on the fact's integer ``date_key``."""
    lo = to_date(start) if start is not None else EARLIEST
    hi = to_date(end) if end is not None else LATEST
    return F.col("date_key").between(day_key(lo), day_key(hi))


# --- filter domains ------------------------------------------------------------


def region_options(mart: Mart) -> DataFrame:
    """Region names a user can filter on: every member except ``Unknown``."""
    return mart.dim_region.where(F.col("region_name") != UNKNOWN).select("region_name").distinct()


def category_options(mart: Mart) -> DataFrame:
    """Product categories a user can filter on, except ``Unknown``."""
    return mart.dim_product.where(F.col("category") != UNKNOWN).select("category").distinct()


def channel_options(mart: Mart | LandedSales) -> DataFrame:
    """Distinct non-NULL channels in the fact."""
    return mart.fact.where(F.col("channel").isNotNull()).select("channel").distinct()


def date_bounds(mart: Mart, as_of: dt.date | str) -> DataFrame:
    """First and last day of the date dimension; the last 30 days if it is empty."""
    day = to_date(as_of)
    return mart.dim_date.agg(
        F.coalesce(F.min("date"), F.lit(day - dt.timedelta(days=30))).alias("min_date"),
        F.coalesce(F.max("date"), F.lit(day)).alias("max_date"),
    )


# --- the filter set ------------------------------------------------------------


def slice_sales(
    mart: Mart | LandedSales,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    regions: Sequence[str] | None = None,
    categories: Sequence[str] | None = None,
    channels: Sequence[str] | None = None,
) -> DataFrame:
    """Fact rows matching all four filters, with region and SKU names."""
    f = mart.sales("region", "product").where(
        _day_range(start, end) & _in("channel", channels) & _in("region_name", regions) & _in("category", categories)
    )
    return f.select(
        "transaction_id", "date", "region_name", "product_sku", "channel", "revenue_usd", "units_sold"
    )


# --- KPIs ----------------------------------------------------------------------


def latest_months_revenue(mart: Mart | LandedSales, regions: Sequence[str] | None = None, n: int = 2) -> DataFrame:
    """Revenue of the ``n`` latest (year, month) with sales in the regions."""
    f = mart.sales("region").where(_in("region_name", regions))
    monthly = f.groupBy(*year_month()).agg(F.sum("revenue_usd").alias("rev"))
    return monthly.orderBy(F.desc("year"), F.desc("month")).limit(n)


def revenue_mom(mart: Mart | LandedSales, regions: Sequence[str] | None = None) -> DataFrame:
    """Latest month's revenue and its percent change from the month before it.

    The two months are the latest with data; they need not be adjacent.  A
    missing month counts as 0; the change is 0 unless the previous month is
    positive.
    """
    two = latest_months_revenue(mart, regions, 2)
    ranked = two.withColumn("_i", F.row_number().over(Window.orderBy(F.desc("year"), F.desc("month"))))
    totals = ranked.agg(
        F.coalesce(F.sum(F.when(F.col("_i") == 1, F.col("rev"))), F.lit(0.0)).alias("current_revenue"),
        F.coalesce(F.sum(F.when(F.col("_i") == 2, F.col("rev"))), F.lit(0.0)).alias("previous_revenue"),
    )
    return totals.withColumn("change_pct", _change("current_revenue", "previous_revenue"))


def _change(cur: str, prev: str) -> Column:
    return F.when(F.col(prev) > 0, (F.col(cur) - F.col(prev)) / F.col(prev) * 100.0).otherwise(F.lit(0.0))


def revenue_mom_by_region(mart: Mart | LandedSales, exclude: Sequence[str] = (UNKNOWN,)) -> DataFrame:
    """Month-over-month change computed separately for every region.

    Monthly totals per region are small (regions x months), so ranking them
    per region is cheap; Spark also limits each group before the shuffle.
    """
    f = mart.sales("region").where(~F.col("region_name").isin(list(exclude)))
    monthly = f.groupBy("region_name", *year_month()).agg(F.sum("revenue_usd").alias("rev"))
    w = Window.partitionBy("region_name").orderBy(F.desc("year"), F.desc("month"))
    top2 = monthly.withColumn("_i", F.row_number().over(w)).where(F.col("_i") <= 2)
    out = top2.groupBy("region_name").agg(
        F.max(F.when(F.col("_i") == 1, F.col("year"))).alias("current_year"),
        F.max(F.when(F.col("_i") == 1, F.col("month"))).alias("current_month"),
        F.sum(F.when(F.col("_i") == 1, F.col("rev"))).alias("current_revenue"),
        F.coalesce(F.sum(F.when(F.col("_i") == 2, F.col("rev"))), F.lit(0.0)).alias("previous_revenue"),
    )
    return out.withColumn("change_pct", _change("current_revenue", "previous_revenue"))


# --- charts --------------------------------------------------------------------


def revenue_trend(
    mart: Mart | LandedSales,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    regions: Sequence[str] | None = None,
) -> DataFrame:
    """Daily revenue per region over a date range, ordered by day."""
    f = mart.sales("region").where(_day_range(start, end) & _in("region_name", regions))
    daily = f.groupBy(F.to_date("date").alias("date"), "region_name").agg(F.sum("revenue_usd").alias("rev"))
    return daily.orderBy("date", "region_name")


def top_products(
    mart: Mart | LandedSales, start: dt.date | str | None = None, end: dt.date | str | None = None, k: int = 10
) -> DataFrame:
    """The ``k`` products with the highest revenue in a date range.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k with a final
    merge, never a global sort.
    """
    f = mart.sales("product").where(_day_range(start, end))
    per_sku = f.groupBy("product_sku").agg(F.sum("revenue_usd").alias("rev"))
    return per_sku.orderBy(F.desc("rev"), F.asc("product_sku")).limit(k)


def revenue_by_region_channel(
    mart: Mart | LandedSales, regions: Sequence[str] | None = None, channels: Sequence[str] | None = None
) -> DataFrame:
    """Revenue per region and channel for the chosen regions and channels."""
    f = mart.sales("region").where(_in("channel", channels) & _in("region_name", regions))
    return f.groupBy("region_name", "channel").agg(F.sum("revenue_usd").alias("rev"))


def region_channel_matrix(mart: Mart | LandedSales, regions: Sequence[str] | None, channels: Sequence[str]) -> DataFrame:
    """Revenue pivoted to one row per region and one column per channel.

    The channel list is passed explicitly so the output schema does not
    depend on the data and the pivot needs no extra pass to find values.
    """
    base = revenue_by_region_channel(mart, regions, channels)
    pivoted = base.groupBy("region_name").pivot("channel", list(channels)).agg(F.first("rev"))
    return pivoted.na.fill(0.0, subset=list(channels)).select(
        "region_name", *[F.col(f"`{c}`").cast("double").alias(c) for c in channels]
    )


def rep_units_vs_revenue(mart: Mart | LandedSales, regions: Sequence[str] | None = None) -> DataFrame:
    """Units and revenue per sales rep in the chosen regions."""
    f = mart.sales("region").where(_in("region_name", regions))
    return f.groupBy("rep_id").agg(
        F.sum("units_sold").cast("bigint").alias("units"), F.sum("revenue_usd").alias("rev")
    )


def acquisition_funnel(mart: Mart) -> DataFrame:
    """Customers per acquisition channel, largest first."""
    return (
        mart.dim_customer.where(F.col("acquisition_channel").isNotNull())
        .groupBy("acquisition_channel")
        .agg(F.count(F.lit(1)).alias("users"))
        .orderBy(F.desc("users"), "acquisition_channel")
    )


# --- rankings ------------------------------------------------------------------


def top_reps_by_region(mart: Mart | LandedSales, k: int = 3) -> DataFrame:
    """The ``k`` highest-revenue reps of each region, ties by rep id."""
    f = mart.sales("region").where(F.col("rep_id").isNotNull())
    per_rep = f.groupBy("region_name", "rep_id").agg(
        F.sum("revenue_usd").alias("revenue"), F.count(F.lit(1)).alias("deals")
    )
    w = Window.partitionBy("region_name").orderBy(F.desc("revenue"), F.asc("rep_id"))
    ranked = per_rep.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("region_name", F.col("rank").cast("int"), "rep_id", "revenue", "deals")


def top_products_per_quarter(mart: Mart | LandedSales, k: int = 5) -> DataFrame:
    """The ``k`` highest-revenue products of every calendar quarter.

    ``row_number() <= k`` lets Spark keep only the top ``k`` of each quarter
    in every task before the shuffle (window group limit).
    """
    per_q = top_products_by_quarter(mart)
    w = Window.partitionBy("year", "quarter").orderBy(F.desc("total_revenue"), F.asc("product_sku"))
    ranked = per_q.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("year", "quarter", F.col("rank").cast("int"), "product_sku", "total_revenue")


def top_customers_by_revenue(mart: Mart | LandedSales, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest lifetime revenue, ties by id."""
    clv = customer_lifetime_value_summary(mart)
    return (
        clv.orderBy(F.desc("lifetime_revenue"), F.asc("customer_id"))
        .limit(k)
        .select("customer_id", "total_orders", "lifetime_revenue")
    )


def monthly_channel_mix(mart: Mart | LandedSales) -> DataFrame:
    """Each channel's revenue and share of its month's revenue, all fact rows."""
    monthly = mart.fact.groupBy(*year_month(), "channel").agg(F.sum("revenue_usd").alias("revenue"))
    month_total = F.sum("revenue").over(Window.partitionBy("year", "month"))
    return monthly.withColumn("share_pct", F.col("revenue") / month_total * 100.0)


# --- approximate summaries for large facts -------------------------------------------


def approx_distinct_customers_by_month(mart: Mart | LandedSales, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month and region (HyperLogLog++).

    Customer keys map one to one to customer ids, so the sketch hashes the
    key and needs no join to the customer dimension.
    """
    f = mart.sales("region", how="left")
    return f.groupBy(*year_month(), F.col("region_name").alias("region")).agg(
        F.approx_count_distinct("customer_key", rsd).cast("bigint").alias("customers")
    )


def approx_revenue_percentiles_by_region(mart: Mart | LandedSales, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 sale revenue per region (NULL region included)."""
    f = mart.sales("region", how="left")
    q = F.percentile_approx("revenue_usd", [0.5, 0.9, 0.99], accuracy)
    out = f.groupBy(F.col("region_name").alias("region")).agg(
        F.count(F.lit(1)).alias("sales"), q.alias("_q")
    )
    return out.select("region", "sales", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def revenue_anomaly_flags(
    mart: Mart | LandedSales, history_days: int = 28, min_history: int = 14, threshold: float = 3.0
) -> DataFrame:
    """Flag region-days whose revenue departs from the region's recent normal.

    Daily revenue per region is compared with the mean and standard deviation
    of that region's previous ``history_days`` calendar days that had sales;
    a day is flagged when at least ``min_history`` such days exist and the
    z-score exceeds ``threshold`` in either direction.  The window runs over
    daily totals (regions x days), never over sales.
    """
    f = mart.sales("region")
    daily = f.groupBy("region_name", F.to_date("date").alias("day")).agg(
        F.sum("revenue_usd").alias("revenue"), F.count(F.lit(1)).alias("sales")
    )
    day_n = F.unix_date("day")
    w = Window.partitionBy("region_name").orderBy(day_n).rangeBetween(-history_days, -1)
    scored = daily.select(
        "region_name",
        "day",
        "sales",
        "revenue",
        F.avg("revenue").over(w).alias("baseline_mean"),
        F.stddev_samp("revenue").over(w).alias("baseline_std"),
        F.count("revenue").over(w).alias("history_days"),
    )
    z = F.when(F.col("baseline_std") > 0, (F.col("revenue") - F.col("baseline_mean")) / F.col("baseline_std"))
    scored = scored.withColumn("z_score", z)
    # After days of equal revenue there is no deviation to measure by: any departure stands out.
    departs = (F.col("baseline_std") == 0) & (F.abs(F.col("revenue") - F.col("baseline_mean")) > 0.005)
    flag = (F.col("history_days") >= min_history) & (departs | F.coalesce(F.abs(F.col("z_score")) > threshold, F.lit(False)))
    return scored.withColumn("is_anomaly", F.coalesce(flag, F.lit(False)))


def dashboard_kpis(
    mart: Mart | LandedSales,
    ingestion_log: DataFrame,
    validation_log: DataFrame,
    as_of: dt.date | str,
    regions: Sequence[str] | None = None,
    source: str = "pos_transactions",
    target: int = 5000,
) -> DataFrame:
    """The page's headline numbers for one day, in one row."""
    from martwright.operators.monitoring import data_quality_score, records_ingested_today

    mom = revenue_mom(mart, regions)
    recs = records_ingested_today(ingestion_log, as_of, source, target)
    score = data_quality_score(validation_log, as_of)
    # Three one-row results side by side: key each on a constant and join.
    one = F.lit(1).alias("_k")
    return (
        mom.select(one, "*")
        .join(recs.select(one, F.col("records").alias("records_today"), "vs_target"), "_k")
        .join(score.select(one, "*"), "_k")
        .drop("_k")
    )


def day_key(value: dt.date | str) -> int:
    """``yyyyMMdd`` of a date parameter."""
    d = to_date(value)
    return d.year * 10000 + d.month * 100 + d.day


def _month_index(col: str) -> Column:
    """Months since year 0 of a ``yyyyMM`` integer."""
    return (F.col(col) / 100).cast("int") * 12 + F.col(col) % 100


def customer_cohort_retention(mart: Mart | LandedSales) -> DataFrame:
    """Customers by first-purchase month, and how many buy again each month after.

    Activity is folded to one row per (customer, month) before anything else,
    so even the walk-in account adds at most one row per month; the cohort of
    each customer is its earliest such month.  ``months_since`` 0 is the
    cohort month itself.
    """
    f = mart.sales("customer")
    month = (F.col("date_key") / 100).cast("int")
    active = f.groupBy("customer_id", month.alias("ym")).agg(F.sum("revenue_usd").alias("revenue"))
    cohort = active.groupBy("customer_id").agg(F.min("ym").alias("cohort_ym"))
    joined = active.join(cohort, "customer_id")
    since = (_month_index("ym") - _month_index("cohort_ym")).cast("int")
    out = joined.groupBy("cohort_ym", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    return out.select(
        (F.col("cohort_ym") / 100).cast("int").alias("cohort_year"),
        (F.col("cohort_ym") % 100).cast("int").alias("cohort_month"),
        "months_since",
        "active_customers",
        "revenue",
    )
