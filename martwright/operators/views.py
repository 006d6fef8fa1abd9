"""The mart's four reporting views.

Sales with a NULL region, product or customer drop out of the views that name
it.  Calendar columns come from the fact's ``date_key``, which saves a join with
the date dimension.  Other dimensions grow with the data and are left to AQE,
which broadcasts them only after measuring them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.star import LandedSales, Mart


def year_month() -> list[Column]:
    """Calendar year and month decoded from the ``yyyyMMdd`` key."""
    return [
        (F.col("date_key") / 10000).cast("int").alias("year"),
        ((F.col("date_key") / 100).cast("int") % 100).cast("int").alias("month"),
    ]


def monthly_revenue_by_region(mart: Mart | LandedSales) -> DataFrame:
    """Revenue and units by calendar month and region name."""
    return mart.sales("region").groupBy(*year_month(), "region_name").agg(
        F.sum("revenue_usd").alias("total_revenue"),
        F.sum("units_sold").cast("bigint").alias("total_units"),
    )


def top_products_by_quarter(mart: Mart | LandedSales) -> DataFrame:
    """Revenue of every product per calendar quarter; unranked, as the view is."""
    year, month = year_month()
    quarter = F.ceil(month / 3).cast("int").alias("quarter")
    return mart.sales("product").groupBy(year, quarter, "product_sku", "category").agg(
        F.sum("revenue_usd").alias("total_revenue")
    )


def customer_lifetime_value_summary(mart: Mart | LandedSales) -> DataFrame:
    """First and latest purchase day, orders and lifetime revenue per customer.

    The fact holds one row per transaction_id by construction, so counting
    rows equals counting distinct ids and avoids a distinct aggregation.
    """
    day = F.to_date("date")
    return mart.sales("customer").groupBy("customer_id", "segment").agg(
        F.min(day).alias("first_purchase_date"),
        F.max(day).alias("latest_purchase_date"),
        F.count("transaction_id").alias("total_orders"),
        F.sum("revenue_usd").alias("lifetime_revenue"),
    )


def rep_performance_scorecard(mart: Mart | LandedSales) -> DataFrame:
    """Deals, revenue and units per sales rep and region."""
    return mart.sales("region").groupBy("rep_id", "region_name").agg(
        F.count(F.lit(1)).alias("deals_closed"),
        F.sum("revenue_usd").alias("total_revenue"),
        F.sum("units_sold").cast("bigint").alias("total_units"),
    )
