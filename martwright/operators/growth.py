"""Where growth comes from: customers by channel, region value and product demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martwright.functions.columns import as_of_midnight, to_date
from martwright.operators.star import LandedSales, Mart
from martwright.operators.views import customer_lifetime_value_summary

#: Weeks that the latest week's demand is compared with.
DEMAND_WEEKS = 12


def _change_pct(value: str, baseline: str) -> Column:
    return F.when(F.col(baseline) != 0, (F.col(value) - F.col(baseline)) / F.col(baseline) * 100)


def acquisition_channel_value(summary: DataFrame, customers: DataFrame) -> DataFrame:
    """Average lifetime revenue of customers by acquisition channel and the quarter of their first purchase.

    ``summary`` is the customer lifetime value view and ``customers`` has each
    customer's ``acquisition_channel``.  The change is from the channel's
    previous quarter with customers.
    """
    valued = summary.join(customers.select("customer_id", "acquisition_channel"), "customer_id")
    first = F.col("first_purchase_date")
    quarters = valued.groupBy("acquisition_channel", F.year(first).alias("year"), F.quarter(first).alias("quarter")).agg(
        F.count(F.lit(1)).alias("customers"), (F.sum("lifetime_revenue") / F.count(F.lit(1))).alias("avg_lifetime_revenue")
    )
    # One row per channel and quarter is left to order.
    earlier = F.lag("avg_lifetime_revenue").over(Window.partitionBy("acquisition_channel").orderBy("year", "quarter"))
    return quarters.withColumn("_earlier", earlier).withColumn("change_pct", _change_pct("avg_lifetime_revenue", "_earlier")).drop("_earlier")


def _quarter_before(day: dt.date, n: int) -> tuple[int, int]:
    """Year and number of the ``n``-th full quarter before the one of ``day``."""
    year, quarter = divmod(day.year * 4 + (day.month - 1) // 3 - n, 4)
    return year, quarter + 1


def growth_insights(mart: Mart | LandedSales, customers: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Changes worth telling: which regions' customers, products and channels gain or lose.

    * ``region_value``: lifetime revenue of a region's average customer against all customers'.
    * ``product_demand``: direct sales of the last seven days against an average week of the twelve before.
    * ``channel_trend``: value of customers won in the last full quarter against two quarters earlier.
    """
    day = to_date(as_of)
    summary = customer_lifetime_value_summary(mart)
    regions = summary.join(customers.select("customer_id", "region"), "customer_id").groupBy("region")
    regions = regions.agg(F.sum("lifetime_revenue").alias("revenue"), F.count(F.lit(1)).alias("n"))
    # A row for each region: the sums over all of them need no second pass over customers.
    every = Window.partitionBy()
    by_region = regions.select(
        F.lit("region_value").alias("insight"),
        F.col("region").alias("subject"),
        (F.col("revenue") / F.col("n")).alias("value"),
        (F.sum("revenue").over(every) / F.sum("n").over(every)).alias("baseline"),
    )

    week, start = as_of_midnight(day - dt.timedelta(days=7)), as_of_midnight(day - dt.timedelta(days=7 * (DEMAND_WEEKS + 1)))
    direct = mart.sales("product").where((F.col("channel") == "Direct") & (F.col("date") >= start) & (F.col("date") < as_of_midnight(day)))
    demand = direct.groupBy(F.lit("product_demand").alias("insight"), F.col("product_sku").alias("subject")).agg(
        F.count(F.when(F.col("date") >= week, 1)).cast("double").alias("value"),
        (F.count(F.when(F.col("date") < week, 1)) / DEMAND_WEEKS).alias("baseline"),
    )

    def won_in(n: int) -> Column:
        year, quarter = _quarter_before(day, n)
        return F.max(F.when((F.col("year") == year) & (F.col("quarter") == quarter), F.col("avg_lifetime_revenue")))

    channels = acquisition_channel_value(summary, customers).groupBy(F.lit("channel_trend").alias("insight"), F.col("acquisition_channel").alias("subject"))
    trend = channels.agg(won_in(1).alias("value"), won_in(3).alias("baseline")).where("value IS NOT NULL AND baseline IS NOT NULL")
    found = by_region.unionByName(demand).unionByName(trend).where(F.col("subject").isNotNull())
    return found.withColumn("change_pct", _change_pct("value", "baseline"))
