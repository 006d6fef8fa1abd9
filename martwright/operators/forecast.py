"""Revenue expected per region and month, from the sales known on one day.

A year that has just ended still lacks its late sales.  How much of a month's
revenue lands how many months later is measured on older sales and added to the
young months.  One extraordinary month is limited before it sets the level, and
a seasonal pattern counts only as far as it repeats from year to year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.columns import as_of_midnight, to_date
from martwright.operators.star import LandedSales, Mart
from martwright.session import checkpoint_root

#: Months after which nearly every late sale has landed.
SETTLED = 24
#: A month counts at most this many times its year's median.
OUTSIZED = 2.0
#: Months' averages must differ this many times as much as by chance before any season counts.
CHANCE = 2.0


def _month_number(ts: str) -> Column:
    return F.year(ts) * 12 + F.month(ts)


def _landed_share(monthly: DataFrame) -> DataFrame:
    """For months 1 to 12 before the forecast day, the share of their revenue that lands in time to be known."""
    settled = monthly.where(F.col("age") > SETTLED).groupBy("lag").agg(F.sum("revenue").alias("revenue"))
    ages = settled.select("*", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("age"))
    known = F.sum(F.when(F.col("lag") < F.col("age"), F.col("revenue")))
    return ages.groupBy("age").agg((known / F.sum("revenue")).alias("share"))


def monthly_revenue_forecast(mart: Mart | LandedSales, cut: dt.date | str, months: int = 6, years: int = 5) -> DataFrame:
    """Revenue of each region in each of the ``months`` (at most 12) from ``cut``, the first day of a month.

    ``mart`` holds what had landed by ``cut``.  Regions without a sale in the
    twelve months before get no forecast; regions known for one year only get
    the same forecast for every month.
    """
    day = to_date(cut)
    now = day.year * 12 + day.month
    checkpoint_root(mart.fact.sparkSession)
    age = F.lit(now) - _month_number("date")
    lag = F.greatest(_month_number("first_batch_at") - _month_number("date"), F.lit(0))
    sales = mart.sales("region").where((F.col("date") < as_of_midnight(day)) & age.between(1, 12 * years))
    # From here on there is one row for each region, month and delay.
    monthly = sales.groupBy("region_name", age.alias("age"), lag.alias("lag")).agg(F.sum("revenue_usd").alias("revenue")).checkpoint()

    active = monthly.where("age <= 12").select("region_name").distinct()
    grid = active.select("region_name", F.explode(F.sequence(F.lit(1), F.lit(12 * years))).alias("age"))
    known = monthly.groupBy("region_name", "age").agg(F.sum("revenue").alias("revenue"))
    filled = grid.join(known, ["region_name", "age"], "left").join(F.broadcast(_landed_share(monthly)), "age", "left")
    share = F.when(F.col("share") > 0, F.col("share")).otherwise(1.0)
    filled = filled.select(
        "region_name",
        F.floor((F.col("age") - 1) / 12).alias("years_ago"),
        # 1 is the calendar month that the forecast begins with.
        (12 - (F.col("age") - 1) % 12).alias("ahead"),
        (F.coalesce("revenue", F.lit(0.0)) / F.coalesce(share, F.lit(1.0))).alias("revenue"),
    )

    middle = filled.groupBy("region_name", "years_ago").agg(F.median("revenue").alias("median"))
    usual = F.when(F.col("median") > 0, F.least("revenue", OUTSIZED * F.col("median"))).otherwise(F.col("revenue"))
    limited = filled.join(middle, ["region_name", "years_ago"]).withColumn("revenue", usual)
    level = limited.groupBy("region_name", "years_ago").agg(F.avg("revenue").alias("level"))
    ratio = limited.join(level.where("level > 0"), ["region_name", "years_ago"]).withColumn("ratio", F.col("revenue") / F.col("level"))

    season = ratio.groupBy("region_name", "ahead").agg(F.avg("ratio").alias("season"), (F.var_samp("ratio") / F.count("ratio")).alias("noise"))
    # The months' averages differ by chance as well; only what exceeds that is a season.
    spread = season.groupBy("region_name").agg((1 - F.try_divide(CHANCE * F.avg("noise"), F.var_samp("season"))).alias("repeats"))
    repeats = F.when(F.col("repeats") > 0, F.col("repeats")).otherwise(0.0)
    expected = season.where(F.col("ahead") <= months).join(spread, "region_name").join(level.where("years_ago = 0"), "region_name")
    month = F.lit(now - 1) + F.col("ahead") - 1
    return expected.select(
        F.col("region_name").alias("region"),
        F.floor(month / 12).cast("int").alias("year"),
        (month % 12 + 1).cast("int").alias("month"),
        F.greatest(F.col("level") * (1 + repeats * (F.col("season") - 1)), F.lit(0.0)).alias("forecast"),
    )
