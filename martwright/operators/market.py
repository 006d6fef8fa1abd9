"""Performance of quoted symbols and growth of countries over all landed fetches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martwright.operators.profiling import quote_price_series


def _change(now: str, before: Column) -> Column:
    """``now / before - 1``; null without an earlier value or where it is 0."""
    return F.when(before != 0, F.col(now) / before - 1)


def symbol_monthly_performance(quote_rows: DataFrame) -> DataFrame:
    """Monthly price bar, return and volatility of every symbol.

    A day counts once, as the latest fetch that carries it prices it.  Returns
    compare with the last day or month that has data, however long ago.  The
    windows hold one symbol's trading days.
    """
    days = quote_price_series(quote_rows).withColumn("_return", _change("close", F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))))
    months = days.groupBy("symbol", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.count(F.lit(1)).alias("trading_days"),
        F.min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"),
        (F.stddev_samp("_return") * 100).alias("volatility_pct"),
    )
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("year", "month"))
    return months.withColumn("return_pct", _change("close", before) * 100).select(
        "symbol", "year", "month", "trading_days", "open", "high", "low", "close", "volume", "return_pct", "volatility_pct"
    )


def gdp_growth_panel(indicator_rows: DataFrame) -> DataFrame:
    """Growth by country and year from all fetch runs, its revisions and its distance from the median country.

    ``indicator_rows`` has ``page_id``, ``fetched_at``, ``country_code``, ``date``
    and ``gdp_growth``; rows without a country code stand for groups of countries.
    """
    year = F.year("date").alias("year")
    per_run = indicator_rows.where("country_code <> ''").groupBy("country_code", year, "fetched_at").agg(F.max(F.struct("page_id", "gdp_growth")).alias("last"))
    value = F.col("last.gdp_growth")
    panel = per_run.groupBy("country_code", "year").agg(F.max_by(value, "fetched_at").alias("gdp_growth"), F.min_by(value, "fetched_at").alias("first_growth"), F.count(F.lit(1)).alias("runs"))
    by_year = Window.partitionBy("country_code").orderBy("year")
    before = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("gdp_growth").over(by_year))
    median = F.median("gdp_growth").over(Window.partitionBy("year"))
    return panel.withColumns({"change": F.col("gdp_growth") - before, "vs_median": F.col("gdp_growth") - median})
