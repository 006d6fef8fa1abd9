"""SQL access to the mart: tables and views by name, parameterised queries."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from martwright.operators import views
from martwright.operators.star import Mart

VIEWS = {
    "monthly_revenue_by_region": views.monthly_revenue_by_region,
    "top_products_by_quarter": views.top_products_by_quarter,
    "customer_lifetime_value_summary": views.customer_lifetime_value_summary,
    "rep_performance_scorecard": views.rep_performance_scorecard,
}


def register_views(mart: Mart) -> list[str]:
    """Register the five mart tables and four views as temporary views.

    Views stay lazy: a query over them is planned together with the tables
    they read, so filters still reach the scans.
    """
    names = []
    for name, df in mart.tables().items():
        df.createOrReplaceTempView(name)
        names.append(name)
    for name, view in VIEWS.items():
        view(mart).createOrReplaceTempView(name)
        names.append(name)
    return names


def query(spark: SparkSession, statement: str, args: dict[str, Any] | None = None) -> DataFrame:
    """Run a read-only SQL statement with named parameters (``:name``)."""
    return spark.sql(statement, args=args or {})
