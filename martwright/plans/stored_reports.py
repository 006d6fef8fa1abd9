"""The mart's reporting views as stored tables that follow the loads.

A refresh finds the groups (for instance a month and region) that hold sales
inserted or changed since the last one, computes only these from the stored
fact and keeps the other rows of each report.  All reports become current in
one commit, so a refresh that fails leaves the previous ones readable.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators import views
from martwright.operators.star import Mart
from martwright.plans import pipeline
from martwright.schemas import BIGINT, DATE, DOUBLE, INT, STRING, struct
from martwright.session import checkpoint_root
from martwright.sources.warehouse import Warehouse

REFRESHED = "reports_refreshed"
#: The number of the last load that the stored reports cover.
REFRESHED_SCHEMA = struct(("loads", BIGINT))


@dataclass(frozen=True)
class Report:
    """A stored view: what makes it, its columns, and the fact columns that decide a row's group."""

    view: Callable[[Mart], DataFrame]
    schema: object
    group: tuple[str, ...]
    fact_group: Callable[[], list[Column]]
    revenue: str = "total_revenue"


def _quarter() -> Column:
    return F.ceil(views.year_month()[1] / 3).alias("quarter")


REPORTS = {
    "monthly_revenue_by_region": Report(
        views.monthly_revenue_by_region,
        struct(("year", INT), ("month", INT), ("region_name", STRING), ("total_revenue", DOUBLE), ("total_units", BIGINT)),
        ("year", "month", "region_name"),
        lambda: [*views.year_month(), F.col("region_key")],
    ),
    "top_products_by_quarter": Report(
        views.top_products_by_quarter,
        struct(("year", INT), ("quarter", INT), ("product_sku", STRING), ("category", STRING), ("total_revenue", DOUBLE)),
        ("year", "quarter", "product_sku"),
        lambda: [views.year_month()[0], _quarter(), F.col("product_key")],
    ),
    "customer_lifetime_value_summary": Report(
        views.customer_lifetime_value_summary,
        struct(("customer_id", STRING), ("segment", STRING), ("first_purchase_date", DATE), ("latest_purchase_date", DATE), ("total_orders", BIGINT), ("lifetime_revenue", DOUBLE)),
        ("customer_id",),
        lambda: [F.col("customer_key")],
        "lifetime_revenue",
    ),
    "rep_performance_scorecard": Report(
        views.rep_performance_scorecard,
        struct(("rep_id", STRING), ("region_name", STRING), ("deals_closed", BIGINT), ("total_revenue", DOUBLE), ("total_units", BIGINT)),
        ("rep_id", "region_name"),
        lambda: [F.col("rep_id"), F.col("region_key")],
    ),
}


def table_of(report: str) -> str:
    return f"reports/{report}"


def read_report(wh: Warehouse, report: str) -> DataFrame:
    """The stored rows of a report (none before the first refresh)."""
    return wh.read(table_of(report), REPORTS[report].schema)


def _with_fact(mart: Mart, fact: DataFrame) -> Mart:
    return Mart(fact, mart.dim_region, mart.dim_product, mart.dim_customer, mart.dim_date)


def _matches(left: DataFrame, right: DataFrame, names: tuple[str, ...], how: str) -> DataFrame:
    """Semi or anti join on ``names``, where a null equals a null."""
    right = right.select(*[F.col(c).alias(f"_{c}") for c in names]).distinct()
    return left.join(right, functools.reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in names]), how)


def refresh_reports(wh: Warehouse) -> DataFrame:
    """Bring the four stored reports up to the loaded mart.

    Returns for each ``report`` its ``report_rows``, the ``rows_touched``, i.e.
    those with a sale that was inserted or changed since the last refresh, and
    the ``total_revenue``.  Batches that arrived in pieces or out of order can
    move a sale from one group to another; after these the reports are computed
    whole.
    """
    checkpoint_root(wh.spark)
    mart = pipeline.read_mart(wh)
    mart = pipeline.without_large_broadcasts(mart, mart.fact.count())
    since = wh.read(REFRESHED, REFRESHED_SCHEMA).agg(F.max("loads")).first()[0] or 0
    news = pipeline.loaded_batches(wh).where(F.col("loaded_in") > since).agg(F.max("loaded_in"), F.min("in_order")).first()
    up_to, in_order = news[0] or since, news[1] is not False
    changed = mart.fact.where(F.col("changed_in") > since)
    tables, touched = {}, {}
    for name, report in REPORTS.items():
        if since:  # the first refresh touches every row
            touched[name] = report.view(_with_fact(mart, changed)).select(*report.group).checkpoint()
        if up_to == since:
            continue
        if since == 0 or not in_order:
            tables[table_of(name)] = report.view(mart)
            continue
        keys = [f"_group{i}" for i in range(len(report.fact_group()))]
        grouped = lambda fact: fact.withColumns(dict(zip(keys, report.fact_group())))
        affected = _matches(grouped(mart.fact), grouped(changed), tuple(keys), "left_semi").drop(*keys)
        kept = _matches(read_report(wh, name), touched[name], report.group, "left_anti")
        tables[table_of(name)] = kept.unionByName(report.view(_with_fact(mart, affected)))
    if tables:
        wh.commit(tables | {REFRESHED: wh.spark.createDataFrame([(up_to,)], REFRESHED_SCHEMA)}, note="refresh reports")
    n_touched = {name: F.lit(touched[name].count()).cast("bigint") if since else F.count(F.lit(1)) for name in REPORTS}
    summaries = [
        read_report(wh, name).agg(
            F.lit(name).alias("report"), F.count(F.lit(1)).alias("report_rows"), n_touched[name].alias("rows_touched"), F.coalesce(F.sum(report.revenue), F.lit(0.0)).alias("total_revenue")
        )
        for name, report in REPORTS.items()
    ]
    return functools.reduce(DataFrame.unionByName, summaries)
