"""Named queries over a folder of landed tables.

Each function takes a session and the folder holding the landed Parquet
tables (``raw_transactions``, ``quote_payloads``, ``indicator_pages``,
``ingestion_log``, ``validation_log``, ``check_sql``) and returns a
``DataFrame``.  Reports read the sales that a load of all landed transactions
would store, in one pass and without surrogate keys, so they always reflect
every landed batch.  Default
parameters are those of the standard reporting page.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import schemas
from martwright.functions.columns import as_of_midnight
from martwright.operators import customers_products, forecast, growth, keys, market, monitoring, profiling, quality, reports, star, views
from martwright.plans import erasure, pipeline, reconciliation, stored_reports
from martwright.session import scratch_path
from martwright.sources import feeds
from martwright.sources.tables import conform_transactions, landed_transactions, read_table, table_path
from martwright.sources.warehouse import Warehouse
from martwright.streaming import jobs as streams

REPORT_DAY = "2024-03-15"
WINDOW_END = "2024-07-01"
FORECAST_DAY = "2024-01-01"
YEAR_START, YEAR_END = "2023-01-01", "2023-12-31"
STANDARD_CHANNELS = ["Direct", "Partner", "Web", "Store", "Marketplace"]


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return landed_transactions(spark, table_path(base, "raw_transactions"))


def _sales(spark: SparkSession, base: str) -> star.LandedSales:
    return star.landed_sales(_raw(spark, base))


def _mart(spark: SparkSession, base: str) -> star.Mart:
    return star.build_mart(_raw(spark, base))


def _members(spark: SparkSession, base: str) -> star.Mart:
    return star.landed_members(_raw(spark, base))


def _quotes(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, table_path(base, "quote_payloads"), schemas.QUOTE_PAYLOADS)


def _pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, table_path(base, "indicator_pages"), schemas.INDICATOR_PAGES)


def _ingestion_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, table_path(base, "ingestion_log"), schemas.INGESTION_LOG)


def _validation_log(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, table_path(base, "validation_log"), schemas.VALIDATION_LOG)


def _user_checks(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, table_path(base, "check_sql"), schemas.CHECK_SQL)


def _warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse.create(spark, scratch_path(spark, name))


_CHECK_COLUMNS = ["check_name", "records_checked", "records_failed", "failure_rate"]


def _one_check(spark: SparkSession, base: str, name: str, as_of: str = WINDOW_END) -> DataFrame:
    return quality.single_check(_raw(spark, base), name, as_of).select(*_CHECK_COLUMNS)


# --- feeds ---------------------------------------------------------------------------


def flatten_daily_quotes(spark: SparkSession, base: str) -> DataFrame:
    return feeds.flatten_daily_quotes(_quotes(spark, base)).drop("fetched_at")


def flatten_indicator_pages(spark: SparkSession, base: str) -> DataFrame:
    return feeds.flatten_indicator_pages(_pages(spark, base))


def rejected_feed_payloads(spark: SparkSession, base: str) -> DataFrame:
    """The quarantine list; the rejected bodies are kept unchanged beside it."""
    wh = _warehouse(spark, "rejected")
    wh.append(pipeline.REJECTED_PAYLOADS, feeds.rejected_payloads(_quotes(spark, base), _pages(spark, base)))
    stored = wh.read_log(pipeline.REJECTED_PAYLOADS, pipeline.REJECTED_SCHEMA)
    return stored.drop("body")


def quote_restatements(spark: SparkSession, base: str) -> DataFrame:
    return profiling.quote_restatements(feeds.flatten_daily_quotes(_quotes(spark, base)))


def quote_price_series(spark: SparkSession, base: str) -> DataFrame:
    return profiling.quote_price_series(feeds.flatten_daily_quotes(_quotes(spark, base)))


def symbol_monthly_performance(spark: SparkSession, base: str) -> DataFrame:
    return market.symbol_monthly_performance(feeds.flatten_daily_quotes(_quotes(spark, base)))


def gdp_growth_panel(spark: SparkSession, base: str) -> DataFrame:
    return market.gdp_growth_panel(feeds.indicator_rows(feeds.parse_indicator_pages(_pages(spark, base))))


def conform_transactions_schema(spark: SparkSession, base: str) -> DataFrame:
    return conform_transactions(spark.read.parquet(table_path(base, "raw_transactions")))


# --- quality -------------------------------------------------------------------------


def null_critical_columns(spark: SparkSession, base: str) -> DataFrame:
    return _one_check(spark, base, "null_critical_columns")


def invalid_revenue_range(spark: SparkSession, base: str) -> DataFrame:
    return _one_check(spark, base, "invalid_revenue_range")


def duplicate_transaction_id(spark: SparkSession, base: str) -> DataFrame:
    return _one_check(spark, base, "duplicate_transaction_id")


def invalid_date_range(spark: SparkSession, base: str) -> DataFrame:
    return _one_check(spark, base, "invalid_date_range")


def missing_customer_id(spark: SparkSession, base: str) -> DataFrame:
    return _one_check(spark, base, "missing_customer_id")


def batch_volume_alerts(spark: SparkSession, base: str) -> DataFrame:
    return profiling.batch_volume_alerts(_raw(spark, base), expected=5000)


def batch_lateness_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiling.batch_lateness_profile(_raw(spark, base))


def late_arrival_backfill_report(spark: SparkSession, base: str) -> DataFrame:
    return profiling.late_arrival_backfill_report(_raw(spark, base), max_days_late=7)


def customer_attribute_history(spark: SparkSession, base: str) -> DataFrame:
    return profiling.customer_attribute_history(_raw(spark, base))


def spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    return profiling.spelling_variants(_raw(spark, base))


def transaction_corrections(spark: SparkSession, base: str) -> DataFrame:
    return profiling.transaction_corrections(_raw(spark, base))


def month_close_restatement(spark: SparkSession, base: str) -> DataFrame:
    return profiling.month_close_restatement(_raw(spark, base))


def customer_attribute_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return profiling.customer_attribute_conflicts(_raw(spark, base))


def valid_transactions(spark: SparkSession, base: str) -> DataFrame:
    return star.valid_transactions(_raw(spark, base))


def quarantine_invalid_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Rows that cannot load, written to their own table and read back."""
    wh = _warehouse(spark, "quarantine")
    pipeline.quarantine_transactions(wh, _raw(spark, base))
    return wh.read_log(pipeline.QUARANTINE, pipeline.QUARANTINE_SCHEMA)


def run_user_checks(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark, "user-checks")
    return pipeline.run_user_checks(
        wh, _raw(spark, base), _user_checks(spark, base), dt.datetime(2024, 7, 1)
    ).select(*_CHECK_COLUMNS)


def validate_transaction_batches(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark, "validate")
    pipeline.validate_transaction_batches(wh, _raw(spark, base))
    return wh.read_log(pipeline.VALIDATION_LOG, schemas.VALIDATION_LOG)


def validate_batches_with_user_checks(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark, "validate-user")
    pipeline.validate_batches_with_user_checks(wh, _raw(spark, base), _user_checks(spark, base))
    return wh.read_log(pipeline.VALIDATION_LOG, schemas.VALIDATION_LOG)


# --- log monitoring --------------------------------------------------------------------


def daily_ingestion_volume(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.daily_ingestion_volume(_ingestion_log(spark, base))


def quality_score_by_day(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.quality_score_by_day(_validation_log(spark, base))


def ingestion_failures_by_source(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.ingestion_failures_by_source(_ingestion_log(spark, base))


def feed_freshness(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.feed_freshness(_ingestion_log(spark, base), dt.datetime(2024, 7, 1))


def validation_trend_by_check(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.validation_trend_by_check(_validation_log(spark, base))


def records_ingested_today(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.records_ingested_today(_ingestion_log(spark, base), REPORT_DAY, "pos_transactions", 5000)


def data_quality_score(spark: SparkSession, base: str) -> DataFrame:
    return monitoring.data_quality_score(_validation_log(spark, base), REPORT_DAY)


def dashboard_kpis(spark: SparkSession, base: str) -> DataFrame:
    return reports.dashboard_kpis(
        _sales(spark, base), _ingestion_log(spark, base), _validation_log(spark, base), REPORT_DAY
    )


# --- the mart ---------------------------------------------------------------------------


def load_star_schema(spark: SparkSession, base: str) -> DataFrame:
    """Load every landed batch into a fresh mart and read the fact back.

    The load inserts new dimension members with stable keys, upserts the fact
    and writes one audit row per batch; the result is the stored fact with
    natural keys.
    """
    wh = _warehouse(spark, "load")
    pipeline.load_star_schema(wh, _raw(spark, base))
    return star.natural_fact(pipeline.read_mart(wh))


def fact_from_one_batch(spark: SparkSession, base: str) -> DataFrame:
    return star.single_batch_fact(star.valid_transactions(_raw(spark, base)))


def dim_region_members(spark: SparkSession, base: str) -> DataFrame:
    return _mart(spark, base).dim_region


def dim_product_members(spark: SparkSession, base: str) -> DataFrame:
    return _mart(spark, base).dim_product


def dim_customer_members(spark: SparkSession, base: str) -> DataFrame:
    return _mart(spark, base).dim_customer


def dim_date_members(spark: SparkSession, base: str) -> DataFrame:
    return _mart(spark, base).dim_date


def assign_surrogate_keys(spark: SparkSession, base: str) -> DataFrame:
    """Keys of the three keyed dimensions with the batch that introduced each."""
    valid = star.valid_transactions(_raw(spark, base))
    members = {
        "region": star.region_members(valid).withColumnRenamed("region_name", "natural_key"),
        "product": star.product_members(valid).withColumnRenamed("product_sku", "natural_key"),
        "customer": star.customer_members(valid).withColumnRenamed("customer_id", "natural_key"),
    }
    keyed = [
        keys.assign_surrogate_keys(found, "natural_key", "surrogate_key").select(
            F.lit(name).alias("dimension"), "natural_key", "first_batch_at", "surrogate_key"
        )
        for name, found in members.items()
    ]
    return functools.reduce(DataFrame.unionByName, keyed)


def monthly_revenue_by_region(spark: SparkSession, base: str) -> DataFrame:
    return views.monthly_revenue_by_region(_sales(spark, base))


def top_products_by_quarter(spark: SparkSession, base: str) -> DataFrame:
    return views.top_products_by_quarter(_sales(spark, base))


def customer_lifetime_value_summary(spark: SparkSession, base: str) -> DataFrame:
    return views.customer_lifetime_value_summary(_sales(spark, base))


def rep_performance_scorecard(spark: SparkSession, base: str) -> DataFrame:
    return views.rep_performance_scorecard(_sales(spark, base))


def region_options(spark: SparkSession, base: str) -> DataFrame:
    return reports.region_options(_members(spark, base))


def category_options(spark: SparkSession, base: str) -> DataFrame:
    return reports.category_options(_members(spark, base))


def channel_options(spark: SparkSession, base: str) -> DataFrame:
    return reports.channel_options(_sales(spark, base))


def date_bounds(spark: SparkSession, base: str) -> DataFrame:
    return reports.date_bounds(_members(spark, base), WINDOW_END)


def slice_sales(spark: SparkSession, base: str) -> DataFrame:
    return reports.slice_sales(
        _sales(spark, base), "2022-01-01", "2022-12-31", ["EMEA", "APAC"], ["General"], ["Web", "Store"]
    )


def latest_months_revenue(spark: SparkSession, base: str) -> DataFrame:
    return reports.latest_months_revenue(_sales(spark, base), None, 2)


def revenue_mom(spark: SparkSession, base: str) -> DataFrame:
    return reports.revenue_mom(_sales(spark, base), None)


def revenue_mom_by_region(spark: SparkSession, base: str) -> DataFrame:
    return reports.revenue_mom_by_region(_sales(spark, base))


def revenue_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.revenue_trend(_sales(spark, base), YEAR_START, YEAR_END, ["NORAM", "EMEA"])


def top_products(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_products(_sales(spark, base), YEAR_START, YEAR_END, 10)


def revenue_by_region_channel(spark: SparkSession, base: str) -> DataFrame:
    return reports.revenue_by_region_channel(_sales(spark, base), None, None)


def region_channel_matrix(spark: SparkSession, base: str) -> DataFrame:
    return reports.region_channel_matrix(_sales(spark, base), None, STANDARD_CHANNELS)


def rep_units_vs_revenue(spark: SparkSession, base: str) -> DataFrame:
    return reports.rep_units_vs_revenue(_sales(spark, base), None)


def acquisition_funnel(spark: SparkSession, base: str) -> DataFrame:
    return reports.acquisition_funnel(_members(spark, base))


def top_customers_by_revenue(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_customers_by_revenue(_sales(spark, base), 20)


def top_reps_by_region(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_reps_by_region(_sales(spark, base), 3)


def top_products_per_quarter(spark: SparkSession, base: str) -> DataFrame:
    return reports.top_products_per_quarter(_sales(spark, base), 5)


def monthly_channel_mix(spark: SparkSession, base: str) -> DataFrame:
    return reports.monthly_channel_mix(_sales(spark, base))


def customer_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    return reports.customer_cohort_retention(_sales(spark, base))


def approx_distinct_customers_by_month(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_distinct_customers_by_month(_sales(spark, base))


def approx_revenue_percentiles_by_region(spark: SparkSession, base: str) -> DataFrame:
    return reports.approx_revenue_percentiles_by_region(_sales(spark, base))


def revenue_anomaly_flags(spark: SparkSession, base: str) -> DataFrame:
    return reports.revenue_anomaly_flags(_sales(spark, base))


def customer_rfm_scores(spark: SparkSession, base: str) -> DataFrame:
    return customers_products.customer_rfm_scores(_sales(spark, base), WINDOW_END)


def product_abc_classes(spark: SparkSession, base: str) -> DataFrame:
    return customers_products.product_abc_classes(_sales(spark, base))


def cross_sell_products(spark: SparkSession, base: str) -> DataFrame:
    return customers_products.cross_sell_products(_sales(spark, base), 5)


def acquisition_channel_value(spark: SparkSession, base: str) -> DataFrame:
    return growth.acquisition_channel_value(views.customer_lifetime_value_summary(_sales(spark, base)), _members(spark, base).dim_customer)


def growth_insights(spark: SparkSession, base: str) -> DataFrame:
    return growth.growth_insights(_sales(spark, base), _members(spark, base).dim_customer, WINDOW_END)


def monthly_revenue_forecast(spark: SparkSession, base: str) -> DataFrame:
    """The first half of 2024, from the batches that had landed before it."""
    landed = _raw(spark, base).where(F.col("ingested_at") < as_of_midnight(FORECAST_DAY))
    return forecast.monthly_revenue_forecast(star.landed_sales(landed), FORECAST_DAY)


# --- pipeline runs -----------------------------------------------------------------------


def ingest_transaction_batches(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark, "ingest-transactions")
    pipeline.ingest_transaction_batches(wh, _raw(spark, base))
    return wh.read_log(pipeline.INGESTION_LOG, schemas.INGESTION_LOG)


def ingest_daily_quotes(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark, "ingest-quotes")
    pipeline.ingest_daily_quotes(wh, _quotes(spark, base))
    return wh.read(pipeline.QUOTES_TABLE, schemas.API_FINANCIAL_DATA)


def ingest_gdp_indicators(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark, "ingest-indicators")
    pipeline.ingest_gdp_indicators(wh, _pages(spark, base))
    return wh.read(pipeline.INDICATORS_TABLE, schemas.API_ECONOMIC_DATA)


def ingest_all_feeds(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark, "ingest-all")
    pipeline.ingest_all_feeds(wh, _raw(spark, base), _quotes(spark, base), _pages(spark, base))
    return wh.read_log(pipeline.INGESTION_LOG, schemas.INGESTION_LOG)


def nightly_run(spark: SparkSession, base: str) -> DataFrame:
    wh = _warehouse(spark, "nightly")
    return pipeline.nightly_run(wh, _raw(spark, base))


def reconcile_landing_to_fact(spark: SparkSession, base: str) -> DataFrame:
    """Load all batches and account for every landed row; a fact that differs is reported in the log."""
    wh, raw = _warehouse(spark, "reconcile"), _raw(spark, base)
    pipeline.load_star_schema(wh, raw)
    wh.replace("landing_ledger", reconciliation.landing_ledger(raw))
    ledger = spark.read.parquet(wh.current_locations()["landing_ledger"])
    reconciliation.unaccounted(wh, ledger)
    return ledger


def refresh_report_tables(spark: SparkSession, base: str) -> DataFrame:
    """Store the four reporting views, load the last month's batches and refresh them."""
    wh, raw = _warehouse(spark, "reports"), _raw(spark, base)
    earlier = F.col("ingested_at") < F.lit("2024-06-01 00:00:00").cast("timestamp_ntz")
    pipeline.load_star_schema(wh, raw.where(earlier))
    stored_reports.refresh_reports(wh)
    pipeline.load_star_schema(wh, raw.where(~earlier))
    return stored_reports.refresh_reports(wh)


def erase_customers(spark: SparkSession, base: str) -> DataFrame:
    """Erase two customers between two loads and read the fact, which keeps their sales without a name."""
    wh, raw = _warehouse(spark, "erase"), _raw(spark, base)
    erased_at = dt.datetime(2024, 1, 1)
    earlier = F.col("ingested_at") < F.lit(erased_at.isoformat(sep=" ")).cast("timestamp_ntz")
    for rows in (raw.where(earlier), raw.where(~earlier)):
        pipeline.stage_latest_batch(wh, rows)
        pipeline.quarantine_transactions(wh, rows)
        pipeline.load_star_schema(wh, rows)
        if not erasure.erased_digests(wh):
            erasure.erase_customers(wh, ["CU-00000000", "CU-00000001"], erased_at)
    return star.natural_fact(pipeline.read_mart(wh))


# --- streams over the landed tables ------------------------------------------------------------


def _stream_setup(spark: SparkSession, name: str) -> tuple[Warehouse, str]:
    wh = _warehouse(spark, name)
    return wh, f"{wh.root}/_stream_checkpoint"


def _transaction_stream(spark: SparkSession, base: str) -> DataFrame:
    return streams.read_landing(spark, base, schemas.RAW_TRANSACTIONS, "raw_transactions.parquet")


def streaming_fact_upsert(spark: SparkSession, base: str) -> DataFrame:
    wh, checkpoint = _stream_setup(spark, "stream-fact")
    streams.run_available(streams.start_fact_upsert(_transaction_stream(spark, base), wh, checkpoint))
    return star.natural_fact(pipeline.read_mart(wh))


def streaming_quality_monitor(spark: SparkSession, base: str) -> DataFrame:
    wh, checkpoint = _stream_setup(spark, "stream-quality")
    streams.run_available(streams.start_quality_monitor(_transaction_stream(spark, base), wh, checkpoint))
    return streams.quality_monitor_results(wh)


def streaming_ingestion_monitor(spark: SparkSession, base: str) -> DataFrame:
    wh, checkpoint = _stream_setup(spark, "stream-ingestion")
    log_stream = streams.read_landing(spark, base, schemas.INGESTION_LOG, "ingestion_log.parquet")
    streams.run_available(streams.start_ingestion_monitor(log_stream, wh, checkpoint))
    return streams.ingestion_monitor_results(wh)


def late_tolerant_daily_revenue_stream(spark: SparkSession, base: str) -> DataFrame:
    wh, checkpoint = _stream_setup(spark, "stream-revenue")
    streams.run_available(streams.start_late_tolerant_revenue(_transaction_stream(spark, base), wh, checkpoint))
    return streams.daily_revenue(wh)
