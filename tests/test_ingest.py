"""Landing all feeds: a failing feed is logged and the others still land."""

import os

from pyspark.sql import functions as F

from martwright import schemas
from martwright.plans import pipeline
from martwright.sources.tables import landed_transactions, read_table, table_path
from martwright.sources.warehouse import Warehouse


def test_one_failing_feed_does_not_stop_the_others(spark, data_dir, scratch):
    base = os.path.join(data_dir, "sf0.001")
    raw = landed_transactions(spark, table_path(base, "raw_transactions"))
    pages = read_table(spark, table_path(base, "indicator_pages"), schemas.INDICATOR_PAGES)
    quotes = read_table(spark, table_path(base, "quote_payloads"), schemas.QUOTE_PAYLOADS)
    # A quote landing whose files cannot be read, made up for the test.
    broken = quotes.withColumn("body", F.raise_error(F.lit("landing unreadable")).cast("string"))
    wh = Warehouse.create(spark, scratch)
    failed = pipeline.ingest_all_feeds(wh, raw, broken, pages)
    assert failed == [pipeline.SOURCE_QUOTES]
    log = wh.read_log(pipeline.INGESTION_LOG, schemas.INGESTION_LOG)
    by_source = {r.source: (r.n, r.ok) for r in log.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("status") == "Success", 1)).alias("ok")).collect()}
    assert by_source[pipeline.SOURCE_TRANSACTIONS][0] == raw.select("ingested_at").distinct().count()
    assert by_source[pipeline.SOURCE_INDICATORS][1] >= 1
    assert by_source[pipeline.SOURCE_QUOTES] == (1, 0)
    assert wh.read(pipeline.INDICATORS_TABLE, schemas.API_ECONOMIC_DATA).count() > 0
    assert wh.read(pipeline.STAGING_TABLE, schemas.RAW_TRANSACTIONS).count() > 0


def test_indicator_run_without_rows_keeps_the_table(spark, scratch):
    import datetime as dt

    # Made-up pages for the test: one good run, then a run of error bodies.
    good = '[{"page": 1}, [{"countryiso3code": "AAA", "date": "2020", "value": 1.5}]]'
    first = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), good)], schemas.INDICATOR_PAGES)
    errors = spark.createDataFrame(
        [(2, dt.datetime(2024, 2, 1), '[{"message": []}]'), (3, dt.datetime(2024, 2, 1), '[{"page": 1}, null]')],
        schemas.INDICATOR_PAGES,
    )
    wh = Warehouse.create(spark, scratch)
    pipeline.ingest_gdp_indicators(wh, first)
    pipeline.ingest_gdp_indicators(wh, errors)
    rows = [tuple(r) for r in wh.read(pipeline.INDICATORS_TABLE, schemas.API_ECONOMIC_DATA).collect()]
    assert rows == [("AAA", dt.datetime(2020, 1, 1), 1.5)]
    statuses = sorted(r.status for r in wh.read_log(pipeline.INGESTION_LOG, schemas.INGESTION_LOG).collect())
    assert statuses[0].startswith("Failed: ") and statuses[1] == "Success"
