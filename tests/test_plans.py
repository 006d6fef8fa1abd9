"""Physical plans: filters reach the scan, no Python in the report paths,
no cartesian products."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from martwright import schemas
from martwright.functions.columns import packed_id, unpacked_id
from martwright.operators import star
from martwright.plans import erasure, jobs, pipeline, reconciliation
from martwright.sources.warehouse import Warehouse

REPORTS = [
    "monthly_revenue_by_region", "top_products", "revenue_trend", "slice_sales",
    "top_reps_by_region", "rep_units_vs_revenue", "null_critical_columns", "valid_transactions",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_python_or_cartesian_product(spark, data_dir, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_validity_filter_is_pushed_to_the_scan(spark, data_dir):
    plan = _plan(jobs.valid_transactions(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(transaction_id), IsNotNull(date), IsNotNull(revenue_usd)" in plan


def test_date_range_prunes_on_the_fact_key(spark, data_dir):
    from martwright.operators import reports
    from martwright.sources.tables import landed_transactions, table_path

    mart = star.build_mart(landed_transactions(spark, table_path(os.path.join(data_dir, "sf0.001"), "raw_transactions")))
    plan = reports.top_products(mart, "2023-01-01", "2023-12-31")._jdf.queryExecution().optimizedPlan().toString()
    assert "20230101" in plan and "20231231" in plan


@pytest.mark.parametrize("name", ["monthly_revenue_by_region", "top_products_by_quarter", "customer_lifetime_value_summary", "revenue_mom", "slice_sales"])
def test_reports_scan_the_feed_once_and_join_nothing(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Join" not in plan


def test_a_single_check_reads_its_own_column(spark, data_dir):
    plan = _plan(jobs.invalid_revenue_range(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<revenue_usd:double>" in plan


def test_a_dominant_customer_is_split_over_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    }
    day = F.lit(dt.datetime(2024, 3, 1)).cast("timestamp_ntz")
    made = {
        "transaction_id": F.col("id").cast("string"),
        "date": day,
        "customer_id": F.when(F.col("id") % 10 < 8, "walk-in").otherwise(F.col("id").cast("string")),
        "product_sku": F.concat(F.lit("sku"), F.col("id") % 100),
        "revenue_usd": F.lit(5.0),
        "ingested_at": day,
    }
    columns = [made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.RAW_TRANSACTIONS.fields]
    valid = spark.range(0, 40_000, 1, 8).select(*columns)
    members = valid.where("customer_id <> 'walk-in' or transaction_id = '0'").select("customer_id").withColumn("customer_key", F.xxhash64("customer_id"))
    regions = spark.createDataFrame([], schemas.DIM_REGION)
    products = spark.createDataFrame([], schemas.DIM_PRODUCT)
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        fact = star.keyed_fact(star.fact_rows(valid), star.Mart(None, regions, products, members, None))
        assert fact.where("customer_key is not null").count() == 40_000
        fact = fact.select("transaction_id", "customer_key")
        fact.collect()
        assert "skew=true" in _plan(fact)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture()
def landed(spark):
    """Two batches of two sales each, made up for the test."""
    days = [dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 2)]
    made = [(f"sale {day.day} {i}", day, "someone", "sku", "EMEA", 5.0, 1, "Web", "rep", day) for day in days for i in range(2)]
    return spark.createDataFrame(made, schemas.RAW_TRANSACTIONS)


FIRST_BATCH, SECOND_BATCH = "day(ingested_at) = 1", "day(ingested_at) = 2"


def test_choosing_batches_leaves_landed_rows_in_place(spark, scratch, landed):
    wh = Warehouse(spark, scratch)
    pipeline.load_star_schema(wh, landed.where(FIRST_BATCH))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        pending = pipeline.pending_rows(wh, landed)
        assert "SortMergeJoin" not in _plan(pending)
        assert sorted(r.transaction_id for r in pending.collect()) == ["sale 2 0", "sale 2 1"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_later_batches_are_not_joined_with_the_stored_fact(spark, landed):
    rows = star.with_earlier_pieces(star.build_mart(landed.where(FIRST_BATCH)), landed.where(SECOND_BATCH))
    assert "Join" not in _plan(rows) and rows.count() == 2


def test_new_ids_of_later_batches_are_counted_in_the_written_fact(spark, scratch, landed, monkeypatch):
    compared = []
    monkeypatch.setattr(pipeline, "new_sales", lambda fact, pending, real=pipeline.new_sales: compared.append(1) or real(fact, pending))
    wh = Warehouse(spark, scratch)
    again = landed.where(FIRST_BATCH).withColumn("ingested_at", F.lit("2024-03-03 00:00:00").cast("timestamp_ntz"))
    counts = [[(r.new_ids, r.fact_rows) for r in pipeline.load_star_schema(wh, rows).orderBy("batch_at").collect()] for rows in (landed, again)]
    assert counts == [[(2, 2), (2, 4)], [(0, 4)]] and not compared
    late = landed.where(FIRST_BATCH).withColumns({"transaction_id": F.concat("transaction_id", F.lit(" late")), "ingested_at": F.lit("2024-02-01 00:00:00").cast("timestamp_ntz")})
    assert [(r.new_ids, r.fact_rows) for r in pipeline.load_star_schema(wh, late).collect()] == [(2, 6)] and compared


def test_ids_and_repeated_columns_travel_in_fewer_bytes_and_come_back(spark, landed):
    """The ids are made up; none may be taken for another one."""
    uuid = "0a1b2c3d-4e5f-6071-8293-a4b5c6d7e8f9"
    ids = [uuid, uuid.upper(), uuid.replace("-", ""), uuid + "\n", "", "sixteen letters.", "é", None]
    packed = spark.createDataFrame([(i,) for i in ids], "transaction_id string").withColumn("transaction_id", packed_id())
    assert [len(r[0]) for r in packed.limit(1).collect()] == [16] and packed.distinct().count() == len(ids)
    assert [r[0] for r in packed.select(unpacked_id()).collect()] == ids
    corrected = landed.where(FIRST_BATCH).withColumns({"ingested_at": F.lit("2024-03-09").cast("timestamp_ntz"), "units_sold": F.lit(None).cast("int")})
    fact = star.build_mart(landed.unionByName(corrected)).fact
    back = star.unpacked_sales(star.packed_sales(fact)).select(*fact.columns)
    assert fact.where("units_sold is null").count() == 2 and sorted(back.collect(), key=str) == sorted(fact.collect(), key=str)


def test_sales_are_sorted_by_id_only_after_their_shuffle(spark, landed):
    plan = _plan(star.fact_rows(landed))
    assert plan.count("Exchange") == 1 and plan.rindex("Sort") < plan.index("Exchange")


def test_the_ledger_shuffles_landed_rows_by_id_once(spark, landed):
    assert _plan(reconciliation.landing_ledger(landed)).count("hashpartitioning(transaction_id") == 1


def test_an_erasure_leaves_stored_sales_where_they_are(spark, scratch, landed, monkeypatch):
    wh = Warehouse(spark, scratch)
    pipeline.load_star_schema(wh, landed)
    moved = []
    monkeypatch.setattr(DataFrame, "repartitionByRange", lambda df, *by: moved.append(by) or df)
    erasure.erase_customers(wh, ["someone"], dt.datetime(2024, 3, 3))
    fact = pipeline.read_mart(wh).fact
    assert fact.count() == 4 and fact.where("customer_key is not null").isEmpty() and not moved


def test_large_dimensions_are_never_broadcast(spark, scratch, landed, monkeypatch):
    """Two members are many here; sales that outnumber them are not sorted either."""
    wh = Warehouse(spark, scratch)
    named = landed.withColumns({"customer_id": F.col("transaction_id"), "product_sku": F.col("transaction_id")})
    pipeline.load_star_schema(wh, named.where(FIRST_BATCH))
    monkeypatch.setattr(pipeline, "MANY_MEMBERS", 2)
    pipeline.load_star_schema(wh, named.where(SECOND_BATCH))
    for n_sales, join in ((5, "ShuffledHashJoin"), (4, "SortMergeJoin")):
        sales = pipeline.without_large_broadcasts(pipeline.read_mart(wh), n_sales).sales("customer", "product")
        plan = _plan(sales)
        assert plan.count(join) == 2 and "Broadcast" not in plan
        assert all(r.customer_id == r.product_sku == r.transaction_id for r in sales.collect()) and sales.count() == 4
