"""The star-schema load on hand-built batches with hand-derived results.

Batch A holds the edge cases of validity, quality checks, weekday numbering,
customer attributes from different rows and NULL natural keys; batch B
re-sends one id with new measures and new attributes that must not apply.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martwright.operators import reports, star, views
from martwright.plans import pipeline
from martwright.sources.warehouse import Warehouse
from tests.helpers import raw_frame

AS_OF = "2024-03-15"
BATCH_A = "2024-03-15 01:00:00"
BATCH_B = "2024-03-16 01:00:00"
SPACE = " "

# Made-up sales for the test.
ROWS_A = [
    ("tx01", "2024-01-07 09:00:00", "c1", "p1", "EMEA", 100.0, 1, "Retail", "r1"),
    ("tx02", "2024-01-20 12:00:00", "c1", "p2", "LATAM", 300.0, 3, "Direct", "r1"),
    ("tx03", "2024-03-15 00:00:00", "c2", "p1", "EMEA", 200.0, 2, "Online", "r2"),
    ("tx04", "2024-03-15 10:00:00", "c2", "p2", "APAC", 400.0, 4, "Online", "r2"),
    ("tx05", "2024-03-01 08:00:00", None, "p1", None, 50.0, 5, None, "r3"),
    ("tx06", "2019-03-14 23:59:59", SPACE, None, "EMEA", 10.0, 1, "Partner", "r3"),
    ("tx07", "2024-02-10 00:00:00", "c3", "p1", "EMEA", 0.0, 1, "Direct", "r1"),
    ("tx08", "2024-02-10 00:00:00", "c3", "p1", "EMEA", 1000000.0, 1, "Direct", "r1"),
    ("tx09", "2024-02-10 00:00:00", "c3", "p1", "EMEA", None, 1, "Direct", "r1"),
    ("tx10", None, "c3", "p1", "EMEA", 70.0, 1, "Direct", "r1"),
    (None, "2024-02-10 00:00:00", "c3", "p1", "EMEA", 80.0, 1, "Direct", "r1"),
    ("tx07", "2024-02-11 00:00:00", "c3", "p1", "EMEA", -150.0, 1, "Direct", "r1"),
    ("tx07", "2024-02-12 00:00:00", "c3", "p1", "EMEA", 2000000.0, 1, "Direct", "r1"),
]
ROWS_B = [
    ("tx01", "2024-02-02 00:00:00", "c9", "p9", "North America", 150.0, None, "Direct", "r9"),
    ("tx11", "2024-03-10 00:00:00", "c1", "p1", "APAC", 25.0, 1, "Direct", "r1"),
]


@pytest.fixture(scope="module")
def batch_a(spark):
    return raw_frame(spark, ROWS_A, BATCH_A)


@pytest.fixture(scope="module")
def both(spark, batch_a):
    return batch_a.unionByName(raw_frame(spark, ROWS_B, BATCH_B))


def test_fact_and_dimensions_after_batch_a(batch_a):
    mart = star.build_mart(batch_a)
    fact = {r.transaction_id: r for r in star.natural_fact(mart).collect()}
    assert sorted(fact) == ["tx01", "tx02", "tx03", "tx04", "tx05", "tx06"]
    assert sum(r.revenue_usd for r in fact.values()) == pytest.approx(1060.0)
    assert fact["tx05"].customer_id is None and fact["tx05"].region is None
    assert sorted(r.region_name for r in mart.dim_region.collect()) == ["APAC", "EMEA", "LATAM"]
    assert sorted(r.product_sku for r in mart.dim_product.collect()) == ["p1", "p2"]
    customers = {r.customer_id: (r.region, r.acquisition_channel) for r in mart.dim_customer.collect()}
    assert customers == {SPACE: ("EMEA", "Partner"), "c1": ("LATAM", "Retail"), "c2": ("EMEA", "Online")}
    days = {r.date_key: r.day_of_week for r in mart.dim_date.collect()}
    assert days == {20190314: 4, 20240107: 0, 20240120: 6, 20240301: 5, 20240315: 5}


def test_views_after_batch_a(batch_a):
    mart = star.build_mart(batch_a)
    v1 = {(r.year, r.month, r.region_name): (r.total_revenue, r.total_units) for r in views.monthly_revenue_by_region(mart).collect()}
    assert v1 == {
        (2019, 3, "EMEA"): (10.0, 1),
        (2024, 1, "EMEA"): (100.0, 1),
        (2024, 1, "LATAM"): (300.0, 3),
        (2024, 3, "APAC"): (400.0, 4),
        (2024, 3, "EMEA"): (200.0, 2),
    }
    v2 = {(r.year, r.quarter, r.product_sku): r.total_revenue for r in views.top_products_by_quarter(mart).collect()}
    assert v2 == {(2024, 1, "p1"): 350.0, (2024, 1, "p2"): 700.0}
    v3 = {r.customer_id: (r.total_orders, r.lifetime_revenue) for r in views.customer_lifetime_value_summary(mart).collect()}
    assert v3 == {SPACE: (1, 10.0), "c1": (2, 400.0), "c2": (2, 600.0)}
    v4 = {(r.rep_id, r.region_name): (r.deals_closed, r.total_revenue) for r in views.rep_performance_scorecard(mart).collect()}
    assert v4 == {
        ("r1", "EMEA"): (1, 100.0),
        ("r1", "LATAM"): (1, 300.0),
        ("r2", "APAC"): (1, 400.0),
        ("r2", "EMEA"): (1, 200.0),
        ("r3", "EMEA"): (1, 10.0),
    }


def test_reports_after_batch_a(batch_a):
    mart = star.build_mart(batch_a)
    mom = reports.revenue_mom(mart).first()
    assert (mom.current_revenue, mom.previous_revenue, mom.change_pct) == (600.0, 400.0, 50.0)
    top = [(r.product_sku, r.rev) for r in reports.top_products(mart, None, None).collect()]
    assert top == [("p2", 700.0), ("p1", 350.0)]
    channels = ["Direct", "Online", "Partner", "Retail"]
    matrix = {r.region_name: tuple(r[c] for c in channels) for r in reports.region_channel_matrix(mart, None, channels).collect()}
    assert matrix == {
        "APAC": (0.0, 400.0, 0.0, 0.0),
        "EMEA": (0.0, 200.0, 10.0, 100.0),
        "LATAM": (300.0, 0.0, 0.0, 0.0),
    }
    reps = {r.rep_id: (r.units, r.rev) for r in reports.rep_units_vs_revenue(mart).collect()}
    assert reps == {"r1": (4, 400.0), "r2": (6, 600.0), "r3": (1, 10.0)}
    funnel = sorted((r.acquisition_channel, r.users) for r in reports.acquisition_funnel(mart).collect())
    assert funnel == [("Online", 1), ("Partner", 1), ("Retail", 1)]


def test_empty_filter_list_matches_nothing(batch_a):
    mart = star.build_mart(batch_a)
    assert reports.slice_sales(mart, None, None, [], None, None).count() == 0
    assert reports.revenue_by_region_channel(mart, ["EMEA"], []).count() == 0


def test_batch_b_updates_only_the_measures(both):
    mart = star.build_mart(both)
    fact = {r.transaction_id: r for r in star.natural_fact(mart).collect()}
    assert len(fact) == 7
    tx01 = fact["tx01"]
    assert (tx01.revenue_usd, tx01.units_sold) == (150.0, None)
    assert (tx01.date, tx01.customer_id, tx01.product_sku, tx01.region, tx01.channel, tx01.rep_id) == (
        dt.datetime(2024, 1, 7, 9), "c1", "p1", "EMEA", "Retail", "r1")
    customers = {r.customer_id: (r.region, r.acquisition_channel) for r in mart.dim_customer.collect()}
    assert customers["c1"] == ("LATAM", "Retail") and "c9" in customers
    assert {"North America"} <= {r.region_name for r in mart.dim_region.collect()}
    assert {20240202, 20240310} <= {r.date_key for r in mart.dim_date.collect()}


def test_incremental_merge_equals_one_pass(spark, batch_a, both):
    b = both.where(F.col("ingested_at") == F.lit(BATCH_B).cast("timestamp_ntz"))
    first = star.build_mart(batch_a)
    stored = star.Mart(*[t.checkpoint() for t in first.tables().values()])
    merged = star.merge_mart(stored, b)
    one_pass = star.natural_fact(star.build_mart(both))
    assert sorted(map(tuple, star.natural_fact(merged).collect())) == sorted(map(tuple, one_pass.collect()))


def test_conflicting_valid_duplicates_keep_the_greatest_row(spark):
    rows = [
        ("tx", "2024-03-01 00:00:00", "c", "p", "EMEA", 90.0, 1, "Web", "r"),
        ("tx", "2024-03-02 00:00:00", "c", "p", "EMEA", 20.0, 1, "Web", "r"),
    ]
    fact = star.natural_fact(star.build_mart(raw_frame(spark, rows, BATCH_A))).collect()
    assert [(r.date, r.revenue_usd) for r in fact] == [(dt.datetime(2024, 3, 2), 20.0)]


def test_surrogate_keys_are_unique_and_stable(spark, batch_a, both, scratch):
    wh = Warehouse(spark, scratch)
    pipeline.load_star_schema(wh, batch_a)
    pipeline.load_star_schema(wh, both)
    before = {r.customer_id: r.customer_key for r in pipeline.read_mart(wh).dim_customer.collect()}
    fact_before = sorted(map(tuple, star.natural_fact(pipeline.read_mart(wh)).collect()))
    pipeline.compact_mart(wh)
    assert len(wh.part_locations("dim_customer")) == 1
    assert sorted(map(tuple, star.natural_fact(pipeline.read_mart(wh)).collect())) == fact_before
    later = raw_frame(spark, [("tx12", "2024-03-17 00:00:00", "c10", "p1", "EMEA", 5.0, 1, "Web", "r1")], "2024-03-17 01:00:00")
    pipeline.load_star_schema(wh, both.unionByName(later))
    after = {r.customer_id: r.customer_key for r in pipeline.read_mart(wh).dim_customer.collect()}
    assert all(after[c] == k for c, k in before.items())
    assert "c10" in after and len(set(after.values())) == len(after)
    assert min(after.values()) >= 1


def test_reloading_a_batch_changes_only_the_logs(spark, batch_a, scratch):
    wh = Warehouse(spark, scratch)
    pipeline.nightly_run(wh, batch_a)
    fact1 = sorted(map(tuple, star.natural_fact(pipeline.read_mart(wh)).collect()))
    audits1 = wh.read_log(pipeline.AUDIT_LOG, pipeline.schemas.AUDIT_LOG).count()
    pipeline.ingest_transaction_batches(wh, batch_a)
    pipeline.load_star_schema(wh, batch_a)
    fact2 = sorted(map(tuple, star.natural_fact(pipeline.read_mart(wh)).collect()))
    assert fact1 == fact2
    assert wh.read_log(pipeline.INGESTION_LOG, pipeline.schemas.INGESTION_LOG).count() == 2
    assert audits1 == 1


def test_result_does_not_depend_on_partitioning(spark, both):
    one = sorted(map(tuple, star.natural_fact(star.build_mart(both.repartition(1))).collect()))
    many = sorted(map(tuple, star.natural_fact(star.build_mart(both.repartition(7))).collect()))
    assert one == many


def test_load_returns_its_report_after_commit(spark, batch_a, scratch):
    wh = Warehouse(spark, scratch)
    report = pipeline.load_star_schema(wh, batch_a)
    rows = report.collect()
    assert [(r.rows_landed, r.valid_rows, r.new_ids, r.fact_rows) for r in rows] == [(13, 6, 6, 6)]
    assert pipeline.load_star_schema(wh, batch_a) is None


def test_a_replayed_micro_batch_is_logged_once(spark, batch_a, scratch):
    wh = Warehouse(spark, scratch)
    for _ in range(2):
        pipeline.load_star_schema(wh, batch_a, run="stream-one-0", skip_loaded=False)
    pipeline.compact_mart(wh)
    pipeline.load_star_schema(wh, batch_a, run="stream-one-0", skip_loaded=False)
    assert [r.rows_affected for r in wh.read_log(pipeline.AUDIT_LOG, pipeline.schemas.AUDIT_LOG).collect()] == [6]
