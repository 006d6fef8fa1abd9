"""Stored reports follow the loads, and erased customers stay away."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martwright import schemas
from martwright.operators import star
from martwright.plans import erasure, pipeline, stored_reports
from martwright.sources.warehouse import PUBLISHED_LOGS, Warehouse
from tests.helpers import raw_frame

ONE, TWO, THREE = "2024-02-01 01:00:00", "2024-02-02 01:00:00", "2024-02-03 01:00:00"


def sale(name, customer, revenue=10.0, region="EMEA", date="2024-01-10 10:00:00", rep="RP-1"):
    return (name, date, customer, "SK-1", region, revenue, 1, "Web", rep)


def stored(wh, name):
    return sorted(map(str, stored_reports.read_report(wh, name).collect()))


def test_reports_equal_their_views_after_every_refresh(spark, scratch, monkeypatch):
    first = raw_frame(spark, [sale("a", "A"), sale("b", "B", rep=None), sale("c", None, region="APAC"), sale("d", "D", date="2023-05-01 10:00:00")], ONE)
    second = raw_frame(spark, [sale("a", "A", 25.0), sale("d", "D", date="2023-05-01 10:00:00"), sale("e", "E", region=None)], TWO)
    piece = raw_frame(spark, [sale("a", "Z", 99.0, region="LATAM", date="2024-03-01 10:00:00")], ONE)
    wh = Warehouse(spark, scratch)
    for rows, touched in ((first, (3, 2, 3, 3)), (second, (1, 1, 2, 1)), (piece, None)):
        pipeline.load_star_schema(wh, rows, run=str(touched), skip_loaded=False)
        if rows is second:
            with monkeypatch.context() as broken:
                broken.setattr(Warehouse, "publish", lambda *a, **k: 1 / 0)
                before = {name: stored(wh, name) for name in stored_reports.REPORTS}
                with pytest.raises(ZeroDivisionError):
                    stored_reports.refresh_reports(wh)
            assert before == {name: stored(wh, name) for name in stored_reports.REPORTS}
        found = {r["report"]: r for r in stored_reports.refresh_reports(wh).collect()}
        if touched:
            assert tuple(found[name]["rows_touched"] for name in stored_reports.REPORTS) == touched
        for name, report in stored_reports.REPORTS.items():
            assert stored(wh, name) == sorted(map(str, report.view(pipeline.read_mart(wh)).select(*report.schema.fieldNames()).collect()))
    assert [r["rows_touched"] for r in stored_reports.refresh_reports(wh).collect()] == [0] * 4


def test_erased_customers_stay_away_and_their_sales_remain(spark, scratch):
    bad = (None, "2024-01-10 10:00:00", "a-1 ", "SK-1", "EMEA", 1.0, 1, "Web", "RP-1")  # has no id, so it cannot load
    first = raw_frame(spark, [sale("a", "A-1"), sale("b", " a-1　"), sale("c", "B-2"), bad], ONE)
    second = raw_frame(spark, [sale("d", "A-1"), sale("a", "A-1", 7.0), sale("e", "C-3"), bad], TWO)
    wh = Warehouse(spark, scratch)

    def load(rows):
        pipeline.quarantine_transactions(wh, rows)
        pipeline.nightly_run(wh, rows)

    def named():
        tables = (
            wh.read(pipeline.STAGING_TABLE, schemas.RAW_TRANSACTIONS),
            wh.read(f"{PUBLISHED_LOGS}/{pipeline.QUARANTINE}", pipeline.QUARANTINE_SCHEMA),
            pipeline.read_mart(wh).dim_customer,
            star.natural_fact(pipeline.read_mart(wh)),
            stored_reports.read_report(wh, "customer_lifetime_value_summary"),
        )
        return [sorted({r[0] for r in t.select("customer_id").collect() if r[0]}) for t in tables]

    load(first)
    stored_reports.refresh_reports(wh)
    keys = {r["customer_id"]: r["customer_key"] for r in pipeline.read_mart(wh).dim_customer.collect()}
    for _ in range(2):
        erasure.erase_customers(wh, ["a-1"], dt.datetime(2024, 2, 1, 12))
        assert named() == [["B-2"], [], ["B-2"], ["B-2"], ["B-2"]]
    load(second)
    assert named() == [["C-3"], [], ["B-2", "C-3"], ["B-2", "C-3"], ["B-2"]]
    fact = star.natural_fact(pipeline.read_mart(wh)).select("transaction_id", "customer_id", "revenue_usd").collect()
    assert sorted(map(tuple, fact), key=lambda r: r[0]) == [("a", None, 7.0), ("b", None, 10.0), ("c", "B-2", 10.0), ("d", None, 10.0), ("e", "C-3", 10.0)]
    assert {r["customer_id"]: r["customer_key"] for r in pipeline.read_mart(wh).dim_customer.collect()}["B-2"] == keys["B-2"]
    audit = wh.read_log(pipeline.AUDIT_LOG, schemas.AUDIT_LOG).where(F.col("pipeline_step") == "Erase customers").orderBy(F.desc("rows_affected")).collect()
    assert [r["rows_affected"] for r in audit] == [2, 0]
    assert erasure.superseded_folders(wh).count() > 0
