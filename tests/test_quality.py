"""User-written SQL checks and their isolation from one another."""

import datetime as dt
from martwright.plans import pipeline
from martwright.sources.warehouse import Warehouse
from tests.helpers import raw_frame

ROWS = [
    ("a", "2024-01-01 10:00:00", "c", "p", "EMEA", 10.0, -1, "Web", None),
    ("b", "2024-01-01 11:00:00", "c", "p", "EMEA", 20.0, 2, "Web", "r"),
]
CHECKS = [
    ("negative_units", "SELECT 'negative_units' AS check_name, COUNT(units_sold) AS records_checked, "
                       "COUNT_IF(units_sold < 0) AS records_failed FROM raw_transactions"),
    ("broken", "SELECT 'broken' AS check_name, COUNT(*) AS records_checked, COUNT_IF(store_id IS NULL) AS records_failed FROM raw_transactions"),
    ("none", "SELECT 'none' AS check_name, COUNT(*) AS records_checked, 0 AS records_failed FROM raw_transactions HAVING COUNT(*) < 0"),
    ("nulls", "SELECT 'nulls' AS check_name, CAST(NULL AS BIGINT) AS records_checked, CAST(NULL AS BIGINT) AS records_failed"),
    ("missing_rep", "SELECT 'missing_rep' AS check_name, COUNT(*) AS records_checked, COUNT_IF(rep_id IS NULL) AS records_failed FROM raw_transactions"),
]


def test_user_checks_are_logged_under_one_run_id(spark, scratch):
    wh = Warehouse(spark, scratch)
    raw = raw_frame(spark, ROWS, "2024-01-02 01:00:00")
    pipeline.run_user_checks(wh, raw, CHECKS, dt.datetime(2024, 1, 2, 3, 4, 5))
    ids = {r.run_id for r in wh.read_log(pipeline.VALIDATION_LOG, pipeline.schemas.VALIDATION_LOG).collect()}
    assert ids == {"RUN-20240102030405"}
