"""User checks per batch in one Spark job equal running every statement on
every batch separately (brute force in DuckDB)."""

import os

import duckdb
import pandas as pd

from martwright.plans import jobs
from tests.helpers import assert_same_rows


def test_per_batch_user_checks_match_a_loop_over_batches(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    con.execute(f"CREATE TABLE landed AS SELECT * FROM read_parquet('{base}/raw_transactions.parquet')")
    checks = con.execute(f"SELECT check_name, statement FROM read_parquet('{base}/check_sql.parquet') ORDER BY position").fetchall()
    batches = [b for (b,) in con.execute("SELECT DISTINCT ingested_at FROM landed ORDER BY 1").fetchall()]
    rows = []
    for b in batches:
        con.execute(f"CREATE OR REPLACE TEMP VIEW raw_transactions AS SELECT * FROM landed WHERE ingested_at = TIMESTAMP '{b}'")
        for _, statement in checks:
            try:
                got = con.execute(statement).fetchone()
            except duckdb.Error:
                continue
            if got is None:
                continue
            name, checked, failed = got[0], int(got[1] or 0), int(got[2] or 0)
            rate = failed / checked * 100 if checked else 0.0
            rows.append((f"RUN-{b:%Y%m%d%H%M%S}", name, checked, failed, rate, b))
    expected = pd.DataFrame(rows, columns=["run_id", "check_name", "records_checked", "records_failed", "failure_rate", "run_at"])
    actual = jobs.validate_batches_with_user_checks(spark, base)
    user_only = actual.where(~actual.check_name.isin(
        "null_critical_columns", "invalid_revenue_range", "duplicate_transaction_id", "invalid_date_range", "missing_customer_id"))
    assert_same_rows(user_only, expected)
