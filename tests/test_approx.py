"""Approximate summaries stay within their stated error of the exact answer,
and the anomaly flags find a planted spike."""

import datetime as dt
import math
import os

from martwright.operators import reports, star
from martwright.plans import jobs
from martwright.plans.oracle import ORACLE_SQL
from tests.helpers import duck, raw_frame

FACT = ORACLE_SQL["load_star_schema"]


def test_distinct_customers_within_five_percent(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    exact_sql = f"""
        WITH f AS ({FACT})
        SELECT CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month, region,
               COUNT(DISTINCT customer_id) AS customers
        FROM f GROUP BY 1, 2, 3"""
    exact = {(r.year, r.month, r.region): r.customers for r in duck(base).execute(exact_sql).df().itertuples()}
    got = {(r.year, r.month, r.region): r.customers for r in jobs.approx_distinct_customers_by_month(spark, base).collect()}
    assert set(got) == {(y, m, None if isinstance(g, float) else g) for (y, m, g) in exact}
    for (y, m, g), n in exact.items():
        key = (y, m, None if isinstance(g, float) else g)
        assert abs(got[key] - n) <= max(1, 0.05 * n), (key, got[key], n)


def test_revenue_percentiles_are_values_near_their_rank(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    con = duck(base)
    per_region = {}
    for r in con.execute(f"WITH f AS ({FACT}) SELECT region, revenue_usd FROM f").df().itertuples():
        per_region.setdefault(None if isinstance(r.region, float) else r.region, []).append(r.revenue_usd)
    for row in jobs.approx_revenue_percentiles_by_region(spark, base).collect():
        values = sorted(per_region[row.region])
        n = len(values)
        assert row.sales == n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9


def test_anomaly_flags_find_a_spike(spark):
    # Made-up daily sales: a flat month, then one day at fifty times the usual revenue.
    start = dt.datetime(2024, 1, 1, 12)
    rows = []
    for d in range(40):
        amount = 5000.0 if d == 35 else 100.0 + (d % 3)
        rows.append((f"t{d}", (start + dt.timedelta(days=d)).isoformat(sep=" "), "c", "p", "EMEA", amount, 1, "Web", "r"))
    flags = reports.revenue_anomaly_flags(star.build_mart(raw_frame(spark, rows, "2024-03-01 01:00:00")))
    flagged = [r.day for r in flags.where("is_anomaly").collect()]
    assert flagged == [dt.date(2024, 2, 5)]
