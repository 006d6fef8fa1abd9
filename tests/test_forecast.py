"""The revenue forecast stays close to what came, and follows a season that repeats."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martwright import schemas
from martwright.operators import forecast, star
from martwright.plans import jobs
from martwright.sources.tables import landed_transactions, table_path

SEASON = [50, 60, 80, 100, 120, 160, 180, 150, 110, 80, 60, 50]


def sale(i, day, region, revenue, landed=None):
    return (f"t{i}", day, "C1", "S1", region, float(revenue), 1, "Web", "R1", landed or day + dt.timedelta(days=1))


def forecast_of(spark, rows):
    landed = spark.createDataFrame(rows, schemas.RAW_TRANSACTIONS)
    found = forecast.monthly_revenue_forecast(star.landed_sales(landed), "2024-01-01").collect()
    assert {(r.year, r.month) for r in found} <= {(2024, m) for m in range(1, 7)}
    return {(r.region, r.month): r.forecast for r in found}


def test_season_is_followed_and_one_outsized_month_is_not(spark):
    days = [dt.datetime(y, m, 10) for y in (2020, 2021, 2022, 2023) for m in range(1, 13)]
    rows = [sale(i, d, "North", SEASON[d.month - 1] * 10) for i, d in enumerate(days)]
    rows += [sale(f"s{i}", d, "South", 9000 if d == dt.datetime(2023, 5, 10) else 100) for i, d in enumerate(days)]
    rows.append(sale("old", dt.datetime(2021, 5, 1), "Closed", 70))
    got = forecast_of(spark, rows)
    assert len(got) == 12
    for m in range(1, 7):
        assert got["North", m] == pytest.approx(SEASON[m - 1] * 10, rel=0.05)
        assert got["South", m] == pytest.approx(100, rel=0.15)


def test_late_sales_of_young_months_are_expected(spark):
    """Half of each month's revenue lands three months later, so the last months look poor on the forecast day."""
    rows = []
    for i, d in enumerate(dt.datetime(y, m, 10) for y in (2020, 2021, 2022, 2023) for m in range(1, 13)):
        rows += [sale(f"a{i}", d, "North", 100), sale(f"b{i}", d, "North", 100, d + dt.timedelta(days=92))]
    known = [r for r in rows if r[-1] < dt.datetime(2024, 1, 1)]
    assert len(known) < len(rows)
    got = forecast_of(spark, known)
    assert all(v == pytest.approx(200, rel=0.02) for v in got.values())


def test_no_sales_give_no_forecast(spark):
    assert forecast_of(spark, []) == {}


def test_error_on_landed_sales_is_near_the_plain_guess(spark, data_dir):
    """Later batches are held out; they decide how far off the forecast and a twelfth of last year are."""
    base = os.path.join(data_dir, "sf0.1")
    raw = landed_transactions(spark, table_path(base, "raw_transactions"))
    by_month = lambda rows, year: {
        (r.region, r.m): r.v
        for r in star.fact_rows(star.valid_transactions(rows)).where(F.year("date") == year).groupBy("region", F.month("date").alias("m")).agg(F.sum("revenue_usd").alias("v")).collect()
    }
    actual, last_year = by_month(raw, 2024), by_month(raw.where("ingested_at < TIMESTAMP_NTZ '2024-01-01'"), 2023)
    got = {(r.region, r.month): r.forecast for r in jobs.monthly_revenue_forecast(spark, base).collect()}
    assert {region for region, _ in got} == {region for region, _ in last_year if region is not None}
    plain = {key: sum(last_year.get((key[0], m), 0) for m in range(1, 13)) / 12 for key in got}
    error = lambda guess: sum(abs(v - actual.get(key, 0)) for key, v in guess.items())
    print(error(got), error(plain))
    assert error(got) <= 1.05 * error(plain)
