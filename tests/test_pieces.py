"""Batches in pieces, session time zones, missing files and user checks that fail."""

import datetime as dt
import functools
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright import schemas
from martwright.functions.columns import run_id
from martwright.operators import profiling, star
from martwright.plans import pipeline, sql_access
from martwright.schemas import BIGINT, struct
from martwright.sources.warehouse import Warehouse
from tests.helpers import raw_frame

DAY = "2024-03-30 10:00:00"


def sale(name, revenue=10.0, date=DAY):
    return (name, date, "CU-00000001", "SK-00001", "EMEA", revenue, 1, "Web", "RP-0001")


@pytest.fixture(params=["UTC", "Europe/London", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_do_not_depend_on_the_session(spark, zone):
    raw = raw_frame(spark, [sale("a", date="2024-03-31 00:30:00")], "2024-03-31 01:30:00")
    assert raw.select(run_id("RUN-", "ingested_at")).first()[0] == "RUN-20240331013000"
    assert profiling.batch_lateness_profile(raw).first()["max_lag_seconds"] == 3600


def test_nightly_groups_load_in_every_zone(spark, scratch, zone):
    raw = raw_frame(spark, [sale("a")], "2024-03-31 01:30:00").unionByName(raw_frame(spark, [sale("b")], "2024-04-01 01:30:00"))
    wh = Warehouse(spark, scratch)
    assert pipeline.nightly_run(wh, raw, batches_per_commit=1).count() == 2
    assert pipeline.read_mart(wh).fact.count() == 2


def test_missing_files_of_a_committed_table_raise(spark, scratch):
    schema = struct(("v", BIGINT))
    wh = Warehouse(spark, scratch)
    wh.publish("lost", {"t": f"{scratch}/t/never-written"}, note="")
    with pytest.raises(AnalysisException):
        wh.read("t", schema).count()


def test_views_are_queryable_by_sql(spark):
    mart = star.build_mart(raw_frame(spark, [sale("a"), sale("b", 5.0)], "2024-03-31 01:30:00"))
    sql_access.register_views(mart)
    query = "SELECT SUM(total_revenue) AS r FROM monthly_revenue_by_region WHERE region_name = :r"
    assert sql_access.query(spark, query, {"r": "EMEA"}).select(F.round("r", 2)).first()[0] == 15.0


@pytest.mark.parametrize("seed", [0])
def test_any_split_of_batches_gives_the_fact_of_whole_batches(spark, scratch, seed):
    """Ids repeat within and across batches with rows that differ in one field or tie in the first ones."""
    rng = random.Random(seed)
    rows = []
    for day in (1, 2, 3):
        for _ in range(25):
            customer, sku, region = rng.choice(("CU-A", "CU-B", None)), rng.choice(("SK-1", "SK-2")), rng.choice(("EMEA", "APAC", None))
            name, date = f"t{rng.randrange(12)}", f"2024-01-0{rng.randrange(1, 3)} 10:00:00"
            rows.append((f"2024-02-0{day} 01:00:00", (name, date, customer, sku, region, float(rng.randrange(1, 4)), rng.choice((None, 1, 2)), rng.choice(("Web", "Store")), "RP-1")))
    landed = functools.reduce(DataFrame.unionByName, [raw_frame(spark, [r for a, r in rows if a == at], at) for at in sorted({a for a, _ in rows})])
    whole = sorted(map(str, star.natural_fact(star.build_mart(landed)).collect()))

    part = F.pmod(F.xxhash64("transaction_id", "date", "revenue_usd", "customer_id", "channel", F.lit(seed)), F.lit(3))
    stream = Warehouse(spark, f"{scratch}/stream")
    for i in range(3):
        pipeline.load_star_schema(stream, landed.where(part == i), run=f"piece-{i}", skip_loaded=False)
    assert sorted(map(str, star.natural_fact(pipeline.read_mart(stream)).collect())) == whole

    nightly = Warehouse(spark, f"{scratch}/nightly")
    pipeline.nightly_run(nightly, landed.where(part == 0))
    assert pipeline.nightly_run(nightly, landed).count() == 3
    assert pipeline.nightly_run(nightly, landed).count() == 0
    assert sorted(map(str, star.natural_fact(pipeline.read_mart(nightly)).collect())) == whole
