"""A load stopped at any write restarts and ends with the uninterrupted mart."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from martwright.operators import star
from martwright.plans import pipeline
from martwright.sources.tables import landed_transactions, table_path
from martwright.sources.warehouse import Warehouse


class Stop(Exception):
    """Stands in for the application being killed."""


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    raw = landed_transactions(spark, table_path(os.path.join(data_dir, "sf0.001"), "raw_transactions"))
    times = pipeline.batch_times(raw)[:20]
    return raw.where(F.col("ingested_at").isin(times)).checkpoint()


@pytest.fixture(scope="module")
def uninterrupted(landed):
    return sorted(map(tuple, star.natural_fact(star.build_mart(landed)).collect()))


def rows_per_batch(wh):
    """The number of batches with how many ingestion, validation and audit rows each has."""
    times = {pipeline.INGESTION_LOG: "run_timestamp", pipeline.VALIDATION_LOG: "run_at", pipeline.AUDIT_LOG: "timestamp"}
    found = [Counter(r[0] for r in wh.read_log(name, pipeline.LOG_SCHEMAS[name]).select(at).collect()) for name, at in times.items()]
    return {(len(found[0]), *(rows[batch] for rows in found)) for batch in set().union(*found)}


@pytest.mark.parametrize("stop_at", [1, 8, 13])
def test_stop_at_any_write_then_resume(spark, landed, uninterrupted, tmp_path, monkeypatch, stop_at):
    wh = Warehouse(spark, str(tmp_path))
    pipeline.nightly_run(wh, landed, batches_per_commit=10)  # two commits
    assert sorted(map(tuple, star.natural_fact(pipeline.read_mart(wh)).collect())) == uninterrupted
    keys = {r.customer_id: r.customer_key for r in pipeline.read_mart(wh).dim_customer.collect()}

    calls = {"n": 0}
    real_write, real_publish = Warehouse.write_version, Warehouse.publish

    def failing_write(self, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == stop_at:
            raise Stop()
        return real_write(self, *args, **kwargs)

    def failing_publish(self, *args, **kwargs):
        calls["n"] += 1
        if calls["n"] == stop_at:
            raise Stop()
        return real_publish(self, *args, **kwargs)

    # Later batches re-send every id of the first ones (ten years on) under
    # renamed customers, so the stopped load both updates known ids and adds
    # new dimension members.
    more = landed.withColumn("ingested_at", F.col("ingested_at") + F.expr("INTERVAL 3650 DAYS")).withColumn(
        "customer_id", F.concat("customer_id", F.lit("-later"))
    )
    everything = landed.unionByName(more)
    monkeypatch.setattr(Warehouse, "write_version", failing_write)
    monkeypatch.setattr(Warehouse, "publish", failing_publish)
    with pytest.raises(Stop):
        pipeline.nightly_run(wh, everything)
    monkeypatch.undo()

    restarted = Warehouse(spark, str(tmp_path))
    assert rows_per_batch(restarted) == {(20, 1, 5, 1)}
    pipeline.nightly_run(restarted, everything)
    want = sorted(map(tuple, star.natural_fact(star.build_mart(everything)).collect()))
    got = sorted(map(tuple, star.natural_fact(pipeline.read_mart(restarted)).collect()))
    assert got == want
    after = {r.customer_id: r.customer_key for r in pipeline.read_mart(restarted).dim_customer.collect()}
    assert all(after[c] == k for c, k in keys.items())
    assert len(set(after.values())) == len(after)
    assert rows_per_batch(restarted) == {(40, 1, 5, 1)}
