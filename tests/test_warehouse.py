"""Atomic replacement: a failed write leaves the previous table current."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from martwright.sources.warehouse import Warehouse
from martwright.schemas import BIGINT, STRING, struct

SCHEMA = struct(("k", STRING), ("v", BIGINT))


def test_failed_replace_keeps_old_version(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace("t", spark.createDataFrame([("a", 1)], SCHEMA))
    broken = spark.createDataFrame([("b", 2)], SCHEMA).withColumn("v", F.raise_error(F.lit("boom")).cast("bigint"))
    with pytest.raises(PySparkException):
        wh.replace("t", broken)
    assert [tuple(r) for r in wh.read("t", SCHEMA).collect()] == [("a", 1)]


def test_replace_by_key_keeps_other_keys(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.replace("t", spark.createDataFrame([("a", 1), ("a", 2), ("b", 3)], SCHEMA))
    wh.replace_by_key("t", spark.createDataFrame([("a", 9)], SCHEMA), "k", SCHEMA)
    assert sorted(tuple(r) for r in wh.read("t", SCHEMA).collect()) == [("a", 9), ("b", 3)]


def test_missing_table_reads_empty(spark, scratch):
    assert Warehouse(spark, scratch).read("nothing", SCHEMA).count() == 0


def test_compaction_keeps_rows_and_switches_atomically(spark, scratch):
    wh = Warehouse(spark, scratch)
    for i in range(3):
        wh.commit({f"t/part={i}": spark.createDataFrame([(f"k{i}", i)], SCHEMA)})
    before = sorted(tuple(r) for r in wh.read("t", SCHEMA).collect())
    assert wh.compact("t", SCHEMA) is not None
    assert len(wh.part_locations("t")) == 1
    assert sorted(tuple(r) for r in wh.read("t", SCHEMA).collect()) == before
    reopened = Warehouse(spark, scratch)
    assert sorted(tuple(r) for r in reopened.read("t", SCHEMA).collect()) == before
