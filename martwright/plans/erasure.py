"""Erasing customers from a warehouse for good.

An erasure removes the customers' dimension members and their names from every
stored table, keeps their sales, and is remembered as digests of the ids, so
that later loads bring none of them back and the request itself names nobody.

Replaced versions of the tables still lie in their old folders, which the
library never deletes; ``superseded_folders`` lists them for the operator.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright import schemas
from martwright.functions.columns import naive, run_id
from martwright.functions.text import WHITE_SPACE
from martwright.schemas import STRING, TIMESTAMP_NTZ, struct
from martwright.session import checkpoint_root
from martwright.sources.tables import conform_to_schema
from martwright.sources.warehouse import PUBLISHED_LOGS, Warehouse

ERASED = "erased_customers"
ERASED_SCHEMA = struct(("customer_digest", STRING), ("erased_at", TIMESTAMP_NTZ))


def digest(customer_id: Column) -> Column:
    """A digest that ignores case and surrounding white space."""
    return F.sha2(F.lower(F.btrim(customer_id, F.lit(WHITE_SPACE))), 256)


def erased_digests(wh: Warehouse) -> list[str]:
    """The digests of all erased ids: one for each customer who asked for it."""
    return sorted({r[0] for r in wh.read(ERASED, ERASED_SCHEMA).select("customer_digest").collect()})


def is_erased(digests: list[str], customer_id: str = "customer_id") -> Column:
    return F.coalesce(digest(F.col(customer_id)).isin(digests), F.lit(False))


def without_names(rows: DataFrame, digests: list[str]) -> DataFrame:
    """The rows with the ids of erased customers set to null."""
    return rows.withColumn("customer_id", F.when(~is_erased(digests), F.col("customer_id"))) if digests else rows


def superseded_folders(wh: Warehouse) -> DataFrame:
    """Folders of replaced table versions that no table refers to any more."""
    current = [loc for loc in wh.current_locations().values() if loc]
    return wh.commits().where((F.col("location") != "") & ~F.col("location").isin(current)).select("location").distinct()


def erase_customers(wh: Warehouse, customers: list[str], erased_at: dt.datetime) -> None:
    """Erase ``customers`` from every stored table and from all later loads.

    The dimension, staging, quarantine, the stored report by customer, and the
    fact months that hold their sales are rewritten and published together with
    the remembered request and an audit row.  Erasing again changes only the
    audit log.
    """
    from martwright.plans import pipeline, stored_reports

    checkpoint_root(wh.spark)
    named = wh.spark.createDataFrame([(c,) for c in customers], "customer_id string").select(digest(F.col("customer_id")).alias("d"))
    asked = sorted({r.d for r in named.collect()})
    digests, commit = sorted({*asked, *erased_digests(wh)}), wh.new_commit_id()
    mart = pipeline.read_mart(wh)
    # A few spellings for each customer who asked, so they go to the sales and these stay where they are.
    hits = F.broadcast(mart.dim_customer.where(is_erased(digests)).select("customer_key").checkpoint())

    locations: dict[str, str] = {}

    def rewrite(name: str, rows: DataFrame, parts: bool = False) -> None:
        """Write ``rows`` in place of a table, or of all parts of one."""
        if parts:
            locations.update({old: "" for old in wh.current_locations() if old.startswith(f"{name}/")})
            name = f"{name}/part={commit}"
        locations[name] = wh.write_version(name, rows, commit)

    sold = mart.fact.join(hits, "customer_key", "left_semi").groupBy(pipeline.load_month("first_batch_at").alias("m")).count().collect()
    if not hits.isEmpty():
        rewrite("dim_customer", mart.dim_customer.join(hits, "customer_key", "left_anti").select(*schemas.DIM_CUSTOMER.fieldNames()), parts=True)
    if sold:
        months = [r.m for r in sold]
        stored = wh.read_paths([wh.current_locations()[f"{pipeline.FACT}/load_month={m}"] for m in months], schemas.FACT_TRANSACTIONS)
        unnamed = stored.join(F.broadcast(hits.withColumn("_erased", F.lit(True))), "customer_key", "left").withColumn("customer_key", F.when(F.col("_erased").isNull(), F.col("customer_key")))
        locations.update(pipeline.write_months(wh, commit, unnamed.select(*schemas.FACT_TRANSACTIONS.fieldNames()), months, arranged=True))
    for name, schema, parts in ((pipeline.STAGING_TABLE, schemas.RAW_TRANSACTIONS, False), (f"{PUBLISHED_LOGS}/{pipeline.QUARANTINE}", pipeline.QUARANTINE_SCHEMA, True)):
        rows = wh.read(name, schema)
        if not rows.where(is_erased(digests)).isEmpty():
            rewrite(name, without_names(rows, digests), parts)
    by_customer = "customer_lifetime_value_summary"
    report = stored_reports.read_report(wh, by_customer)
    if not report.where(is_erased(digests)).isEmpty():
        rewrite(stored_reports.table_of(by_customer), report.where(~is_erased(digests)))

    at = naive(erased_at)
    request = wh.spark.createDataFrame([(d,) for d in asked], "customer_digest string").withColumn("erased_at", at)
    audit = wh.spark.range(1).select(
        run_id("ERASE-", at).alias("run_id"), F.lit("Erase customers").alias("pipeline_step"), F.lit("etl_user").alias("user_name"),
        F.lit(sum(r["count"] for r in sold)).alias("rows_affected"), F.lit("Success").alias("status"), at.alias("timestamp"),
    )
    for name, rows in ((ERASED, request), (f"{PUBLISHED_LOGS}/{pipeline.AUDIT_LOG}", conform_to_schema(audit, schemas.AUDIT_LOG))):
        locations[f"{name}/part={commit}"] = wh.write_version(f"{name}/part={commit}", rows, commit)
    wh.publish(commit, locations, note="erase customers")
