"""Loading valid transactions into the star schema.

The load is incremental, batch after batch: new dimension members are
inserted and never changed, and the fact is upserted on ``transaction_id``
with only the two measures updated.  Running that loop batch by batch would
take one Spark job per batch.  The load is expressed as a merge instead:

* Within a batch an id's representative is its greatest valid row by
  ``REPRESENTATIVE_FIELDS`` (NULLs lowest), i.e. ``max(struct(...))``.
* Across batches the fact keeps the attributes of the id's *first* batch and
  the measures of its *last*: ``max`` of ``struct(age of batch, rep)`` and of
  ``struct(batch, rep)``.

Both are aggregates, so any number of batches loads in one pass, and merging
a new delta into a stored fact (``merge_fact``) is commutative and idempotent:
reloading a batch changes nothing.  Most ids occur once, so rows are shuffled
by id as they are: aggregating before that would sort them all for nothing.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright import schemas
from martwright.functions.columns import (
    REPRESENTATIVE_FIELDS,
    date_key,
    day_of_week_sunday_zero,
    is_valid_sale,
    naive,
    packed_id,
    representative,
    unpacked_id,
)
from martwright.operators.keys import DEFAULT_BUCKETS, assign_surrogate_keys, max_key

BATCH = "ingested_at"

# Placeholder attributes of members created by the load.
REGION_DEFAULTS = {"country": "Unknown", "territory": "Unknown"}
PRODUCT_DEFAULTS = {"category": "General", "subcategory": "General", "unit_cost": 10.0}
CUSTOMER_SEGMENT = "Standard"

#: Columns that a sale's last batch decides, each with the one that holds the same of its first batch.
LAST_AND_FIRST = {"revenue_usd": "first_revenue_usd", "units_sold": "first_units_sold", "last_batch_at": "first_batch_at", "last_date": "date"}

# Any fixed time; ages of batches are counted back from it.
AGE_ZERO = "2000-01-01 00:00:00"


def valid_transactions(raw: DataFrame) -> DataFrame:
    """Rows that may load: id and date present, 0 < revenue < 1,000,000.

    Quality checks do not gate this; columns and repeats are kept.
    """
    return raw.where(is_valid_sale())


def quarantine_invalid_transactions(raw: DataFrame) -> DataFrame:
    """Rows that cannot load, unchanged, with the first reason that applies."""
    reason = (
        F.when(F.col("transaction_id").isNull(), F.lit("null_id"))
        .when(F.col("date").isNull(), F.lit("null_date"))
        .when(F.col("revenue_usd").isNull(), F.lit("null_revenue"))
        .otherwise(F.lit("revenue_out_of_range"))
    )
    return raw.where(~F.coalesce(is_valid_sale(), F.lit(False))).withColumn("reason", reason)


def batch_representatives(valid: DataFrame, batch_col: str = BATCH) -> DataFrame:
    """One row per (transaction_id, batch): the batch's greatest valid row."""
    return valid.groupBy("transaction_id", batch_col).agg(F.max(representative()).alias("rep"))


def _before_zero(col: str) -> Column:
    """Turn a landing time into its age, the greatest for the first batch, and back."""
    return F.lit(AGE_ZERO).cast("timestamp_ntz") - F.col(col)


def fact_rows(valid: DataFrame, batch_col: str = BATCH) -> DataFrame:
    """The loaded fact with natural keys, for any number of landing batches.

    Attributes come from the representative of the id's first batch, measures
    from its last.  Adds ``first_batch_at`` and ``last_batch_at``.  Both are
    greatest rows, so one aggregation and one shuffle by id find them.
    """
    by_id = valid.select(packed_id().alias("transaction_id"), batch_col, *REPRESENTATIVE_FIELDS).repartition("transaction_id")
    per_id = by_id.groupBy("transaction_id").agg(
        F.max(F.struct(_before_zero(batch_col).alias("age"), representative().alias("rep"))).alias("first"),
        F.max(F.struct(F.col(batch_col).alias("at"), "date", "revenue_usd", "units_sold")).alias("last"),
    )
    first = {c: F.col(f"first.rep.{c}") for c in REPRESENTATIVE_FIELDS}
    return per_id.select(
        unpacked_id().alias("transaction_id"),
        first["date"].alias("date"),
        date_key(first["date"]).alias("date_key"),
        first["customer_id"].alias("customer_id"),
        first["product_sku"].alias("product_sku"),
        first["region"].alias("region"),
        F.col("last.revenue_usd").alias("revenue_usd"),
        F.col("last.units_sold").alias("units_sold"),
        first["channel"].alias("channel"),
        first["rep_id"].alias("rep_id"),
        _before_zero("first.age").alias("first_batch_at"),
        F.col("last.at").alias("last_batch_at"),
        first["revenue_usd"].alias("first_revenue_usd"),
        first["units_sold"].alias("first_units_sold"),
        F.col("last.date").alias("last_date"),
    )


def single_batch_fact(valid: DataFrame) -> DataFrame:
    """Fact of a first full load that treats every landed row as one batch."""
    per_id = valid.groupBy("transaction_id").agg(F.max(representative()).alias("rep"))
    return per_id.select(
        "transaction_id",
        F.col("rep.date").alias("date"),
        date_key("rep.date").alias("date_key"),
        *[F.col(f"rep.{c}").alias(c) for c in REPRESENTATIVE_FIELDS if c != "date"],
    ).select(*schemas.FACT_ROWS.fieldNames())


# --- dimension members -------------------------------------------------------


def region_members(valid: DataFrame, batch_col: str = BATCH) -> DataFrame:
    """Distinct non-NULL regions with the batch that first carried each."""
    return (
        valid.where(F.col("region").isNotNull())
        .groupBy(F.col("region").alias("region_name"))
        .agg(F.min(batch_col).alias("first_batch_at"))
    )


def product_members(valid: DataFrame, batch_col: str = BATCH) -> DataFrame:
    """Distinct non-NULL SKUs with the batch that first carried each."""
    return (
        valid.where(F.col("product_sku").isNotNull())
        .groupBy("product_sku")
        .agg(F.min(batch_col).alias("first_batch_at"))
    )


def customer_members(valid: DataFrame, batch_col: str = BATCH) -> DataFrame:
    """One row per non-NULL customer with attributes frozen at its first batch.

    In that batch, region and acquisition channel are the greatest non-NULL
    values among the customer's valid rows, each on its own (they may come
    from different rows).  The walk-in account is one hot key; partial
    aggregation folds it before the shuffle.
    """
    of_first = lambda c: F.max(F.struct(_before_zero(batch_col).alias("age"), c)).alias(f"of_{c}")
    first = valid.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(of_first("region"), of_first("channel"))
    return first.select(
        "customer_id",
        F.col("of_region.region").alias("region"),
        F.col("of_channel.channel").alias("acquisition_channel"),
        _before_zero("of_region.age").alias("first_batch_at"),
    )


def date_members(valid: DataFrame) -> DataFrame:
    """One row per calendar day of a valid sale; no gaps are filled."""
    days = valid.select(F.to_date("date").alias("date")).distinct()
    return days.select(
        date_key("date").alias("date_key"),
        "date",
        F.month("date").cast("int").alias("month"),
        F.quarter("date").cast("int").alias("quarter"),
        F.year("date").cast("int").alias("year"),
        day_of_week_sunday_zero("date").alias("day_of_week"),
    )


# --- the mart ----------------------------------------------------------------


# What a report reads of each dimension besides its key.
DIMENSION_NAMES = {
    "region": ["region_name"],
    "product": ["product_sku", "category"],
    "customer": ["customer_id", "segment"],
}


@dataclass(frozen=True)
class Mart:
    """The five star-schema tables as DataFrames."""

    fact: DataFrame | None
    dim_region: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    dim_date: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "fact_transactions": self.fact,
            "dim_region": self.dim_region,
            "dim_product": self.dim_product,
            "dim_customer": self.dim_customer,
            "dim_date": self.dim_date,
        }

    def sales(self, *dimensions: str, how: str = "inner") -> DataFrame:
        """The fact with the names of ``dimensions`` (region, product, customer).

        Inner joins drop sales whose key is NULL; left joins keep them.
        """
        rows = self.fact
        for d in dimensions:
            names = getattr(self, f"dim_{d}").select(f"{d}_key", *DIMENSION_NAMES[d])
            rows = rows.join(names, f"{d}_key", how)
        return rows


@dataclass(frozen=True)
class LandedSales:
    """The fact of landed batches for reports that need no stored mart.

    Each ``*_key`` column holds the natural key itself, so names need no lookup
    and a report costs one scan and one aggregation by id.
    """

    fact: DataFrame

    def sales(self, *dimensions: str, how: str = "inner") -> DataFrame:
        """The same rows and names as :meth:`Mart.sales`."""
        names = {
            "region": {"region_name": F.col("region_key")},
            "product": {"product_sku": F.col("product_key"), "category": F.lit(PRODUCT_DEFAULTS["category"])},
            "customer": {"customer_id": F.col("customer_key"), "segment": F.lit(CUSTOMER_SEGMENT)},
        }
        rows = self.fact
        for d in dimensions:
            known = F.col(f"{d}_key").isNotNull()
            rows = rows.where(known) if how == "inner" else rows
            rows = rows.withColumns({name: F.when(known, value) for name, value in names[d].items()})
        return rows


def landed_sales(raw: DataFrame) -> LandedSales:
    """The sales that a load of every landed batch would store (lazy)."""
    keys = {"region": "region_key", "product_sku": "product_key", "customer_id": "customer_key"}
    return LandedSales(fact_rows(valid_transactions(raw)).withColumnsRenamed(keys))


def landed_members(raw: DataFrame) -> Mart:
    """Dimension members of every landed batch for reports that need no surrogate keys (lazy, without a fact)."""
    valid = valid_transactions(raw)
    products = product_members(valid).withColumn("category", F.lit(PRODUCT_DEFAULTS["category"]))
    return Mart(None, region_members(valid), products, customer_members(valid), date_members(valid))


def empty_mart(spark: SparkSession) -> Mart:
    """A mart with no rows, the starting point of the first load."""
    tables = [
        spark.createDataFrame([], s)
        for s in (
            schemas.FACT_TRANSACTIONS,
            schemas.DIM_REGION,
            schemas.DIM_PRODUCT,
            schemas.DIM_CUSTOMER,
            schemas.DIM_DATE,
        )
    ]
    return Mart(*tables)


def _region_dim(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        "region_key",
        "region_name",
        F.lit(REGION_DEFAULTS["country"]).alias("country"),
        F.lit(REGION_DEFAULTS["territory"]).alias("territory"),
    )


def _product_dim(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        "product_key",
        "product_sku",
        F.lit(PRODUCT_DEFAULTS["category"]).alias("category"),
        F.lit(PRODUCT_DEFAULTS["subcategory"]).alias("subcategory"),
        F.lit(PRODUCT_DEFAULTS["unit_cost"]).cast("double").alias("unit_cost"),
    )


def _customer_dim(keyed: DataFrame) -> DataFrame:
    return keyed.select(
        "customer_key",
        "customer_id",
        F.lit(CUSTOMER_SEGMENT).alias("segment"),
        "region",
        "acquisition_channel",
    )


def packed_sales(rows: DataFrame) -> DataFrame:
    """Fact rows in fewer bytes, for their way through a shuffle.

    Ids are packed, the day number is left out, and what the last batch says
    travels only where it differs from the first.  :func:`unpacked_sales` undoes it.
    """
    same = functools.reduce(Column.__and__, [F.col(last).eqNullSafe(F.col(first)) for last, first in LAST_AND_FIRST.items()])
    return rows.withColumns({"transaction_id": packed_id(), "_last": F.when(~same, F.struct(*LAST_AND_FIRST))}).drop("date_key", *LAST_AND_FIRST)


def unpacked_sales(rows: DataFrame) -> DataFrame:
    """The fact rows that :func:`packed_sales` made smaller."""
    last = {c: F.when(F.col("_last").isNull(), F.col(first)).otherwise(F.col(f"_last.{c}")) for c, first in LAST_AND_FIRST.items()}
    return rows.withColumns({"transaction_id": unpacked_id(), "date_key": date_key("date"), **last}).drop("_last")


def keyed_fact(rows: DataFrame, mart_dims: Mart, load: int = 1) -> DataFrame:
    """Swap natural keys for surrogate keys; a NULL or unknown key gives NULL.

    Left joins keep every fact row.  Dimension sizes are data-dependent, so
    no broadcast is forced: AQE turns a join into a broadcast once the
    measured size of a dimension is under the threshold, and otherwise splits
    the partition of a dominant customer or product over several tasks.
    """
    r = mart_dims.dim_region.select(F.col("region_name").alias("region"), "region_key")
    p = mart_dims.dim_product.select("product_sku", "product_key")
    c = mart_dims.dim_customer.select("customer_id", "customer_key")
    joined = packed_sales(rows).join(c, "customer_id", "left").drop("customer_id").join(p, "product_sku", "left").drop("product_sku").join(r, "region", "left")
    return unpacked_sales(joined).withColumn("changed_in", F.lit(load).cast("bigint")).select(*schemas.FACT_TRANSACTIONS.fieldNames())


def merge_fact(current: DataFrame, delta: DataFrame) -> DataFrame:
    """Upsert ``delta`` into ``current`` on transaction_id.

    New ids are inserted.  For known ids the attributes of the earlier first
    batch win and the measures of the later last batch win, a NULL
    ``units_sold`` included; nothing is deleted.  With batches applied in
    order this is the batch-by-batch upsert, and it is idempotent on reload.
    Where both hold the same batch, ``delta`` wins, since it also covers what
    was stored of that batch (see :func:`with_earlier_pieces`).
    """
    o, n = current.alias("o"), delta.alias("n")
    j = o.join(n, F.col("o.transaction_id") == F.col("n.transaction_id"), "full_outer")
    has_o, has_n = F.col("o.transaction_id").isNotNull(), F.col("n.transaction_id").isNotNull()
    first_new = has_n & (~has_o | (F.col("n.first_batch_at") <= F.col("o.first_batch_at")))
    last_new = has_n & (~has_o | (F.col("n.last_batch_at") >= F.col("o.last_batch_at")))
    same = lambda c: F.col(f"n.{c}").eqNullSafe(F.col(f"o.{c}"))
    changed = last_new & ~(has_o & same("revenue_usd") & same("units_sold"))
    newer = {"revenue_usd": last_new, "units_sold": last_new, "last_batch_at": last_new, "last_date": last_new, "changed_in": changed}
    cols = [F.when(newer.get(c, first_new), F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c) for c in schemas.FACT_TRANSACTIONS.fieldNames()[1:]]
    return j.select(F.coalesce("o.transaction_id", "n.transaction_id").alias("transaction_id"), *cols)


def with_earlier_pieces(current: Mart, valid: DataFrame) -> DataFrame:
    """``valid`` and, for ids in batches that were loaded in part, what is stored of them.

    A landing batch may arrive in pieces, and an id's representative is the
    greatest row of the whole batch.  The stored representatives of the same
    ids and batches come back as landed rows, so that they compete with the new
    ones.  Batches after all stored ones, the usual case, read no fact rows.
    """
    first_new = valid.agg(F.min(BATCH)).first()[0]
    if first_new is None:
        return valid
    recent = current.fact.where(F.col("last_batch_at") >= naive(first_new))
    if recent.isEmpty():
        return valid
    stored = Mart(recent, *list(current.tables().values())[1:])
    landed = valid.select("transaction_id", BATCH).distinct()
    rows = stored.sales("customer", "product", "region", how="left").withColumnRenamed("region_name", "region")
    first = rows.withColumns({BATCH: F.col("first_batch_at"), "revenue_usd": F.col("first_revenue_usd"), "units_sold": F.col("first_units_sold")})
    # Of a later batch only the measures are kept, and which of its rows wins depends on these and the date.
    later = stored.fact.where("last_batch_at > first_batch_at").withColumns({BATCH: F.col("last_batch_at"), "date": F.col("last_date")})
    later = later.withColumns({c: F.lit(None).cast("string") for c in ("customer_id", "product_sku", "region", "channel", "rep_id")})
    columns = schemas.RAW_TRANSACTIONS.fieldNames()
    pieces = first.select(*columns).unionByName(later.select(*columns)).join(landed, ["transaction_id", BATCH], "left_semi")
    return valid.select(*columns).unionByName(pieces.select(*columns))


def _new_members(members: DataFrame, current: DataFrame, natural_key: str) -> DataFrame:
    return members.join(current.select(natural_key), natural_key, "left_anti")


def new_dimensions(
    current: Mart | None, valid: DataFrame, buckets: int = DEFAULT_BUCKETS, only_new: bool = False, named: DataFrame | None = None
) -> Mart:
    """Dimensions after inserting the members first seen in ``valid``.

    Existing members never change; new ones get keys above the current
    maximum (one scalar read per dimension).  With ``only_new`` just the new
    members are returned, for storage that appends them.  Customers come from
    ``named``, by default all of ``valid``.  The returned mart has no fact.
    """
    regions, products, customers, days = (
        region_members(valid),
        product_members(valid),
        customer_members(valid if named is None else named),
        date_members(valid),
    )
    if current is None:
        return Mart(
            None,
            _region_dim(assign_surrogate_keys(regions, "region_name", "region_key", buckets=buckets)),
            _product_dim(assign_surrogate_keys(products, "product_sku", "product_key", buckets=buckets)),
            _customer_dim(assign_surrogate_keys(customers, "customer_id", "customer_key", buckets=buckets)),
            days,
        )

    new_days = days.join(current.dim_date.select("date_key"), "date_key", "left_anti")

    def grow(dim: DataFrame, members: DataFrame, natural: str, key: str, shape) -> DataFrame:
        new = _new_members(members, dim, natural)
        keyed = shape(assign_surrogate_keys(new, natural, key, start=max_key(dim, key), buckets=buckets))
        return keyed if only_new else dim.unionByName(keyed)

    return Mart(
        None,
        grow(current.dim_region, regions, "region_name", "region_key", _region_dim),
        grow(current.dim_product, products, "product_sku", "product_key", _product_dim),
        grow(current.dim_customer, customers, "customer_id", "customer_key", _customer_dim),
        new_days if only_new else current.dim_date.unionByName(new_days),
    )


def new_fact(current_fact: DataFrame | None, valid: DataFrame, dims: Mart, load: int = 1) -> DataFrame:
    """The fact after upserting ``valid`` rows as load number ``load``, keyed against ``dims``."""
    delta = keyed_fact(fact_rows(valid), dims, load)
    return delta if current_fact is None else merge_fact(current_fact, delta)


def build_mart(raw: DataFrame, buckets: int = DEFAULT_BUCKETS) -> Mart:
    """Load every landed batch into an empty mart in one pass (lazy)."""
    valid = valid_transactions(raw)
    dims = new_dimensions(None, valid, buckets)
    return Mart(new_fact(None, valid, dims), dims.dim_region, dims.dim_product, dims.dim_customer, dims.dim_date)


def merge_mart(current: Mart, raw: DataFrame, buckets: int = DEFAULT_BUCKETS) -> Mart:
    """Apply landed rows (one or many batches) to a stored mart (lazy).

    Batches must not be older than those already loaded for the frozen
    customer attributes to match a batch-by-batch load.
    """
    valid = valid_transactions(raw)
    dims = new_dimensions(current, valid, buckets)
    return Mart(new_fact(current.fact, with_earlier_pieces(current, valid), dims), dims.dim_region, dims.dim_product, dims.dim_customer, dims.dim_date)


def natural_fact(mart: Mart) -> DataFrame:
    """The fact with natural keys (the form reports and tests read).

    Columns: transaction_id, date, date_key, customer_id, product_sku, region,
    revenue_usd, units_sold, channel, rep_id.
    """
    r = mart.dim_region.select("region_key", F.col("region_name").alias("region"))
    p = mart.dim_product.select("product_key", "product_sku")
    c = mart.dim_customer.select("customer_key", "customer_id")
    rows = mart.fact.withColumn("transaction_id", packed_id())
    f = rows.join(c, "customer_key", "left").join(p, "product_key", "left").join(r, "region_key", "left")
    return f.withColumn("transaction_id", unpacked_id()).select(*schemas.FACT_ROWS.fieldNames())
