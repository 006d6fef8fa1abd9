"""Declared schemas of the staging tables, the mart and the run logs.

Surrogate keys and log counters are widened to ``BIGINT``; ``date_key`` stays
``INT`` (``yyyyMMdd``).  Times are naive local timestamps (``TIMESTAMP_NTZ``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING, DOUBLE, INT, BIGINT, BOOLEAN = StringType(), DoubleType(), IntegerType(), LongType(), BooleanType()
DATE, TIMESTAMP_NTZ = DateType(), TimestampNTZType()


def struct(*fields: tuple[str, DataType]) -> StructType:
    """A schema of nullable fields, in order."""
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The landed transaction feed: the staging columns plus the landing time.
RAW_TRANSACTIONS = struct(("transaction_id", STRING), ("date", TIMESTAMP_NTZ), ("customer_id", STRING), ("product_sku", STRING), ("region", STRING), ("revenue_usd", DOUBLE), ("units_sold", INT), ("channel", STRING), ("rep_id", STRING), ("ingested_at", TIMESTAMP_NTZ))

QUOTE_PAYLOADS = struct(("fetch_id", BIGINT), ("symbol", STRING), ("fetched_at", TIMESTAMP_NTZ), ("body", STRING))
INDICATOR_PAGES = struct(("page_id", BIGINT), ("fetched_at", TIMESTAMP_NTZ), ("body", STRING))
CHECK_SQL = struct(("check_name", STRING), ("statement", STRING), ("position", INT))

API_FINANCIAL_DATA = struct(("symbol", STRING), ("date", TIMESTAMP_NTZ), ("open", DOUBLE), ("high", DOUBLE), ("low", DOUBLE), ("close", DOUBLE), ("volume", BIGINT))
API_ECONOMIC_DATA = struct(("country_code", STRING), ("date", TIMESTAMP_NTZ), ("gdp_growth", DOUBLE))

INGESTION_LOG = struct(("run_timestamp", TIMESTAMP_NTZ), ("source", STRING), ("records_loaded", BIGINT), ("status", STRING))
VALIDATION_LOG = struct(("run_id", STRING), ("check_name", STRING), ("records_checked", BIGINT), ("records_failed", BIGINT), ("failure_rate", DOUBLE), ("run_at", TIMESTAMP_NTZ))
AUDIT_LOG = struct(("run_id", STRING), ("pipeline_step", STRING), ("user_name", STRING), ("rows_affected", BIGINT), ("status", STRING), ("timestamp", TIMESTAMP_NTZ))

DIM_REGION = struct(("region_key", BIGINT), ("region_name", STRING), ("country", STRING), ("territory", STRING))
DIM_PRODUCT = struct(("product_key", BIGINT), ("product_sku", STRING), ("category", STRING), ("subcategory", STRING), ("unit_cost", DOUBLE))
DIM_CUSTOMER = struct(("customer_key", BIGINT), ("customer_id", STRING), ("segment", STRING), ("region", STRING), ("acquisition_channel", STRING))
DIM_DATE = struct(("date_key", INT), ("date", DATE), ("month", INT), ("quarter", INT), ("year", INT), ("day_of_week", INT))

# The stored fact keeps the sale time next to date_key and records the first
# and last landing batch that touched each id, which makes the upsert a
# commutative merge (see operators.star.merge_fact).  The measures of the first
# batch and the sale time of the last one allow a later piece of either batch to
# be compared with what came before.  changed_in numbers the load that inserted
# the row or last changed its measures.
FACT_TRANSACTIONS = struct(("transaction_id", STRING), ("date", TIMESTAMP_NTZ), ("date_key", INT), ("customer_key", BIGINT), ("product_key", BIGINT), ("region_key", BIGINT), ("revenue_usd", DOUBLE), ("units_sold", INT), ("channel", STRING), ("rep_id", STRING), ("first_batch_at", TIMESTAMP_NTZ), ("last_batch_at", TIMESTAMP_NTZ), ("first_revenue_usd", DOUBLE), ("first_units_sold", INT), ("last_date", TIMESTAMP_NTZ), ("changed_in", BIGINT))

# The fact as reports read it: natural keys instead of surrogate keys.
FACT_ROWS = struct(("transaction_id", STRING), ("date", TIMESTAMP_NTZ), ("date_key", INT), ("customer_id", STRING), ("product_sku", STRING), ("region", STRING), ("revenue_usd", DOUBLE), ("units_sold", INT), ("channel", STRING), ("rep_id", STRING))

# Staging columns in declared order (without the landing time).
STAGING_COLUMNS = [f.name for f in RAW_TRANSACTIONS.fields if f.name != "ingested_at"]
