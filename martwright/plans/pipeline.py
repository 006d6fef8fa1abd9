"""Ingest, validate and load jobs over a :class:`Warehouse`.

Every job takes any number of landing batches at once and processes them as
set-based Spark jobs: per-batch results come from grouping by ``ingested_at``,
never from a loop with one job per batch.  Log rows carry the batch's own
time as the run clock, so replaying history yields the same logs as running
nightly.

The mart load is resumable.  The set of loaded batches is committed together
with the mart tables, so a run that stops anywhere leaves either the previous
mart or the new one current, and a restart continues at the first batch that
is not committed.  Because the fact merge is commutative and idempotent,
reloading a batch could never change the mart anyway; committed batches are
skipped only to save work.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.schemas import BIGINT, BOOLEAN, STRING, TIMESTAMP_NTZ, struct
from pyspark.sql.window import Window

from martwright import schemas
from martwright.functions.columns import naive, is_valid_sale, run_id
from martwright.operators import quality
from martwright.operators.profiling import batch_volume_alerts
from martwright.operators.star import Mart, new_dimensions, new_fact, packed_sales, quarantine_invalid_transactions, unpacked_sales, valid_transactions, with_earlier_pieces
from martwright.plans.erasure import erased_digests, is_erased, without_names
from martwright.sources import feeds
from martwright.sources.tables import conform_to_schema, conform_transactions
from martwright.session import checkpoint_root
from martwright.sources.warehouse import PUBLISHED_LOGS, Warehouse

log = logging.getLogger(__name__)

BATCH = "ingested_at"
SOURCE_TRANSACTIONS = "pos_transactions"
SOURCE_QUOTES = feeds.QUOTES_FEED
SOURCE_INDICATORS = feeds.INDICATORS_FEED

STAGING_TABLE = "raw_transactions"
QUOTES_TABLE = "api_financial_data"
INDICATORS_TABLE = "api_economic_data"
INGESTION_LOG = "ingestion_log"
VALIDATION_LOG = "validation_log"
AUDIT_LOG = "audit_log"
VOLUME_ALERTS = "volume_alerts"
REJECTED_PAYLOADS = "rejected_payloads"
QUARANTINE = "quarantined_transactions"
LOAD_REPORT = "load_report"
LOADED_BATCHES = "_loaded_batches"
REJECTED_COLUMNS = ["feed", "payload_id", "fetched_at", "reason", "body"]
REJECTED_SCHEMA = struct(
    ("feed", STRING), ("payload_id", BIGINT), ("fetched_at", TIMESTAMP_NTZ), ("reason", STRING), ("body", STRING)
)
QUARANTINE_SCHEMA = struct(*[(f.name, f.dataType) for f in schemas.RAW_TRANSACTIONS.fields], ("reason", STRING))

# Of each loaded batch: its rows, the number of the load, and whether it came after all batches before.
LOADED_SCHEMA = struct(("batch_at", TIMESTAMP_NTZ), ("rows_landed", BIGINT), ("loaded_in", BIGINT), ("in_order", BOOLEAN))
#: Landed rows that a nightly run commits at a time; a stop loses no more work than that.
ROWS_PER_COMMIT = 500_000_000
#: Members from which on a dimension is too large to be broadcast to the sales.
MANY_MEMBERS = 500_000
REPORT_SCHEMA = struct(("run_id", STRING), ("batch_at", TIMESTAMP_NTZ), ("rows_landed", BIGINT), ("valid_rows", BIGINT), ("new_ids", BIGINT), ("fact_rows", BIGINT))
#: Logs that a load publishes together with the mart.
LOG_SCHEMAS = {
    INGESTION_LOG: schemas.INGESTION_LOG,
    VALIDATION_LOG: schemas.VALIDATION_LOG,
    AUDIT_LOG: schemas.AUDIT_LOG,
    LOAD_REPORT: REPORT_SCHEMA,
    VOLUME_ALERTS: struct(("batch_at", TIMESTAMP_NTZ), ("rows_landed", BIGINT), ("shortfall", BIGINT)),
}
FACT = "fact_transactions"
DIMENSIONS = ("dim_region", "dim_product", "dim_customer", "dim_date")
MART_SCHEMAS = {
    "fact_transactions": schemas.FACT_TRANSACTIONS,
    "dim_region": schemas.DIM_REGION,
    "dim_product": schemas.DIM_PRODUCT,
    "dim_customer": schemas.DIM_CUSTOMER,
    "dim_date": schemas.DIM_DATE,
}


def _status(records: str, reason: Column) -> Column:
    return F.when(F.col(records) > 0, F.lit("Success")).otherwise(F.concat(F.lit("Failed: "), reason))


# --- ingestion ---------------------------------------------------------------------


def transaction_landing_log(landed: DataFrame) -> DataFrame:
    """One ingestion-log row per landing batch, clocked at its landing time."""
    per_batch = landed.groupBy(F.col(BATCH).alias("run_timestamp")).agg(
        F.count(F.lit(1)).alias("records_loaded")
    )
    return per_batch.select(
        "run_timestamp",
        F.lit(SOURCE_TRANSACTIONS).alias("source"),
        "records_loaded",
        _status("records_loaded", F.lit("empty batch")).alias("status"),
    )


def stage_latest_batch(wh: Warehouse, landed: DataFrame) -> None:
    """Replace the staging table by the latest of the landed batches."""
    staged = conform_transactions(landed)
    latest = staged.agg(F.max(BATCH).alias(BATCH))
    staged = without_names(staged.join(F.broadcast(latest), BATCH, "left_semi"), erased_digests(wh))
    wh.replace(STAGING_TABLE, staged, note="ingest")


def ingest_transaction_batches(wh: Warehouse, landed: DataFrame, expected: int = 5000) -> DataFrame:
    """Land transaction batches: typed staging, volume alerts, one log row each.

    Staging is replaced by the batch, so after several batches it holds the
    latest one.  Returns the ingestion-log rows appended.
    """
    stage_latest_batch(wh, landed)
    wh.append(VOLUME_ALERTS, batch_volume_alerts(landed, expected))
    rows = transaction_landing_log(landed)
    wh.append(INGESTION_LOG, rows, schemas.INGESTION_LOG)
    return rows


def quote_landing_log(payloads: DataFrame) -> DataFrame:
    """One ingestion-log row per distinct fetch: entries loaded, or the reason."""
    parsed = feeds.parse_quote_payloads(payloads)
    n = F.when(F.col("reason").isNull(), F.size("series")).otherwise(F.lit(0)).cast("bigint")
    return parsed.select(
        F.col("fetched_at").alias("run_timestamp"),
        F.lit(SOURCE_QUOTES).alias("source"),
        n.alias("records_loaded"),
        F.when(n > 0, F.lit("Success"))
        .otherwise(F.concat(F.lit("Failed: "), F.coalesce(F.col("reason"), F.lit("no rows"))))
        .alias("status"),
    )


def ingest_daily_quotes(wh: Warehouse, payloads: DataFrame) -> DataFrame:
    """Keep, per symbol, the rows of its latest accepted response.

    Rejected payloads change nothing and are quarantined with their bodies.
    Returns the ingestion-log rows appended.
    """
    # Several outputs read the same payloads; parse the JSON once per run.
    payloads = feeds.parse_quote_payloads(payloads).persist()
    try:
        table = feeds.latest_quotes_by_symbol(payloads)
        wh.replace_by_key(QUOTES_TABLE, table, "symbol", schemas.API_FINANCIAL_DATA, note="quotes")
        wh.append(REJECTED_PAYLOADS, feeds.rejected_payloads(payloads, _no_pages(payloads)).select(*REJECTED_COLUMNS))
        rows = quote_landing_log(payloads)
        wh.append(INGESTION_LOG, rows, schemas.INGESTION_LOG)
    finally:
        payloads.unpersist()
    return wh.read_log(INGESTION_LOG, schemas.INGESTION_LOG).where(F.col("source") == SOURCE_QUOTES)


def _no_pages(like: DataFrame) -> DataFrame:
    return like.sparkSession.createDataFrame([], schemas.INDICATOR_PAGES)


def indicator_landing_log(pages: DataFrame) -> DataFrame:
    """One ingestion-log row per fetch run: rows the run yields."""
    rows = feeds.indicator_run_rows(pages).groupBy("fetched_at").agg(F.count(F.lit(1)).alias("n"))
    runs = pages.select("fetched_at").distinct().join(rows, "fetched_at", "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return runs.select(
        F.col("fetched_at").alias("run_timestamp"),
        F.lit(SOURCE_INDICATORS).alias("source"),
        n.alias("records_loaded"),
        F.when(n > 0, F.lit("Success")).otherwise(F.lit("Failed: no records with a value")).alias("status"),
    )


def ingest_gdp_indicators(wh: Warehouse, pages: DataFrame) -> DataFrame:
    """Replace the economic table with the latest fetch run that yields rows.

    A set of runs with no rows at all keeps the old table.  Returns the
    ingestion-log rows appended.
    """
    pages = feeds.parse_indicator_pages(pages).persist()
    try:
        table = feeds.latest_indicator_table(pages)
        if not table.isEmpty():
            wh.replace(INDICATORS_TABLE, table, note="indicators")
        wh.append(REJECTED_PAYLOADS, feeds.rejected_payloads(_no_quotes(pages), pages).select(*REJECTED_COLUMNS))
        rows = indicator_landing_log(pages)
        wh.append(INGESTION_LOG, rows, schemas.INGESTION_LOG)
    finally:
        pages.unpersist()
    return wh.read_log(INGESTION_LOG, schemas.INGESTION_LOG).where(F.col("source") == SOURCE_INDICATORS)


def _no_quotes(like: DataFrame) -> DataFrame:
    return like.sparkSession.createDataFrame([], schemas.QUOTE_PAYLOADS)


def ingest_all_feeds(
    wh: Warehouse, transactions: DataFrame, quote_payloads: DataFrame, indicator_pages: DataFrame
) -> list[str]:
    """Land all three feeds; a failing feed is logged and the others still run.

    Returns the names of the feeds that failed.
    """
    failed = []
    jobs = (
        (SOURCE_TRANSACTIONS, lambda: ingest_transaction_batches(wh, transactions)),
        (SOURCE_QUOTES, lambda: ingest_daily_quotes(wh, quote_payloads)),
        (SOURCE_INDICATORS, lambda: ingest_gdp_indicators(wh, indicator_pages)),
    )
    for name, job in jobs:
        try:
            job()
        except Exception as exc:  # one feed's failure must not stop the others
            log.error("feed %s failed: %s", name, exc)
            failed.append(name)
            now = dt.datetime.now().replace(microsecond=0)
            row = [(now, name, 0, f"Failed: {exc}")]
            wh.append(INGESTION_LOG, wh.spark.createDataFrame(row, schemas.INGESTION_LOG))
    return failed


# --- validation --------------------------------------------------------------------


def validate_transaction_batches(wh: Warehouse, landed: DataFrame) -> DataFrame:
    """Five standard checks per landing batch, appended to the validation log."""
    rows = quality.batch_checks(landed)
    wh.append(VALIDATION_LOG, rows, schemas.VALIDATION_LOG)
    return rows


def batch_checks_with_user_sql(landed: DataFrame, checks) -> DataFrame:
    """Standard and user-written checks of every batch under the batch's run id."""
    spark = landed.sparkSession
    standard = quality.batch_checks(landed).withColumn("_order", F.lit(-1))
    user = quality.batch_sql_checks(spark, landed, checks)
    user_rows = user.select(
        run_id("RUN-", BATCH).alias("run_id"),
        "check_name",
        "records_checked",
        "records_failed",
        "failure_rate",
        F.col(BATCH).alias("run_at"),
        "_order",
    )
    return standard.unionByName(user_rows)


def validate_batches_with_user_checks(wh: Warehouse, landed: DataFrame, checks) -> DataFrame:
    """Per batch, the standard and user checks logged under one run id."""
    rows = batch_checks_with_user_sql(landed, checks)
    wh.append(VALIDATION_LOG, rows.drop("_order"), schemas.VALIDATION_LOG)
    return rows


def run_user_checks(wh: Warehouse, staged: DataFrame, checks, now: dt.datetime) -> DataFrame:
    """Run user checks over the staging table and log them under one run id."""
    results = quality.run_sql_checks(wh.spark, staged, checks)
    stamp = F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    logged = results.withColumn("run_at", stamp)
    wh.append(VALIDATION_LOG, quality.to_validation_log(logged, "run_at"), schemas.VALIDATION_LOG)
    return results


def quarantine_transactions(wh: Warehouse, landed: DataFrame) -> None:
    """Add the rows that cannot load to their own table."""
    part = f"{PUBLISHED_LOGS}/{QUARANTINE}/part={wh.new_commit_id()}"
    rows = without_names(quarantine_invalid_transactions(landed), erased_digests(wh))
    wh.commit({part: conform_to_schema(rows, QUARANTINE_SCHEMA)}, note="quarantine")


# --- loading -----------------------------------------------------------------------


def read_mart(wh: Warehouse) -> Mart:
    """The current committed mart (empty before the first load).

    Dimensions are stored as append-only parts, one per load, since existing
    members never change; the fact as one part per month of first landing.
    """
    t = {name: wh.read(name, schema) for name, schema in MART_SCHEMAS.items()}
    return Mart(t["fact_transactions"], t["dim_region"], t["dim_product"], t["dim_customer"], t["dim_date"])


def loaded_batches(wh: Warehouse) -> DataFrame:
    return wh.read(LOADED_BATCHES, LOADED_SCHEMA)


def pending_rows(wh: Warehouse, landed: DataFrame) -> DataFrame:
    """Landed rows of batches not yet committed to the mart.

    A batch whose number of landed rows is not the one that was loaded has
    arrived in pieces and is pending again, as a whole.  The list of batches is
    short, so it goes to the landed rows and these stay where they are.
    """
    done = loaded_batches(wh).groupBy(F.col("batch_at").alias(BATCH)).agg(F.max("rows_landed").alias("n"))
    landed_rows = landed.groupBy(BATCH).agg(F.count(F.lit(1)).alias("n"))
    return landed.join(F.broadcast(landed_rows.join(F.broadcast(done), [BATCH, "n"], "left_anti")), BATCH, "left_semi")


def new_sales(current_fact: DataFrame, pending: DataFrame) -> DataFrame:
    """The first batch of each valid id that the fact does not hold yet."""
    first = valid_transactions(pending).groupBy("transaction_id").agg(F.min(BATCH).alias(BATCH))
    return first.join(current_fact.select("transaction_id"), "transaction_id", "left_anti")


def load_report(new: DataFrame, pending: DataFrame, base_rows: int) -> DataFrame:
    """Per batch: rows landed, valid rows, new ids (one row of ``new`` each) and the fact size after it."""
    new_ids = new.groupBy(BATCH).agg(F.count(F.lit(1)).alias("new_ids"))
    per_batch = pending.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("rows_landed"),
        F.count(F.when(is_valid_sale(), F.lit(1))).alias("valid_rows"),
    )
    joined = per_batch.join(new_ids, BATCH, "left").withColumn(
        "new_ids", F.coalesce(F.col("new_ids"), F.lit(0)).cast("bigint")
    )
    # One row per batch: the running total is ordered over batches, not sales.
    running = Window.orderBy(BATCH).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return joined.select(
        F.col(BATCH).alias("batch_at"),
        "rows_landed",
        "valid_rows",
        "new_ids",
        (F.lit(base_rows) + F.sum("new_ids").over(running)).cast("bigint").alias("fact_rows"),
    )


def audit_rows(report: DataFrame) -> DataFrame:
    """One audit-log row per loaded batch with the fact size after it."""
    return report.select(
        run_id("ETL-", "batch_at").alias("run_id"),
        F.lit("Transform & Load").alias("pipeline_step"),
        F.lit("etl_user").alias("user_name"),
        F.col("fact_rows").alias("rows_affected"),
        F.lit("Success").alias("status"),
        F.col("batch_at").alias("timestamp"),
    )


def load_star_schema(
    wh: Warehouse,
    landed: DataFrame,
    run: str | None = None,
    skip_loaded: bool = True,
    logs: Callable[[DataFrame], dict[str, DataFrame]] | None = None,
) -> DataFrame | None:
    """Load all pending batches into the mart as one commit.

    With ``skip_loaded`` batches that were committed before are left out.  A
    stream turns it off, since one batch may arrive in several micro-batches;
    merging the same rows again changes nothing, and a ``run`` that committed
    before adds no log rows.

    The load report, the audit rows and what ``logs`` makes of the pending rows
    (rows by log name) become visible with the mart, so a stop leaves the
    previous mart and its logs current and a restart redoes this step.  Returns
    the per-batch load report (``None`` when nothing is pending).
    """
    # The pending rows feed the report, four dimensions, the fact and the
    # batch list; keep them for the duration of this load instead of reading
    # the landed files once per output.  Spills to disk if it does not fit.
    pending = (pending_rows(wh, landed) if skip_loaded else landed).persist(StorageLevel.MEMORY_AND_DISK)
    commit = wh.new_commit_id()
    try:
        return _load_pending(wh, pending, commit, run or commit, commit if skip_loaded else run or commit, logs(pending) if logs else {})
    finally:
        pending.unpersist()


def _write_logs(wh: Warehouse, commit: str, part: str, logs: dict[str, DataFrame]) -> dict[str, str]:
    """Write log rows to be published with ``commit``; a part that was published before stays as it is."""
    names = {f"{PUBLISHED_LOGS}/{name}/part={part}": rows for name, rows in logs.items()}
    return {name: wh.write_version(name, rows, commit) for name, rows in names.items() if name not in wh.current_locations()}


def _load_pending(wh: Warehouse, pending: DataFrame, commit: str, run: str, log_part: str, logs: dict[str, DataFrame]) -> DataFrame | None:
    # Pinned: once this load commits, the same rows are no longer pending, so
    # a lazily recomputed batch list would come back empty.  One row per batch.
    checkpoint_root(wh.spark)
    latest, load = loaded_batches(wh).agg(F.max("batch_at")).first()[0], wh.next_number()
    in_order = F.lit(True) if latest is None else F.col("batch_at") > naive(latest)
    batches = pending.groupBy(F.col(BATCH).alias("batch_at")).agg(F.count(F.lit(1)).alias("rows_landed"))
    batches = batches.select("*", F.lit(load).cast("bigint").alias("loaded_in"), in_order.alias("in_order")).checkpoint(eager=True)
    if batches.isEmpty():
        return None
    current = read_mart(wh)
    base = current.fact.count()
    first_load = base == 0 and current.dim_region.isEmpty() and current.dim_customer.isEmpty()
    locations = _write_logs(wh, commit, log_part, logs)

    # New dimension members are written first, as a new part of each
    # dimension, and the fact is keyed against the stored members, so no
    # dimension is computed twice.
    valid = valid_transactions(pending)
    # An erased customer gets no member, so its sales load without a key.
    digests = erased_digests(wh)
    named = valid.where(F.col("customer_id").isNull() | ~is_erased(digests)) if digests else valid
    landed_rows = batches.agg(F.sum("rows_landed")).first()[0]
    known = None if first_load else without_large_broadcasts(current, landed_rows)
    new_members = new_dimensions(known, valid, only_new=True, named=named)
    stored = []
    for name in DIMENSIONS:
        part = f"{name}/part={commit}"
        locations[part] = wh.write_version(part, getattr(new_members, name), commit)
        added = wh.read_version(locations[part], MART_SCHEMAS[name])
        stored.append(added if first_load else getattr(current, name).unionByName(added))
    dims = without_large_broadcasts(Mart(None, *stored), landed_rows)
    if first_load:
        months = _write_fact(wh, commit, None, valid, dims, load)
    else:
        months = _write_fact(wh, commit, current.fact, with_earlier_pieces(current, valid), dims, load)
    locations.update(months)

    first, late = batches.agg(F.min("batch_at"), F.count_if(~F.col("in_order"))).first()
    if late:
        new = new_sales(current.fact, pending)
    else:  # sales that were stored before have an earlier first batch
        stored_fact = wh.read_paths([loc for loc in months.values() if loc], schemas.FACT_TRANSACTIONS)
        new = stored_fact.where(F.col("first_batch_at") >= naive(first)).select(F.col("first_batch_at").alias(BATCH))
    report = load_report(new, pending, base).withColumn("run_id", F.lit(run))
    report = conform_to_schema(report, REPORT_SCHEMA).checkpoint(eager=True)
    locations.update(_write_logs(wh, commit, log_part, {LOAD_REPORT: report, AUDIT_LOG: conform_to_schema(audit_rows(report), schemas.AUDIT_LOG)}))
    part = f"{LOADED_BATCHES}/part={commit}"
    locations[part] = wh.write_version(part, batches, commit)
    wh.publish(commit, locations, note=f"load {run}")
    return report.drop("run_id")


def without_large_broadcasts(mart: Mart, n_sales: int) -> Mart:
    """The mart, its large dimensions marked so that a join with ``n_sales`` sales never broadcasts them.

    Spark judges a stored table by the size of its compressed files, and a
    broadcast passes through the driver.  A dimension with fewer members than
    there are sales is hashed, so that the sales need no sorting.
    """

    def marked(members: DataFrame) -> DataFrame:
        n = members.count()
        return members if n < MANY_MEMBERS else members.hint("shuffle_hash" if n < n_sales else "merge")

    return Mart(mart.fact, mart.dim_region, marked(mart.dim_product), marked(mart.dim_customer), mart.dim_date)


def compact_mart(wh: Warehouse) -> None:
    """Fold the per-load parts of the dimensions, the loaded-batch set and the logs.

    A maintenance step to run now and then (for instance weekly); loads keep
    working on either layout.
    """
    for name in DIMENSIONS:
        wh.compact(name, MART_SCHEMAS[name])
    wh.compact(LOADED_BATCHES, LOADED_SCHEMA)
    for name, schema in LOG_SCHEMAS.items():
        wh.compact(f"{PUBLISHED_LOGS}/{name}", schema)


def load_month(ts: str) -> Column:
    return F.date_format(F.col(ts), "yyyy-MM")


def _write_fact(wh: Warehouse, commit: str, current_fact: DataFrame | None, valid: DataFrame, dims: Mart, load: int) -> dict[str, str]:
    """Write the fact months a load changes; return their new locations.

    The fact is stored as one part per month of each id's first landing
    batch, which never changes for an id once loaded in order.  A load reads
    and rewrites only the months holding ids it updates plus the months of its
    new ids; other months keep their files.  A month left empty is published
    with an empty location.
    """
    if current_fact is None:
        merged, touched = new_fact(None, valid, dims, load), []
    else:
        # An id's first batch is one of those that landed, so their months include those of all new ids.
        months = current_fact.join(valid.select("transaction_id"), "transaction_id", "left_semi").select(load_month("first_batch_at").alias("m"))
        months = months.unionByName(valid.select(load_month(BATCH).alias("m")))
        touched = sorted(r.m for r in months.distinct().collect())
        old = [loc for loc in (wh.current_locations().get(f"{FACT}/load_month={m}") for m in touched) if loc]
        existing = wh.read_paths(old, MART_SCHEMAS[FACT])
        merged = new_fact(existing, valid, dims, load)
    return write_months(wh, commit, merged, touched)


def write_months(wh: Warehouse, commit: str, merged: DataFrame, touched: list[str], arranged: bool = False) -> dict[str, str]:
    """Write fact rows as new versions of the months they belong to; ``touched`` months without rows become empty.

    Rows read from the stored months and not moved since are ``arranged``: they need no shuffle.
    """
    folder = f"{wh.path(FACT)}/v-{commit}"
    # Range partitioning on (month, day) gives each task a contiguous slice,
    # so a task writes into few month folders and a hot month is split over
    # several tasks.  Files are sorted by sale day, so a date-range filter on
    # ``date_key`` skips row groups through Parquet statistics even though the
    # folders are keyed by landing month.
    out_rows = merged.withColumn("load_month", load_month("first_batch_at"))
    if not arranged:
        out_rows = unpacked_sales(packed_sales(out_rows).repartitionByRange("load_month", F.to_date("date")))
    out_rows = out_rows.select(*schemas.FACT_TRANSACTIONS.fieldNames(), "load_month")
    out_rows.sortWithinPartitions("load_month", "date_key").write.partitionBy("load_month").parquet(folder)
    months_only = struct(("transaction_id", STRING), ("load_month", STRING))
    written = [r.load_month for r in wh.spark.read.schema(months_only).parquet(folder).select("load_month").distinct().collect()]
    out = {f"{FACT}/load_month={m}": f"{folder}/load_month={m}" for m in written}
    for m in touched:
        out.setdefault(f"{FACT}/load_month={m}", "")
    return out


def batch_times(landed: DataFrame) -> list[dt.datetime]:
    """Sorted landing times (one per batch; metadata, not data)."""
    return [r[0] for r in landed.select(BATCH).distinct().orderBy(BATCH).collect()]


def batch_logs(landed: DataFrame) -> dict[str, DataFrame]:
    """Ingestion log, five standard checks and volume alerts of the landed batches."""
    logs = {INGESTION_LOG: transaction_landing_log(landed), VALIDATION_LOG: quality.batch_checks(landed), VOLUME_ALERTS: batch_volume_alerts(landed)}
    return {name: conform_to_schema(rows, LOG_SCHEMAS[name]) for name, rows in logs.items()}


def nightly_run(wh: Warehouse, landed: DataFrame, batches_per_commit: int | None = None) -> DataFrame:
    """Ingest, validate and load every pending batch, in landing order.

    Each group of ``batches_per_commit`` batches is one step: staging, then the
    mart and all log rows in one commit.  By default a group is as many batches
    as have ``ROWS_PER_COMMIT`` rows together.  A restart resumes at the first
    batch not committed.  Returns one report row per batch processed by this call.
    """
    run = uuid.uuid4().hex[:12]
    pending = pending_rows(wh, landed)
    groups, rows = [], 0
    for at, n in sorted(tuple(r) for r in pending.groupBy(BATCH).count().collect()):
        full = len(groups[-1]) == batches_per_commit if groups and batches_per_commit else rows + n > ROWS_PER_COMMIT
        if not groups or full:
            groups.append([])
            rows = 0
        groups[-1].append(at)
        rows += n
    if len(groups) > 1:
        groups = [pending.where(F.col(BATCH).between(naive(times[0]), naive(times[-1]))) for times in groups]
    else:
        groups = [pending] * len(groups)
    for group in groups:
        stage_latest_batch(wh, group)
        load_star_schema(wh, group, run, logs=batch_logs)
    return wh.read_log(LOAD_REPORT, REPORT_SCHEMA).where(F.col("run_id") == run).drop("run_id")
