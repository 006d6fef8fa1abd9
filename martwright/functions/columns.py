"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation; nothing calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Revenue bounds of a loadable sale: the open range (0, 1,000,000).
REVENUE_LOW = 0.0
REVENUE_HIGH = 1_000_000.0

# Order that picks an id's representative row within one landing batch: the
# greatest row by these fields, NULLs lowest (Spark's struct ordering).
REPRESENTATIVE_FIELDS = [
    "date",
    "revenue_usd",
    "units_sold",
    "customer_id",
    "product_sku",
    "region",
    "channel",
    "rep_id",
]

# A customer id made only of Unicode space separators (category Zs), or empty.
# `\z` rather than `$`, which would also accept a trailing newline.
BLANK_PATTERN = r"^\p{Zs}*\z"
UUID_PATTERN = r"^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def is_invalid_revenue(revenue: Column | str = "revenue_usd") -> Column:
    """Revenue outside the open range (0, 1e6); NaN counts as out of range.

    NULL in, NULL out: callers decide how missing revenue counts.
    """
    r = F.col(revenue) if isinstance(revenue, str) else revenue
    return F.isnan(r) | (r <= F.lit(REVENUE_LOW)) | (r >= F.lit(REVENUE_HIGH))


def is_valid_sale() -> Column:
    """A row that may load into the mart: id, date and an in-range revenue."""
    return (
        F.col("transaction_id").isNotNull()
        & F.col("date").isNotNull()
        & F.col("revenue_usd").isNotNull()
        & ~is_invalid_revenue("revenue_usd")
    )


def is_blank(col: Column | str) -> Column:
    """NULL, empty, or only Unicode space separators (a tab is not blank)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | c.rlike(BLANK_PATTERN)


def representative() -> Column:
    """Struct whose maximum is a batch's representative row of an id."""
    return F.struct(*[F.col(c) for c in REPRESENTATIVE_FIELDS])


def packed_id(name: str = "transaction_id") -> Column:
    """An id in fewer bytes, for rows on their way through a shuffle: a lower-case UUID takes 16 instead of 36.

    Any other text follows 17 zero bytes, so no two ids are packed alike.
    """
    text = F.col(name)
    return F.when(text.rlike(UUID_PATTERN), F.unhex(F.replace(text, F.lit("-"), F.lit("")))).otherwise(
        F.concat(F.lit(bytes(17)), text.cast("binary"))
    )


def unpacked_id(name: str = "transaction_id") -> Column:
    """The text of a :func:`packed_id`."""
    packed = F.col(name)
    digits = F.lower(F.hex(packed))
    parts = [F.substring(digits, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.when(F.octet_length(packed) == 16, F.concat_ws("-", *parts)).otherwise(F.expr(f"substring({name}, 18)").cast("string"))


def date_key(ts: Column | str) -> Column:
    """``yyyyMMdd`` of a timestamp or date as an integer, without string formatting."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def day_of_week_sunday_zero(d: Column | str) -> Column:
    """Weekday with Sunday = 0 .. Saturday = 6 (Spark's ``dayofweek`` starts at 1)."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.dayofweek(c) - 1).cast("int")


def failure_rate(failed: Column | str, checked: Column | str) -> Column:
    """``failed / checked * 100``, or 0 when nothing was checked."""
    f = F.col(failed) if isinstance(failed, str) else failed
    c = F.col(checked) if isinstance(checked, str) else checked
    return F.when(c > 0, f.cast("double") / c.cast("double") * 100.0).otherwise(F.lit(0.0))


def run_id(prefix: str, ts: Column | str) -> Column:
    """Run identifier such as ``RUN-20240315013000`` from a naive timestamp.

    The digits are those of the timestamp as written, whatever the session's
    time zone; ``date_format`` would shift an hour that a clock change skips.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.concat(F.lit(prefix), F.regexp_replace(F.substring(c.cast("string"), 1, 19), "[^0-9]", ""))


def naive_seconds(ts: Column | str) -> Column:
    """Seconds since 1970 of a naive timestamp, the same in every session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_date(F.to_date(c)).cast("long") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.extract(F.lit("SECOND"), c)


def naive(value: dt.datetime) -> Column:
    """A naive Python datetime as a ``TIMESTAMP_NTZ`` literal."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def as_of_midnight(as_of: dt.date | dt.datetime | str) -> Column:
    """Literal ``TIMESTAMP_NTZ`` at 00:00:00 of the reporting day."""
    return F.lit(f"{to_date(as_of).isoformat()} 00:00:00").cast("timestamp_ntz")


def to_date(value: dt.date | dt.datetime | str) -> dt.date:
    """Coerce a parameter given as text, date or datetime to a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def minus_years(day: dt.date, years: int) -> dt.date:
    """Same calendar day ``years`` earlier; 29 February falls back to the 28th."""
    try:
        return day.replace(year=day.year - years)
    except ValueError:
        return day.replace(year=day.year - years, day=28)
