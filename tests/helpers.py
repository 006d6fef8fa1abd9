"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from martwright import schemas

LANDED_TABLES = (
    "raw_transactions",
    "quote_payloads",
    "indicator_pages",
    "ingestion_log",
    "validation_log",
    "check_sql",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _cell(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    return v


def rows_of(pdf: pd.DataFrame, date_cols: set[str]) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False):
        row = []
        for name, v in zip(pdf.columns, rec):
            v = _cell(v)
            if name in date_cols and isinstance(v, str):
                v = v[:10]
            row.append(v)
        out.append(tuple(row))
    return out


def _sort_key(row: tuple):
    return tuple((0, "") if v is None else (1, f"{v:.6f}" if isinstance(v, float) else str(v)) for v in row)


def assert_same_rows(actual: DataFrame, expected: pd.DataFrame, rel: float = 1e-9, abs_: float = 1e-6) -> None:
    """Multiset equality with float tolerance; column names must match."""
    assert list(actual.columns) == list(expected.columns)
    date_cols = {f.name for f in actual.schema.fields if f.dataType.typeName() == "date"}
    a = sorted(rows_of(actual.toPandas(), date_cols), key=_sort_key)
    e = sorted(rows_of(expected, date_cols), key=_sort_key)
    assert len(a) == len(e), f"{len(a)} rows vs {len(e)} expected"
    for ra, re_ in zip(a, e):
        for va, ve in zip(ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (ra, re_)
                else:
                    assert math.isclose(va, ve, rel_tol=rel, abs_tol=abs_), (ra, re_)
            else:
                assert va == ve, (ra, re_)


def ts(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def raw_frame(spark: SparkSession, rows: list[tuple], batch_at: str) -> DataFrame:
    """Landed transactions from (id, date, customer, sku, region, revenue,
    units, channel, rep) tuples, all in the batch landed at ``batch_at``."""
    full = [(r[0], ts(r[1]), *r[2:], ts(batch_at)) for r in rows]
    return spark.createDataFrame(full, schemas.RAW_TRANSACTIONS)
