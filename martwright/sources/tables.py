"""Reading landed tables with their declared schemas.

Landed Parquet is read as stored, then conformed to the declared schema by
column *name*: a column missing from the files becomes all NULL, every other
value is cast, and a NaN revenue becomes NULL.  The projection keeps Parquet
column pruning and filter pushdown intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from martwright import schemas


def conform_to_schema(df: DataFrame, schema: StructType, nan_to_null: tuple[str, ...] = ()) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name.

    Values are otherwise unchanged: no trimming, case folding or Unicode
    normalisation.  Columns named in ``nan_to_null`` map NaN to NULL.
    """
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            c = F.col(field.name).cast(field.dataType)
            if field.name in nan_to_null and isinstance(field.dataType, DoubleType):
                c = F.nanvl(c, F.lit(None).cast("double"))
        else:
            c = F.lit(None).cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: StructType, nan_to_null: tuple[str, ...] = ()) -> DataFrame:
    """Read a Parquet table with the declared ``schema`` (no inference).

    Columns are matched by name; a column the files lack reads as NULL and
    narrower integer columns are widened by the reader.
    """
    return conform_to_schema(spark.read.schema(schema).parquet(path), schema, nan_to_null)


def landed_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The landed transaction feed as stored (NaN revenue kept)."""
    return read_table(spark, path, schemas.RAW_TRANSACTIONS)


def conform_transactions(df: DataFrame) -> DataFrame:
    """Staging form of landed transactions: declared types, NaN revenue as NULL."""
    return conform_to_schema(df, schemas.RAW_TRANSACTIONS, nan_to_null=("revenue_usd",))


def table_path(base: str, name: str) -> str:
    """Location of a landed table ``name`` inside a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"
