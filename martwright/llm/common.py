"""Column expressions and table helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from martwright.session import checkpoint_root, scratch_path

#: Words are maximal runs of characters other than ASCII white space.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` inside ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def words(text: Column) -> Column:
    """The words of a text as an array; a null text has none."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), WORD_GAP), lambda w: w != "")


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where the optimizer moves or repeats the expression."""
    return F.transform(F.array(value), use)[0]


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def read_back(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table in the shared checkpoint folder and read again.

    For wide or long tables, which take less room this way than in a checkpoint.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, prefixed until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def numbered_within(df: DataFrame, group: str, order: list[str], name: str, n_rows: int, rows_per_task: int = 100_000) -> DataFrame:
    """Add ``name``: a gapless number from 0 within every ``group``.

    Rows of a group are dealt over hash buckets, numbered inside each bucket
    and shifted by the sizes of the buckets before it, so that one large group
    is not sorted by one task.  ``df`` should be saved, since it is read twice.
    """
    buckets = max(1, -(-n_rows // rows_per_task))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy(group, "_bucket").count().select(group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    rank = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return dealt.withColumn("_rank", rank).join(offsets, [group, "_bucket"]).withColumn(name, F.col("_offset") + F.col("_rank")).drop("_bucket", "_offset", "_rank")
