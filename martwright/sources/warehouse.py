"""A folder of Parquet tables with atomic replacement and append-only logs.

Layout under ``root``::

    _commits/                 commit log: one row per (commit, table)
    <table>/v-<commit id>/    one version of a replaced table
    <log table>/              append-only log files
    published_logs/<log>/     log rows that were committed together with tables

A replaced table is written to a fresh version folder first.  It becomes
current only when the commit log gains a row naming that folder, written as a
single file in one append, so several tables (a whole mart) switch together,
and a write that fails or stops midway leaves the previous versions current.
Older versions and abandoned folders are left in place; the library never
deletes a path it did not create in the same run.  One writer per warehouse
is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martwright.schemas import BIGINT, STRING, TIMESTAMP_NTZ, struct

from martwright.sources.tables import conform_to_schema

COMMITS = "_commits"
#: Log rows that become visible together with the tables they report on.
PUBLISHED_LOGS = "published_logs"
COMMIT_SCHEMA = struct(("commit_id", STRING), ("seq", BIGINT), ("table_name", STRING), ("location", STRING), ("committed_at", TIMESTAMP_NTZ), ("note", STRING))


class Warehouse:
    """Tables of one application under a shared folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # The single writer knows every commit it makes, so the folded commit
        # log is read once and then kept current in memory.
        self._locations: dict[str, str] | None = None
        self._seq = 0

    # --- paths and reads ---------------------------------------------------------

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _read_parquet(self, path: str, schema: StructType) -> DataFrame | None:
        """Read with the declared schema; ``None`` if nothing was ever stored there."""
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def commits(self) -> DataFrame:
        df = self._read_parquet(self.path(COMMITS), COMMIT_SCHEMA)
        return df if df is not None else self.spark.createDataFrame([], COMMIT_SCHEMA)

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> "Warehouse":
        """A warehouse in a new, empty folder: there is no commit log to read yet."""
        wh = cls(spark, root)
        wh._locations, wh._seq = {}, 0
        return wh

    def current_locations(self) -> dict[str, str]:
        """Location of the current version of each replaced table.

        One row per table comes back to the driver: the commit log is folded
        by Spark first, once per ``Warehouse`` object (see :meth:`refresh`).
        """
        if self._locations is None:
            self.refresh()
        return dict(self._locations or {})

    def refresh(self) -> None:
        """Re-read the commit log, e.g. after another application committed."""
        latest = self.commits().groupBy("table_name").agg(
            F.max_by("location", "seq").alias("location"), F.max("seq").alias("seq")
        )
        rows = latest.collect()
        self._locations = {r.table_name: r.location for r in rows}
        self._seq = max((r.seq for r in rows), default=0)

    def read(self, name: str, schema: StructType) -> DataFrame:
        """The current version of a replaced table (empty if never written).

        A table stored as parts (``name/...``) reads as the union of its parts.
        """
        locations = self.current_locations()
        if name not in locations and any(k.startswith(name + "/") for k in locations):
            return self.read_prefix(name, schema)
        if name in locations and not locations[name]:
            return self.spark.createDataFrame([], schema)
        if name not in locations:
            return self.spark.createDataFrame([], schema)
        # A committed table must be there: missing files are an error, not an empty table.
        return self.spark.read.schema(schema).parquet(locations[name])

    def read_prefix(self, prefix: str, schema: StructType) -> DataFrame:
        """Union of the current versions of every table named ``prefix/...``.

        Used for outputs committed one micro-batch at a time.
        """
        locations = self.part_locations(prefix)
        if not locations:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*locations)

    def part_locations(self, prefix: str) -> list[str]:
        """Current, non-empty locations of the parts ``prefix/...`` of a table."""
        return [loc for name, loc in sorted(self.current_locations().items()) if name.startswith(prefix + "/") and loc]

    def read_log(self, name: str, schema: StructType) -> DataFrame:
        """All rows of a log, appended or published with a commit (empty if none)."""
        appended = self._read_parquet(self.path(name), schema)
        published = self.part_locations(f"{PUBLISHED_LOGS}/{name}")
        if appended is None or not published:
            return self.read_paths(published, schema) if appended is None else appended
        return appended.unionByName(self.read_paths(published, schema))

    # --- writes ------------------------------------------------------------------

    def next_number(self) -> int:
        """The number that the next commit gets; numbers only grow."""
        self.current_locations()
        return self._seq + 1

    def new_commit_id(self) -> str:
        return f"{dt.datetime.now():%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"

    def write_version(self, name: str, df: DataFrame, commit_id: str, partition_by: list[str] | None = None) -> str:
        """Write one table version; it is not visible until published."""
        loc = f"{self.path(name)}/v-{commit_id}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(loc)
        return loc

    def read_paths(self, locations: list[str], schema: StructType) -> DataFrame:
        """Rows of several stored locations (empty when there are none)."""
        if not locations:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*locations)

    def read_version(self, location: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(location)

    def publish(self, commit_id: str, locations: dict[str, str], note: str = "") -> None:
        """Make written versions current together: one small file appended."""
        current = self.current_locations()
        seq = self._seq + 1
        now = dt.datetime.now().replace(microsecond=0)
        rows = [(commit_id, seq, name, loc, now, note) for name, loc in locations.items()]
        self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(self.path(COMMITS))
        current.update(locations)
        self._locations, self._seq = current, seq

    def commit(self, tables: dict[str, DataFrame], note: str = "") -> str:
        """Write new versions of ``tables`` and make them current together."""
        commit_id = self.new_commit_id()
        locations = {name: self.write_version(name, df, commit_id) for name, df in tables.items()}
        self.publish(commit_id, locations, note)
        return commit_id

    def replace(self, name: str, df: DataFrame, note: str = "") -> str:
        """Full refresh of one table."""
        return self.commit({name: df}, note)

    def replace_by_key(self, name: str, df: DataFrame, key: str, schema: StructType, note: str = "") -> str:
        """Replace every row whose ``key`` occurs in ``df``; other keys stay.

        Rows of a replaced key that are absent from ``df`` are dropped too.
        """
        current = self.read(name, schema)
        kept = current.join(df.select(key).distinct(), key, "left_anti")
        return self.commit({name: kept.unionByName(conform_to_schema(df, schema))}, note)

    def compact(self, prefix: str, schema: StructType, files: int | None = None) -> str | None:
        """Rewrite the parts ``prefix/...`` of a table as a single part.

        Append-only tables (dimension members, loaded batches, per-micro-batch
        outputs) gain one part per load; compaction keeps reads from opening
        ever more small files.  The new part and the retirement of the old
        ones are published in one commit, so readers see either layout.  Old
        folders are left in place.
        """
        old = [name for name, loc in self.current_locations().items() if name.startswith(prefix + "/") and loc]
        if len(old) < 2:
            return None
        rows = self.read_prefix(prefix, schema)
        if files:
            rows = rows.repartition(files)
        commit_id = self.new_commit_id()
        part = f"{prefix}/part={commit_id}"
        locations = {part: self.write_version(part, rows, commit_id)}
        locations.update({name: "" for name in old})
        self.publish(commit_id, locations, note=f"compact {prefix}")
        return commit_id

    def append(self, name: str, df: DataFrame, schema: StructType | None = None) -> None:
        """Append rows to a log table (created on first use)."""
        out = conform_to_schema(df, schema) if schema is not None else df
        out.write.mode("append").parquet(self.path(name))
