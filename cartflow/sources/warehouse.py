"""Parquet tables under one root directory, with atomic multi-table commits.

Overwriting a Parquet directory in place would expose partial writes to readers and lose data if
the job failed. Instead, every write goes to a new directory, and a small versioned JSON manifest
lists each table's directories. Publishing the next manifest commits the writes. Only one writer
is supported at a time.

Large tables are partitioned by period (month or day), so a job can rewrite only the affected partitions.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.functions.times import calendar_day
from cartflow.operators.aggregate import union_by_name
from cartflow.operators.lookup import Lookup
from cartflow.schemas import Columns, Table, conform_to_schema, to_ddl
from cartflow.sources.paths import HadoopPath

# Length of the ISO date prefix used as the partition value.
PERIOD_LENGTHS = {"month": len("yyyy-mm"), "day": len("yyyy-mm-dd")}
# Partition for rows with a null timestamp, and for all rows of an unpartitioned table.
UNDATED_PERIOD = "undated"
# A partition with at least 1/N of the rows being written is large enough to justify one file per task.
LARGE_PERIOD_DIVISOR = 8
CONCURRENT_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

type Folders = dict[str, list[str]]


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. No changes were committed, so the job is safe to retry."""


def read_parquet(
    spark: SparkSession, paths: Sequence[str], columns: Columns
) -> DataFrame:
    """Read Parquet directories with the given schema. Return an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return conform_to_schema(
            spark.range(1).selectExpr(*(f"NULL AS `{name}`" for name in columns)),
            columns,
        ).limit(0)
    return spark.read.schema(to_ddl(columns)).parquet(*paths)


def _day(table: Table) -> Column:
    return F.expr(f"date({table.time or 'NULL'})")


def _rebalanced(table: Table, rows: DataFrame) -> DataFrame:
    """Rebalance ``rows`` by date for writing, coalescing small days and splitting skewed days across tasks."""
    return rows.withColumn("_day", _day(table)).hint("rebalance", "_day").drop("_day")


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Let each task write to several partitions concurrently, unless the session already sets a limit.

    By default a task sorts all its rows by partition first, which spills on large inputs.
    """
    if spark.conf.get(CONCURRENT_WRITERS_SETTING, None) is None:
        spark.conf.set(CONCURRENT_WRITERS_SETTING, LARGE_PERIOD_DIVISOR + 1)


class Snapshot:
    """A view of all tables as of one commit. It remains readable after later commits."""

    def __init__(self, spark: SparkSession, root: str, version: int, state: dict):
        self.spark = spark
        self.root = root
        self.version = version
        self._tables = state["tables"]
        self._period_length = PERIOD_LENGTHS[state["period"]]
        # Job progress metadata, committed atomically with the data it describes.
        self.progress = state["progress"]

    def tables(self) -> dict[str, Table]:
        """Return the stored definitions of all existing tables, keyed by name."""
        return {
            name: Table(name, metadata["columns"], metadata["time"])
            for name, metadata in self._tables.items()
        }

    def columns(self, table: Table) -> Columns:
        """Return a table's stored schema, or its declared schema if the table does not exist."""
        return self._tables.get(table.name, {}).get("columns", table.columns)

    def is_as_declared(self, table: Table) -> bool:
        """Return whether a table is absent or stored with its declared schema and partitioning."""
        metadata = self._tables.get(table.name)
        return metadata is None or (metadata["columns"], metadata["time"]) == (
            table.columns,
            table.time,
        )

    def folders(self, table: Table) -> Folders:
        """Return a table's directories by partition, relative to the warehouse unless registered with ``adopt``."""
        return self._tables.get(table.name, {}).get("folders", {})

    def paths(self, table: Table, periods: Collection[str] | None = None) -> list[str]:
        """Return the full paths of a table's data directories, optionally limited to the given partitions."""
        folders = self.folders(table)
        return self._resolve(
            {
                period: folders[period]
                for period in folders
                if periods is None or period in periods
            }
        )

    def read(self, table: Table, periods: Collection[str] | None = None) -> DataFrame:
        """Read a table, optionally limited to the given partitions. A missing table reads as empty."""
        return read_parquet(self.spark, self.paths(table, periods), self.columns(table))

    def period_of(self, day: date) -> str:
        """Return the partition value for a date. Values sort chronologically."""
        return day.isoformat()[: self._period_length]

    def periods_of(self, table: Table, rows: DataFrame) -> list[str]:
        """Return the distinct table partitions that ``rows`` belong to."""
        return [
            period for (period,) in rows.select(self.period(table)).distinct().collect()
        ]

    def period_sizes(self, table: Table, rows: DataFrame) -> dict[str, int]:
        """Count ``rows`` per table partition."""
        return dict(rows.groupBy(self.period(table)).count().collect())

    def periods_spanned(self, table: Table, spans: DataFrame) -> list[str]:
        """Return the table partitions that overlap ``spans``, a DataFrame of inclusive (start, end) time ranges."""
        date_bounds = (
            F.least(F.col(name).cast("date"), calendar_day(date.max))
            for name in ("first", "last")
        )
        period_bounds = (
            day.cast("string").substr(1, self._period_length) for day in date_bounds
        )
        ranges = (
            spans.toDF("first", "last").select(*period_bounds).distinct().collect()
            if self.folders(table)
            else []
        )
        return [
            period
            for period in self.folders(table)
            if any(start <= period <= end for start, end in ranges)
        ]

    def create_views(self) -> None:
        """Register every table as a temporary view of the same name."""
        for name, table in self.tables().items():
            self.read(table).createOrReplaceTempView(name)

    def period(self, table: Table) -> Column:
        """Return the expression that computes a row's partition value."""
        return F.coalesce(
            _day(table).cast("string").substr(1, self._period_length),
            F.lit(UNDATED_PERIOD),
        )

    def _resolve(self, folders: Folders) -> list[str]:
        return [
            path if ":/" in path else f"{self.root}/{path}"
            for paths in folders.values()
            for path in paths
        ]


class Transaction(Snapshot):
    """A writable snapshot. It reads its own writes; other readers see them after the commit."""

    def create(self, table: Table) -> bool:
        """Create an empty table if it does not exist, and return whether it was created."""
        is_absent = table.name not in self._tables
        if is_absent:
            self._record(table, {})
        return is_absent

    def adopt(self, name: str, paths: Sequence[str], columns: Columns) -> None:
        """Register existing Parquet directories as a table without copying them. They are never modified.

        The table stays unpartitioned until a job first rewrites it.
        """
        self._record(
            Table(name, columns),
            {UNDATED_PERIOD: [str(HadoopPath(self.spark, path)) for path in paths]},
        )

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        periods: Collection[str] | None = None,
        rebalance: bool = True,
    ) -> DataFrame:
        """Overwrite the given partitions, or the whole table, with ``rows`` and return them as stored.

        Rows that belong to any other partition are appended to it. ``rebalance`` is unnecessary
        when each task already holds rows for only a few partitions.
        """
        existing = {} if periods is None else self.folders(table)
        retained = {
            name: paths for name, paths in existing.items() if name not in periods
        }
        if retained and not self.is_as_declared(table):
            raise ValueError(
                f"The table {table.name} is not stored as declared and can only be replaced as a whole."
            )
        written = self._write(table, conform_to_schema(rows, table.columns), rebalance)
        self._record(
            table,
            {
                name: retained.get(name, []) + written.get(name, [])
                for name in sorted(retained | written)
            },
        )
        return read_parquet(self.spark, self._resolve(written), table.columns)

    def append(
        self, table: Table, rows: DataFrame, rebalance: bool = True
    ) -> DataFrame:
        """Append ``rows`` to a table and return them as stored."""
        return self.replace(table, rows, periods=(), rebalance=rebalance)

    def update(
        self,
        table: Table,
        keys: Lookup,
        transform: Callable[[DataFrame], DataFrame],
        within: Collection[str] | None = None,
        added: DataFrame | None = None,
        sizes: dict[str, int] | None = None,
    ) -> DataFrame:
        """Apply ``transform`` to the existing rows that match ``keys``, and return all rewritten rows.

        Matches are found by scanning the key columns of the ``within`` partitions (all by default).
        Only partitions with a match are read in full, and their other rows are rewritten without a
        shuffle. With many keys, ``transform`` also receives some unmatched rows and must preserve them.
        ``added`` holds new rows to insert in the same write; it is evaluated several times.
        If the table is not partitioned yet, per-partition row counts are computed unless given in ``sizes``.
        """
        is_partitioned = self.is_as_declared(table)
        periods = list(self.folders(table))
        if periods and is_partitioned:
            periods = self.periods_of(table, keys.matching(self.read(table, within)))
        existing = self.read(table, periods)
        unchanged = keys.ruled_out(existing)
        updated = conform_to_schema(transform(keys.narrow(existing)), table.columns)
        dfs = [
            (
                unchanged
                if is_partitioned
                else self._small_periods_gathered(table, unchanged, sizes)
            ),
            _rebalanced(table, updated),
        ]
        if added is not None:
            dfs.append(
                self._small_periods_gathered(
                    table, conform_to_schema(added, table.columns)
                )
            )
        return self.replace(table, union_by_name(dfs), periods, rebalance=False)

    def replace_keys(
        self,
        table: Table,
        keys: Lookup,
        rows: DataFrame,
        within: Collection[str] | None = None,
    ) -> None:
        """Delete the existing rows that match ``keys`` and insert ``rows``."""
        new_rows = conform_to_schema(rows, table.columns)
        self.update(
            table,
            keys,
            lambda existing: keys.join(existing, "left_anti").unionByName(new_rows),
            within,
        )

    def _small_periods_gathered(
        self, table: Table, rows: DataFrame, sizes: dict[str, int] | None = None
    ) -> DataFrame:
        """Rebalance the rows of small partitions for writing, without shuffling those of the few large ones."""
        period = self.period(table)
        sizes = self.period_sizes(table, rows) if sizes is None else sizes
        size_threshold = sum(sizes.values()) / LARGE_PERIOD_DIVISOR
        large_periods = [name for name, size in sizes.items() if size >= size_threshold]
        if len(large_periods) == len(sizes):
            return rows
        return rows.filter(period.isin(large_periods)).unionByName(
            _rebalanced(table, rows.filter(~period.isin(large_periods)))
        )

    def _record(self, table: Table, folders: Folders) -> None:
        self._tables[table.name] = {
            "columns": table.columns,
            "time": table.time,
            "folders": folders,
        }

    def _write(self, table: Table, rows: DataFrame, rebalance: bool) -> Folders:
        folder = f"{table.name}/v{self.version + 1:08d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{folder}"
        if table.time is None:
            rows.write.parquet(path)
            return {UNDATED_PERIOD: [folder]}
        _enable_concurrent_writers(rows.sparkSession)
        output_rows = _rebalanced(table, rows) if rebalance else rows
        output_rows.withColumn("period", self.period(table)).write.partitionBy(
            "period"
        ).parquet(path)
        partition_dirs = HadoopPath(self.spark, path).names("period=*")
        return {
            name.removeprefix("period="): [f"{folder}/{name}"]
            for name in partition_dirs
        }


class Warehouse:
    """Versioned tables under ``root``. The first commit fixes the partition granularity, ``period`` ('month' or 'day')."""

    def __init__(self, spark: SparkSession, root: str, period: str = "month"):
        if period not in PERIOD_LENGTHS:
            raise ValueError(
                f"The period must be one of {list(PERIOD_LENGTHS)}, not {period!r}."
            )
        self.spark = spark
        self.root = str(HadoopPath(spark, root))
        self._period = period

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a snapshot at the given version, defaulting to the latest."""
        version = self._last_version() if version is None else version
        return Snapshot(self.spark, self.root, version, self._state(version))

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Commit all writes in a ``with`` block on exit, or none of them if it raises."""
        version = self._last_version()
        state = self._state(version)
        old_manifest = json.dumps(state, indent=1)
        yield Transaction(self.spark, self.root, version, state)
        new_manifest = json.dumps(state, indent=1)
        if new_manifest != old_manifest and not self._commit_file(
            version + 1
        ).publish_text(new_manifest):
            raise ConcurrentWriteError(
                f"Another job wrote to {self.root} in the meantime."
            )

    def _commit_file(self, version: int) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/commits/{version:08d}.json")

    def _last_version(self) -> int:
        name = HadoopPath(self.spark, f"{self.root}/commits").last_name("[0-9]*.json")
        return int(name.removesuffix(".json")) if name else 0

    def _state(self, version: int) -> dict:
        if version == 0:
            return {"period": self._period, "tables": {}, "progress": {}}
        return json.loads(self._commit_file(version).read_text())
