"""Jobs that create, import, migrate and maintain warehouse tables."""

from collections.abc import Sequence
from datetime import datetime
from itertools import chain

from pyspark.sql import DataFrame

from cartflow.functions.times import timestamp_ntz_literal
from cartflow.operators.aggregate import union_by_name
from cartflow.operators.assertions import require_key
from cartflow.schemas import LOAD_TRACKING_COLUMNS, MAIN, STANDARD_TABLES, Table
from cartflow.sources.paths import HadoopPath
from cartflow.sources.warehouse import Snapshot, Transaction, Warehouse


def create_tables(tx: Transaction) -> list[str]:
    """Create any missing standard tables and return their names. Existing tables are left unchanged."""
    return [table.name for table in STANDARD_TABLES if tx.create(table)]


def import_table(
    tx: Transaction, table: Table, paths: Sequence[str], in_place: bool = False
) -> None:
    """Import Parquet data as a table, either by copying it or ``in_place``, which requires keeping the source files.

    Data that is missing declared columns keeps its own schema and must be migrated later.
    """
    df = tx.spark.read.parquet(*paths)
    if table == MAIN:
        require_key(df, "cart_id")
    if in_place:
        tx.adopt(table.name, paths, dict(df.dtypes))
    else:
        has_all_columns = table.columns.keys() <= set(df.columns)
        tx.replace(table if has_all_columns else Table(table.name, dict(df.dtypes)), df)


def migrate_main(tx: Transaction, run_time: datetime) -> list[str]:
    """Add any missing load-tracking columns to the main table, set them to ``run_time``, and return their names."""
    missing = [name for name in LOAD_TRACKING_COLUMNS if name not in tx.columns(MAIN)]
    if missing:
        tx.replace(
            MAIN.unsplit(),
            tx.read(MAIN).withColumns(
                {name: timestamp_ntz_literal(run_time) for name in missing}
            ),
        )
    return missing


def compact(tx: Transaction, table: Table, max_folders: int = 1) -> list[str]:
    """Compact and return the periods that appends have fragmented across more than ``max_folders`` folders."""
    periods = [
        period
        for period, folders in tx.folders(table).items()
        if len(folders) > max_folders
    ]
    if periods:
        df = tx.read(table, periods)
        tx.replace(table, df if table.time else df.hint("rebalance"), periods)
    return periods


def find_unreferenced_folders(warehouse: Warehouse, keep_commits: int) -> list[str]:
    """List data folders that are neither referenced by the last ``keep_commits`` commits nor being written by a job.

    The library never deletes them, because the retention period for old commits is up to the warehouse's operators.
    """
    latest = warehouse.snapshot()
    retained_snapshots = [
        latest,
        *map(
            warehouse.snapshot,
            range(max(latest.version - keep_commits + 1, 1), latest.version),
        ),
    ]
    referenced_folders = {
        folder.partition("/period=")[0]
        for snapshot in retained_snapshots
        for table in snapshot.tables().values()
        for folder in chain.from_iterable(snapshot.folders(table).values())
    }
    return [
        f"{warehouse.root}/{name}/{folder}"
        for name in latest.tables()
        for folder in HadoopPath(warehouse.spark, f"{warehouse.root}/{name}").names(
            "v[0-9]*-*"
        )
        if f"{name}/{folder}" not in referenced_folders
        and int(folder[1:].partition("-")[0]) <= latest.version
    ]


def describe_tables(snapshot: Snapshot) -> DataFrame:
    """Return one row per table and column, with the column's ordinal and data type and the table's row count."""

    def describe_table(table: Table) -> DataFrame:
        df = snapshot.read(table)
        stack_args = ", ".join(
            f"'{name}', {ordinal}, '{dtype}'"
            for ordinal, (name, dtype) in enumerate(df.dtypes, 1)
        )
        return df.selectExpr("count(*) AS table_rows").selectExpr(
            f"'{table.name}' AS table_name",
            f"stack({len(df.dtypes)}, {stack_args}) AS (column_name, ordinal, data_type)",
            "table_rows",
        )

    return union_by_name(map(describe_table, snapshot.tables().values()))
