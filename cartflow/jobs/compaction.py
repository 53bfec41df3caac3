"""Maintenance job that compacts small files from hourly appends into as few files per partition as possible."""

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.operators.aggregate import alias_columns, summarize
from cartflow.operators.assertions import require_same_rows
from cartflow.operators.lookup import Lookup
from cartflow.schemas import DELIVERED_RECORD_SCHEMA, Table
from cartflow.sources.warehouse import Snapshot, Transaction

ROWS_PER_FILE = 1_000_000

# Full history of staged records, partitioned by load time.
LOAD_HISTORY = Table("load_history", DELIVERED_RECORD_SCHEMA, time="staging_load_date")


def list_data_files(snapshot: Snapshot, table: Table) -> DataFrame:
    """List a table's data files with their partition period and row count."""
    file_path = F.col("_metadata.file_path") if snapshot.folders(table) else F.lit("")
    return summarize(
        snapshot.read(table),
        *alias_columns(period=snapshot.period(table), file_path=file_path),
        rows=m.rows(),
    )


def compact_files(
    tx: Transaction, table: Table, rows_per_file: int = ROWS_PER_FILE
) -> list[str]:
    """Rewrite partitions that have too many files or an oversized file, and return the replaced folders.

    The new files are validated against the old ones before the commit. The old files remain
    available to readers of earlier commits until the table owner deletes them.

    A row's index in its partition is its index in its file plus the row count of the preceding files.
    This splits each partition into tasks of ``rows_per_file`` rows in one shuffle, without sorting its rows.
    """
    period_window = Window.partitionBy("period")
    file_stats_df = list_data_files(tx, table).withColumns(
        {
            "needed": F.ceil(F.sum("rows").over(period_window) / rows_per_file),
            "files": m.rows().over(period_window),
            "largest": F.max("rows").over(period_window),
            "rows_before": F.sum("rows").over(period_window.orderBy("file_path"))
            - F.col("rows"),
        }
    )
    files_to_compact = Lookup(
        file_stats_df.filter(f"files > needed OR largest > {rows_per_file}"),
        ["file_path"],
    )
    target_file_counts = dict(
        files_to_compact.table.select("period", "needed").distinct().collect()
    )
    if not target_file_counts:
        return []

    task_offsets = F.map_from_arrays(
        F.lit(list(target_file_counts)),
        F.lit(list(accumulate(target_file_counts.values(), initial=0))[:-1]),
    )
    task_id = task_offsets[F.col("period")] + F.expr(
        f"(rows_before + row_index) DIV {rows_per_file}"
    )
    original_df = tx.read(table, target_file_counts)
    replaced_paths = tx.paths(table, target_file_counts)
    indexed_df = original_df.select(
        F.struct(*table.columns).alias("row"),
        "_metadata.file_path",
        "_metadata.row_index",
    )
    repartitioned_df = files_to_compact.join(indexed_df, "inner").repartitionById(
        sum(target_file_counts.values()), task_id.cast("int")
    )
    require_same_rows(
        original_df,
        tx.replace(
            table, repartitioned_df.select("row.*"), target_file_counts, rebalance=False
        ),
    )
    return replaced_paths
