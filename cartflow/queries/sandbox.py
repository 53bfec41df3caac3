"""An isolated warehouse and scratch directories for running jobs on the tables in a data directory."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartflow.functions.times import truncate_to_interval, timestamp_ntz_literal
from cartflow.jobs.compaction import ROWS_PER_FILE
from cartflow.operators.aggregate import summarize
from cartflow.operators.lookup import Lookup
from cartflow.schemas import Table
from cartflow.session import new_scratch_path
from cartflow.sources.files import write_files
from cartflow.sources.paths import HadoopPath
from cartflow.sources.tables import read_table, read_parquet_stream, resolve_table_paths
from cartflow.sources.warehouse import Warehouse
from cartflow.streaming.runner import BatchStep, consume_stream, consume_batch_files

# Queries use a fixed run time so that their results depend only on the input data.
RUN_TIME = datetime(2025, 7, 1)
EARLIER_RUN_TIME = datetime(2025, 5, 15)

# Number of input batches per replay. The stream is stopped after each batch.
RECORD_BATCH_COUNT = 3
FILE_BATCH_COUNT = 2


class Sandbox:
    """A scratch directory on shared cluster storage, with the given tables cloned into its warehouse.

    Clones are zero-copy: each references its source table's files until a job modifies it.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, *copies: Table, period: str = "month"
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = new_scratch_path(spark, "sandbox")
        self.landing = f"{self.folder}/landing"
        self.warehouse = Warehouse(spark, f"{self.folder}/warehouse", period)
        with self.warehouse.transaction() as tx:
            for table in copies:
                tx.adopt(
                    table.name,
                    resolve_table_paths(spark, data_dir, table.name),
                    table.columns,
                )

    def reopened(self) -> Warehouse:
        """Reopen the warehouse from persisted state only, simulating a process restart."""
        return Warehouse(self.spark, self.warehouse.root)

    def input(self, name: str) -> DataFrame:
        """Read an input table from the data directory."""
        return read_table(self.spark, self.data_dir, name)

    def land(self, files: DataFrame, keep_times: bool = False) -> None:
        """Write each ``landed_files`` row as a file in the landing directory."""
        write_files(files, self.landing, keep_times)

    def land_for_two_runs(self) -> Iterator[datetime]:
        """Land the files in two batches split at ``EARLIER_RUN_TIME``, yielding the run time after each."""
        files = self.input("landed_files")
        is_early = F.col("modified_at") < timestamp_ntz_literal(EARLIER_RUN_TIME)
        for arrival_filter, run_time in (
            (is_early, EARLIER_RUN_TIME),
            (~is_early, RUN_TIME),
        ):
            self.land(files.filter(arrival_filter))
            yield run_time

    @contextmanager
    def hourly_history(self, table: Table, df: DataFrame) -> Iterator[None]:
        """Write ``df`` with the file layout of hourly appends. On exit, delete any of those files that were replaced."""
        with_hour = df.withColumn(
            "hour", truncate_to_interval(F.expr(table.time), timedelta(hours=1))
        )
        hourly_tasks = summarize(
            with_hour, "hour", tasks=F.ceil(F.count("*") / ROWS_PER_FILE)
        )
        hourly_tasks = Lookup(
            hourly_tasks.withColumn(
                "tasks_so_far", F.sum("tasks").over(Window.orderBy("hour"))
            ),
            ["hour"],
        )
        partition_id = (
            F.col("tasks_so_far") - 1 - F.pmod(F.xxhash64(*table.columns), "tasks")
        ).cast("int")
        repartitioned = hourly_tasks.join(with_hour).repartitionById(
            hourly_tasks.table.agg(F.sum("tasks")).first()[0] or 1, partition_id
        )
        with self.warehouse.transaction() as tx:
            tx.replace(table, repartitioned, rebalance=False)
        yield
        for stale_path in set(tx.paths(table)) - set(
            self.warehouse.snapshot().paths(table)
        ):
            HadoopPath(self.spark, stale_path).delete()

    def replay(
        self,
        table_name: str,
        arrival_col: str,
        step: BatchStep,
        fields: Sequence[str] = ("*",),
    ) -> Warehouse:
        """Stream a table's ``fields`` through ``step`` in batches ordered by ``arrival_col``, stopping after each."""
        source_dir = f"{self.folder}/inbox"
        for batch in split_by_arrival_time(
            self.input(table_name), arrival_col, RECORD_BATCH_COUNT
        ):
            projected = batch.select(*fields)
            projected.write.mode("append").parquet(source_dir)
            consume_stream(
                read_parquet_stream(self.spark, source_dir, projected.schema),
                self.warehouse,
                table_name,
                step,
            )
        return self.warehouse

    def replay_files(self, step: BatchStep) -> Warehouse:
        """Land the files in batches and stream them through ``step``, stopping the stream after each batch."""
        for batch in split_by_arrival_time(
            self.input("landed_files"), "modified_at", FILE_BATCH_COUNT
        ):
            self.land(batch)
            consume_batch_files(self.landing, self.warehouse, "landed_files", step)
        return self.warehouse


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, batch_count: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive, equal-length time ranges of ``arrival_col``, which must be non-null."""
    min_time, max_time = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_time == max_time:
        return [df]
    start_times = [
        min_time + (max_time - min_time) * i / batch_count for i in range(batch_count)
    ]
    arrival_time = F.col(arrival_col)
    return [
        df.filter(
            (arrival_time >= timestamp_ntz_literal(start))
            & (arrival_time < timestamp_ntz_literal(end))
        )
        for start, end in pairwise([*start_times, max_time + max_time.resolution])
    ]
