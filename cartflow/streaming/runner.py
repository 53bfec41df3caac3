"""Run streaming queries that commit each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from cartflow.jobs.bookkeeping import run_once
from cartflow.jobs.tables import compact
from cartflow.sources.batches import list_batch_files
from cartflow.sources.files import read_files
from cartflow.sources.paths import HadoopPath
from cartflow.sources.warehouse import Transaction, Warehouse

# Each batch adds a directory to every partition it appends to. Partitions above this limit are compacted.
MAX_FOLDERS_PER_PERIOD = 100

MANIFEST_SCHEMA = "file_path string, sources array<string>"
# Cap the micro-batch size so a file backlog is processed over several batches.
PATHS_PER_MANIFEST_FILE = 10_000
MANIFEST_FILES_PER_BATCH = 100

type BatchStep = Callable[[Transaction, DataFrame], object]


def consume_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    step: BatchStep,
    every: str | None = None,
    poll_source: Callable[[], None] = lambda: None,
) -> None:
    """Apply ``step`` to each micro-batch of a stream, resuming from the checkpoint of the job ``name``.

    Returns once all available input is processed, or keeps running if ``every`` is a trigger interval
    such as '5 minutes'. After a crash Spark replays the last batch; the progress marker committed
    with the batch's writes makes the replay idempotent. ``poll_source`` is called at startup and
    once per interval, for streams whose input has to be fetched.

    Spark cannot prune a batch's columns for ``step``, so ``stream`` should select only the required ones.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        def write_and_compact(tx: Transaction) -> None:
            step(tx, batch)
            for table in tx.tables().values():
                compact(tx, table, MAX_FOLDERS_PER_PERIOD)

        # Batch IDs restart at 0 with a new checkpoint, so include the query ID, which is unique per checkpoint.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        run_once(
            warehouse, f"stream_{name}", f"{query_id}/{batch_id}", write_and_compact
        )

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    )
    poll_source()
    if not every:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    (interval_seconds,) = warehouse.spark.sql(
        "SELECT unix_seconds(timestamp_seconds(0) + CAST(? AS interval))", [every]
    ).first()
    query = writer.trigger(processingTime=every).start()
    try:
        while not query.awaitTermination(max(interval_seconds, 1)):
            poll_source()
    finally:
        query.stop()


def consume_batch_files(
    landing: str,
    warehouse: Warehouse,
    name: str,
    step: BatchStep,
    every: str | None = None,
) -> None:
    """Run ``consume_stream`` on the batch files arriving under ``landing``, as micro-batches of (file_path, body).

    Spark's file source skips empty files and hidden directories, so newly discovered paths are
    appended to a persistent manifest, which is streamed instead. The file listing is never
    collected on a single node, and each path is read once, regardless of file age.
    """
    spark = warehouse.spark
    manifest_path = f"{warehouse.root}/streams/{name}-manifest"
    HadoopPath(spark, manifest_path).make_folder()

    def update_manifest() -> None:
        known_files = spark.read.schema(MANIFEST_SCHEMA).parquet(manifest_path)
        new_files = (
            list_batch_files(spark, landing)
            .join(known_files, "file_path", "left_anti")
            .select("file_path", "sources")
        )
        if not new_files.isEmpty():
            new_files.hint("rebalance").write.option(
                "maxRecordsPerFile", PATHS_PER_MANIFEST_FILE
            ).parquet(manifest_path, "append")

    stream = (
        spark.readStream.schema(MANIFEST_SCHEMA)
        .option("maxFilesPerTrigger", MANIFEST_FILES_PER_BATCH)
        .parquet(manifest_path)
    )
    consume_stream(
        stream,
        warehouse,
        name,
        lambda tx, paths: step(tx, read_files(paths, landing)),
        every,
        update_manifest,
    )
