"""Batch file ingestion: load files into staging, or append them to a table and archive them."""

from datetime import datetime
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions.times import timestamp_ntz_literal
from cartflow.operators.aggregate import union_by_name, summarize
from cartflow.operators.assertions import DataError
from cartflow.schemas import RECORD_SCHEMA, STAGING, Table
from cartflow.session import checkpoint
from cartflow.sources.batches import (
    ACCEPTED,
    summarize_file_validation,
    filter_valid_records,
    parse_batches,
    read_batch_files,
    get_rejected_files,
)
from cartflow.sources.files import list_files, move_files
from cartflow.sources.paths import HadoopPath
from cartflow.sources.warehouse import Transaction, Warehouse

FILE_VALIDATION_COLUMNS = {
    "file_path": "string",
    "verdict": "string",
    "records": "bigint",
    "bad_records": "bigint",
}
RECORD_LOCATION_COLUMNS = {"file_path": "string", "record_position": "int"}

REJECTED_FILES = Table("rejected_files", FILE_VALIDATION_COLUMNS)
QUARANTINE = Table(
    "quarantine",
    RECORD_LOCATION_COLUMNS
    | {"field_name": "string", "problem": "string", "content": "string"},
)
LOADED_FILES = Table(
    "loaded_files",
    {"file_path": "string", "digest": "string", "loaded_at": "timestamp_ntz"},
)
LOADED_RECORDS = Table(
    "loaded_records",
    RECORD_LOCATION_COLUMNS | RECORD_SCHEMA | {"loaded_at": "timestamp_ntz"},
    time="loaded_at",
)


class OnFault(StrEnum):
    """How the copy job handles malformed files and files with invalid records."""

    SKIP_FILE = "skip-file"
    QUARANTINE = "quarantine"
    FAIL = "fail"


def copy_to_staging(
    tx: Transaction,
    landing: str,
    run_time: datetime,
    on_fault: OnFault = OnFault.SKIP_FILE,
    limit_text: bool = True,
    modified_before: datetime | None = None,
) -> None:
    """Overwrite staging with the batch files under ``landing``, optionally filtered by ``modified_before`` (UTC).

    Files that fail validation are listed in ``rejected_files`` and skipped entirely by default.
    With QUARANTINE, their valid records are loaded and the errors are written to ``quarantine``
    with the offending content. With FAIL, the job raises ``DataError`` and leaves staging unchanged.
    """
    parsed_df = parse_batches(
        read_batch_files(tx.spark, landing, modified_before), limit_text
    )
    parsed_df = checkpoint(
        parsed_df if on_fault == OnFault.QUARANTINE else parsed_df.drop("content")
    )
    rejected_files_df = tx.replace(REJECTED_FILES, get_rejected_files(parsed_df))
    if on_fault == OnFault.FAIL and (first := rejected_files_df.first()):
        raise DataError(
            f"{rejected_files_df.count()} batch files were rejected, such as {first.file_path}: {first.verdict}."
        )
    if on_fault == OnFault.QUARANTINE:
        tx.replace(
            QUARANTINE,
            parsed_df.select(*RECORD_LOCATION_COLUMNS, F.inline("faults"), "content"),
        )
        valid_df = filter_valid_records(parsed_df)
    else:
        valid_df = filter_valid_records(parsed_df).join(
            rejected_files_df, "file_path", "left_anti"
        )
    tx.replace(
        STAGING,
        valid_df.withColumn("staging_load_date", timestamp_ntz_literal(run_time)),
    )


def load_and_archive(
    warehouse: Warehouse, landing: str, archive: str, run_time: datetime
) -> None:
    """Append records from accepted files to ``loaded_records``, then move those files to ``archive``.

    Each file's path and digest are committed atomically with its records. If a run is interrupted
    between the commit and the move, the next run archives the files without loading them again.
    """
    if HadoopPath(warehouse.spark, landing).contains(archive):
        raise ValueError(
            "The archive must lie outside the landing folder, or its files would be loaded again."
        )
    files_df = read_batch_files(warehouse.spark, landing).withColumn(
        "digest", F.sha2("body", 256)
    )
    parsed_df = checkpoint(parse_batches(files_df).drop("content"))
    accepted_files_df = checkpoint(
        summarize_file_validation(parsed_df, "digest").filter(
            F.col("verdict") == ACCEPTED
        )
    )
    with warehouse.transaction() as tx:
        new_files_df = accepted_files_df.join(
            tx.read(LOADED_FILES), ["file_path", "digest"], "left_anti"
        )
        if not new_files_df.isEmpty():
            loaded_files_df = tx.append(
                LOADED_FILES,
                new_files_df.withColumn("loaded_at", timestamp_ntz_literal(run_time)),
            )
            valid_df = filter_valid_records(parsed_df).join(
                loaded_files_df, "file_path", "left_semi"
            )
            tx.append(
                LOADED_RECORDS,
                valid_df.withColumn("loaded_at", timestamp_ntz_literal(run_time)),
                rebalance=False,
            )
    move_files(accepted_files_df, landing, archive)


def build_file_inventory(warehouse: Warehouse, landing: str, archive: str) -> DataFrame:
    """List every landing and archive file with its location, latest load time and loaded record count."""
    files_df = union_by_name(
        list_files(warehouse.spark, folder).withColumn("location", F.lit(location))
        for location, folder in (("landing", landing), ("archive", archive))
    )
    snapshot = warehouse.snapshot()
    load_times_df = summarize(
        snapshot.read(LOADED_FILES), "file_path", loaded_at=F.max("loaded_at")
    )
    record_counts_df = summarize(
        snapshot.read(LOADED_RECORDS), "file_path", records=m.rows()
    )
    return (
        files_df.join(load_times_df, "file_path", "left")
        .join(record_counts_df, "file_path", "left")
        .select(
            "file_path",
            "location",
            "loaded_at",
            F.zeroifnull("records").alias("loaded_records"),
        )
    )
