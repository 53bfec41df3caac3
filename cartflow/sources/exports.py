"""Write records as JSON: timestamped batch files and verified full-table exports."""

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartflow.functions import measures as m
from cartflow.functions.times import format_file_timestamp, truncate_to_second
from cartflow.operators.aggregate import alias_columns, union_by_name, summarize
from cartflow.operators.assertions import require_same_rows
from cartflow.operators.lookup import Lookup
from cartflow.plans.insights import compute_batch_metrics
from cartflow.schemas import RECORD_SCHEMA, to_ddl
from cartflow.session import checkpoint
from cartflow.sources.batches import (
    BATCH_PREFIX,
    BATCH_SUFFIX,
    PENDING_SUFFIX,
    PART_MARKER,
    COMMIT_MARKER_SUFFIX,
    find_committed_pending_files,
    is_active_commit_marker,
)
from cartflow.sources.files import list_files, promote_drafts, write_files
from cartflow.sources.paths import HadoopPath
from cartflow.sources.warehouse import ConcurrentWriteError

# By default Spark omits null fields and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

RECORDS_PER_FILE = 10_000
REPORT_PREFIX = "batch_report_"


def write_batches(
    records: DataFrame, folder: str, records_per_file: int = RECORDS_PER_FILE
) -> DataFrame:
    """Write one batch per second of event time for the copy job to load, and return per-batch metrics.

    Each batch goes to its date subfolder, along with a JSON report of its metrics. A JSON array
    is not splittable across tasks, so a batch with more than ``records_per_file`` records gets
    extra files suffixed _part1, _part2 and so on. Rewriting a batch replaces all its files atomically
    and overwrites obsolete parts with empty arrays. ``records`` is evaluated multiple times.
    """
    by_second = records.withColumn(
        "event_timestamp", truncate_to_second(F.col("event_timestamp"))
    )
    metrics = compute_batch_metrics(by_second, "event_timestamp")
    num_parts = F.ceil(F.col("total_carts") / records_per_file)
    batches = Lookup(
        metrics.withColumns({"batch": _path(BATCH_PREFIX), "parts": num_parts}),
        ["batch"],
    )
    days = batches.table.select(F.substring_index("batch", "/", 1)).distinct()
    reports = batches.table.select(
        F.concat(_path(REPORT_PREFIX), F.lit(".json")).alias("file_path"),
        F.to_json(F.struct(*metrics.columns), LOSSLESS_JSON_OPTIONS).alias("body"),
    )
    lines = records.select(
        *alias_columns(
            batch=_path(BATCH_PREFIX),
            json=F.to_json(F.struct(*RECORD_SCHEMA), LOSSLESS_JSON_OPTIONS),
        )
    )

    existing_parts = batches.join(
        _parse_part_files(list_files(records.sparkSession, folder, days)), "inner"
    )
    multipart_batches = Lookup(
        union_by_name([existing_parts, batches.table.filter("parts > 1")])
        .select("batch")
        .distinct(),
        ["batch"],
    )
    if multipart_batches.size:
        assigned_lines = _assign_parts(
            multipart_batches.join(lines, "left_semi"), batches
        )
        obsolete_parts = existing_parts.filter("part >= parts").select("batch", "part")
        _replace_atomically(
            _build_file_contents(union_by_name([assigned_lines, obsolete_parts])),
            multipart_batches.table,
            folder,
            days,
        )
        lines = multipart_batches.join(lines, "left_anti")
    write_files(
        union_by_name(
            [_build_file_contents(lines.withColumn("part", F.lit(0))), reports]
        ),
        folder,
    )
    return batches.table.select(*metrics.columns)


def _path(prefix: str) -> Column:
    event_time = F.col("event_timestamp")
    return F.concat(
        event_time.cast("date").cast("string"),
        F.lit(f"/{prefix}"),
        format_file_timestamp(event_time),
    )


def _parse_part_files(listing: DataFrame) -> DataFrame:
    """Extract the batch and part number from the path of each part file, including pending ones."""
    pattern = rf"(.*){PART_MARKER}(\d+){re.escape(BATCH_SUFFIX)}({re.escape(PENDING_SUFFIX)})?$"
    batch, part = (F.regexp_extract("file_path", pattern, group) for group in (1, 2))
    return listing.select(*alias_columns(batch=batch, part=part.try_cast("bigint")))


def _assign_parts(lines: DataFrame, batches: Lookup) -> DataFrame:
    """Assign each record to a part by content hash, distributing duplicates round-robin from that part.

    The output is deterministic regardless of input order, and even a batch of identical records is split.
    """
    distinct_lines = batches.join(
        summarize(lines, "batch", "json", copies=m.rows()), "inner"
    )
    return distinct_lines.withColumn(
        "turn", F.expr("explode(sequence(0L, least(copies, parts) - 1))")
    ).selectExpr(
        "batch",
        "(pmod(xxhash64(json), parts) + turn) % parts AS part",
        "explode(array_repeat(json, int((copies - turn + parts - 1) DIV parts))) AS json",
    )


def _build_file_contents(lines: DataFrame) -> DataFrame:
    part_suffix = F.when(
        F.col("part") > 0, F.concat(F.lit(PART_MARKER), "part")
    ).otherwise("")
    return summarize(
        lines,
        F.concat("batch", part_suffix, F.lit(BATCH_SUFFIX)).alias("file_path"),
        body=F.concat(
            F.lit("[\n"),
            F.array_join(F.sort_array(F.collect_list("json")), ",\n"),
            F.lit("\n]\n"),
        ),
    )


def _replace_atomically(
    files: DataFrame, batches: DataFrame, folder: str, days: DataFrame
) -> None:
    """Write pending files and commit their batches, first finalizing any commits left by an interrupted export."""
    _finalize_commits(folder, days)
    write_files(
        files.withColumn("file_path", F.concat("file_path", F.lit(PENDING_SUFFIX))),
        folder,
    )
    write_files(
        batches.selectExpr(
            f"batch || '{COMMIT_MARKER_SUFFIX}' AS file_path", "'drafts hold' AS body"
        ),
        folder,
    )
    _finalize_commits(folder, days)


def _finalize_commits(folder: str, days: DataFrame) -> None:
    listing = checkpoint(list_files(days.sparkSession, folder, days))
    if (pending_files := find_committed_pending_files(listing)) is not None:
        promote_drafts(pending_files, folder)
        write_files(
            listing.filter(is_active_commit_marker()).withColumn("body", F.lit("")),
            folder,
        )


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of batches finalized by ``write_batches``, failing fast on malformed data."""
    listing_options = {
        "recursiveFileLookup": "true",
        "pathGlobFilter": f"{BATCH_PREFIX}*{BATCH_SUFFIX}",
    }
    options = (
        listing_options
        | LOSSLESS_JSON_OPTIONS
        | {"multiLine": "true", "mode": "FAILFAST"}
    )
    return spark.read.schema(to_ddl(RECORD_SCHEMA)).options(**options).json(folder)


def export_and_verify(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` as JSON Lines, verify the round trip, and publish them as the folder's current export.

    The files go to a new subfolder, and a numbered marker pointing to it is published last, so a
    failed export never replaces the previous one. Return the reloaded rows.
    """
    spark = rows.sparkSession
    export_name = f"export-{uuid.uuid4().hex[:8]}"
    number = _get_last_export_number(spark, folder) + 1
    rows.write.options(**LOSSLESS_JSON_OPTIONS).json(f"{folder}/{export_name}")
    reloaded = _read_json_lines(spark, f"{folder}/{export_name}", rows.schema)
    require_same_rows(rows, reloaded)
    if not _marker_path(spark, folder, number).publish_text(export_name):
        raise ConcurrentWriteError(f"Another job exported to {folder} in the meantime.")
    return reloaded


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the latest verified export in ``folder``."""
    number = _get_last_export_number(spark, folder)
    if number == 0:
        raise FileNotFoundError(f"There is no verified export in {folder}.")
    return _read_json_lines(
        spark, f"{folder}/{_marker_path(spark, folder, number).read_text()}", schema
    )


def _read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    return (
        spark.read.schema(schema)
        .options(**LOSSLESS_JSON_OPTIONS, mode="FAILFAST")
        .json(path)
    )


def _marker_path(spark: SparkSession, folder: str, number: int) -> HadoopPath:
    return HadoopPath(spark, f"{folder}/{number:08d}.verified")


def _get_last_export_number(spark: SparkSession, folder: str) -> int:
    marker_name = HadoopPath(spark, folder).last_name("[0-9]*.verified")
    return int(marker_name.removesuffix(".verified")) if marker_name else 0
