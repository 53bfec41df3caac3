"""Discover batch files in a folder tree and parse them into typed, validated records.

A batch file is a single JSON array of records. Each file is parsed once and exploded into records,
each with a list of its validation errors. The calling job decides how to handle those errors.
"""

import re
from datetime import datetime
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.functions.rules import first_match
from cartflow.functions.strict_json import is_present, parse_objects, strict_cast
from cartflow.functions.times import timestamp_ntz_literal
from cartflow.operators.aggregate import alias_columns, union_by_name, summarize
from cartflow.schemas import LEGACY_TIMESTAMP_FIELD, RECORD_SCHEMA, MAX_TEXT_LENGTHS
from cartflow.session import checkpoint
from cartflow.sources.files import list_files, read_files
from cartflow.sources.paths import HadoopPath

BATCH_PREFIX = "enriched_carts_"
BATCH_SUFFIX = ".json"

# A multi-file batch is replaced atomically. Its new files are written as pending files and become visible
# together when its commit marker is non-empty. The marker is cleared once they are renamed to their final paths.
PART_MARKER = "_part"
PENDING_SUFFIX = ".next"
COMMIT_MARKER_SUFFIX = ".switch"

IGNORED = "ignored"
MALFORMED = "malformed"
BAD_VALUES = "bad_values"
ACCEPTED = "accepted"


def file_name() -> Column:
    """Extract the base name from ``file_path``."""
    return F.substring_index("file_path", "/", -1)


def is_batch_file() -> Column:
    """Check whether the file name matches the batch file pattern (case-sensitive)."""
    return file_name().startswith(BATCH_PREFIX) & file_name().endswith(BATCH_SUFFIX)


def is_active_commit_marker() -> Column:
    """Check whether a listed file is a non-empty commit marker, meaning its batch's pending files are committed."""
    return (
        file_name().startswith(BATCH_PREFIX)
        & file_name().endswith(COMMIT_MARKER_SUFFIX)
        & (F.col("size") > 0)
    )


def find_committed_pending_files(listing: DataFrame) -> DataFrame | None:
    """Return committed pending files with their current path (``draft``) and final ``file_path``.

    Return None if there are no active commit markers.
    """
    commit_markers = listing.filter(is_active_commit_marker())
    if not commit_markers.count():
        return None
    suffix_pattern = rf"({PART_MARKER}\d+)?{re.escape(BATCH_SUFFIX + PENDING_SUFFIX)}$"
    pending_files = listing.filter(
        F.col("file_path").rlike(suffix_pattern)
    ).withColumns(
        {
            "draft": F.col("file_path"),
            "switch": F.regexp_replace(
                "file_path", suffix_pattern, COMMIT_MARKER_SUFFIX
            ),
            "file_path": F.regexp_replace(
                "file_path", f"{re.escape(PENDING_SUFFIX)}$", ""
            ),
        }
    )
    return pending_files.join(
        commit_markers.selectExpr("file_path AS switch"), "switch", "left_semi"
    ).drop("switch")


def list_batch_files(
    spark: SparkSession, landing: str, modified_before: datetime | None = None
) -> DataFrame:
    """Recursively list batch files under ``landing`` as (file_path, modified_at, sources) for ``read_files``.

    Paths are relative and timestamps are in UTC. Empty files and files in hidden folders are included.
    """
    if not HadoopPath(spark, landing).exists():
        raise FileNotFoundError(f"The landing folder {landing} does not exist.")
    listing = checkpoint(
        list_files(spark, landing).filter(file_name().startswith(BATCH_PREFIX))
    )
    files = listing.filter(is_batch_file()).withColumn("sources", F.array("file_path"))
    if (pending_files := find_committed_pending_files(listing)) is not None:
        replacements = pending_files.withColumn(
            "sources", F.array("draft", "file_path")
        )
        files = union_by_name(
            [files.join(pending_files, "file_path", "left_anti"), replacements]
        )
    if modified_before:
        files = files.filter(
            F.col("modified_at") < timestamp_ntz_literal(modified_before)
        )
    return files.select("file_path", "modified_at", "sources")


def read_batch_files(
    spark: SparkSession, landing: str, modified_before: datetime | None = None
) -> DataFrame:
    """Read the files found by ``list_batch_files`` as (file_path, body)."""
    return read_files(
        list_batch_files(spark, landing, modified_before).drop("modified_at"), landing
    )


def _extract_raw_field(name: str) -> Column:
    value = F.col("record")[name]
    if name == "event_timestamp":
        return F.when(is_present(value), value).otherwise(
            F.col("record")[LEGACY_TIMESTAMP_FIELD]
        )
    return value


def _validation_error(field_name: str, error_code: str) -> Column:
    return F.struct(
        *alias_columns(field_name=F.lit(field_name), problem=F.lit(error_code))
    )


@cache
def _record_columns(
    limit_text: bool,
) -> tuple[dict[str, Column], dict[str, Column], Column]:
    """Build the expressions for the raw fields, typed fields and validation errors of ``record``."""
    raw_fields = {f"_{name}": _extract_raw_field(name) for name in RECORD_SCHEMA}
    typed_fields = {
        name: strict_cast(F.col(f"_{name}"), data_type)
        for name, data_type in RECORD_SCHEMA.items()
    }
    errors = [F.when(F.col("is_malformed"), _validation_error("body", MALFORMED))]
    for name in RECORD_SCHEMA:
        error = F.when(
            F.col(name).isNull() & is_present(F.col(f"_{name}")),
            _validation_error(name, "bad_type"),
        )
        if limit_text and name in MAX_TEXT_LENGTHS:
            error = error.when(
                F.length(name) > MAX_TEXT_LENGTHS[name],
                _validation_error(name, "too_long"),
            )
        errors.append(error)
    return raw_fields, typed_fields, F.array_compact(F.array(*errors))


def parse_batches(files: DataFrame, limit_text: bool = True) -> DataFrame:
    """Parse files into one row per record, with ``record_position``, typed fields and validation errors (``faults``).

    An empty or malformed file yields a single row with position 0. Invalid rows retain their
    raw input in ``content``. Any other columns of ``files`` are passed through.

    Only the array is split per file. The records are then rebalanced, so that one huge file does
    not become a straggler and thousands of small files do not produce as many small outputs.
    The shuffle also splits the generated code in two; otherwise it is too large for the JVM to compile.
    Drop ``content`` when it is not needed, as it doubles the shuffle size.
    """
    file_columns = [name for name in files.columns if name != "body"]
    raw_fields, typed_fields, errors = _record_columns(limit_text)
    return (
        files.withColumn("records", parse_objects(files.sparkSession, F.col("body")))
        .withColumns(
            {
                "is_malformed": F.isnull("records"),
                "body": F.when(F.isnull("records"), F.col("body")),
            }
        )
        .select(
            *file_columns,
            "is_malformed",
            "body",
            F.posexplode_outer("records").alias("index", "record"),
        )
        .withColumns(raw_fields)
        .hint("rebalance")
        .withColumns(typed_fields)
        .withColumn("faults", errors)
        .selectExpr(
            *file_columns,
            "coalesce(index + 1, 0) AS record_position",
            *RECORD_SCHEMA,
            "faults",
            "if(size(faults) > 0, coalesce(body, to_json(record)), NULL) AS content",
        )
    )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from ``parse_batches``, even if their files also contain invalid ones."""
    return parsed_df.filter("record_position > 0 AND size(faults) = 0")


def summarize_file_validation(parsed_df: DataFrame, *file_columns: str) -> DataFrame:
    """Return each file's validation status (malformed, bad values or accepted) and record counts."""
    is_record = F.col("record_position") > 0
    has_errors = F.size("faults") > 0
    is_malformed = F.bool_or(~is_record & has_errors)
    invalid_count = F.count_if(has_errors)
    return summarize(
        parsed_df,
        "file_path",
        *file_columns,
        verdict=first_match(
            [(is_malformed, MALFORMED), (invalid_count > 0, BAD_VALUES)], ACCEPTED
        ),
        records=F.when(~is_malformed, F.count_if(is_record)),
        bad_records=F.when(~is_malformed, invalid_count),
    )


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the validation summary of files that are malformed or contain an invalid record."""
    return summarize_file_validation(parsed_df).filter(F.col("verdict") != ACCEPTED)
