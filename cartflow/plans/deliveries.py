"""Monitoring of producer file deliveries. All functions take landed files as (file_path, modified_at, body)."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions.rules import first_match
from cartflow.functions.strict_json import parse_objects
from cartflow.functions.times import calendar_day, interval, timestamp_ntz_literal
from cartflow.operators.aggregate import alias_columns, union_by_name, summarize
from cartflow.operators.calendar import pad_calendar, forward_fill_dates
from cartflow.operators.lookup import Lookup
from cartflow.plans.history import ON_TIME_THRESHOLD
from cartflow.schemas import LEGACY_TIMESTAMP_FIELD, RECORD_SCHEMA
from cartflow.session import checkpoint
from cartflow.sources import batches


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's validation result. Files that do not match the batch naming pattern are 'ignored'."""
    is_batch = batches.is_batch_file()
    parsed = batches.parse_batches(files.filter(is_batch).select("file_path", "body"))
    ignored = files.filter(~is_batch).select(
        "file_path", F.lit(batches.IGNORED).alias("verdict")
    )
    return union_by_name([batches.summarize_file_validation(parsed), ignored])


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Profile each top-level field in well-formed batches: schema mapping, frequency, and first and last seen times.

    A file's records have few distinct field sets, so these are aggregated before being exploded.
    """
    parsed = parse_objects(files.sparkSession, F.col("body"))
    records = files.filter(batches.is_batch_file()).withColumn(
        "record", F.explode(parsed)
    )
    null_fields = F.map_filter("record", lambda _, value: F.is_variant_null(value))
    field_set_cols = alias_columns(
        names=F.map_keys("record"), null_names=F.map_keys(null_fields)
    )
    field_sets = summarize(
        records, "file_path", "modified_at", *field_set_cols, records=m.rows()
    )
    # Append a null field name as a sentinel, so the same pass also computes the total record count.
    names = F.array_append(F.array_distinct("names"), F.lit(None).cast("string"))
    name = F.col("field_name")
    field_stats = checkpoint(
        summarize(
            field_sets.withColumn("field_name", F.explode(names)),
            name,
            present_records=F.sum("records"),
            null_records=F.sum(
                F.when(
                    F.array_contains("null_names", name), F.col("records")
                ).otherwise(0)
            ),
            files=F.count_distinct("file_path"),
            first_seen=F.min("modified_at"),
            last_seen=F.max("modified_at"),
        )
    )
    total_records = field_stats.filter(name.isNull()).select("present_records").scalar()
    mapping = first_match(
        [
            (name.isin(*RECORD_SCHEMA), "declared"),
            (name == LEGACY_TIMESTAMP_FIELD, "alias"),
        ],
        "unmapped",
    )
    return field_stats.filter(name.isNotNull()).select(
        name,
        mapping.alias("mapping"),
        "present_records",
        "null_records",
        (total_records - F.col("present_records")).alias("absent_records"),
        "files",
        "first_seen",
        "last_seen",
    )


def find_redelivered_files(files: DataFrame) -> DataFrame:
    """Return batch files delivered more than once with the same name and content, with their validation results.

    Only accepted files stage duplicate records. Files are compared by digest, and only duplicates are parsed.
    """
    first_delivery = F.min(F.struct("modified_at", "file_path"))
    by_content = summarize(
        files.filter(batches.is_batch_file()),
        *alias_columns(file_name=batches.file_name(), digest=F.sha2("body", 256)),
        copies=m.rows(),
        file_path=first_delivery["file_path"],
        first_landed_at=first_delivery["modified_at"],
        last_landed_at=F.max("modified_at"),
    )
    redelivered = Lookup(by_content.filter("copies > 1"), ["file_path"])
    duplicate_count = F.when(
        F.col("verdict") == batches.ACCEPTED, F.col("records") * (F.col("copies") - 1)
    ).otherwise(0)
    validated = redelivered.join(
        validate_files(redelivered.join(files, "left_semi")), "inner"
    )
    report = validated.select(
        *by_content.columns, "verdict", duplicate_count.alias("repeated_records")
    )
    return report.withColumnRenamed("file_path", "first_path")


def delivery_calendar(files: DataFrame, as_of: datetime) -> DataFrame:
    """Count files, late files, and due and missed hours per day up to ``as_of``, using file name timestamps.

    The producer and the load run on separate schedules, so a producer outage does not fail the load
    and is only visible here. Every completed hour is due, starting with the hour of the first batch.
    """
    timestamp_str = F.regexp_extract(
        batches.file_name(), rf"^{batches.BATCH_PREFIX}(\d{{8}}_\d{{6}})", 1
    )
    batch_time = F.regexp_replace(
        timestamp_str, r"(....)(..)(..)_(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
    current_hour = as_of.replace(minute=0, second=0, microsecond=0)
    last_due = current_hour - timedelta(hours=1)
    landed = files.filter(
        batches.is_batch_file() & (F.col("modified_at") <= timestamp_ntz_literal(as_of))
    )
    daily_stats = summarize(
        landed.filter(batch_time < timestamp_ntz_literal(current_hour)),
        batch_time.cast("date").alias("batch_date"),
        files=m.rows(),
        late_files=F.count_if(
            F.col("modified_at") > batch_time + interval(ON_TIME_THRESHOLD)
        ),
        covered_hours=F.count_distinct(F.hour(batch_time)),
        first_hour=F.min(F.hour(batch_time)),
    )
    is_first_day = F.col("batch_date") == F.min("batch_date").over(Window.partitionBy())
    last_day = calendar_day(last_due.date())
    bounded = union_by_name(
        [
            daily_stats.withColumn(
                "hours_not_due", F.when(is_first_day, F.col("first_hour"))
            ),
            files.sparkSession.range(1).select(
                *alias_columns(
                    batch_date=last_day, hours_not_due=F.lit(23 - last_due.hour)
                )
            ),
        ]
    )
    has_deliveries = F.sum("files").over(Window.partitionBy()) > 0
    padded = pad_calendar(bounded, "batch_date", 1).withColumn(
        "has_begun", has_deliveries
    )
    return forward_fill_dates(padded.filter("has_begun"), "batch_date").selectExpr(
        "batch_date",
        "files",
        "24 - hours_not_due AS due_hours",
        "due_hours - covered_hours AS missed_hours",
        "late_files",
    )
