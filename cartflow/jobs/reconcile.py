"""Reconciliation job that traces each landed record's outcome and checks it against the warehouse layers."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions.rules import first_match
from cartflow.jobs.ingest import RECORD_LOCATION_COLUMNS
from cartflow.operators.aggregate import union_by_name, summarize
from cartflow.operators.assertions import DataError
from cartflow.operators.lookup import Lookup
from cartflow.schemas import CLEANED, MAIN, STATUS_MERGED, RECORD_SCHEMA, RUN_LOG, Table
from cartflow.session import checkpoint
from cartflow.sources.batches import list_batch_files, parse_batches
from cartflow.sources.files import read_files
from cartflow.sources.warehouse import Snapshot, Transaction

RECORD_TRACE = Table(
    "record_trace",
    RECORD_LOCATION_COLUMNS
    | {"cart_id": "bigint", "fate": "string", "summary_date": "date"},
)


def trace_records(
    tx: Transaction, landing_dir: str, modified_before: datetime | None = None
) -> DataFrame:
    """Store and return a trace of whether each landed record reached the daily summary, or why it was dropped.

    Outcomes are checked in order: 'rejected' (its file was rejected), 'no_key', 'superseded' (by
    another version of the cart), 'duplicate' (of an earlier record) and 'invalid' (the cart is invalid).
    All other records are 'reported'. Fails if the trace does not match the counts logged by the
    last merge, so pass ``modified_before`` if files have landed since then.
    """
    files = read_files(
        list_batch_files(tx.spark, landing_dir, modified_before), landing_dir
    )
    parsed = checkpoint(parse_batches(files).drop("content"))
    entries = parsed.filter("record_position > 0 OR size(faults) > 0")
    rejected_files = Lookup.of_keys(parsed.filter("size(faults) > 0"), "file_path")
    staged = rejected_files.join(entries, "left_anti")
    outcomes = [
        rejected_files.join(entries, "left_semi").select(
            *RECORD_LOCATION_COLUMNS, F.lit("rejected").alias("fate")
        ),
        staged.filter("cart_id IS NULL").select(
            *RECORD_LOCATION_COLUMNS, F.lit("no_key").alias("fate")
        ),
        _classify_keyed_records(tx, staged.filter("cart_id IS NOT NULL")),
    ]
    trace = tx.replace(RECORD_TRACE, union_by_name(outcomes))
    _validate_logged_counts(trace, tx.read(RUN_LOG))
    return trace


def _classify_keyed_records(snapshot: Snapshot, staged: DataFrame) -> DataFrame:
    """Assign an outcome to each keyed record, deduplicating first so each cart version joins its stored row once.

    Spark estimates the size of the records from the single directory name that seeds the file listing.
    Without an explicit join strategy, it would collect them all on the driver for a broadcast join.
    """
    record = F.struct(*RECORD_SCHEMA).alias("record")
    arrival = F.struct("modified_at", *RECORD_LOCATION_COLUMNS)
    cart_keys = Lookup.of_keys(staged, "cart_id")
    cart_versions = summarize(staged, record, first_arrival=F.min(arrival))
    merged = cart_versions.join(
        cart_keys.narrow(snapshot.read(MAIN)).select(record).hint("merge"),
        "record",
        "left_semi",
    )
    cleaned = cart_keys.narrow(snapshot.read(CLEANED)).select(
        "cart_id", "has_valid_data", "transaction_date"
    )
    current_versions = merged.selectExpr(
        "record.cart_id", "record AS merged", "first_arrival"
    )
    outcome_lookup = Lookup(
        current_versions.join(cleaned.hint("merge"), "cart_id"),
        ["cart_id"],
        may_broadcast=False,
    )

    drop_rules = [
        (~record.eqNullSafe(F.col("merged")), "superseded"),
        (arrival != F.col("first_arrival"), "duplicate"),
        (~F.col("has_valid_data"), "invalid"),
    ]
    traced = outcome_lookup.join(staged).withColumn(
        "fate", first_match(drop_rules, "reported")
    )
    summary_date = F.when(F.col("fate") == "reported", F.col("transaction_date"))
    return traced.select(
        *RECORD_LOCATION_COLUMNS, "cart_id", "fate", summary_date.alias("summary_date")
    )


def _validate_logged_counts(trace: DataFrame, run_log: DataFrame) -> None:
    traced_counts = summarize(
        trace,
        staging_rows=F.count_if(F.col("fate") != "rejected"),
        inserted_or_updated_rows=F.count_if(F.col("fate").isin("invalid", "reported")),
    ).first()
    logged_counts = (
        run_log.filter(F.col("status") == STATUS_MERGED)
        .orderBy(F.desc("run_id"))
        .select(*traced_counts.asDict())
        .first()
    )
    if traced_counts != logged_counts:
        raise DataError(
            f"The landed files account for {traced_counts}, but the last merge logged {logged_counts}."
        )
