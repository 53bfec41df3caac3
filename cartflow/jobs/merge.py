"""Merge job that upserts staged records into the main table by cart ID."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.jobs.bookkeeping import log_step
from cartflow.operators.aggregate import summarize
from cartflow.operators.assertions import DataError, require_key
from cartflow.operators.lookup import Lookup
from cartflow.plans.audits import count_layer_rows
from cartflow.plans.merging import (
    get_latest_records,
    newest_wins,
    staged_wins,
    drop_null_cart_ids,
)
from cartflow.schemas import MAIN, STATUS_MERGED
from cartflow.session import checkpoint, run_concurrently
from cartflow.sources.warehouse import Transaction, read_parquet


def merge_into_main(
    tx: Transaction, staged_df: DataFrame, run_time: datetime, keep_newest: bool = False
) -> Lookup:
    """Upsert each cart's latest staged record into the main table, log the row counts and return the cart IDs.

    By default the staged record overwrites the existing one. With ``keep_newest`` the newer of the
    two is kept, as incremental loads require. ``staged_df`` is read and shuffled once.

    Only partitions that contain a staged cart are rewritten. No other partition holds these carts,
    so checking key uniqueness in the rewritten partitions is sufficient.
    """
    if tx.columns(MAIN) != MAIN.columns:
        raise DataError(
            "The stored main table has other columns than declared; migrate it first."
        )
    # Records with a null cart ID form one group here, which is counted but not merged.
    main_df = tx.read(MAIN)
    deduplicated_df = checkpoint(get_latest_records(staged_df))
    latest_df = drop_null_cart_ids(deduplicated_df)
    merge = newest_wins if keep_newest else partial(staged_wins, run_time=run_time)
    staged_ids = Lookup(latest_df.select("cart_id"), ["cart_id"])
    paths_before = set(tx.paths(MAIN))
    # A table that is not yet partitioned needs row counts per period to plan its layout. The run log reuses them.
    partition_sizes = {} if tx.is_as_declared(MAIN) else tx.period_sizes(MAIN, main_df)
    update = partial(tx.update, MAIN, sizes=partition_sizes)
    if staged_ids.is_small:
        rewritten_df = update(
            staged_ids, lambda existing_df: merge(existing_df, latest_df)
        )
    else:
        # Identify new carts by ID alone, so inserts can skip the join with existing records.
        existing_ids = Lookup.of_keys(
            staged_ids.matching(main_df.select("cart_id")), "cart_id"
        )
        inserts_df = merge(main_df.limit(0), existing_ids.ruled_out(latest_df))
        rewritten_df = update(
            existing_ids,
            lambda existing_df: merge(existing_df, existing_ids.narrow(latest_df)),
            added=inserts_df,
        )

    # Count each row once: written rows in the key check, and pre-merge rows here unless partition_sizes covers them.
    read = partial(read_parquet, tx.spark, columns=MAIN.columns)
    paths_after = set(tx.paths(MAIN))
    untouched_paths = sorted(paths_before & paths_after)
    replaced_paths = sorted(paths_before - paths_after)
    written_count, staging_counts, counts_before = run_concurrently(
        tx.spark,
        partial(require_key, rewritten_df, "cart_id"),
        summarize(
            deduplicated_df, staging_rows=F.zeroifnull(F.sum("deliveries"))
        ).first,
        count_layer_rows(
            untouched=read(untouched_paths),
            replaced=read([] if partition_sizes else replaced_paths),
        ).first,
    )
    log_step(
        tx,
        run_time,
        STATUS_MERGED,
        f"Merged staging; of two records, the {'newer' if keep_newest else 'staged'} one won.",
        staging_rows=staging_counts.staging_rows,
        main_rows_before=counts_before.untouched
        + counts_before.replaced
        + sum(partition_sizes.values()),
        main_rows_after=counts_before.untouched + written_count,
        inserted_or_updated_rows=staged_ids.size,
    )
    return staged_ids
