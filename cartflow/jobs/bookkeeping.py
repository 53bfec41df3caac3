"""Run logging and progress tracking for resuming interrupted jobs."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import functions as F

from cartflow.functions.times import timestamp_ntz_literal
from cartflow.jobs.tables import compact
from cartflow.schemas import RUN_LOG
from cartflow.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

# Compaction threshold: each appended row creates a folder, and every step scans the log for the next run ID.
MAX_LOG_FOLDERS = 24


def log_step(
    tx: Transaction, run_time: datetime, status: str, message: str, **counts: int
) -> None:
    """Append a row to the run log. It commits atomically with the step, keeping the log consistent with the tables."""
    log_entry = {
        "run_id": F.col("run_id"),
        "run_time": timestamp_ntz_literal(run_time),
        "status": status,
        "message": message,
    } | counts
    next_id_df = tx.read(RUN_LOG).selectExpr("coalesce(max(run_id), 0) + 1 AS run_id")
    tx.append(
        RUN_LOG,
        next_id_df.withColumns(
            {name: F.lit(log_entry.get(name)) for name in RUN_LOG.columns}
        ),
    )
    compact(tx, RUN_LOG, MAX_LOG_FOLDERS)
    log.info("%s: %s", status, counts)


def run_once(
    warehouse: Warehouse, name: str, token: str, step: Callable[[Transaction], object]
) -> None:
    """Run and commit ``step``, unless ``token`` matches the last token committed under ``name``.

    The token is an idempotency key (a run time or micro-batch ID), committed atomically with the step's writes.
    """
    with warehouse.transaction() as tx:
        if tx.progress.get(name) == token:
            log.info("Skipping %s: already done for %s.", name, token)
            return
        step(tx)
        tx.progress[name] = token
