"""Command-line interface with one subcommand per job, for use with a scheduler or spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartflow.functions.times import utc_now
from cartflow.jobs import compaction, hourly, ingest, produce, reconcile, repair, tables
from cartflow.jobs.merge import merge_into_main
from cartflow.jobs.publish import register_catalog_views, publish_reports
from cartflow.jobs.refresh import (
    USER_SKETCHES,
    compute_control_totals,
    refresh_analytics,
    refresh_user_sketches,
)
from cartflow.plans.audits import recent_runs, compare_daily_summaries
from cartflow.plans.estimates import unique_users_by_period
from cartflow.plans.reports import DASHBOARD_REPORTS
from cartflow.queries.catalog import get_all_queries
from cartflow.schemas import (
    CLEANED,
    DAILY_SUMMARY,
    DELIVERED_RECORD_SCHEMA,
    RAW_CART_SCHEMA,
    RECORD_SCHEMA,
    RUN_LOG,
    STAGING,
    STANDARD_TABLES,
    to_ddl,
)
from cartflow.session import build_session
from cartflow.sources.pages import read_page_files
from cartflow.sources.tables import read_parquet_stream
from cartflow.sources.warehouse import PERIOD_LENGTHS, Warehouse
from cartflow.streaming import events, loading, reminders, visits
from cartflow.streaming.runner import consume_stream, consume_batch_files

TABLES = {table.name: table for table in (*STANDARD_TABLES, compaction.LOAD_HISTORY)}
FILE_STREAM_HANDLERS = {"ingest": loading.ingest_files, "load": loading.load_files}
# Maps each record stream job to its handler and input columns.
RECORD_STREAM_HANDLERS = {
    "merge": (loading.merge_arrivals, STAGING.columns),
    "refresh": (loading.merge_and_refresh, STAGING.columns),
    "history": (events.extend_history, DELIVERED_RECORD_SCHEMA),
    "hourly-abandonment": (events.update_hourly_abandonment, RECORD_SCHEMA),
    "visits": (visits.update_visits, visits.FIELDS),
    "reminders": (reminders.update_reminders, reminders.INPUT_FIELDS),
}

# Options are matched to command parameters by name. Options without a default are required.
OPTIONS = {
    "warehouse": {"help": "folder of the stored tables"},
    "period": {
        "choices": list(PERIOD_LENGTHS),
        "default": "month",
        "help": "how a new warehouse splits its tables",
    },
    "run_time": {
        "type": datetime.fromisoformat,
        "default": None,
        "help": "ISO time of the run; default: now in UTC",
    },
    "landing": {"help": "folder tree in which batch files land"},
    "archive": {"help": "folder for loaded batch files, outside the landing folder"},
    "on_fault": {
        "type": ingest.OnFault,
        "choices": list(ingest.OnFault),
        "default": ingest.OnFault.SKIP_FILE,
    },
    "last_step": {
        "choices": hourly.LOAD_STEPS,
        "default": "refresh",
        "help": "stop after this step",
    },
    "modified_before": {
        "type": datetime.fromisoformat,
        "default": None,
        "help": "load only older files; in UTC",
    },
    "expose_in": {
        "default": None,
        "help": "database in Spark's catalog whose views follow the publish step",
    },
    "keep_newest": {
        "action": "store_true",
        "default": False,
        "help": "never replace a record with an older one",
    },
    "only_changes": {
        "action": "store_true",
        "default": False,
        "help": "skip periods that no merge has touched",
    },
    "in_place": {
        "action": "store_true",
        "default": False,
        "help": "use the files where they are, without a copy",
    },
    "carts": {"help": "Parquet table of raw carts"},
    "products": {"help": "Parquet table of the product feed"},
    "users": {"help": "Parquet table of the user feed"},
    "pages": {"help": "saved API pages"},
    "pages_format": {
        "choices": ["parquet", "json"],
        "default": "parquet",
        "help": "a table, or one file per page",
    },
    "source": {"help": "where the input lies or arrives"},
    "output": {"help": "folder to write to"},
    "table": {"choices": list(TABLES)},
    "reports": {
        "nargs": "+",
        "choices": list(DASHBOARD_REPORTS),
        "default": list(DASHBOARD_REPORTS),
    },
    "database": {"help": "existing database in Spark's catalog"},
    "job": {"choices": [*FILE_STREAM_HANDLERS, *RECORD_STREAM_HANDLERS]},
    "every": {
        "default": None,
        "help": "keep running with this interval, such as '5 minutes'",
    },
    "keep_commits": {
        "type": int,
        "help": "how many of the last commits must stay readable",
    },
    "past": {"help": "folder of a warehouse in which a past run was repeated"},
    "history": {
        "default": compaction.LOAD_HISTORY.name,
        "help": "name of a stored table",
    },
    "rows_per_file": {"type": int, "default": compaction.ROWS_PER_FILE},
    "statement": {"help": "Spark SQL over the stored tables"},
    "name": {
        "choices": list(get_all_queries()),
        "metavar": "NAME",
        "help": "as the queries command lists it",
    },
    "data_dir": {"help": "a warehouse, or a folder of <table>.parquet"},
    "save_to": {"default": None, "help": "new folder for the whole result as Parquet"},
}

COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}


def command[Function: Callable](function: Function) -> Function:
    """Register a function as a subcommand. If it returns a DataFrame, the CLI prints it."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def setup(warehouse: Warehouse, period: str) -> None:
    """Create any missing standard tables."""
    with Warehouse(warehouse.spark, warehouse.root, period).transaction() as tx:
        print("Created:", ", ".join(tables.create_tables(tx)) or "nothing")


@command
def import_table(warehouse: Warehouse, table: str, source: str, in_place: bool) -> None:
    """Overwrite a standard table with the rows of a Parquet table."""
    with warehouse.transaction() as tx:
        tables.import_table(tx, TABLES[table], [source], in_place)


@command
def migrate(warehouse: Warehouse, run_time: datetime) -> None:
    """Add missing load-tracking columns to a legacy main table."""
    with warehouse.transaction() as tx:
        print("Added:", ", ".join(tables.migrate_main(tx, run_time)) or "nothing")


@command
def export_batches(
    spark: SparkSession, carts: str, products: str, users: str, landing: str
) -> None:
    """Enrich raw carts and write them as timestamped JSON batches."""
    produce.export_hourly_batches(
        *map(spark.read.parquet, (carts, products, users)), landing
    )


@command
def first_load(
    spark: SparkSession, pages: str, pages_format: str, output: str
) -> DataFrame:
    """Enrich carts from saved API pages, export them as JSON and verify the export."""
    pages_df = (
        read_page_files(spark, pages)
        if pages_format == "json"
        else spark.read.parquet(pages)
    )
    return produce.export_initial_load(pages_df, output)


@command
def copy(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime,
    on_fault: ingest.OnFault,
    modified_before: datetime | None,
) -> DataFrame:
    """Overwrite staging with the batch files in the landing folder and show the rejected files."""
    with warehouse.transaction() as tx:
        ingest.copy_to_staging(
            tx, landing, run_time, on_fault, modified_before=modified_before
        )
    return warehouse.read(ingest.REJECTED_FILES)


@command
def merge(warehouse: Warehouse, run_time: datetime, keep_newest: bool) -> None:
    """Upsert staged records into the main table."""
    with warehouse.transaction() as tx:
        merge_into_main(tx, tx.read(STAGING), run_time, keep_newest)


@command
def refresh(warehouse: Warehouse, run_time: datetime, only_changes: bool) -> DataFrame:
    """Rebuild the analytics tables and show their control totals."""
    with warehouse.transaction() as tx:
        refresh_analytics(tx, run_time, only_changes)
    return compute_control_totals(warehouse.snapshot())


@command
def hourly_load(
    warehouse: Warehouse,
    landing: str,
    run_time: datetime,
    on_fault: ingest.OnFault,
    last_step: str,
    modified_before: datetime | None,
    expose_in: str | None,
) -> DataFrame:
    """Copy, merge, refresh and optionally publish. To resume an interrupted run, pass the same run time."""
    options = {
        "last_step": last_step,
        "modified_before": modified_before,
        "database": expose_in,
    }
    hourly.hourly_load(warehouse, landing, run_time, on_fault, **options)
    return recent_runs(warehouse.read(RUN_LOG))


@command
def carts_to_dashboard(
    warehouse: Warehouse,
    carts: str,
    products: str,
    users: str,
    landing: str,
    run_time: datetime,
) -> DataFrame:
    """Export batches, load them and show the executive summary."""
    input_dfs = map(warehouse.spark.read.parquet, (carts, products, users))
    return hourly.carts_to_dashboard(warehouse, *input_dfs, landing, run_time)


@command
def load_and_archive(
    warehouse: Warehouse, landing: str, archive: str, run_time: datetime
) -> None:
    """Load the accepted batch files and move them to the archive."""
    ingest.load_and_archive(warehouse, landing, archive, run_time)


@command
def compare_days(warehouse: Warehouse, past: str) -> DataFrame:
    """Show the daily summary rows that differ from a previous run."""
    diff_df = compare_daily_summaries(
        Warehouse(warehouse.spark, past).read(DAILY_SUMMARY),
        warehouse.read(DAILY_SUMMARY),
    )
    return diff_df.filter("change <> 'same'").orderBy("summary_date")


@command
def trace(
    warehouse: Warehouse, landing: str, modified_before: datetime | None
) -> DataFrame:
    """Store each landed record's load outcome, reconcile with the run log and show counts by outcome."""
    with warehouse.transaction() as tx:
        return (
            reconcile.trace_records(tx, landing, modified_before)
            .groupBy("fate")
            .count()
        )


@command
def repair_guests(warehouse: Warehouse, users: str, run_time: datetime) -> None:
    """Backfill user details for guest carts that now match the user feed, and rebuild the analytics tables."""
    with warehouse.transaction() as tx:
        print(
            "Repaired carts:",
            repair.repair_guest_carts(tx, tx.spark.read.parquet(users), run_time),
        )


@command
def publish(warehouse: Warehouse, reports: Sequence[str]) -> DataFrame:
    """Materialize the selected dashboard reports."""
    with warehouse.transaction() as tx:
        return publish_reports(tx, tx.read(CLEANED), reports)


@command
def expose(warehouse: Warehouse, database: str) -> None:
    """Register catalog views over the current tables for the dashboard to query."""
    register_catalog_views(warehouse.snapshot(), database)


@command
def unique_users(warehouse: Warehouse) -> DataFrame:
    """Refresh the daily user sketches and show approximate distinct user counts for the latest periods."""
    with warehouse.transaction() as tx:
        refresh_user_sketches(tx)
    return unique_users_by_period(warehouse.read(USER_SKETCHES)).orderBy(
        "period_start", ascending=False
    )


@command
def stream(
    spark: SparkSession, warehouse: Warehouse, job: str, source: str, every: str | None
) -> None:
    """Run a streaming job on incoming batch files (ingest, load) or Parquet records (all other jobs)."""
    if job in FILE_STREAM_HANDLERS:
        consume_batch_files(source, warehouse, job, FILE_STREAM_HANDLERS[job], every)
    else:
        handler, columns = RECORD_STREAM_HANDLERS[job]
        consume_stream(
            read_parquet_stream(spark, source, to_ddl(DELIVERED_RECORD_SCHEMA)).select(
                *columns
            ),
            warehouse,
            job,
            handler,
            every,
        )


@command
def stream_enrich(
    warehouse: Warehouse, source: str, products: str, users: str, every: str | None
) -> None:
    """Enrich and score raw carts as they arrive in Parquet files."""
    handler = loading.build_enrichment_step(
        *map(warehouse.spark.read.parquet, (products, users))
    )
    consume_stream(
        read_parquet_stream(warehouse.spark, source, to_ddl(RAW_CART_SCHEMA)),
        warehouse,
        "enrich",
        handler,
        every,
    )


@command
def due_reminders(warehouse: Warehouse, run_time: datetime, output: str) -> None:
    """Write due reminders to a new Parquet folder for the mailer to consume."""
    reminders.get_due_reminders(warehouse.snapshot(), run_time).write.parquet(output)


@command
def compact(warehouse: Warehouse) -> None:
    """Compact the small data folders created by appends."""
    with warehouse.transaction() as tx:
        for table in tx.tables().values():
            tables.compact(tx, table)


@command
def compact_files(warehouse: Warehouse, history: str, rows_per_file: int) -> None:
    """Compact each partition of a table into as few files as possible, verify them and list the replaced folders."""
    with warehouse.transaction() as tx:
        replaced_paths = compaction.compact_files(
            tx, tx.tables()[history], rows_per_file
        )
    print(*replaced_paths, sep="\n")


@command
def unused_folders(warehouse: Warehouse, keep_commits: int) -> None:
    """List the unreferenced data folders that are safe to delete."""
    for folder in tables.find_unreferenced_folders(warehouse, keep_commits):
        print(folder)


@command
def sql(spark: SparkSession, warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the warehouse tables."""
    warehouse.snapshot().create_views()
    return spark.sql(statement)


@command
def queries() -> None:
    """List the named queries and their descriptions."""
    for name, function in get_all_queries().items():
        print(f"{name}: {function.__doc__}")


@command
def query(
    spark: SparkSession, name: str, data_dir: str, save_to: str | None
) -> DataFrame:
    """Run a named query."""
    result_df = get_all_queries()[name](spark, data_dir)
    if save_to is None:
        return result_df
    result_df.write.parquet(save_to)
    return spark.read.parquet(save_to)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(
        prog="cartflow", description="Shopping-cart funnel analytics on Apache Spark."
    )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows of a result to print",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in inspect.signature(function).parameters:
            if parameter != "spark":
                option = OPTIONS[parameter]
                subparser.add_argument(
                    f"--{parameter.replace('_', '-')}",
                    required="default" not in option,
                    **option,
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    function = COMMANDS[args["command"]]
    parameters = inspect.signature(function).parameters
    if parameters:
        args["spark"] = SparkSession.getActiveSession() or build_session()
    if "warehouse" in parameters:
        args["warehouse"] = Warehouse(args["spark"], args["warehouse"])
    args["run_time"] = args.get("run_time") or utc_now()
    result_df = function(**{name: args[name] for name in parameters})
    if result_df is not None:
        result_df.show(args["show"], truncate=False)
