"""Dashboard publishing jobs that store the business reports and register tables in the Spark catalog."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial
from itertools import starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.operators.aggregate import union_by_name, summarize
from cartflow.plans.reports import (
    BREAKDOWNS,
    DASHBOARD_REPORTS,
    build_report_aggregates,
)
from cartflow.schemas import CLEANED, Table
from cartflow.session import checkpoint, run_concurrently
from cartflow.sources.warehouse import Snapshot, Transaction

type Reports = Mapping[str, Callable[[DataFrame], DataFrame]]


def store_reports(
    tx: Transaction, cleaned: DataFrame, reports: Reports = DASHBOARD_REPORTS
) -> dict[str, DataFrame]:
    """Write each report to a table of the same name. All use the same cart snapshot and are committed together.

    Built-in dashboard reports share a single scan of the carts. Custom reports read the carts directly.
    """
    builtin_names = {
        name for name, report in reports.items() if report in DASHBOARD_REPORTS.values()
    }
    # Pre-aggregation groups each cart once per breakdown, so it only pays off with more reports than breakdowns.
    aggregates = (
        checkpoint(build_report_aggregates(cleaned))
        if len(builtin_names) > len(BREAKDOWNS)
        else None
    )

    def store_report(name: str) -> DataFrame:
        report = (
            reports[name](cleaned, aggregates)
            if name in builtin_names
            else reports[name](cleaned)
        )
        return tx.replace(Table(name, dict(report.dtypes)), report)

    return dict(
        zip(
            reports,
            run_concurrently(
                tx.spark, *(partial(store_report, name) for name in reports)
            ),
        )
    )


def publish_reports(
    tx: Transaction, cleaned: DataFrame, names: Iterable[str] = tuple(DASHBOARD_REPORTS)
) -> DataFrame:
    """Store the named reports and return the row count and cart count of each.

    Also registers ``cleaned`` as the temp view ``cleaned_carts``, so ad hoc queries are consistent with the reports.
    """
    stored_reports = store_reports(
        tx, cleaned, {name: DASHBOARD_REPORTS[name] for name in names}
    )
    cleaned.createOrReplaceTempView(CLEANED.name)
    return compute_report_totals(stored_reports).drop("revenue")


def compute_report_totals(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return each report's row count, cart count and first revenue column total, for comparing dashboard versions."""

    def compute_totals(name: str, report: DataFrame) -> DataFrame:
        cart_count = F.zeroifnull(
            F.sum(
                "total_carts" if "total_carts" in report.columns else "abandoned_carts"
            )
        )
        revenue = m.total(
            next(column for column in report.columns if "revenue" in column)
        )
        return summarize(
            report,
            report_name=F.lit(name),
            row_count=m.rows(),
            carts=cart_count,
            revenue=revenue,
        )

    return union_by_name(starmap(compute_totals, reports.items()))


def register_catalog_views(snapshot: Snapshot, database: str) -> None:
    """Create a view in ``database`` over each table's Parquet files, for SQL-only clients.

    The views stay pinned to this snapshot until they are registered again.
    """
    for name, table in snapshot.tables().items():
        typed_nulls = ", ".join(
            f"CAST(NULL AS {dtype}) AS `{column}`"
            for column, dtype in table.columns.items()
        )
        columns = ", ".join(f"`{column}`" for column in table.columns)
        path_queries = (
            f"SELECT {columns} FROM parquet.`{path}`" for path in snapshot.paths(table)
        )
        view_query = " UNION ALL ".join(
            [f"SELECT {typed_nulls} WHERE false", *path_queries]
        )
        snapshot.spark.sql(
            f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {view_query}"
        )
