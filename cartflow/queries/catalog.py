"""Query discovery and reference SQL lookup."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from cartflow.queries import (
    baskets,
    behavior,
    dashboard,
    loads,
    records,
    streams,
    upkeep,
)

SQL_FOLDER = files(__package__) / "sql"

type Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (loads, upkeep, dashboard, records, baskets, behavior, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(name: str) -> str | None:
    """Return a query's equivalent DuckDB SQL over the input tables, or None if it has no SQL equivalent.

    A ``${other}`` placeholder expands to a subquery containing another query's SQL or a fragment from ``parts``.
    """
    sql_file = SQL_FOLDER / f"{name}.sql"
    if not sql_file.is_file():
        return None

    def expand_placeholder(match: re.Match) -> str:
        return f"(\n{get_reference_sql(match[1]) or get_reference_sql(f'parts/{match[1]}')})"

    return re.sub(
        r"\$\{(\w+)\}", expand_placeholder, sql_file.read_text(encoding="utf-8")
    )
