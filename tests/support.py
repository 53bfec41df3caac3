"""Helpers for building test inputs and comparing results. All carts, users and files are synthetic."""

import json
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import datetime
from decimal import Decimal
from io import StringIO
from pathlib import Path
from threading import Lock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from cartflow.schemas import DELIVERED_RECORD_SCHEMA, MAIN, Columns, to_ddl
from cartflow.sources.warehouse import Warehouse

parse_timestamp = datetime.fromisoformat


def frame(
    spark: SparkSession, columns: Columns, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Missing fields are null; timestamps and decimals may be strings."""

    def coerce_value(value: object, data_type: str) -> object:
        if value is not None and data_type.startswith("decimal"):
            return Decimal(str(value))
        return (
            parse_timestamp(value)
            if isinstance(value, str) and data_type == "timestamp_ntz"
            else value
        )

    dict_rows = (
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    )
    typed_rows = [
        {
            name: coerce_value(row.get(name), data_type)
            for name, data_type in columns.items()
        }
        for row in dict_rows
    ]
    schema = StructType.fromDDL(to_ddl(columns))
    return spark.createDataFrame(
        pa.Table.from_pylist(typed_rows, to_arrow_schema(schema)), schema
    )


def write_table(
    spark: SparkSession,
    data_dir: Path,
    name: str,
    columns: Columns,
    rows: Iterable[dict | tuple],
) -> str:
    """Write rows as a Parquet input table in ``data_dir`` and return its path."""
    path = str(data_dir / f"{name}.parquet")
    pq.write_table(frame(spark, columns, rows).toArrow(), path)
    return path


def store_carts(warehouse: Warehouse, *carts: dict) -> None:
    """Overwrite the warehouse's main table with the given carts."""
    with warehouse.transaction() as tx:
        tx.replace(MAIN, frame(warehouse.spark, MAIN.columns, carts))


def make_staged_df(spark: SparkSession, *carts: dict) -> DataFrame:
    """Build a DataFrame of staged records from the given carts."""
    return frame(spark, DELIVERED_RECORD_SCHEMA, carts)


def cart(
    cart_id: int | None, time: str | datetime | None = "2025-03-03 10:00", **fields
) -> dict:
    """Build a valid purchased cart for the staging or main table, with ``fields`` overriding the defaults."""
    abandoned = fields.get("abandoned")
    value = fields.get("cart_value", 10)
    return {
        "cart_id": cart_id,
        "user_id": 1,
        "total_products": 1,
        "total_quantity": 1,
        "cart_value": value,
        "product_count": 1,
        "avg_product_price": value,
        "user_name": "Test Shopper",
        "user_age": 30.0,
        "user_gender": "female",
        "device_type": "Desktop",
        "session_duration_minutes": 10,
        "event_timestamp": time,
        "abandoned": False,
        "cart_size_category": "Small",
        "primary_category": "groceries",
        "revenue": 0 if abandoned else value,
        "potential_revenue": value if abandoned else 0,
        "first_loaded_at": "2025-03-04 00:00",
        "last_updated_at": "2025-03-04 00:00",
        "staging_load_date": "2025-06-01 00:00",
        "batch_id": 1,
    } | fields


def make_raw_cart(
    cart_id: int, *line_items: tuple[int | None, int | None], **fields
) -> dict:
    """Build a raw cart from (product ID, quantity) line items."""
    products = [
        {"id": product_id, "quantity": quantity} for product_id, quantity in line_items
    ]
    return {
        "cart_id": cart_id,
        "user_id": 1,
        "products": products,
        "batch_time": "2025-06-23 10:00",
    } | fields


def land(base_dir: Path, file_path: str, content: str | list) -> Path:
    """Write a file under ``base_dir``. Strings are written verbatim and lists of records as JSON."""
    path = base_dir / file_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        content if isinstance(content, str) else json.dumps(content, indent=1),
        encoding="utf-8",
    )
    return path


def values(df: DataFrame, *column_names: str) -> list:
    """Collect the given columns (default: all), sorted nulls first, as tuples or as scalars if one column is named."""
    rows = sorted(
        map(tuple, df.select(*column_names or "*").collect()), key=_nulls_first_key
    )
    return [row[0] for row in rows] if len(column_names) == 1 else rows


def get_physical_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextmanager
def scanned_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Record the warehouse table name for each scan in the plans executed inside the ``with`` block."""
    tables = []
    dataframe_cls = type(spark.range(0))
    stdout_lock = Lock()

    def track_scans(action: Callable) -> Callable:
        def wrapper(df: DataFrame):
            # Jobs run actions in multiple threads, which share stdout.
            with stdout_lock:
                tables.extend(
                    re.findall(r"Location: .*?/(\w+)/v\d{8}-", get_physical_plan(df))
                )
            return action(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(dataframe_cls, "collect", track_scans(dataframe_cls.collect))
        patch.setattr(
            dataframe_cls, "checkpoint", track_scans(dataframe_cls.checkpoint)
        )
        patch.setattr(
            dataframe_cls, "write", property(track_scans(dataframe_cls.write.fget))
        )
        yield tables


def _nulls_first_key(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: Path) -> None:
    """Assert that the result's schema and rows match those of ``sql`` run in DuckDB on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in data_dir.glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        expected_table = pa.table(connection.sql(sql))
    expected_schema = from_arrow_schema(
        expected_table.schema, prefer_timestamp_ntz=True
    )
    assert result_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in expected_schema
    ]

    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in table.to_pylist()), key=_nulls_first_key)
        for table in (result_df.toArrow(), expected_table)
    )
    assert len(actual_rows) == len(expected_rows)
    for actual, expected in zip(actual_rows, expected_rows):
        if actual != expected:
            assert actual == tuple(map(_approx_if_float, expected))


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, nan_ok=True)
        if isinstance(value, float)
        else value
    )
