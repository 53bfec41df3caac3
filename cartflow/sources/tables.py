"""Parquet readers for batch tables in a data directory and for streaming file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartflow.schemas import INPUT_SCHEMAS
from cartflow.sources.warehouse import Warehouse, read_parquet

FILE_STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    # Otherwise Spark would skip files that are a week older than the newest one.
    "maxFileAge": "36500d",
    # Cap the micro-batch size so a backlog is processed over several batches.
    "maxBytesPerTrigger": str(64 * 1024**3),
}


def resolve_table_paths(
    spark: SparkSession, data_dir: str, table_name: str
) -> list[str]:
    """Return a table's paths in the warehouse at ``data_dir``, falling back to ``<data_dir>/<table_name>.parquet``."""
    snapshot = Warehouse(spark, data_dir).snapshot()
    table = snapshot.tables().get(table_name)
    return snapshot.paths(table) if table else [f"{snapshot.root}/{table_name}.parquet"]


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from ``data_dir``. Input tables use their declared schema to avoid a schema inference job."""
    paths = resolve_table_paths(spark, data_dir, table_name)
    return (
        read_parquet(spark, paths, INPUT_SCHEMAS[table_name])
        if table_name in INPUT_SCHEMAS
        else spark.read.parquet(*paths)
    )


def read_parquet_stream(
    spark: SparkSession, source_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files that arrive in ``source_dir`` or any of its subdirectories."""
    return (
        spark.readStream.schema(schema)
        .options(**FILE_STREAM_OPTIONS)
        .parquet(source_dir)
    )
