"""Data quality checks that fail a job before it publishes invalid data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.operators.aggregate import union_by_name, summarize


class DataError(ValueError):
    """The data violates a constraint that the job depends on."""


def find_key_violations(rows: DataFrame, key: str, keep_all: bool = False) -> DataFrame:
    """Return the null or duplicate values of ``key`` with their row counts.

    With ``keep_all``, return every value and flag the violations in ``is_violation``.
    """
    counts = summarize(rows, key, row_count=m.rows())
    is_violation = F.col(key).isNull() | (F.col("row_count") > 1)
    return (
        counts.withColumn("is_violation", is_violation)
        if keep_all
        else counts.filter(is_violation)
    )


def require_key(rows: DataFrame, key: str) -> int:
    """Fail unless ``key`` is unique and never null, which Parquet cannot enforce, and return the number of rows."""
    total, example = summarize(
        find_key_violations(rows, key, keep_all=True),
        total=F.zeroifnull(F.sum("row_count")),
        example=F.min(F.when(F.col("is_violation"), F.struct(key, "row_count"))),
    ).first()
    if example:
        raise DataError(
            f"{key} must be unique and never null, but {example.row_count} rows have {example[key]}."
        )
    return total


def require_same_rows(expected: DataFrame, actual: DataFrame) -> None:
    """Fail unless both DataFrames have the same columns and the same rows, including duplicates.

    One signed count per distinct row compares both directions in a single shuffle.
    """
    if expected.dtypes != actual.dtypes:
        raise DataError(
            f"Expected the columns {expected.dtypes}, but found {actual.dtypes}."
        )
    signed = union_by_name(
        [expected.withColumn("_sign", F.lit(-1)), actual.withColumn("_sign", F.lit(1))]
    )
    count_diff = F.col("_surplus")
    missing, unexpected = (
        summarize(signed, *expected.columns, _surplus=F.sum("_sign"))
        .agg(
            F.sum(F.when(count_diff < 0, -count_diff)),
            F.sum(F.when(count_diff > 0, count_diff)),
        )
        .first()
    )
    if missing or unexpected:
        raise DataError(
            f"{missing or 0} rows are missing and {unexpected or 0} are unexpected."
        )
