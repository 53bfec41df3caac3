"""Helpers shared by all operators for keying, updating and reading documents.

A document table has ``doc_id`` and ``text``, plus any other columns. Ids may be null or
duplicated, so operator results are joined back on a composite key of id and text hash.
"""

import functools
import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Return a non-null join key that is equal for rows with the same id and text."""
    return F.struct("doc_id", F.xxhash64("text")).cast(KEY_TYPE).alias("key")


def document_id() -> Column:
    """Return ``doc_id`` cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit("")).alias("text")


def dedup_order(*tiebreakers: str) -> Column:
    """Return a sort key of document key (null ids last), then ``tiebreakers``. Deduplication keeps each group's minimum."""
    return F.struct(F.isnull("key.doc_id").alias("has_no_id"), "key", *tiebreakers)


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Convert documents to (key, row). Nesting the columns in ``row`` avoids name collisions with an operator's columns."""
    return docs.select(document_key(), F.struct("*").alias("row"))


def with_row_fields(**fields: Column) -> Column:
    """Return the ``row`` struct with the given fields added or replaced."""
    return functools.reduce(
        lambda row, name: row.withField(name, fields[name]), fields, F.col("row")
    ).alias("row")


def tokenizer_file(name: str) -> Path:
    """Return the path of a vocabulary file in the directory set by the TOKENIZER_DIR environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def releasing_shuffles(operator: Callable) -> Callable:
    """Decorate an operator so that Spark deletes each step's shuffle files as soon as the step is checkpointed.

    Otherwise the files remain until garbage collection cleans them up, and a multi-step operator needs
    disk space for all of its shuffles at once. The operator's first argument must be a DataFrame.
    """

    @functools.wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs):
        conf = df.sparkSession.conf
        previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
        conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        try:
            return operator(df, *args, **kwargs)
        finally:
            conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)

    return wrapper
