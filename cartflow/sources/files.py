"""List, read, write and move files by path on the executors.

Spark's writers generate their own file names. Its readers skip empty files and folders that
start with a dot or an underscore, and fail on names containing a colon. These operations therefore
use Arrow file systems inside tasks. Each is idempotent, so task retries are safe. Paths in the
DataFrames are relative to a root folder and use '/' as the separator.
"""

import os
import posixpath
import sys
import uuid
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from itertools import batched, count
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartflow.operators.skew import get_shuffle_partitions
from cartflow.session import ARROW_BATCH_BYTES, limit_arrow_batches
from cartflow.sources.paths import HadoopPath

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LISTING_SCHEMA = "file_path string, size bigint, modified_at timestamp_ntz"
LISTING_BATCH_ROWS = 10_000
EPOCH = datetime(1970, 1, 1)

RecordBatches = Iterable[pa.RecordBatch]


class _RootFolder(NamedTuple):
    """A serializable handle to a root folder, for use in tasks. ``base`` ends with a slash."""

    system: FileSystem
    base: str

    def holds(self, file_path: str) -> bool:
        return (
            self.system.get_file_info(self.base + file_path).type != FileType.NotFound
        )

    def make_parent(self, file_path: str) -> str:
        if posixpath.isabs(file_path) or ".." in file_path.split("/"):
            raise ValueError(f"The path {file_path!r} leads out of its folder.")
        parent = posixpath.dirname(self.base + file_path)
        self.system.create_dir(parent)
        return parent


def list_files(
    spark: SparkSession, root: str, subfolders: DataFrame | None = None
) -> DataFrame:
    """List all files under ``root`` as (file_path, size, modified_at in UTC), including empty and hidden ones.

    If given, ``subfolders`` (a single column of distinct names) limits the search. Otherwise the
    listing is repartitioned after each of the first two folder levels, such as year and month, so
    that no single task has to list an entire top-level folder.
    """
    folder = _open_folder(spark, root)
    num_partitions = spark.sparkContext.defaultParallelism

    def to_listing_row(entry: FileInfo) -> dict:
        modified_at = (
            EPOCH + timedelta(microseconds=entry.mtime_ns // 1000)
            if entry.is_file
            else None
        )
        return {
            "file_path": entry.path.removeprefix(folder.base),
            "size": entry.size,
            "modified_at": modified_at,
        }

    def expand_folders(
        batches: RecordBatches, recursive: bool = False
    ) -> RecordBatches:
        for batch in batches:
            yield batch.filter(batch["size"].is_valid())
            for path in batch["file_path"].filter(batch["size"].is_null()).to_pylist():
                selector = FileSelector(
                    folder.base + path, allow_not_found=True, recursive=recursive
                )
                for entries in batched(
                    folder.system.get_file_info(selector), LISTING_BATCH_ROWS
                ):
                    yield pa.RecordBatch.from_pylist(
                        [to_listing_row(entry) for entry in entries], batch.schema
                    )

    start_paths = (spark.sql("SELECT ''") if subfolders is None else subfolders).toDF(
        "file_path"
    )
    listing = start_paths.selectExpr(
        "file_path", "NULL::bigint AS size", "NULL::timestamp_ntz AS modified_at"
    )
    for _ in range(2 if subfolders is None else 0):
        listing = listing.mapInArrow(expand_folders, LISTING_SCHEMA).repartition(
            num_partitions, "file_path"
        )
    return listing.mapInArrow(
        lambda batches: expand_folders(batches, recursive=True), LISTING_SCHEMA
    ).filter("size IS NOT NULL")


def read_files(files: DataFrame, root: str) -> DataFrame:
    """Replace each row's ``sources`` array of paths with ``body``, the text of the first file that exists."""
    folder = _open_folder(files.sparkSession, root)

    def read_first_existing(sources: list[str]) -> bytes:
        try:
            with folder.system.open_input_stream(
                folder.base + sources[0], compression=None
            ) as stream:
                return stream.readall()
        except FileNotFoundError:
            if len(sources) == 1:
                raise
            return read_first_existing(sources[1:])

    def add_bodies(batches: RecordBatches) -> RecordBatches:
        for batch in batches:
            bodies, buffered_bytes = [], 0
            for rows_read, sources in enumerate(batch["sources"].to_pylist(), 1):
                bodies.append(read_first_existing(sources))
                buffered_bytes += len(bodies[-1])
                if buffered_bytes >= ARROW_BATCH_BYTES or rows_read == len(batch):
                    batch_slice = batch.drop_columns("sources").slice(
                        rows_read - len(bodies), len(bodies)
                    )
                    yield batch_slice.append_column(
                        "body", pa.array(bodies, pa.binary())
                    )
                    bodies, buffered_bytes = [], 0

    # Paths are tiny compared with the file contents, so partition by row count rather than by size.
    repartitioned_df = files.repartition(get_shuffle_partitions(files), "sources")
    binary_df = repartitioned_df.mapInArrow(
        add_bodies, f"{files.drop('sources').schema.toDDL()}, body binary"
    )
    return binary_df.withColumn("body", F.col("body").cast("string"))


def write_files(files: DataFrame, root: str, keep_times: bool = False) -> None:
    """Write each row's ``body`` to its ``file_path``. Each file is written atomically.

    With ``keep_times``, the mtime is set to ``modified_at`` (UTC), which requires a locally mounted file system.
    """
    HadoopPath(files.sparkSession, root).make_folder()
    folder = _open_folder(files.sparkSession, root)
    if keep_times and not isinstance(folder.system, LocalFileSystem):
        raise ValueError(f"Files in {root} cannot be given a modification time.")

    def write(file_path: str, body: bytes, modified_at: datetime | None = None) -> None:
        temp_path = posixpath.join(
            folder.make_parent(file_path), f".{uuid.uuid4().hex}.tmp"
        )
        with folder.system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(body)
        if modified_at:
            mtime_ns = (modified_at - EPOCH) // timedelta(microseconds=1) * 1000
            os.utime(temp_path, ns=(mtime_ns, mtime_ns))
        folder.system.move(temp_path, folder.base + file_path)

    limit_arrow_batches(files.sparkSession)
    # Pass bytes, since a Python str containing even one emoji takes four bytes per character.
    encoded_body = F.col("body").cast("binary").alias("body")
    _for_each_row(
        files.select(
            "file_path", encoded_body, *(["modified_at"] if keep_times else [])
        ),
        write,
    )


def move_files(files: DataFrame, source_root: str, target_root: str) -> None:
    """Move each ``file_path`` to the same relative path under ``target_root``, on the same file system.

    Existing files are never overwritten: name collisions are resolved with a numeric suffix.
    """
    HadoopPath(files.sparkSession, target_root).make_folder()
    source, target = (
        _open_folder(files.sparkSession, root) for root in (source_root, target_root)
    )

    def move(file_path: str) -> None:
        if source.holds(file_path):
            target.make_parent(file_path)
            candidate_paths = (
                f"{file_path}.{suffix}" if suffix else file_path for suffix in count()
            )
            target_path = next(
                path for path in candidate_paths if not target.holds(path)
            )
            source.system.move(source.base + file_path, target.base + target_path)

    _for_each_row(
        files.select("file_path").repartition(
            get_shuffle_partitions(files), "file_path"
        ),
        move,
    )


def promote_drafts(files: DataFrame, root: str) -> None:
    """Rename each pending file (``draft``) to its final ``file_path``, skipping those already promoted."""
    folder = _open_folder(files.sparkSession, root)

    def promote(draft: str, file_path: str) -> None:
        if folder.holds(draft):
            folder.system.move(folder.base + draft, folder.base + file_path)

    _for_each_row(
        files.select("draft", "file_path").repartition(
            get_shuffle_partitions(files), "file_path"
        ),
        promote,
    )


def _open_folder(spark: SparkSession, root: str) -> _RootFolder:
    path = HadoopPath(spark, root)
    scheme, _, location = str(path).partition(":")
    if scheme == "file":
        return _RootFolder(LocalFileSystem(), f"{path.without_scheme()}/")
    file_system, base = FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
    )
    return _RootFolder(file_system, f"{base.rstrip('/')}/")


def _for_each_row(df: DataFrame, action: Callable[..., None]) -> None:
    def apply_action(batches: RecordBatches) -> RecordBatches:
        for batch in batches:
            for row in batch.to_pylist():
                action(**row)
        yield from ()

    df.mapInArrow(apply_action, "done boolean").write.format("noop").mode(
        "append"
    ).save()
