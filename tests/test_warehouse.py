"""Tests for warehouse transactions, time partitioning and table maintenance."""

from pathlib import Path

import pytest

from cartflow.jobs import bookkeeping, tables
from cartflow.jobs.merge import merge_into_main
from cartflow.operators.assertions import DataError
from cartflow.operators.lookup import Lookup
from cartflow.schemas import MAIN, RECORD_SCHEMA, RUN_LOG, STANDARD_TABLES, Table
from cartflow.sources.tables import read_table
from cartflow.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.support import (
    parse_timestamp,
    cart,
    frame,
    make_staged_df,
    values,
    write_table,
)

NOTES = Table("notes", {"id": "int", "time": "timestamp_ntz"}, time="time")
TAGS = Table("tags", {"id": "int"})


def make_notes_df(spark, *rows):
    return frame(spark, NOTES.columns, rows)


def test_failed_transaction_rolls_back_all_tables(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.replace(NOTES, make_notes_df(spark, (1, "2025-01-01")))
    with pytest.raises(Exception, match="broken"), warehouse.transaction() as tx:
        tx.replace(NOTES, make_notes_df(spark, (2, "2025-01-01")))
        tx.replace(TAGS, spark.sql("SELECT int(raise_error('broken')) AS id"))
    assert values(warehouse.read(NOTES), "id") == [1]
    assert list(warehouse.snapshot().tables()) == ["notes"]


def test_reads_use_snapshot_isolation(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.replace(TAGS, spark.range(1))
    snapshot_before = warehouse.snapshot()
    with warehouse.transaction() as tx:
        tx.replace(TAGS, spark.range(5, 6))
        assert values(warehouse.read(TAGS), "id") == [0]
    assert values(snapshot_before.read(TAGS), "id") == [0]
    assert values(read_table(spark, warehouse.root, "tags"), "id") == [5]


def test_later_commit_fails_on_concurrent_write(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as outer_tx:
        outer_tx.replace(TAGS, spark.range(1))
        with warehouse.transaction() as inner_tx:
            inner_tx.replace(TAGS, spark.range(5, 6))
    assert values(warehouse.read(TAGS), "id") == [5]


@pytest.mark.parametrize(
    ("period", "january"), [("month", "2025-01"), ("day", "2025-01-31")]
)
def test_replace_keys_does_not_rewrite_other_partitions(
    spark, tmp_path, period, january
):
    with Warehouse(spark, str(tmp_path), period).transaction() as tx:
        tx.replace(
            NOTES,
            make_notes_df(
                spark,
                (1, "2025-01-31"),
                (2, "2025-02-01"),
                (3, "2025-02-01"),
                (4, None),
            ),
        )
        (january_folder,) = tx.folders(NOTES)[january]
    with Warehouse(spark, str(tmp_path)).transaction() as tx:
        updates_df = make_notes_df(spark, (2, "2025-01-31"))
        tx.replace_keys(NOTES, Lookup.of_keys(updates_df, "id"), updates_df)
    assert tx.folders(NOTES)[january][0] == january_folder
    assert values(tx.read(NOTES, [january]), "id") == [1, 2]
    assert values(tx.read(NOTES), "id") == [1, 2, 3, 4]


def test_setup_creates_only_missing_tables(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.replace(MAIN, frame(spark, MAIN.columns, [cart(1), cart(2)]))
        assert len(tables.create_tables(tx)) == 6
    with warehouse.transaction() as tx:
        assert tables.create_tables(tx) == []
    assert warehouse.snapshot().version == 1
    assert values(tables.describe_tables(warehouse.snapshot())) == sorted(
        (table.name, name, ordinal, data_type, 2 if table == MAIN else 0)
        for table in STANDARD_TABLES
        for ordinal, (name, data_type) in enumerate(table.columns.items(), 1)
    )


@pytest.mark.parametrize("in_place", [False, True])
def test_main_table_import_rejects_duplicate_cart_ids(
    spark, warehouse, tmp_path, in_place
):
    source_path = write_table(
        spark, tmp_path, "main", MAIN.columns, [cart(1), cart(1, "2025-01-01")]
    )
    with pytest.raises(DataError), warehouse.transaction() as tx:
        tables.import_table(tx, MAIN, [source_path], in_place)


@pytest.mark.parametrize("in_place", [False, True])
def test_migration_is_idempotent_and_adds_only_missing_columns(
    spark, warehouse, tmp_path, in_place
):
    source_path = write_table(
        spark,
        tmp_path,
        "old",
        RECORD_SCHEMA | {"first_loaded_at": "timestamp_ntz"},
        [cart(1)],
    )
    with warehouse.transaction() as tx:
        tables.import_table(tx, MAIN, [source_path], in_place)
        with pytest.raises(ValueError, match="not stored as declared"):
            tx.append(MAIN, frame(spark, MAIN.columns, [cart(2)]))
        with pytest.raises(DataError, match="migrate it first"):
            merge_into_main(
                tx, make_staged_df(spark, cart(2)), parse_timestamp("2025-07-01")
            )
        assert tables.migrate_main(tx, parse_timestamp("2025-07-01")) == [
            "last_updated_at"
        ]
        assert tables.migrate_main(tx, parse_timestamp("2025-07-02")) == []
    assert values(warehouse.read(MAIN), "first_loaded_at", "last_updated_at") == [
        (parse_timestamp("2025-03-04"), parse_timestamp("2025-07-01"))
    ]


def test_compaction_preserves_rows_and_leaves_old_folders_unreferenced(
    spark, warehouse
):
    for note_id in range(3):
        with warehouse.transaction() as tx:
            tx.append(
                NOTES,
                make_notes_df(
                    spark, (note_id, "2025-01-01" if note_id else "2024-12-01")
                ),
            )
    with warehouse.transaction() as tx:
        assert tables.compact(tx, NOTES) == ["2025-01"]
        assert tables.find_unreferenced_folders(warehouse, keep_commits=1) == []
    assert values(warehouse.read(NOTES), "id") == [0, 1, 2]
    assert tables.find_unreferenced_folders(warehouse, keep_commits=2) == []
    unreferenced_folders = tables.find_unreferenced_folders(warehouse, keep_commits=1)
    assert [Path(folder).name[:9] for folder in unreferenced_folders] == [
        "v00000002",
        "v00000003",
    ]


def test_run_log_assigns_sequential_ids_and_auto_compacts(warehouse, monkeypatch):
    monkeypatch.setattr(bookkeeping, "MAX_LOG_FOLDERS", 2)
    with warehouse.transaction() as tx:
        for row_count in (10, 20, 2**40):
            bookkeeping.log_step(
                tx,
                parse_timestamp("2025-07-01"),
                "DONE",
                "A step ended.",
                staging_rows=row_count,
            )
    assert values(tx.read(RUN_LOG), "run_id", "staging_rows", "cleaned_rows") == [
        (1, 10, None),
        (2, 20, None),
        (3, 2**40, None),
    ]
    assert [len(folders) for folders in tx.folders(RUN_LOG).values()] == [1]
