"""Tests for staging, archiving and the hourly load, using synthetic corrupt files and failures injected between steps."""

import json

import pytest

from cartflow.jobs import hourly, ingest
from cartflow.operators.assertions import DataError
from cartflow.schemas import (
    CLEANED,
    MAIN,
    STATUS_MERGED,
    STATUS_REFRESHED,
    RUN_LOG,
    STAGING,
)
from cartflow.sources.warehouse import Warehouse
from cartflow.streaming import loading
from cartflow.streaming.runner import consume_batch_files
from tests.support import parse_timestamp, land, values

NOW = parse_timestamp("2025-07-01 00:00")
LATER = parse_timestamp("2025-07-01 01:00")
BAD_RECORD = {"cart_id": 4, "revenue": "free", "note": {"extra": 1}}


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    land(landing_dir, "enriched_carts_1.json", [{"cart_id": 1}, {"cart_id": 2}])
    land(landing_dir, "a/b/c/d/enriched_carts_1.json", [{"cart_id": 2}])
    land(landing_dir, "enriched_carts_2.json", [{"cart_id": 3}, BAD_RECORD])
    land(landing_dir, "enriched_carts_3.json", '[{"cart_id": 5}, {"cart')
    land(landing_dir, "a/b/c/enriched_carts_4.json", "")
    land(landing_dir, "data.json", [{"cart_id": 6}])
    return landing_dir


def copy(warehouse, landing, on_error):
    with warehouse.transaction() as tx:
        ingest.copy_to_staging(tx, str(landing), NOW, on_error)


def crash(*_):
    raise RuntimeError("made-up crash")


def test_invalid_files_are_skipped_and_recorded_as_rejected(warehouse, landing):
    for _ in range(2):
        copy(warehouse, landing, ingest.OnFault.SKIP_FILE)
    assert values(warehouse.read(STAGING), "cart_id", "staging_load_date") == [
        (1, NOW),
        (2, NOW),
        (2, NOW),
    ]
    assert values(warehouse.read(ingest.REJECTED_FILES)) == [
        ("a/b/c/enriched_carts_4.json", "malformed", None, None),
        ("enriched_carts_2.json", "bad_values", 2, 1),
        ("enriched_carts_3.json", "malformed", None, None),
    ]


def test_quarantine_preserves_raw_payload(warehouse, landing):
    copy(warehouse, landing, ingest.OnFault.QUARANTINE)
    assert values(warehouse.read(STAGING), "cart_id") == [1, 2, 2, 3]
    empty_file, bad_record, truncated_file = values(warehouse.read(ingest.QUARANTINE))
    assert empty_file[1:] == (0, "body", "malformed", "")
    assert (
        bad_record[1:4] == (2, "revenue", "bad_type")
        and json.loads(bad_record[4]) == BAD_RECORD
    )
    assert truncated_file[1:] == (
        0,
        "body",
        "malformed",
        (landing / "enriched_carts_3.json").read_text(),
    )


def test_invalid_file_aborts_run_in_fail_mode(warehouse, landing):
    copy(warehouse, landing / "a/b/c/d", ingest.OnFault.FAIL)
    with pytest.raises(DataError, match="3 batch files were rejected"):
        hourly.hourly_load(warehouse, str(landing), NOW, ingest.OnFault.FAIL)
    assert values(warehouse.read(STAGING), "cart_id") == [2]
    assert warehouse.read(MAIN).isEmpty() and warehouse.read(RUN_LOG).isEmpty()


def test_restarted_run_executes_and_logs_each_step_once(
    spark, warehouse, landing, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(hourly, "refresh_analytics", crash)
        hourly.hourly_load(warehouse, str(landing), NOW)
    assert warehouse.read(CLEANED).isEmpty()

    land(landing, "enriched_carts_5.json", [{"cart_id": 7}])
    for run_time in (NOW, NOW, LATER):
        hourly.hourly_load(Warehouse(spark, warehouse.root), str(landing), run_time)
    assert values(
        warehouse.read(RUN_LOG),
        "run_id",
        "run_time",
        "status",
        "staging_rows",
        "cleaned_rows",
    ) == [
        (1, NOW, STATUS_MERGED, 3, None),
        (2, NOW, STATUS_REFRESHED, None, 2),
        (3, LATER, STATUS_MERGED, 4, None),
        (4, LATER, STATUS_REFRESHED, None, 3),
    ]


def test_crash_between_load_and_archive_does_not_duplicate_records(
    warehouse, landing, tmp_path, monkeypatch
):
    directories = (str(landing), str(tmp_path / "archive"))
    original_bytes = (landing / "enriched_carts_1.json").read_bytes()
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="made-up crash"
    ):
        patch.setattr(ingest, "move_files", crash)
        ingest.load_and_archive(warehouse, *directories, NOW)
    ingest.load_and_archive(warehouse, *directories, LATER)

    assert (tmp_path / "archive/enriched_carts_1.json").read_bytes() == original_bytes
    assert values(ingest.build_file_inventory(warehouse, *directories)) == [
        ("a/b/c/d/enriched_carts_1.json", "archive", NOW, 1),
        ("a/b/c/enriched_carts_4.json", "landing", None, 0),
        ("data.json", "landing", None, 0),
        ("enriched_carts_1.json", "archive", NOW, 2),
        ("enriched_carts_2.json", "landing", None, 0),
        ("enriched_carts_3.json", "landing", None, 0),
    ]


def test_reused_file_name_with_new_content_is_loaded_and_archived_separately(
    warehouse, tmp_path
):
    for cart_id, run_time in ((1, NOW), (2, LATER)):
        land(tmp_path / "landing", "enriched_carts_1.json", [{"cart_id": cart_id}])
        ingest.load_and_archive(
            warehouse, str(tmp_path / "landing"), str(tmp_path / "archive"), run_time
        )
    assert values(warehouse.read(ingest.LOADED_RECORDS), "cart_id", "loaded_at") == [
        (1, NOW),
        (2, LATER),
    ]
    assert len(list((tmp_path / "archive").iterdir())) == 2


def test_rejects_archive_inside_landing_dir(warehouse, landing):
    with pytest.raises(ValueError, match="outside the landing folder"):
        ingest.load_and_archive(warehouse, f"{landing}/", f"file://{landing}/done", NOW)


def test_all_loaders_handle_hidden_dirs_colons_and_empty_files(warehouse, tmp_path):
    landing = tmp_path / "landing"
    archive = tmp_path / "archive"
    accepted_paths = [
        "_x/enriched_carts_1.json",
        ".x/enriched_carts_2.json",
        "at-10:00/enriched_carts_2025-04-01T10:00.json",
    ]
    for cart_id, path in enumerate(accepted_paths):
        land(landing, path, [{"cart_id": cart_id}])
    empty_file_path = (
        land(landing, "_x/enriched_carts_empty.json", "")
        .relative_to(landing)
        .as_posix()
    )

    with warehouse.transaction() as tx:
        ingest.copy_to_staging(tx, str(landing), NOW, ingest.OnFault.QUARANTINE)
    consume_batch_files(str(landing), warehouse, "load", loading.load_files)
    ingest.load_and_archive(warehouse, str(landing), str(archive), NOW)
    for table in (STAGING, loading.INGESTED_RECORDS, MAIN, ingest.LOADED_RECORDS):
        assert values(warehouse.read(table), "cart_id") == [0, 1, 2]
    for table in (ingest.REJECTED_FILES, ingest.QUARANTINE, loading.INGEST_REJECTS):
        assert values(warehouse.read(table), "file_path") == [empty_file_path]
    assert all(
        (archive / path).exists() and not (landing / path).exists()
        for path in accepted_paths
    )


def test_missing_landing_dir_raises_error(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        hourly.hourly_load(warehouse, str(tmp_path / "absent"), NOW)
