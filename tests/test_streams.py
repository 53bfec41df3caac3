"""Tests for streaming jobs: batch replays, restarts and late-arriving records."""

import os
import random
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from cartflow.schemas import (
    DELIVERED_RECORD_SCHEMA,
    MAIN,
    STATUS_MERGED,
    RUN_LOG,
    to_ddl,
)
from cartflow.sources import warehouse as stored
from cartflow.sources.tables import read_parquet_stream
from cartflow.streaming import events, loading, reminders, runner, visits
from tests.support import parse_timestamp, cart, land, make_staged_df, values


def process_batch(warehouse, step, *carts):
    with warehouse.transaction() as tx:
        step(tx, make_staged_df(warehouse.spark, *carts))


@pytest.mark.parametrize("after_commit", [False, True])
def test_batch_replay_after_crash_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch, after_commit
):
    input_dir = str(tmp_path / "inbox")
    original_run_once = runner.run_once

    def write_and_consume(cart_id):
        make_staged_df(spark, cart(cart_id)).write.mode("append").parquet(input_dir)
        runner.consume_stream(
            read_parquet_stream(spark, input_dir, to_ddl(DELIVERED_RECORD_SCHEMA)),
            warehouse,
            "merge",
            loading.merge_arrivals,
        )

    def simulate_crash(*args):
        if after_commit:
            original_run_once(*args)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(runner, "run_once", simulate_crash)
        write_and_consume(1)
    write_and_consume(2)
    assert values(warehouse.read(MAIN), "cart_id") == [1, 2]
    log_rows = values(
        warehouse.read(RUN_LOG), "status", "staging_rows", "main_rows_after"
    )
    assert log_rows == [(STATUS_MERGED, 1, 1), (STATUS_MERGED, 1, 2)]


def test_files_are_ingested_exactly_once_regardless_of_age(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"

    def consume():
        runner.consume_batch_files(
            str(landing_dir), warehouse, "ingest", loading.ingest_files
        )

    land(landing_dir, "enriched_carts_2.json", [{"cart_id": 2}, {"cart_id": None}])
    consume()
    old_mtime = parse_timestamp("2020-01-01").timestamp()
    os.utime(
        land(landing_dir, "month=1/a b%20/enriched_carts_1.json", [{"cart_id": 1}]),
        (old_mtime, old_mtime),
    )
    land(landing_dir, "enriched_carts_3.json", "made-up text that is not JSON")
    consume()
    consume()
    assert values(
        warehouse.read(loading.INGESTED_RECORDS),
        "file_path",
        "record_position",
        "cart_id",
    ) == [
        ("enriched_carts_2.json", 1, 2),
        ("enriched_carts_2.json", 2, None),
        ("month=1/a b%20/enriched_carts_1.json", 1, 1),
    ]
    assert values(warehouse.read(loading.INGEST_REJECTS), "file_path") == [
        "enriched_carts_3.json"
    ]


def test_running_file_stream_discovers_new_files(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    paths_per_batch = []

    def record_batch(tx, files_df):
        paths_per_batch.append(values(files_df, "file_path"))
        if len(paths_per_batch) == 2:
            raise RuntimeError("made-up stop")
        land(landing_dir, "enriched_carts_2.json", [])

    land(landing_dir, "enriched_carts_1.json", [])
    with pytest.raises(StreamingQueryException, match="made-up stop"):
        runner.consume_batch_files(
            str(landing_dir), warehouse, "ingest", record_batch, every="1 second"
        )
    assert paths_per_batch == [["enriched_carts_1.json"], ["enriched_carts_2.json"]]


@pytest.mark.parametrize(
    ("step", "table"),
    [
        (visits.update_visits, visits.VISITS),
        (reminders.update_reminders, reminders.REMINDERS),
    ],
)
def test_late_event_does_not_read_or_rewrite_later_partitions(
    warehouse, monkeypatch, step, table
):
    process_batch(
        warehouse,
        step,
        *(
            cart(month, f"2025-0{month}-15 10:00", abandoned=True)
            for month in range(1, 7)
        ),
    )
    folders_before = warehouse.snapshot().folders(table)
    read_paths = []
    original_read_parquet = stored.read_parquet
    monkeypatch.setattr(
        stored,
        "read_parquet",
        lambda *args: read_paths.extend(args[1]) or original_read_parquet(*args),
    )
    process_batch(warehouse, step, cart(1, "2025-01-15 09:50", abandoned=True))
    folders_after = warehouse.snapshot().folders(table)
    assert [
        month
        for month in folders_after
        if folders_after[month] != folders_before[month]
    ] == ["2025-01"]
    assert {
        path[-7:]
        for path in read_paths
        if reminders.FIRST_ABANDONMENTS.name not in path
    } == {"2025-01"}
    assert warehouse.read(table).count() == 6


def test_late_event_extends_visit_spanning_multiple_months(warehouse):
    start = parse_timestamp("2025-01-31 12:00")
    process_batch(
        warehouse,
        visits.update_visits,
        *(cart(1, start + n * visits.SESSION_GAP) for n in range(2000)),
    )
    process_batch(warehouse, visits.update_visits, cart(2, start - visits.SESSION_GAP))
    assert values(warehouse.read(visits.VISITS), "visit_start", "carts") == [
        (start - visits.SESSION_GAP, 2)
    ]


def test_stream_compacts_partition_above_folder_limit(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_FOLDERS_PER_PERIOD", 2)
    input_dir = str(tmp_path / "inbox")
    for cart_id in range(3):
        make_staged_df(spark, cart(cart_id)).write.mode("append").parquet(input_dir)
        runner.consume_stream(
            read_parquet_stream(spark, input_dir, to_ddl(DELIVERED_RECORD_SCHEMA)),
            warehouse,
            "history",
            events.extend_history,
        )
    assert len(warehouse.snapshot().paths(events.EVENT_HISTORY)) == 1
    assert values(warehouse.read(events.EVENT_HISTORY), "cart_id") == [0, 1, 2]


def test_event_history_drops_duplicates_and_keeps_near_duplicates(warehouse):
    initial_events = [cart(1), cart(1, None), cart(1, user_name=None, user_gender="x")]
    later_event = cart(1, "2025-03-03 10:00:00.000001")
    near_duplicates = [
        cart(1, batch_id=None),
        cart(1, user_name="x", user_gender=None),
        later_event,
    ]
    process_batch(
        warehouse, events.extend_history, *initial_events, *initial_events, cart(None)
    )
    process_batch(
        warehouse,
        events.extend_history,
        *(
            row | {"staging_load_date": "2030-01-01"}
            for row in initial_events + near_duplicates
        ),
    )
    expected_df = make_staged_df(
        warehouse.spark, *initial_events, *near_duplicates
    ).drop("staging_load_date")
    assert values(warehouse.read(events.EVENT_HISTORY), *expected_df.columns) == values(
        expected_df
    )


def test_late_event_updates_aggregate_for_its_event_hour(warehouse):
    step = events.update_hourly_abandonment
    process_batch(
        warehouse, step, cart(1, "2025-01-01 10:59:59"), cart(2, "2025-03-01 11:00")
    )
    process_batch(
        warehouse,
        step,
        cart(1, "2025-01-01 10:59:59", batch_id=2),
        cart(3, "2025-01-01 10:00", abandoned=True),
    )
    assert values(warehouse.read(events.HOURLY_ABANDONMENT)) == [
        (parse_timestamp("2025-01-01 10:00"), "Desktop", 2, 1, 10, 10),
        (parse_timestamp("2025-03-01 11:00"), "Desktop", 1, 0, 10, 0),
    ]


def test_late_event_merges_visits_across_month_boundary(warehouse):
    start = parse_timestamp("2025-03-31 23:20")
    end = parse_timestamp("2025-04-01 00:20")
    process_batch(
        warehouse,
        visits.update_visits,
        cart(1, start, abandoned=True),
        cart(1, end, abandoned=True),
    )
    assert values(warehouse.read(visits.VISITS)) == [
        (1, start, start, 1, False),
        (1, end, end, 1, False),
    ]
    process_batch(
        warehouse, visits.update_visits, cart(2, "2025-03-31 23:50", abandoned=None)
    )
    assert values(warehouse.read(visits.VISITS)) == [(1, start, end, 2, True)]


def test_late_events_reschedule_reinstate_and_cancel_reminder(warehouse):
    def process_and_read_reminders(*carts):
        process_batch(warehouse, reminders.update_reminders, *carts)
        return values(warehouse.read(reminders.REMINDERS), "due_at", "value_at_stake")

    assert (
        process_and_read_reminders(
            cart(1, "2025-04-01 10:00", abandoned=True), cart(1, "2025-04-02 10:00")
        )
        == []
    )
    assert process_and_read_reminders(
        cart(1, "2025-03-30 08:00", abandoned=True, cart_value=7)
    ) == [(parse_timestamp("2025-03-31 08:00"), Decimal(7))]
    assert reminders.get_due_reminders(
        warehouse.snapshot(), parse_timestamp("2025-03-31 07:59")
    ).isEmpty()
    assert (
        reminders.get_due_reminders(
            warehouse.snapshot(), parse_timestamp("2025-03-31 08:00")
        ).count()
        == 1
    )
    assert process_and_read_reminders(cart(1, "2025-03-30 08:00", abandoned=None)) == []


def test_reminders_match_brute_force_for_out_of_order_events(warehouse):
    rng = random.Random(2)
    random_events = [
        (
            rng.randrange(40),
            parse_timestamp("2025-03-29") + timedelta(hours=rng.randrange(0, 120, 4)),
            rng.random() < 0.5,
        )
        for _ in range(240)
    ]
    for batch in (random_events[:100], random_events[80:170], random_events[170:]):
        process_batch(
            warehouse,
            reminders.update_reminders,
            *(cart(*event[:2], abandoned=event[2]) for event in batch),
        )
    first_abandoned_at = {
        cart_id: time
        for cart_id, time, abandoned in sorted(random_events, reverse=True)
        if abandoned
    }
    purchases = [
        (cart_id, time)
        for cart_id, time, abandoned in random_events
        if not abandoned and cart_id in first_abandoned_at
    ]
    cancelled_ids = {
        cart_id
        for cart_id, time in purchases
        if timedelta(0) <= time - first_abandoned_at[cart_id] <= timedelta(hours=24)
    }
    expected = sorted(
        reminder
        for reminder in first_abandoned_at.items()
        if reminder[0] not in cancelled_ids
    )
    assert (
        values(warehouse.read(reminders.REMINDERS), "cart_id", "abandoned_at")
        == expected
    )
