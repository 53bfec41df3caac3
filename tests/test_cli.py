"""Tests for the CLI commands, run in the order a scheduler would call them."""

import json
import re
from types import SimpleNamespace

import pytest

from cartflow import cli
from cartflow.schemas import (
    DELIVERED_RECORD_SCHEMA,
    MAIN,
    PRODUCT_FEED_SCHEMA,
    RAW_CART_SCHEMA,
    RECORD_SCHEMA,
    USER_FEED_SCHEMA,
)
from cartflow.session import CHECKPOINT_SETTING, get_shared_folder
from cartflow.sources.exports import read_export
from cartflow.sources.tables import read_table
from cartflow.streaming.loading import ENRICHED_CARTS
from tests.support import (
    parse_timestamp,
    cart,
    land,
    make_raw_cart,
    values,
    write_table,
)


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command with keyword arguments as options and returns its stdout."""

    def run_command(name, /, **options):
        flags = {
            f"--{option.replace('_', '-')}": value for option, value in options.items()
        }
        cli.main(
            [
                name,
                *(
                    flag if value is True else f"{flag}={value}"
                    for flag, value in flags.items()
                ),
            ]
        )
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def feeds(spark, tmp_path):
    return {
        "products": write_table(
            spark, tmp_path, "products", PRODUCT_FEED_SCHEMA, [(1, 1, 20, 50, "tops")]
        ),
        "users": write_table(
            spark, tmp_path, "users", USER_FEED_SCHEMA, [(1, 1, "Test", "Shopper")]
        ),
    }


@pytest.fixture
def carts(spark, tmp_path):
    (tmp_path / "carts").mkdir()
    rows = [
        make_raw_cart(2, (1, 3), total_products=1, abandoned=True),
        make_raw_cart(3, (1, 1), total_products=1),
    ]
    write_table(spark, tmp_path / "carts", "part", RAW_CART_SCHEMA, rows)
    return tmp_path / "carts"


def test_individual_commands_build_dashboard_from_legacy_table_and_raw_carts(
    spark, warehouse, run, feeds, carts, tmp_path
):
    options = {"warehouse": warehouse.root}
    landing = tmp_path / "landing"
    legacy_table_path = write_table(spark, tmp_path, "old", RECORD_SCHEMA, [cart(1)])
    assert "daily_summary" in run("setup", **options, period="day")
    run(
        "import-table",
        **options,
        table=MAIN.name,
        source=legacy_table_path,
        in_place=True,
    )
    assert "first_loaded_at" in run("migrate", **options)
    run("export-batches", carts=carts, **feeds, landing=landing)
    run("copy", **options, landing=landing, on_fault="fail")
    run("merge", **options, keep_newest=True)
    assert re.search(
        r"daily_summary *\|2 *\|3 *\|30.00",
        run("refresh", **options, only_changes=True),
    )
    assert re.search(
        r"daily_trend *\|2 *\|3", run("publish", **options, reports="daily_trend")
    )
    assert re.search(r"all *\|2025-03-03 *\|3 *\|1", run("unique-users", **options))
    assert "|20.00" in run(
        "sql", **options, statement="SELECT sum(daily_revenue) FROM daily_trend"
    )
    assert "|33.33" in run(
        "query",
        name="executive_summary",
        data_dir=warehouse.root,
        save_to=tmp_path / "result",
    )

    run("compact", **options)
    assert "/run_log/" in run("unused-folders", **options, keep_commits=1)
    run("expose", **options, database="default")
    assert values(spark.table("default.cleaned_carts"), "cart_id") == [1, 2, 3]


def test_multi_step_pipeline_commands(spark, warehouse, run, feeds, carts, tmp_path):
    options = {"warehouse": warehouse.root, "landing": tmp_path / "landing"}
    assert "|50.00" in run(
        "carts-to-dashboard", **options, carts=carts, **feeds, run_time="2025-07-01"
    )
    assert (
        run("hourly-load", **options, run_time="2025-07-02", last_step="merge").count(
            "_COMPLETED"
        )
        == 3
    )
    load_times = values(
        read_table(spark, warehouse.root, MAIN.name),
        "first_loaded_at",
        "last_updated_at",
    )
    assert (
        load_times
        == [(parse_timestamp("2025-07-01"), parse_timestamp("2025-07-02"))] * 2
    )
    run("load-and-archive", **options, archive=tmp_path / "archive")
    assert [file.name for file in tmp_path.glob("archive/2025-06-23/*")] == [
        "enriched_carts_20250623_100000.json"
    ]


def test_streaming_commands(spark, warehouse, run, feeds, carts, tmp_path):
    land(tmp_path / "landing", "enriched_carts_1.json", [{"cart_id": 1}])
    (tmp_path / "inbox").mkdir()
    write_table(
        spark,
        tmp_path / "inbox",
        "part",
        DELIVERED_RECORD_SCHEMA,
        [cart(2, abandoned=True)],
    )
    run("stream", warehouse=warehouse.root, job="load", source=tmp_path / "landing")
    for job in cli.RECORD_STREAM_HANDLERS:
        run("stream", warehouse=warehouse.root, job=job, source=tmp_path / "inbox")
    run("due-reminders", warehouse=warehouse.root, output=tmp_path / "due")
    assert values(spark.read.parquet(str(tmp_path / "due")), "cart_id") == [2]
    run("stream-enrich", warehouse=warehouse.root, source=carts, **feeds)
    assert values(warehouse.read(MAIN), "cart_id") == [1, 2]
    assert values(warehouse.read(ENRICHED_CARTS), "cart_value") == [10, 30]


def test_first_load_from_api_page_files(spark, run, tmp_path):
    pages = {
        "products": [{"id": 1, "price": 4}],
        "carts": [{"id": 1, "products": [{"id": 1, "quantity": 2}]}],
    }
    for endpoint, records in pages.items():
        land(tmp_path / "pages", f"{endpoint}.json", json.dumps({endpoint: records}))
    run(
        "first-load",
        pages=tmp_path / "pages",
        pages_format="json",
        output=tmp_path / "export",
    )
    assert values(
        read_export(spark, str(tmp_path / "export"), "revenue double, user_name string")
    ) == [(8, "Unknown")]


def test_lists_every_query_with_description(run):
    assert all(
        re.fullmatch(r"[a-z_]+: [A-Z].+\.", line)
        for line in run("queries").splitlines()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    configured_session = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_SETTING: "hdfs:/shared/"}
    )
    assert get_shared_folder(configured_session) == "hdfs:/shared"


def test_maintenance_commands(warehouse, run, feeds, tmp_path):
    options = {"warehouse": warehouse.root}
    landing = tmp_path / "landing"
    guest_cart = {
        "cart_id": 1,
        "user_id": 1,
        "cart_value": 5,
        "product_count": 1,
        "total_products": 1,
    }
    land(landing, "enriched_carts_1.json", [guest_cart])
    run("hourly-load", **options, landing=landing)
    run(
        "hourly-load",
        warehouse=tmp_path / "past",
        landing=landing,
        modified_before="2000-01-01",
    )
    assert "added" in run("compare-days", **options, past=tmp_path / "past")
    assert re.search(r"reported *\|1", run("trace", **options, landing=landing))
    assert "Repaired carts: 1" in run("repair-guests", **options, users=feeds["users"])
    assert run("compact-files", **options, history="run_log").count("/run_log/") == 3
