"""Run every query on three datasets, comparing results with DuckDB where reference SQL exists.

The edge-case ("odd") dataset runs in a time zone with daylight saving, with broadcasting disabled
and a low hot key threshold, to exercise code paths that would otherwise require large data.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartflow.operators.assertions import DataError
from cartflow.operators.lookup import BROADCAST_SETTING
from cartflow.operators.skew import HOT_KEY_SETTING
from cartflow.queries.catalog import get_all_queries, get_reference_sql
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_matches_sql

LARGE_DATA_CONF = {
    "spark.sql.session.timeZone": "America/New_York",
    BROADCAST_SETTING: 0,
    HOT_KEY_SETTING: 10,
}

# These queries must fail if the product or user feed is empty.
FEED_DEPENDENT_QUERIES = {
    "enriched_carts",
    "hourly_batch_export",
    "carts_to_dashboard_run",
    "stream_enrich_carts",
}


def check(spark, name, data_dir, settings):
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    result_df = get_all_queries()[name](session, str(data_dir))
    if sql := get_reference_sql(name):
        assert_matches_sql(result_df, sql, data_dir)
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, tmp_path_factory):
    """Yield futures for the selected checks, run concurrently because each is mostly idle on small tables."""
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(spark, edge_case_dir)
    write_edge_case_tables(spark, empty_dir, scale=0)
    datasets = {
        "sample": (data_root / "sf0.01", {}),
        "odd": (edge_case_dir, LARGE_DATA_CONF),
        "empty": (empty_dir, {}),
    }
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    cases = [(params["name"], params["tables"]) for params in selected_params]
    yield {
        (name, tables): pool.submit(check, spark, name, *datasets[tables])
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", get_all_queries())
def test_query(outcomes, name, tables):
    if tables == "empty" and name in FEED_DEPENDENT_QUERIES:
        with pytest.raises(DataError, match="feed is empty"):
            outcomes[name, tables].result()
    else:
        outcomes[name, tables].result()
