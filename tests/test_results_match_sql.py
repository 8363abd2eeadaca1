"""Compare every query that has an exact result with its reference SQL on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.stated_queries import UNCHECKED_COLUMNS, REFERENCE_QUERIES
from tests.support import assert_matches_sql, get_shared_data_dir
from trackloom.operators.skew import HOT_KEY_ROWS_SETTING
from trackloom.plans import catalog_run, publish

# Force small tables through the large-table code paths: no broadcasts, multiple partitions, salted keys.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    "spark.sql.session.timeZone": "America/New_York",
    HOT_KEY_ROWS_SETTING: "4",
}

# These jobs overwrite the same catalog table, so they must run serially.
PUBLISHERS = {
    publish.publish_genre_table,
    publish.serve_genre_preview,
    catalog_run.genre_catalog_end_to_end,
}


@pytest.fixture(scope="module", params=["realistic", "odd", "empty"])
def comparisons(request, spark):
    """Run the selected comparisons on one dataset. They run concurrently because each mostly waits on Spark."""
    session = spark.newSession()
    dataset = request.param
    data_dir = (
        get_shared_data_dir("sf0.01")
        if dataset == "realistic"
        else request.getfixturevalue(f"{dataset}_data")
    )
    for name, value in CLUSTER_LIKE_CONF.items() if dataset == "odd" else ():
        session.conf.set(name, value)

    def compare_with_sql(query) -> None:
        result_df = query(session, data_dir).drop(*UNCHECKED_COLUMNS.get(query, []))
        assert_matches_sql(result_df, data_dir, REFERENCE_QUERIES[query])

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == dataset
    ]
    with ThreadPoolExecutor(4) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        yield {
            query: (serial_pool if query in PUBLISHERS else parallel_pool).submit(
                compare_with_sql, query
            )
            for query in selected_queries
        }
        parallel_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", REFERENCE_QUERIES, ids=lambda query: query.__name__)
def test_result_matches_sql(comparisons, query):
    comparisons[query].result()
