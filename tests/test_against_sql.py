"""Tests that every query with reference SQL returns exactly the same result as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kitchenclock.plans.catalog import get_named_queries, get_sql_files
from tests.comparing import NO_COALESCE_CONF, assert_matches_sql, settings

QUERIES = get_named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in get_sql_files()]
TIMELINE_QUERIES = (
    "latest_responses",
    "schedule_history",
    "hours_change_log",
    "as_of_comparison",
    "mismatch_episodes",
    "change_propagation_lag",
    "flapping_listings",
    "opening_calendar",
    "published_hours_accuracy",
)


@pytest.fixture(scope="class", params=["sample", "awkward", "empty"])
def comparisons(spark, request):
    """Yield a future per selected comparison on one dataset. Small queries mostly wait, so they run concurrently."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    query_names = [
        params["name"]
        for params in selected_params
        if params["comparisons"] == request.param
    ]

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), name, data_dir)

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(compare, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


class TestEveryStatement:
    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_query_matches_reference_sql(self, comparisons, name):
        comparisons[name].result()


@pytest.mark.parametrize("name", TIMELINE_QUERIES)
def test_timeline_query_matches_reference_sql_with_small_partitions(
    spark, awkward_dir, name
):
    with settings(spark, {**NO_COALESCE_CONF, "spark.sql.shuffle.partitions": "24"}):
        assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
