"""Test that each query with an SQL definition returns the same columns and rows as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from playa.registry import get_all_queries
from playa.sources.landing import EmptyBronzeError
from playa.sql_definitions import list_definition_names, load_sql
from tests.support import assert_matches_sql, connect_duckdb

QUERIES = get_all_queries()

# Queries that must produce the same rows as another query.
DEFINITION_ALIASES = {
    "overlapping_silver_loads": "gold_weekly",
    "stream_gold_weekly": "gold_weekly",
    "stream_weather_upsert": "weather_silver_upsert",
}
QUERY_NAMES = sorted(
    QUERIES.keys() & list_definition_names() | DEFINITION_ALIASES.keys()
)


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases concurrently, since one small query cannot keep all cores busy."""

    @inheritable_thread_target(spark)
    def run_query(name, feeds_dir):
        result_df = QUERIES[name](spark, feeds_dir)
        return result_df.dtypes, result_df.toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_matches_definition
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            (case["name"], case["feeds"]): pool.submit(
                run_query, case["name"], request.getfixturevalue(case["feeds"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERY_NAMES)
@pytest.mark.parametrize("feeds", ["sample_dir", "awkward_dir", "empty_dir"])
def test_matches_definition(results, request, feeds, name):
    future = results[name, feeds]
    if (name, feeds) == ("drought_weekly_load", "empty_dir"):
        assert isinstance(future.exception(), EmptyBronzeError)
        return
    connection = connect_duckdb(request.getfixturevalue(feeds))
    assert_matches_sql(
        *future.result(), connection, load_sql(DEFINITION_ALIASES.get(name, name))
    )


@pytest.mark.parametrize(
    "name",
    sorted(
        QUERIES.keys() - {*QUERY_NAMES, "counties_monthly_load", "lakehouse_full_run"}
    ),
)
def test_queries_without_definition_return_no_rows_for_empty_feeds(
    spark, empty_dir, name
):
    """The two excluded queries require an archive in the landing zone and fail without one."""
    assert QUERIES[name](spark, empty_dir).isEmpty()


def test_unknown_definition_raises_key_error_with_name():
    with pytest.raises(KeyError, match="rainbows"):
        load_sql("rainbows")
