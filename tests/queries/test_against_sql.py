"""Check each named query against its reference SQL, where one exists."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from signalbox.queries.catalog import named_queries
from tests.comparing import assert_matches_sql

QUERIES = named_queries()
SQL_STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def running_queries(spark, request):
    """Yield a future per selected case. Small jobs mostly wait, so the queries run concurrently."""

    def run_query(name, input_dir):
        return QUERIES[name](spark, input_dir).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    )
    cases = [
        (params["name"], request.getfixturevalue(params["any_dir"]))
        for params in selected_params
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(running_queries, any_dir, name):
    assert_matches_sql(
        running_queries[name, any_dir].result(), SQL_STATEMENTS[name], any_dir
    )
