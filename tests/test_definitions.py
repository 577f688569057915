"""Check that every query with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from threading import Lock

import pytest

from filmlake.definitions import build_definition_sql, statements
from filmlake.registry import discover_queries
from tests.support import assert_same, run_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if name in statements()
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future for each selected test case. Queries run concurrently because tiny Spark jobs are mostly idle."""
    locks = {name: Lock() for name in QUERIES}

    def run_query(name: str, data_dir: str):
        with locks[name]:
            return QUERIES[name](spark.newSession(), data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["dataset"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["dataset"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_sql_definition(results, request, name, dataset):
    assert_same(
        results[name, dataset].result(),
        run_sql(build_definition_sql(name), request.getfixturevalue(dataset)),
    )
