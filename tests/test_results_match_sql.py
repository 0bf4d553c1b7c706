"""Tests that each query with a reference SQL statement returns the same columns, types and rows as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from venuelake.catalogue import QUERIES
from venuelake.plans.dashboard import sql as dashboard
from venuelake.plans.history import sql as history
from venuelake.plans.lake import sql as lake
from venuelake.plans.quality import sql as quality
from venuelake.streaming import sql as streaming

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for name in QUERIES
    for module in (lake, quality, dashboard, history, streaming)
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Run the selected cases in a thread pool, since a single query on inputs this small leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(8)

    def submit_query(name: str, tables: str):
        data_dir = request.getfixturevalue(f"{tables}_dir")
        return pool.submit(lambda: QUERIES[name](spark, data_dir).toArrow()), data_dir

    yield {(case["name"], case["tables"]): submit_query(**case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_sql(results, name, tables):
    future, data_dir = results[name, tables]
    assert_matches_sql(future.result(), SQL_STATEMENTS[name], data_dir)
