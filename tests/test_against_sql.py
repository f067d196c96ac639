"""Compare every query that has a SQL equivalent against DuckDB, using the supplied tables plus edge-case rows."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from careledger.queries import sql
from careledger.queries.listing import all_queries
from tests.comparing import assert_same_table, run_reference_query


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(
                lambda n=name: all_queries()[n](spark, data_dir).toArrow()
            )
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(results, data_dir, name):
    expected = run_reference_query(data_dir, name)
    assert expected.num_rows > 0
    assert_same_table(results[name].result(), expected)
