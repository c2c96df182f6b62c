"""Check that every query with an exact result matches its DuckDB reference SQL and has a scalable plan."""

from contextlib import nullcontext
from importlib import import_module
from importlib.util import find_spec

import pytest

from shelfrank.catalog import discover_queries
from shelfrank.session import JobPool
from tests.comparison import assert_matches_sql
from tests.helpers import force_skew_handling

QUERIES = discover_queries()


def get_expected_sql(name: str) -> str | None:
    module = QUERIES[name].__module__.replace(".queries", ".expected_sql")
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module", params=["small_shop", "odd_shop", "empty_shop"])
def comparisons(spark, request):
    """Return a future per selected query. Comparisons run concurrently, as each mostly waits on tiny Spark jobs."""
    data_dir = request.getfixturevalue(request.param)
    cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    selected_queries = [
        case["name"] for case in cases if case["comparisons"] == request.param
    ]

    def check_query(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_expected_sql(name), data_dir
        )

    with (
        force_skew_handling() if request.param == "odd_shop" else nullcontext()
    ), JobPool(spark, 6) as pool:
        return {name: pool.submit(check_query, name) for name in selected_queries}


@pytest.mark.parametrize("name", [name for name in QUERIES if get_expected_sql(name)])
def test_query_matches_expected_sql(comparisons, name):
    comparisons[name].result()
