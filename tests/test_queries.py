"""Compare each named query with its reference SQL, where it has one, on typical, edge-case and empty tables."""

import importlib
import importlib.util
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from dockpulse.plans.catalog import QUERIES
from tests.comparison import assert_matches_sql, to_arrow


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Yield a future for each selected test case. Queries run concurrently because each leaves most cores idle."""

    def run_query(name: str, data_dir: str):
        return to_arrow(QUERIES[name](spark, data_dir))

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
def test_query_matches_reference_sql(request, results, name, tables):
    assert_matches_sql(
        results[name, tables].result(),
        get_reference_sql(name),
        request.getfixturevalue(tables),
    )


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
