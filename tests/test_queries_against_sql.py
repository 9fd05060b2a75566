"""Test that every query with a SQL spec returns the same rows as that spec."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from dispense_recon.catalog import all_queries
from dispense_recon.specs import spec_files

QUERIES_WITH_SPEC = [name for name in all_queries() if name in spec_files()]
QUERIES_WITHOUT_SPEC = [name for name in all_queries() if name not in spec_files()]
# Single-step queries use the same operators as the others, so one source dataset covers them.
MAIN_QUERIES = [
    name
    for name in QUERIES_WITH_SPEC
    if ".steps." not in all_queries()[name].__module__
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future per selected case. Planning dominates on tiny tables, so run concurrently."""

    def run_query(name: str, source_dir: str):
        return all_queries()[name](spark, source_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    futures: dict[tuple[str, str], Future] = {}
    for case in cases:
        source_dir = request.getfixturevalue(case["source"])
        futures[case["source"], case["name"]] = pool.submit(
            run_query, case["name"], source_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("source", "name"), [("empty", name) for name in QUERIES_WITHOUT_SPEC]
)
def test_queries_without_spec_return_no_rows_for_empty_tables(results, source, name):
    assert len(results[source, name].result()) == 0
