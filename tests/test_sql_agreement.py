"""Test that every job with a reference SQL query returns the same rows as that query does in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from frostline.catalog import JOBS
from tests.support import assert_same_rows, run_sql


def statement_of(name: str) -> str | None:
    module_name = f"{JOBS[name].__module__}_sql"
    return (
        getattr(import_module(module_name), name.upper(), None)
        if find_spec(module_name)
        else None
    )


@pytest.fixture(scope="module")
def comparisons(
    request, spark, sample_dir, awkward_dir, empty_dir
) -> Iterator[dict[str, Future]]:
    """Yield comparison futures keyed by selected test ID. These small jobs mostly wait, so they run concurrently."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}

    def compare(name: str, data: str) -> None:
        assert_same_rows(
            JOBS[name](spark, data_dirs[data]),
            run_sql(statement_of(name), data_dirs[data]),
        )

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        test.nodeid: pool.submit(compare, **test.callspec.params)
        for test in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", list(filter(statement_of, JOBS)))
def test_job_matches_reference_sql(request, comparisons, name, data):
    comparisons[request.node.nodeid].result()
