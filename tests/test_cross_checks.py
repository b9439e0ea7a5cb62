"""Tests that each named query with reference SQL matches the result of that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from candlemill.catalog import QUERIES
from candlemill.cross_checks import has_statement
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]

# These queries raise an error on empty input.
QUERIES_REQUIRING_INPUT = {
    "ingest_vendor_frames",
    "load_landing_files",
    "load_resume_after_stop",
    "daily_refresh",
    "first_backfill",
    "build_recover_after_failure",
    "rerun_with_new_tickers",
}

CASES = [
    *((name, dataset) for dataset in ("odd", "sample") for name in QUERIES_WITH_SQL),
    *(
        (name, "empty")
        for name in QUERIES_WITH_SQL
        if name not in QUERIES_REQUIRING_INPUT
    ),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd, sample, empty):
    """Yield a future per selected case. Four run concurrently, as one underutilizes Spark."""
    data_paths = {"odd": odd, "sample": sample, "empty": empty}

    def compare(name, dataset):
        return assert_matches_sql(
            QUERIES[name](spark, data_paths[dataset]), name, data_paths[dataset]
        )

    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [test.callspec.params["case"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(compare, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    row_count = comparisons[case].result()
    assert row_count > 0 or "odd" not in case


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_returns_no_rows_on_empty_input(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []
