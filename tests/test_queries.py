"""Tests that compare each built-in query with its reference SQL on sample, edge-case and empty tables."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from cindergrid.queries import all_queries
from tests.builders import write_tables
from tests.compare import assert_same_rows, run_sql

QUERIES = all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def results(spark, request):
    """Submit the selected tests' queries to a thread pool, since running them serially leaves most cores idle."""

    def run_query(name: str, data_dir: str) -> pa.Table:
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(request, results, name, tables):
    expected = run_sql(STATEMENTS[name], request.getfixturevalue(tables))
    result = results.pop((name, tables)).result()
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
    assert expected.num_rows > 0 or tables == "empty_dir"
