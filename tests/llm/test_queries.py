"""Test the built-in corpus queries against their reference SQL statements."""

import inspect

import duckdb
import pyarrow as pa
import pytest
from cindergrid.llm import queries
from cindergrid.llm.tables import CORPUS_SCHEMAS
from tests.compare import assert_same_rows

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(queries, f"{name.upper()}_SQL")]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(getattr(queries, f"{name.upper()}_SQL")))
    result = QUERIES[name](spark, sample_dir)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)
