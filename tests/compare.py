"""Order-insensitive row comparison, with a tolerance for floating-point differences caused by summation order."""

import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cindergrid.sources.tables import TABLE_SCHEMAS


def run_sql(statement: str, data_dir, *extra_tables: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in [*TABLE_SCHEMAS, *extra_tables]:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*[column.to_pylist() for column in table.columns], strict=True))


def assert_same_rows(
    actual: DataFrame | pa.Table | list, expected: DataFrame | pa.Table | list
) -> None:
    actual, expected = (
        sorted(data if isinstance(data, list) else collect_rows(data), key=_sort_key)
        for data in (actual, expected)
    )
    for got, wanted in zip(actual, expected, strict=False):
        assert _is_close(got, wanted), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def _sort_key(value):
    if isinstance(value, list | tuple):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, float(f"{value:.9g}")
    return (0, 0) if value is None else (1, value)


def _is_close(got, wanted) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=2e-9)
    return type(got) is type(wanted) and got == wanted
