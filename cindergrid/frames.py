"""Small helpers for building DataFrame plans."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_NAMES = 200_000
# A broadcast row holds a name and a few numbers, so this limit amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 250_000


def with_pushdown_barrier(df: DataFrame, *names: str) -> DataFrame:
    """Block predicate pushdown on these columns to avoid recomputing them. They move to the end of the schema.

    Spark pushes a filter below a projection by inlining the projection's expressions, which
    doubles the cost of parsing. Filters on a generator's output are never pushed down.
    """
    columns_sql = ", ".join(names)
    return df.selectExpr(
        f"* EXCEPT ({columns_sql})", f"inline(array(struct({columns_sql})))"
    )


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast.

    Spark estimates the output of a generator or Python function at about the size of its input, so it
    would treat exploded weather data or a folder listing as small regardless of actual size.
    """
    return df.hint("merge")


def is_broadcastable(df: DataFrame) -> bool:
    """Count the rows and return whether they are within the broadcast limit."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the DataFrame ``is_broadcastable``, and a shuffle join otherwise."""
    return F.broadcast(df) if is_broadcastable(df) else hint_shuffle_join(df)


def collect_bounded(df: DataFrame) -> list[Row]:
    """Collect a small DataFrame with one row per folder or model, such as per region or month.

    Raises ``ValueError`` above ``MAX_NAMES`` rows, which indicates that the DataFrame has the wrong grain.
    """
    rows = df.take(MAX_NAMES + 1)
    if len(rows) > MAX_NAMES:
        raise ValueError(
            f"there are more than {MAX_NAMES} rows of {', '.join(df.columns)}"
        )
    return rows


def collect_distinct_values(df: DataFrame, name: Column | str) -> list:
    """Return the sorted distinct non-null values of a folder or model key, subject to the ``collect_bounded`` limit."""
    return sorted(
        row[0]
        for row in collect_bounded(df.select(name).toDF("name").dropna().distinct())
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores. Use before operations that multiply its rows."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )
