"""Shared feature preparation for all models: the five weather columns, with nulls imputed as 0."""

import datetime as dt
import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cindergrid.columns import WEATHER_COLUMNS
from cindergrid.functions.grid import explode_range, floor_to_multiple
from cindergrid.functions.reuse import built_once

LABEL = "total_frp"
SEED = 42
# Train/test cutoff: models train on earlier dates and are tested from this date onward.
FIRST_TEST_DAY = dt.date(2023, 1, 1)
# Bin widths in each feature's native units. Values in the same bin represent similar weather.
BIN_WIDTHS = {
    "temp_max": 2,
    "humidity": 5,
    "wind_max": 4,
    "temp_min": 4,
    "precipitation": 2,
}

_DEFAULT_TASKS = 8
_MIN_ROWS_PER_TASK = 2_000
_MAX_ROWS_PER_TASK = 500_000
_DUPLICATES_PER_SALT = 5_000


@built_once
def feature_values() -> list[Column]:
    """Return the feature columns under their original names, with nulls replaced by 0."""
    return [F.coalesce(name, F.lit(0.0)).alias(name) for name in WEATHER_COLUMNS]


@built_once
def feature_bands() -> dict[str, Column]:
    """Map each feature name to an expression for the lower bound of its bin."""
    return {
        name: floor_to_multiple(F.coalesce(name, F.lit(0.0)), width)
        for name, width in BIN_WIDTHS.items()
    }


@built_once
def feature_vector() -> Column:
    """Assemble the features into a Spark ML vector."""
    return array_to_vector(F.array(*feature_values()))


def standardise_features(complete_rows: DataFrame) -> list[Column]:
    """Return z-scores for the weather columns, fitted on rows with no missing weather. Constant columns become 0."""
    moments = [
        F.struct(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
        for name in WEATHER_COLUMNS
    ]
    return [
        ((F.col(name) - mean) / stddev if stddev else F.lit(0.0)).alias(name)
        for name, (mean, stddev) in zip(
            WEATHER_COLUMNS, complete_rows.agg(*moments).first(), strict=True
        )
    ]


def vector_with_replaced_feature(
    values: Column, index: Column, replacement: Column
) -> Column:
    """Convert an array of ``feature_values`` to a vector, substituting ``replacement`` at ``index``."""
    indices = range(len(WEATHER_COLUMNS))
    return array_to_vector(
        F.array(
            *[F.when(index == i, replacement).otherwise(values[i]) for i in indices]
        )
    )


def filter_labelled(joined: DataFrame) -> DataFrame:
    """Keep rows with a non-null label (fire radiative power)."""
    return joined.filter(F.col(LABEL).isNotNull())


def split_by_day(df: DataFrame, first_test_day: dt.date) -> tuple[DataFrame, DataFrame]:
    """Split into training rows before ``first_test_day`` and test rows on or after it."""
    is_test = F.col("date") >= first_test_day
    return df.filter(~is_test), df.filter(is_test)


@contextmanager
def training_set(
    examples: DataFrame, row_count: int, features: Column | None = None
) -> Iterator[DataFrame]:
    """Yield ``examples`` evenly partitioned and cached, with a ``features`` vector (the weather columns by default).

    Spark ML samples by row position within a partition. Partitioning and sorting on row values alone makes
    sampling deterministic across clusters, input orderings and executor failures. Sorting by weather bin also
    improves cache locality, since consecutive rows with similar weather follow the same paths through a
    tree.
    """
    num_partitions = max(
        min(_DEFAULT_TASKS, row_count // _MIN_ROWS_PER_TASK),
        math.ceil(row_count / _MAX_ROWS_PER_TASK),
        1,
    )
    sort_keys = [*feature_bands().values(), *examples.columns]
    partitioned = (
        examples.repartition(1).sortWithinPartitions(sort_keys)
        if num_partitions == 1
        else _repartition_with_salt(examples, num_partitions, sort_keys)
    )
    prepared = partitioned.withColumn(
        "features", feature_vector() if features is None else features
    )
    prepared = prepared.drop(*WEATHER_COLUMNS).persist()
    try:
        yield prepared
    finally:
        prepared.unpersist()


def _repartition_with_salt(
    examples: DataFrame, num_partitions: int, sort_keys: list[Column | str]
) -> DataFrame:
    """Repartition and sort, salting duplicates in batches so that heavily repeated rows don't cause skew."""
    first_copy = F.col("first_copy")
    copy_count = F.col("count")
    return (
        examples.groupBy(examples.columns)
        .count()
        .withColumn(
            "first_copy",
            F.explode(F.sequence(F.lit(1), copy_count, F.lit(_DUPLICATES_PER_SALT))),
        )
        .repartition(num_partitions, *examples.columns, first_copy)
        .sortWithinPartitions(*sort_keys, first_copy)
        .withColumn(
            "copy",
            explode_range(
                first_copy, F.least(first_copy + (_DUPLICATES_PER_SALT - 1), copy_count)
            ),
        )
        .select(examples.columns)
    )
