"""Flatten nested weather documents and deduplicate them to one row per grid cell and day."""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cindergrid.columns import CELL_DAY_KEY, DAILY_ARRAY_FIELDS, WEATHER_COLUMNS
from cindergrid.frames import with_pushdown_barrier
from cindergrid.functions.grid import cell_index, with_grid_coordinates, with_cell
from cindergrid.functions.text import valid_day

# When a cell-day has several weather rows, keep the one that sorts highest by these columns.
PRECEDENCE = ["landed_at", "archive_id", "position"]
# A task needs about 100 MB to sort this many unnested days.
DAYS_PER_TASK = 500_000


def daily_value_arrays() -> list[Column]:
    """Return a document's five daily value arrays, aliased to the weather column names."""
    return [
        F.col(f"daily.{source}").alias(name)
        for name, source in DAILY_ARRAY_FIELDS.items()
    ]


def array_length(array: Column) -> Column:
    """Return the number of elements, treating a null array as empty."""
    return F.coalesce(F.array_size(array), F.lit(0)).cast("bigint")


def unnest_daily(archives: DataFrame) -> DataFrame:
    """Explode each document into one row per array position, with the document's cell and other columns.

    Short arrays are padded with nulls. A document with a null array produces no rows.
    """
    days = F.posexplode(
        F.arrays_zip(F.col("daily.time").alias("time"), *daily_value_arrays())
    )
    return (
        with_cell(archives)
        .select("*", days.alias("position", "day"))
        .select(
            "*",
            valid_day(F.col("day.time")).alias("date"),
            *[f"day.{name}" for name in WEATHER_COLUMNS],
        )
        .drop("daily", "day")
    )


def weather_rows(archives: DataFrame) -> DataFrame:
    """Return the unnested rows that have a cell and a valid date. Cell-days are not deduplicated."""
    geolocated = archives.filter(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )
    return with_pushdown_barrier(unnest_daily(geolocated), "date").filter(
        F.col("date").isNotNull()
    )


def weather_ranking_struct(*extra_cols: str) -> Column:
    """Pack a weather row into a struct whose maximum is the highest-precedence row."""
    return F.struct(*PRECEDENCE, *WEATHER_COLUMNS, *extra_cols)


def get_latest_weather(archives: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the latest weather row for each cell-day, with its document's ``archive_id`` and any ``extra_cols``.

    Partitions are sized by day count, so duplicates of a document can't overload a single task.
    """
    latest = _aggregate_by_cell_day(
        archives, F.max(weather_ranking_struct(*extra_cols)).alias("winner")
    )
    return latest.select(
        *CELL_DAY_KEY,
        *[f"winner.{name}" for name in ["archive_id", *WEATHER_COLUMNS, *extra_cols]],
    )


def resolve_conflicts(archives: DataFrame) -> DataFrame:
    """Return the latest weather per cell-day, with the number of candidate rows and whether their values conflict."""
    values = F.struct(*WEATHER_COLUMNS)
    resolved = _aggregate_by_cell_day(
        archives,
        F.max(weather_ranking_struct()).alias("winner"),
        F.count("*").alias("candidates"),
        (F.min(values) != F.max(values)).alias("conflicting"),
    )
    latest_cols = [f"winner.{name}" for name in ["archive_id", *WEATHER_COLUMNS]]
    return with_grid_coordinates(
        resolved.select(*CELL_DAY_KEY, *latest_cols, "candidates", "conflicting")
    )


def audit_archives(archives: DataFrame) -> DataFrame:
    """Report data quality per document: what a load would drop, pad or misread. Requires no shuffle."""
    time = F.col("daily.time")
    arrays = [time, *daily_value_arrays()]
    profiled = archives.withColumns(
        {
            "sizes": F.array(*[F.array_size(array) for array in arrays]),
            "longest": F.greatest(*[array_length(array) for array in arrays]),
            "valid_days": F.array_compact(F.transform(time, valid_day)),
        }
    )
    valid_days = F.col("valid_days")
    status = (
        F.when(F.col("error"), "refused")
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), "no_point")
        .when(F.exists("sizes", F.isnull), "null_array")
        .when(F.col("longest") == 0, "empty")
        .when(F.array_min("sizes") < F.col("longest"), "ragged")
        .otherwise("ok")
    )
    empty_array = F.array().cast("array<double>")
    days = F.arrays_zip(
        *[
            F.coalesce(f"daily.{source}", empty_array).alias(name)
            for name, source in DAILY_ARRAY_FIELDS.items()
        ]
    )
    return profiled.select(
        "archive_id",
        status.alias("status"),
        "longest",
        (array_length(time) - array_length(valid_days)).alias("invalid_days"),
        (array_length(valid_days) - array_length(F.array_distinct(valid_days))).alias(
            "repeated_days"
        ),
        sum(
            array_length(F.filter(array, F.isnull)) for array in daily_value_arrays()
        ).alias("null_values"),
        array_length(F.filter(days, _has_invalid_values)).alias("impossible_days"),
    )


def _aggregate_by_cell_day(archives: DataFrame, *aggregates: Column) -> DataFrame:
    results = [
        weather_rows(df).groupBy(CELL_DAY_KEY).agg(*aggregates)
        for df in _repartition_by_day_count(archives)
    ]
    return reduce(DataFrame.union, results)


def _repartition_by_day_count(archives: DataFrame) -> list[DataFrame]:
    """Split the documents into DataFrames with disjoint cells and about ``DAYS_PER_TASK`` days per partition.

    Deduplicating weather rows sorts the whole partition. Spark sizes partitions by compressed bytes, and
    unnested days are dozens of times larger. Documents are partitioned by cell so that the unnested rows need no
    shuffle. Documents of hot cells are spread by ``archive_id`` instead, and aggregated before and after a shuffle.
    """
    if archives.isStreaming:
        return [archives]
    cell_key = ["region", cell_index(F.col("latitude")), cell_index(F.col("longitude"))]
    counts = archives.groupBy(F.xxhash64(*cell_key).alias("cell")).agg(
        F.sum(F.array_size("daily.time")).alias("days")
    )
    hot_cell_entry = F.when(F.col("days") > DAYS_PER_TASK, F.struct("cell", "days"))
    total_days, hot_cells = counts.agg(
        F.sum("days"), F.map_from_entries(F.collect_list(hot_cell_entry))
    ).first()
    if (total_days or 0) <= DAYS_PER_TASK:
        return [archives]

    def get_num_partitions(day_count: int) -> int:
        return max(
            archives.sparkSession.sparkContext.defaultParallelism,
            math.ceil(day_count / DAYS_PER_TASK),
        )

    if not hot_cells:
        return [archives.repartition(get_num_partitions(total_days), *cell_key)]
    is_hot = F.xxhash64(*cell_key).isin(list(hot_cells))
    hot_cell_days = sum(hot_cells.values())
    return [
        archives.filter(~is_hot).repartition(
            get_num_partitions(total_days - hot_cell_days), *cell_key
        ),
        archives.filter(is_hot).repartition(
            get_num_partitions(hot_cell_days), "archive_id"
        ),
    ]


def _has_invalid_values(day: Column) -> Column:
    return (
        (day.temp_min > day.temp_max)
        | (day.precipitation < 0)
        | (day.wind_max < 0)
        | ~day.humidity.between(0, 100)
    )
