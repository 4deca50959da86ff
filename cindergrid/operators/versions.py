"""SCD Type 2 history of the joined table, so that published results can be reproduced after late-arriving data."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cindergrid.columns import (
    CELL_KEY,
    CELL_DAY_KEY,
    FIRE_MEASURES,
    JOINED_COLUMNS,
    WEATHER_COLUMNS,
)
from cindergrid.frames import hint_shuffle_join
from cindergrid.functions.grid import cell_index, with_grid_coordinates, with_cell
from cindergrid.operators.detections import (
    fire_measures,
    summed_measures,
    filter_valid_detections,
)
from cindergrid.operators.ranking import Running, with_running
from cindergrid.operators.skew import build_hot_key_condition
from cindergrid.operators.weather import weather_ranking_struct, weather_rows
from cindergrid.workspace import checkpoint

# A single task handles this many weather documents easily, regardless of their share of the total.
DOCUMENT_SKEW_THRESHOLD = 200


def build_cell_day_versions(detections: DataFrame, archives: DataFrame) -> DataFrame:
    """Build each cell-day's history, with one row per ``version``, valid over ``[valid_from, valid_to)``.

    A version holds the detection totals and the latest weather landed so far, and requires both to exist.
    Weather with unchanged values creates no new version. The number of versions per cell-day is unbounded.
    """
    count, frp, weather = map(F.col, [*FIRE_MEASURES, "weather"])
    preceding_aggs = {
        "earlier_count": Running(F.sum, count),
        "earlier_frp": Running(F.sum, frp),
        "earlier_weather": Running(F.max, weather),
    }
    cumulative_columns = {
        "detection_count": F.coalesce(
            count + F.col("earlier_count"), count, "earlier_count"
        ),
        "total_frp": F.coalesce(frp + F.col("earlier_frp"), frp, "earlier_frp"),
        "weather": F.coalesce(weather, "earlier_weather"),
    }
    current, previous = (
        F.struct(f"{prefix}count", *[f"{column}.{name}" for name in WEATHER_COLUMNS])
        for prefix, column in [
            ("detection_", "weather"),
            ("earlier_", "earlier_weather"),
        ]
    )
    states = (
        with_running(
            _aggregate_arrivals(detections, archives),
            CELL_DAY_KEY,
            ["landed_at"],
            preceding_aggs,
        )
        .withColumns(cumulative_columns)
        .filter(
            count.isNotNull()
            & weather.isNotNull()
            & (F.isnull("earlier_weather") | (current != previous))
        )
        .select(
            *CELL_DAY_KEY, F.col("landed_at").alias("valid_from"), count, frp, "weather"
        )
    )
    version_aggs = {
        "older": Running(F.sum, F.lit(1)),
        "valid_to": Running(F.min, F.col("valid_from"), ahead=True),
    }
    versions = with_running(
        checkpoint(states), CELL_DAY_KEY, ["valid_from"], version_aggs
    ).select(
        *CELL_DAY_KEY,
        (F.coalesce("older", F.lit(0)) + 1).cast("int").alias("version"),
        *["valid_from", "valid_to", count, frp],
        *[f"weather.{name}" for name in WEATHER_COLUMNS],
    )
    return with_grid_coordinates(versions)


def as_of(versions: DataFrame, timestamp: dt.datetime) -> DataFrame:
    """Return a point-in-time snapshot of the joined table at ``timestamp``, a naive datetime in UTC."""
    as_of_ts = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
    is_valid = (F.col("valid_from") <= as_of_ts) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
    )
    return versions.filter(is_valid).select(JOINED_COLUMNS)


def _aggregate_arrivals(detections: DataFrame, archives: DataFrame) -> DataFrame:
    """Aggregate detection totals and the highest-precedence weather per fire cell-day and ``landed_at``."""
    fires = checkpoint(
        filter_valid_detections(detections)
        .groupBy(*CELL_DAY_KEY, "landed_at")
        .agg(*fire_measures())
    )
    fire_weather = _get_weather_for_cell_days(fires.select(CELL_DAY_KEY), archives)
    grouped = fires.unionByName(fire_weather, allowMissingColumns=True).groupBy(
        *CELL_DAY_KEY, "landed_at"
    )
    return checkpoint(
        grouped.agg(*summed_measures(), F.max("weather").alias("weather"))
    )


def _get_weather_for_cell_days(cell_days: DataFrame, archives: DataFrame) -> DataFrame:
    """Return the weather rows for the given cell-days.

    Documents are joined to their cell's list of dates before unnesting, so other dates are never shuffled as rows.
    The dataset's date range bounds that list. Documents of hot cells are unnested first to distribute them by date.
    """
    is_hot = build_hot_key_condition(
        with_cell(archives), CELL_KEY, DOCUMENT_SKEW_THRESHOLD
    )
    columns = [*CELL_DAY_KEY, "landed_at", weather_ranking_struct().alias("weather")]

    repartitioned = archives.repartition(
        "region", cell_index(F.col("latitude")), cell_index(F.col("longitude"))
    )
    dates_by_cell = (
        cell_days.filter(~is_hot)
        .groupBy(CELL_KEY)
        .agg(F.collect_set("date").alias("wanted_days"))
    )
    documents = (
        with_cell(repartitioned)
        .filter(~is_hot)
        .join(hint_shuffle_join(dates_by_cell), CELL_KEY)
    )
    regular_rows = (
        weather_rows(documents)
        .filter(F.array_contains("wanted_days", F.col("date")))
        .select(columns)
    )

    unnested = weather_rows(with_cell(archives).filter(is_hot)).select(columns)
    hot_rows = unnested.join(
        hint_shuffle_join(cell_days.filter(is_hot).distinct()),
        CELL_DAY_KEY,
        "left_semi",
    )
    return regular_rows.unionByName(hot_rows)
