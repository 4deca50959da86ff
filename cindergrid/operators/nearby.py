"""Join burning cells with weather from nearby cells, since many have no weather data of their own.

The grid is bucketed into small blocks. The block search range depends only on latitude, so the lookup is an
equi-join on about three keys per cell-day, each matching at most 16 cells. Distance is undefined for cells with
invalid coordinates, so they never match on either side of the join.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cindergrid.columns import CELL_DAY_KEY, GRID_CELL_DAY_KEY, WEATHER_COLUMNS
from cindergrid.frames import hint_shuffle_join
from cindergrid.functions.grid import (
    CELLS_PER_DEGREE,
    cell_centre_degrees,
    explode_range,
    with_grid_coordinates,
)
from cindergrid.functions.reuse import built_once
from cindergrid.functions.sphere import (
    EARTH_RADIUS_M,
    great_circle_m,
    is_valid_coordinate,
)

MAX_DISTANCE_M = 50_000

_BLOCK_BITS = 2
_CELLS_PER_180_DEGREES = 180 * CELLS_PER_DEGREE


def join_nearest(
    fires: DataFrame, weather: DataFrame, max_distance_m: int = MAX_DISTANCE_M
) -> DataFrame:
    """Left-join each burning cell-day with the latest weather of the nearest cell in range for its region and day.

    Ties go to the southernmost, then the westernmost cell.
    """
    candidate = F.when(
        F.col("distance_m").isNotNull(),
        F.struct("distance_m", "near_y", "near_x", *WEATHER_COLUMNS),
    )
    nearest = (
        _join_weather_within_distance(fires, weather, max_distance_m)
        .groupBy(*CELL_DAY_KEY, "detection_count")
        .agg(F.min(candidate).alias("best"))
    )
    return with_grid_coordinates(nearest).select(
        *GRID_CELL_DAY_KEY,
        "detection_count",
        cell_centre_degrees(F.col("best.near_y")).alias("weather_lat"),
        cell_centre_degrees(F.col("best.near_x")).alias("weather_lon"),
        *[f"best.{name}" for name in ["distance_m", *WEATHER_COLUMNS]],
    )


def join_interpolated(
    fires: DataFrame, weather: DataFrame, max_distance_m: int = MAX_DISTANCE_M
) -> DataFrame:
    """Interpolate the latest weather in range for each burning cell-day, using inverse-square distance weighting.

    The cell's own value takes precedence. Columns are interpolated independently, so neighbours also fill its nulls.
    """
    distance = F.col("distance_m")
    weight = F.try_divide(F.lit(1.0), distance**2)

    def interpolate(name: str) -> Column:
        value = F.col(name)
        weighted_mean = F.sum(weight * value) / F.sum(F.when(value.isNotNull(), weight))
        return F.coalesce(F.avg(F.when(distance == 0, value)), weighted_mean).alias(
            name
        )

    return with_grid_coordinates(
        _join_weather_within_distance(fires, weather, max_distance_m)
        .groupBy(*CELL_DAY_KEY, "detection_count")
        .agg(
            F.count(distance).alias("weather_cells"), *map(interpolate, WEATHER_COLUMNS)
        )
    )


def _join_weather_within_distance(
    fires: DataFrame, weather: DataFrame, max_distance_m: int
) -> DataFrame:
    """Join each burning cell-day with every weather cell (``near_y``, ``near_x``) in range, adding ``distance_m``.

    A cell-day with no match in its own block also gets one row of nulls, so that no cell-day is dropped.
    """
    fire_blocks = _explode_nearby_blocks(
        fires.select(*CELL_DAY_KEY, "detection_count"), max_distance_m
    ).alias("wanted")
    valid_weather = weather.filter(_is_valid_cell()).select(
        "region",
        "date",
        *WEATHER_COLUMNS,
        F.col("cell_y").alias("near_y"),
        F.col("cell_x").alias("near_x"),
    )

    def is_in_block(y: str, x: str) -> Column:
        return (F.col("block_y") == _block_index(F.col(y))) & (
            F.col("block_x") == _block_index(F.col(x))
        )

    key_conditions = [
        F.col(f"wanted.{name}") == F.col(f"offered.{name}")
        for name in ["region", "date"]
    ]
    spatial_conditions = [
        is_in_block("near_y", "near_x"),
        _distance_to_near_cell() <= max_distance_m,
    ]
    return (
        fire_blocks.join(
            hint_shuffle_join(valid_weather.alias("offered")),
            [*key_conditions, *spatial_conditions],
            "left",
        )
        .filter(F.col("near_y").isNotNull() | is_in_block("cell_y", "cell_x"))
        .select("wanted.*", "near_y", "near_x", *WEATHER_COLUMNS)
        .withColumn(
            "distance_m", F.when(F.col("near_y").isNotNull(), _distance_to_near_cell())
        )
    )


def _explode_nearby_blocks(cells: DataFrame, radius_m: int) -> DataFrame:
    """Explode each row to every block (``block_y``, ``block_x``) in the bounding box of its search radius."""
    y = F.col("cell_y")
    x = F.col("cell_x")
    block_x = F.col("block_x")
    angular_radius = min((radius_m + 1) / EARTH_RADIUS_M, math.pi)
    y_radius = math.floor(math.degrees(angular_radius) * CELLS_PER_DEGREE)
    latitude = F.radians(y / CELLS_PER_DEGREE)
    x_radius = (
        F.when(~_is_valid_cell(), 0)
        .when(F.abs(latitude) + angular_radius >= math.pi / 2, _CELLS_PER_180_DEGREES)
        .otherwise(
            F.floor(
                F.degrees(F.asin(math.sin(angular_radius) / F.cos(latitude)))
                * CELLS_PER_DEGREE
            )
        )
    )
    # A circle containing a pole covers each longitude once. Any other may cross the antimeridian, and since
    # cell indices don't wrap, those blocks are also looked up by their wrapped index.
    is_polar = F.col("columns") == _CELLS_PER_180_DEGREES
    centre_x = F.when(is_polar, 0).otherwise(x)
    blocks_per_180_degrees = _CELLS_PER_180_DEGREES >> _BLOCK_BITS
    wrapped_block_x = (
        block_x - F.signum(block_x).cast("bigint") * 2 * blocks_per_180_degrees
    )
    block_x_keys = F.when(
        is_polar | (F.abs(block_x) < blocks_per_180_degrees), F.array(block_x)
    ).otherwise(F.array(block_x, wrapped_block_x))
    return (
        cells.withColumn("columns", x_radius)
        .withColumn(
            "block_x",
            explode_range(
                _block_index(centre_x - F.col("columns")),
                _block_index(centre_x + F.col("columns")),
            ),
        )
        .withColumn("block_x", F.explode(block_x_keys))
        .withColumn(
            "block_y",
            explode_range(_block_index(y - y_radius), _block_index(y + y_radius)),
        )
        .drop("columns")
    )


def _block_index(cell: Column) -> Column:
    return F.shiftright(cell, _BLOCK_BITS)


def _is_valid_cell() -> Column:
    return is_valid_coordinate(
        F.col("cell_y") / CELLS_PER_DEGREE, F.col("cell_x") / CELLS_PER_DEGREE
    )


@built_once
def _distance_to_near_cell() -> Column:
    """Return the distance from a row's cell to its weather cell in whole metres, or null if its cell is invalid."""
    lat, lon, near_lat, near_lon = (
        F.col(name) / CELLS_PER_DEGREE
        for name in ["cell_y", "cell_x", "near_y", "near_x"]
    )
    distance_m = F.floor(great_circle_m(lat, lon, near_lat, near_lon) + 0.5).cast("int")
    return F.when(_is_valid_cell(), distance_m)
