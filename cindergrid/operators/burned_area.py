"""Daily burned area and perimeter for each fire event.

Each detection's footprint is rasterised, and a pixel counts as burned from the first day on which one of
the event's footprints covers it. Pixels are packed into small blocks stored as bigint bitmasks, so a
footprint takes about two rows and overlapping footprints are merged before the first shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cindergrid.columns import CELL_DAY_KEY
from cindergrid.frames import hint_shuffle_join
from cindergrid.functions import raster
from cindergrid.functions.sphere import is_valid_coordinate
from cindergrid.functions.statistics import clamp

BLOCK_KEY = ["block_y", "block_x"]


@dataclass(frozen=True)
class FootprintConfig:
    """Footprint size limits. Sizes above 0 and up to ``max_km`` are valid; others default to ``nominal_km``."""

    nominal_km: float
    max_km: float

    def size_km(self, column_name: str) -> Column:
        return F.when(self._is_valid(column_name), F.col(column_name)).otherwise(
            self.nominal_km
        )

    def replaced_sizes(self) -> Column:
        """Count how many of a detection's ``scan`` and ``track`` sizes are invalid."""
        return sum(
            F.when(self._is_valid(column_name), 0).otherwise(1)
            for column_name in ("scan", "track")
        )

    def _is_valid(self, column_name: str) -> Column:
        return (F.col(column_name) > 0) & (F.col(column_name) <= self.max_km)


def burned_blocks(
    detections: DataFrame, cell_days: DataFrame, config: FootprintConfig
) -> DataFrame:
    """Return a row each time an ``event`` burns more of a block: the ``date`` and ``before``/``after`` bitmasks.

    ``cell_days`` maps each cell-day to its event. Regardless of detection volume, the rows per join key are
    bounded by the raster resolution, and each block's window partition is bounded by the date range.
    """
    south, north, west, east = (
        F.col(edge) for edge in ["south", "north", "west", "east"]
    )
    block_masks = (
        _footprints(detections, config)
        .withColumn("block_y", raster.explode_blocks(south, north, raster.BLOCK_HEIGHT))
        .withColumn("block_x", raster.explode_blocks(west, east, raster.BLOCK_WIDTH))
        .groupBy(*CELL_DAY_KEY, *BLOCK_KEY)
        .agg(
            F.bit_or(
                raster.rectangle_mask(*map(F.col, BLOCK_KEY), south, north, west, east)
            ).alias("covered")
        )
    )
    prior_rows = (
        Window.partitionBy("event", *BLOCK_KEY)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        block_masks.join(
            hint_shuffle_join(cell_days.select(*CELL_DAY_KEY, "event")), CELL_DAY_KEY
        )
        .withColumn(
            "before", F.coalesce(F.bit_or("covered").over(prior_rows), F.lit(0))
        )
        .select(
            "event",
            *BLOCK_KEY,
            "date",
            "before",
            F.col("before").bitwiseOR(F.col("covered")).alias("after"),
        )
        .filter("before <> after")
    )


def compute_daily_growth(blocks: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per event and ``date`` of growth, with the new area and the cumulative area and perimeter."""
    y = F.col("block_y")
    before = F.col("before")
    after = F.col("after")
    growth = blocks.groupBy("event", "date").agg(
        F.sum(raster.area_km2(after - before, y)).alias("area"),
        F.sum(raster.perimeter_km(after, y) - raster.perimeter_km(before, y)).alias(
            "perimeter"
        ),
    )
    cumulative_window = Window.partitionBy("event").orderBy("date")
    return (
        hint_shuffle_join(events)
        .join(growth, "event")
        .select(
            *events.columns,
            "date",
            F.round("area", 6).alias("new_area_km2"),
            F.round(F.sum("area").over(cumulative_window), 6).alias("burned_area_km2"),
            F.round(F.sum("perimeter").over(cumulative_window), 6).alias(
                "perimeter_km"
            ),
        )
    )


def _footprints(detections: DataFrame, config: FootprintConfig) -> DataFrame:
    """Add the pixel bounds of each detection's footprint, dropping detections with invalid coordinates.

    A footprint is ``scan`` kilometres wide and ``track`` high. It covers the pixels whose centres it contains,
    and always the pixel containing its own centre.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    footprints = detections.filter(
        is_valid_coordinate(latitude, longitude)
    ).withColumns(
        {
            "height": config.size_km("track") / raster.PIXEL_HEIGHT_KM,
            "width": config.size_km("scan")
            / raster.pixel_width_km(latitude * raster.PIXELS_PER_DEGREE),
        }
    )
    south, north = _pixel_range(latitude, F.col("height"), 90)
    west, east = _pixel_range(longitude, F.col("width"), 180)
    return footprints.withColumns(
        {"south": south, "north": north, "west": west, "east": east}
    )


def _pixel_range(
    degrees: Column, size: Column, limit_degrees: int
) -> tuple[Column, Column]:
    """Return the first and last pixel of a ``size``-pixel footprint along one axis, clamped to the raster bounds."""
    centre = degrees * raster.PIXELS_PER_DEGREE
    limit = limit_degrees * raster.PIXELS_PER_DEGREE
    first = F.least(F.ceil(centre - size / 2 - 0.5), F.floor(centre))
    last = F.greatest(F.floor(centre + size / 2 - 0.5), F.floor(centre))
    return clamp(first, -limit, limit - 1).cast("int"), clamp(
        last, -limit, limit - 1
    ).cast("int")
