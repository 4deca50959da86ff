"""Parse the bounding boxes of the study regions and assign points to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cindergrid.frames import broadcast_if_small, with_pushdown_barrier
from cindergrid.functions.grid import explode_range
from cindergrid.functions.statistics import clamp
from cindergrid.functions.text import finite_decimal
from cindergrid.operators.detections import cast_detection_fields

# Bounding box coordinates, in the order they appear in the bbox string.
BOX_EDGES = ["min_lon", "min_lat", "max_lon", "max_lat"]
TILE_DEGREES = 10


def parse_region_boxes(regions: DataFrame) -> DataFrame:
    """Parse each region's ``bbox`` into edge columns. A box that isn't four numbers has null edges."""
    parts = F.split("bbox", ",")
    bounds = F.when(F.size(parts) == len(BOX_EDGES), F.transform(parts, finite_decimal))
    return regions.select(
        "region", *[bounds[index].alias(name) for index, name in enumerate(BOX_EDGES)]
    )


def is_inside_box() -> Column:
    """Return whether a row's point lies in its bounding box, including the boundary. Never null."""
    within_lat = F.col("latitude").between(F.col("min_lat"), F.col("max_lat"))
    within_lon = F.col("longitude").between(F.col("min_lon"), F.col("max_lon"))
    return F.coalesce(within_lat & within_lon, F.lit(False))


def assign_regions(detections: DataFrame, regions: DataFrame) -> DataFrame:
    """Left-join each detection with coordinates to the boxes containing it. ``box_region`` is null if none match.

    Boxes are indexed by the coarse tiles they overlap. This allows a hash join on the tile, so each
    point is tested only against the few boxes in its tile.
    """
    boxes = (
        parse_region_boxes(regions)
        .withColumnRenamed("region", "box_region")
        .withColumn(
            "tile_y", explode_range(_tile_index("min_lat"), _tile_index("max_lat"))
        )
        .withColumn(
            "tile_x", explode_range(_tile_index("min_lon"), _tile_index("max_lon"))
        )
    )
    coordinates = ["latitude", "longitude"]
    points = with_pushdown_barrier(
        cast_detection_fields(detections), *coordinates
    ).dropna(subset=coordinates)
    same_tile = (_tile_index("latitude") == F.col("tile_y")) & (
        _tile_index("longitude") == F.col("tile_x")
    )
    return points.join(
        broadcast_if_small(boxes), same_tile & is_inside_box(), "left"
    ).select(
        "detection_id",
        "box_region",
        F.col("region").alias("filed_region"),
        F.col("region").eqNullSafe(F.col("box_region")).alias("same_region"),
    )


def _tile_index(coordinate: str) -> Column:
    return F.floor(clamp(F.col(coordinate), -180.0, 180.0) / TILE_DEGREES)
