"""A high-resolution global raster, tiled into blocks that each store their pixels as one bigint bitmask.

Bits are row-major, west to east and south to north. Each block also has a halo of neighbouring pixels along its
northern and eastern edges, so exactly one block evaluates the border between any two pixels, without a join.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cindergrid.functions.grid import explode_range
from cindergrid.functions.sphere import METRES_PER_DEGREE

# Pixels are about 217 metres across, a little over half of the sensor's smallest footprint.
PIXELS_PER_DEGREE = 512
PIXEL_HEIGHT_KM = METRES_PER_DEGREE / 1000 / PIXELS_PER_DEGREE

BLOCK_HEIGHT = 4
BLOCK_WIDTH = 8
BITS_PER_ROW = BLOCK_WIDTH + 1

_INTERIOR_ROW_MASKS = [
    (2**BLOCK_WIDTH - 1) << (row * BITS_PER_ROW) for row in range(BLOCK_HEIGHT)
]
_FIRST_COLUMN_MASK = sum(1 << (row * BITS_PER_ROW) for row in range(BLOCK_HEIGHT + 1))


def pixel_width_km(y: Column) -> Column:
    """Return the width of a pixel ``y`` pixels north of the equator."""
    return PIXEL_HEIGHT_KM * F.cos(F.radians(y / PIXELS_PER_DEGREE))


def explode_blocks(first: Column, last: Column, block_size: int) -> Column:
    """Generate one row per block along an axis whose interior or halo overlaps pixels ``first`` to ``last``."""
    return explode_range(
        F.floor((first - 1) / block_size).cast("int"),
        F.floor(last / block_size).cast("int"),
    )


def rectangle_mask(
    block_y: Column,
    block_x: Column,
    south: Column,
    north: Column,
    west: Column,
    east: Column,
) -> Column:
    """Return the bitmask of a block's pixels that lie within a rectangle. Bounds are inclusive."""
    y = block_y * BLOCK_HEIGHT
    x = block_x * BLOCK_WIDTH
    column_mask = _bit_range_mask(west - x, east - x + 1, BITS_PER_ROW)
    row_mask = _bit_range_mask(
        (south - y) * BITS_PER_ROW,
        (north - y + 1) * BITS_PER_ROW,
        _FIRST_COLUMN_MASK.bit_length(),
    )
    return column_mask * row_mask.bitwiseAND(_FIRST_COLUMN_MASK)


def strip_halo(pixels: Column) -> Column:
    """Clear a block's halo bits, keeping only its interior pixels."""
    return pixels.bitwiseAND(sum(_INTERIOR_ROW_MASKS))


def area_km2(pixels: Column, block_y: Column) -> Column:
    """Return the area of the pixels set in a block's interior."""
    return _sum_pixel_widths_km(pixels, block_y * BLOCK_HEIGHT + 0.5) * PIXEL_HEIGHT_KM


def perimeter_km(pixels: Column, block_y: Column) -> Column:
    """Return the total length of the edges where interior pixels differ from their eastern or northern neighbour."""
    east_edges, north_edges = (
        pixels.bitwiseXOR(F.shiftright(pixels, shift)) for shift in (1, BITS_PER_ROW)
    )
    return F.bit_count(strip_halo(east_edges)) * PIXEL_HEIGHT_KM + _sum_pixel_widths_km(
        north_edges, block_y * BLOCK_HEIGHT + 1
    )


def _sum_pixel_widths_km(pixels: Column, first_y: Column) -> Column:
    return sum(
        F.bit_count(pixels.bitwiseAND(mask)) * pixel_width_km(first_y + row)
        for row, mask in enumerate(_INTERIOR_ROW_MASKS)
    )


def _bit_range_mask(start: Column, stop: Column, limit: int) -> Column:
    """Return a bigint with bits ``[start, stop)`` set, clipped to ``[0, limit)``."""
    one = F.lit(1).cast("bigint")
    low = F.greatest(start, F.lit(0))
    high = F.least(stop, F.lit(limit))
    return F.call_function("shiftleft", one, high) - F.call_function(
        "shiftleft", one, low
    )
