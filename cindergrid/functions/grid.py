"""The regular latitude-longitude grid used to join detections with weather.

A cell is identified either by its centre in degrees or by a pair of integer indices. Operators use the
indices: Spark normalises floating-point keys before each join or window and then shuffles again, even
if the rows are already partitioned by those keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cindergrid.functions.reuse import built_once

CELLS_PER_DEGREE = 4
# Site cells are about 870 metres across, small enough to isolate a single vent or flare.
SITES_PER_DEGREE = 128

# Coordinates are not range-checked. Every double from 2**52 up is an integer and so maps to its own
# cell. These cells are encoded by exponent and mantissa, offset by 2**61, to avoid bigint overflow.
_MANTISSA_BITS = 52
_MIN_INTEGRAL_DOUBLE = 2**_MANTISSA_BITS
_LARGE_INDEX_THRESHOLD = 2**61


def round_half_away(value: Column) -> Column:
    """Round a double to the nearest integer, ties away from zero, avoiding ``round``'s decimal conversion."""
    nearest = F.rint(value)
    return F.when(
        F.abs(value - nearest) == 0.5, value + F.signum(value) * 0.5
    ).otherwise(nearest)


def floor_to_multiple(value: Column, step: float | Column) -> Column:
    """Round ``value`` down to a multiple of ``step``, as a double."""
    nearest = F.rint(value / step) * step
    return F.when(nearest > value, nearest - step).otherwise(nearest) + 0.0


def snap(degrees: Column, cells_per_degree: int | Column = CELLS_PER_DEGREE) -> Column:
    """Snap a coordinate to the centre of its cell. Adding zero normalises negative zero."""
    return round_half_away(degrees * cells_per_degree) / cells_per_degree + 0.0


def cell_index(degrees: Column) -> Column:
    """Return the index of the cell containing a coordinate. Indices of adjacent cells differ by one."""
    magnitude = F.abs(degrees)
    exponent = F.floor(F.log2(magnitude)) - _MANTISSA_BITS
    large_index = (
        _LARGE_INDEX_THRESHOLD
        + exponent * _MIN_INTEGRAL_DOUBLE
        + (magnitude / F.pow(2.0, exponent)).cast("bigint")
    )
    regular_index = round_half_away(degrees * CELLS_PER_DEGREE).cast("bigint")
    return F.when(magnitude < _MIN_INTEGRAL_DOUBLE, regular_index).otherwise(
        F.signum(degrees).cast("bigint") * large_index
    )


def cell_centre_degrees(index: Column) -> Column:
    """Convert a cell index to the cell centre in degrees."""
    encoded = F.abs(index) - _LARGE_INDEX_THRESHOLD
    large_degrees = (encoded % _MIN_INTEGRAL_DOUBLE + _MIN_INTEGRAL_DOUBLE) * F.pow(
        2.0, F.shiftright(encoded, _MANTISSA_BITS) - 1
    )
    return F.when(encoded < 0, index / CELLS_PER_DEGREE).otherwise(
        F.signum(index) * large_degrees
    )


def with_cell(
    df: DataFrame, latitude: str = "latitude", longitude: str = "longitude"
) -> DataFrame:
    """Add ``cell_y`` and ``cell_x``, the indices of the cell containing each row's point."""
    return df.withColumns(
        {
            "cell_y": _cell_index_column(latitude),
            "cell_x": _cell_index_column(longitude),
        }
    )


def with_grid_coordinates(df: DataFrame) -> DataFrame:
    """Replace ``cell_y`` and ``cell_x`` with the cell centre coordinates ``grid_lat`` and ``grid_lon``."""
    renames = {"cell_y": "grid_lat", "cell_x": "grid_lon"}
    return df.withColumns(
        {name: _cell_degrees_column(name) for name in renames}
    ).withColumnsRenamed(renames)


def explode_range(first: Column, last: Column) -> Column:
    """Generate one row per integer from ``first`` to ``last``, inclusive."""
    return F.explode(F.sequence(first, last))


@built_once
def _cell_index_column(name: str) -> Column:
    return cell_index(F.col(name))


@built_once
def _cell_degrees_column(name: str) -> Column:
    return cell_centre_degrees(F.col(name))
