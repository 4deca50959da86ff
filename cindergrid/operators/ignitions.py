"""Trace burning cell-days back to the earliest ignition from which they could have spread.

A parent chain can span the whole dataset, so one join per day would be too expensive. Instead, the data is
partitioned into space-time tiles, and all days of a tile are processed in one pass. A tile has a fixed number
of cells and days and one row per cell-day, so its size is bounded regardless of fire density.

Each tile also includes a halo: the surrounding cells and the preceding day. Iterations exchange only halo
results and recompute only the tiles whose halo has changed. Pointer jumping (following an ancestor to its own
ancestor) doubles the number of tiles traversed along a chain in each iteration.
"""

from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cindergrid.columns import CELL_DAY_KEY, GRID_CELL_DAY_KEY
from cindergrid.frames import hint_shuffle_join
from cindergrid.functions.grid import cell_centre_degrees, with_grid_coordinates
from cindergrid.workspace import checkpoint

TILE_KEYS = ["region", "tile_day", "tile_y", "tile_x"]
_CELL_DAY_COLUMNS = ["date", "cell_y", "cell_x"]
_IGNITION_COLUMNS = ["ignition_date", "ignition_y", "ignition_x"]


def trace_ignitions(
    fires: DataFrame, tile_cells: int = 32, tile_days: int = 256
) -> DataFrame:
    """Return each burning cell-day with its parent count, earliest ignition and age in days.

    A parent burned one day earlier in the same or a neighbouring cell. Tile size affects only performance.
    """
    replicas = checkpoint(replicate_to_tiles(fires, tile_cells, tile_days))
    candidates = checkpoint(_propagate_ignitions(replicas).filter("is_shared"))
    while True:
        resolved = checkpoint(_resolve_shared_ignitions(candidates))
        outdated_tiles = resolved.filter("is_outdated AND NOT is_own").select(TILE_KEYS)
        if outdated_tiles.isEmpty():
            break
        recomputed = _propagate_ignitions(
            _update_shared_copies(replicas, resolved).join(
                hint_shuffle_join(outdated_tiles.distinct()), TILE_KEYS, "left_semi"
            )
        )
        up_to_date = resolved.select(candidates.columns).join(
            hint_shuffle_join(outdated_tiles.distinct()), TILE_KEYS, "left_anti"
        )
        candidates = checkpoint(recomputed.filter("is_shared").unionByName(up_to_date))

    return with_grid_coordinates(
        _propagate_ignitions(_update_shared_copies(replicas, resolved)).filter("is_own")
    ).select(
        *GRID_CELL_DAY_KEY,
        "parent_count",
        "ignition_date",
        cell_centre_degrees(F.col("ignition_y")).alias("ignition_lat"),
        cell_centre_degrees(F.col("ignition_x")).alias("ignition_lon"),
        F.datediff("date", "ignition_date").alias("age_days"),
    )


def replicate_to_tiles(fires: DataFrame, tile_cells: int, tile_days: int) -> DataFrame:
    """Replicate each cell-day to its owning tile (``is_own``) and to every tile whose halo contains it.

    Each cell-day is initialised as its own ignition. Those with multiple replicas are flagged ``is_shared``.
    """
    # Per axis: the coordinate, the tile size, and the maximum backward offset from a cell-day to its children.
    axes = {
        "tile_day": (F.unix_date("date").cast("bigint"), tile_days, 0),
        "tile_y": (F.col("cell_y"), tile_cells, 1),
        "tile_x": (F.col("cell_x"), tile_cells, 1),
    }
    replicas = fires.select(CELL_DAY_KEY)
    is_own = F.lit(True)
    is_shared = F.lit(False)
    for name, (coord, tile_size, back_offset) in axes.items():
        first_tile, own_tile, last_tile = (
            coord + offset - F.pmod(coord + offset, F.lit(tile_size))
            for offset in (-back_offset, 0, 1)
        )
        replicas = replicas.withColumn(
            name, F.explode(F.sequence(first_tile, last_tile, F.lit(tile_size)))
        )
        is_own = is_own & (F.col(name) == own_tile)
        is_shared = is_shared | (first_tile < last_tile)
    initial_ignition = dict(
        zip(_IGNITION_COLUMNS, map(F.col, _CELL_DAY_COLUMNS), strict=True)
    )
    return replicas.withColumns(
        {
            "is_own": is_own,
            "is_shared": is_shared,
            "parent_count": F.lit(0),
            **initial_ignition,
        }
    )


def _propagate_ignitions(replicas: DataFrame) -> DataFrame:
    return replicas.groupBy(TILE_KEYS).applyInArrow(
        _propagate_within_tile, replicas.schema
    )


def _update_shared_copies(replicas: DataFrame, resolved: DataFrame) -> DataFrame:
    return replicas.filter("NOT is_shared").unionByName(
        resolved.select(replicas.columns)
    )


def _resolve_shared_ignitions(candidates: DataFrame) -> DataFrame:
    """Assign each shared replica the earliest ancestor found by any tile, then apply one pointer-jumping step."""
    current_ignition = F.struct(*_IGNITION_COLUMNS)
    with_earliest = candidates.withColumn(
        "earliest", F.min(current_ignition).over(Window.partitionBy(CELL_DAY_KEY))
    )
    ancestor_key = F.struct(
        *[
            F.col(source).alias(target)
            for source, target in zip(_CELL_DAY_COLUMNS, _IGNITION_COLUMNS, strict=True)
        ]
    )
    ancestors = with_earliest.filter("is_own").select(
        "region", F.col("earliest").alias("further"), ancestor_key.alias("earliest")
    )
    return (
        with_earliest.join(hint_shuffle_join(ancestors), ["region", "earliest"], "left")
        .withColumn("earliest", F.least("earliest", "further"))
        .select(
            *candidates.drop(*_IGNITION_COLUMNS).columns,
            "earliest.*",
            (current_ignition != F.col("earliest")).alias("is_outdated"),
        )
    )


def _propagate_within_tile(tile: pa.Table) -> pa.Table:
    """Propagate the earliest known ignition from parents to children, in date order, within one tile."""
    day, y, x = (_to_int64_array(tile, name) for name in ["date", "cell_y", "cell_x"])
    y, x = y - y.min() + 1, x - x.min() + 1
    stride = max(y.max(), x.max()) + 2
    flat_index = (day * stride + y) * stride + x
    sort_order = np.argsort(flat_index)
    tile, day, flat_index = (
        tile.take(sort_order),
        day[sort_order],
        flat_index[sort_order],
    )

    # Pad missing parents with the row's own index, so that every row has nine entries.
    row_indices = np.arange(len(flat_index), dtype=np.int32)
    parents = np.empty((len(flat_index), 9), np.int32)
    for column, (dy, dx) in enumerate(product((-1, 0, 1), repeat=2)):
        parent_flat_index = flat_index + (dy - stride) * stride + dx
        candidate_rows = np.searchsorted(flat_index, parent_flat_index)
        parents[:, column] = np.where(
            flat_index[candidate_rows] == parent_flat_index, candidate_rows, row_indices
        )

    ignition_order = np.lexsort(
        [_to_int64_array(tile, name) for name in reversed(_IGNITION_COLUMNS)]
    )
    rank = np.argsort(ignition_order)
    for start, stop in pairwise([0, *(np.flatnonzero(np.diff(day)) + 1), len(day)]):
        rank[start:stop] = np.minimum(
            rank[start:stop], rank[parents[start:stop]].min(axis=1)
        )

    updated_columns = {
        name: tile[name].take(ignition_order[rank]) for name in _IGNITION_COLUMNS
    }
    updated_columns["parent_count"] = (parents != row_indices[:, None]).sum(
        axis=1, dtype=np.int32
    )
    return pa.table(
        {name: updated_columns.get(name, tile[name]) for name in tile.column_names}
    )


def _to_int64_array(table: pa.Table, name: str) -> np.ndarray:
    return table[name].to_numpy().astype(np.int64)
