"""Find the clusters in the interior of each spatial tile, using a single shuffle of the points."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cindergrid.arrays import expand_ranges, union_find_roots, batch_ranges_by_size
from cindergrid.frames import broadcast_if_small
from cindergrid.functions.sphere import EARTH_RADIUS_M, to_cartesian_m
from cindergrid.workspace import checkpoint

# Tile size as a multiple of the linking distance. About 5% of points are then within that distance of another tile.
LINKS_PER_TILE = 128
# A tile with more points than this is hot: its points are neither co-located nor compared here.
MAX_TILE_POINTS = 4096
PAIRS_PER_STEP = 500_000

_REGION_DAY_KEYS = ["region", "date"]
# Cluster output column -> (data type, source column, aggregate function).
_MEASURES = {
    "cluster_id": ("bigint", "detection_id", "min"),
    "region": ("string", "region", "first"),
    "date": ("date", "date", "first"),
    "detection_count": ("bigint", "latitude", "count"),
    "total_frp": ("double", "frp", "sum"),
    "min_lat": ("double", "latitude", "min"),
    "max_lat": ("double", "latitude", "max"),
    "min_lon": ("double", "longitude", "min"),
    "max_lon": ("double", "longitude", "max"),
    "is_open": ("boolean", "is_open", "any"),
}


def cluster_within_tiles(
    detections: DataFrame, reach: float
) -> tuple[DataFrame, DataFrame]:
    """Cluster points within chord distance ``reach``. Return the complete clusters and the points of open clusters.

    A cluster is open (unresolved) if its tile is hot, or if any of its points is within ``reach`` of the tile
    boundary or has a null region, date or id. A complete cluster is never linked to an open one.
    """
    points = detections.select(
        *_REGION_DAY_KEYS, "detection_id", "latitude", "longitude", "frp"
    )
    coords = to_cartesian_m(F.col("latitude"), F.col("longitude"))
    tile_size = reach * LINKS_PER_TILE
    tile = F.xxhash64(
        *_REGION_DAY_KEYS, *[F.floor(coord / tile_size) for coord in coords.values()]
    )
    tile_counts = points.groupBy(tile.alias("crowded_tile")).count()
    hot_tiles = checkpoint(
        tile_counts.filter(F.col("count") > MAX_TILE_POINTS).drop("count")
    )

    is_hot = F.isnotnull("crowded_tile")
    near_boundary = [
        ~F.pmod(axis, F.lit(tile_size)).between(
            reach * 1.001, tile_size - reach * 1.001
        )
        for axis in coords
    ]
    is_open = F.greatest(
        is_hot, *near_boundary, *map(F.isnull, [*_REGION_DAY_KEYS, "detection_id"])
    )
    # Recompute coordinates and tiles after the shuffle, as including them would double its size.
    tiled_points = (
        points.join(
            broadcast_if_small(hot_tiles), tile == F.col("crowded_tile"), "left"
        )
        .repartition(F.when(is_hot, F.col("detection_id")).otherwise(tile))
        .withColumns({**coords, "tile": F.when(~is_hot, tile)})
        .select(*points.columns, *coords, "tile", is_open.alias("is_open"))
        .sortWithinPartitions("tile", "z")
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, (data_type, *_) in _MEASURES.items()
    )
    clusters = checkpoint(
        tiled_points.mapInArrow(partial(_cluster_batches, reach), schema)
    )
    open_points = clusters.filter("is_open").select(
        *_REGION_DAY_KEYS, "cluster_id", "min_lat", "min_lon", "total_frp"
    )
    return clusters.filter("NOT is_open").drop("is_open"), open_points.toDF(
        *points.columns
    )


def _cluster_batches(
    reach: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per complete cluster and one row per point of an open cluster."""
    for points in _rebatch_by_tile(batches):
        root = _find_cluster_roots(points, reach)
        is_open = np.isin(root, root[points["is_open"].to_numpy()])
        labelled = points.drop_columns("is_open").append_column(
            "is_open", pa.array(is_open)
        )
        labelled = labelled.append_column(
            "label", pa.array(np.where(is_open, np.arange(len(root)), root))
        )
        aggregates = [(column, function) for _, column, function in _MEASURES.values()]
        clusters = labelled.group_by("label", use_threads=False).aggregate(aggregates)
        yield from clusters.select(list(map("_".join, aggregates))).rename_columns(
            list(_MEASURES)
        ).to_batches()


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield tables of whole tiles, buffering the last tile of each batch in case it continues in the next."""
    buffered = []
    for batch in filter(len, batches):
        points = pa.Table.from_batches([*buffered, batch]).combine_chunks()
        tiles = _assign_tile_indices(points)
        if last_tile_start := int(np.searchsorted(tiles, tiles[-1])):
            yield points.slice(0, last_tile_start)
        buffered = points.slice(last_tile_start).to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)


def _assign_tile_indices(points: pa.Table) -> np.ndarray:
    """Return each point's zero-based tile index. Each point of a hot tile gets its own index."""
    is_new_tile = pc.not_equal(points["tile"][1:], points["tile"][:-1]).fill_null(True)
    return np.concatenate([[0], np.cumsum(is_new_tile.to_numpy(), dtype=np.int64)])


def _find_cluster_roots(points: pa.Table, reach: float) -> np.ndarray:
    """Return the first row index of each point's cluster. Candidate pairs come from a sweep along z in each tile."""
    x, y, z = (points[axis].to_numpy() for axis in "xyz")
    # z in whole metres, offset per tile so that tiles are further apart than the longest possible chord.
    sweep_key = _assign_tile_indices(points) * int(5 * EARTH_RADIUS_M) + np.floor(
        z
    ).astype(np.int64)
    root = np.arange(len(points))
    start = root + 1
    stop = np.searchsorted(sweep_key, sweep_key + math.ceil(reach) + 1, "right")
    # Guard against hash collisions between tiles of different regions or days.
    region, day = (
        pc.index_in(points[name], pc.unique(points[name])).to_numpy()
        for name in _REGION_DAY_KEYS
    )
    for first, last in batch_ranges_by_size(stop - start, PAIRS_PER_STEP):
        a, b = expand_ranges(start[first:last], stop[first:last])
        a += first
        within_distance = (
            sum((axis[a] - axis[b]) ** 2 for axis in (x, y, z)) <= reach * reach
        )
        linked = within_distance & (region[a] == region[b]) & (day[a] == day[b])
        root = union_find_roots(len(root), root[a[linked]], root[b[linked]])[root]
    return root
