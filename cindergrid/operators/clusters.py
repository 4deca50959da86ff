"""Exact distance-based clustering of each day's detections into fires, without an all-pairs comparison.

Most clusters fit inside one large tile and are resolved by a single task, except at tile boundaries or in dense areas.

The remaining points are bucketed into cubes small enough that all points in a cube are linked, so each cube is one
graph node regardless of its point count. Two neighbouring cubes are linked if any pair of their points is. Bounding
boxes and one representative point per cube resolve most pairs. The rest are subdivided iteratively until they are
resolved too.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cindergrid.frames import hint_shuffle_join
from cindergrid.functions.sphere import to_cartesian_m, chord_m, is_valid_coordinate
from cindergrid.operators.components import connected_components, with_component
from cindergrid.operators.detections import fire_measures, summed_measures
from cindergrid.operators.neighbours import join_neighbours
from cindergrid.operators.skew import join_groups
from cindergrid.operators.tile_clusters import cluster_within_tiles
from cindergrid.workspace import checkpoint

_AXES = ["x", "y", "z"]
_REGION_DAY_KEY = ["region", "date"]
_CUBE_AXES = [f"cube_{axis}" for axis in _AXES]
_CUBE_KEY = [*_REGION_DAY_KEY, *_CUBE_AXES]

# The link distance matches a cube's diagonal, so linked cubes are at most two apart along any axis.
_SEARCH_RADIUS_CUBES = 2
# An unresolved part is split into at most 4**3 pieces: individual points, or 4 bins along each axis.
_SPLITS_PER_AXIS = 4


def cluster_detections(
    detections: DataFrame, link_distance_m: float = 1500.0
) -> DataFrame:
    """Return totals and bounds for each cluster in a region and day, keyed by its minimum ``detection_id``."""
    if link_distance_m <= 0:
        raise ValueError("the link distance must be positive")
    radius_m = chord_m(link_distance_m)
    tile_clusters, remaining = cluster_within_tiles(
        detections.filter(is_valid_coordinate(F.col("latitude"), F.col("longitude"))),
        radius_m,
    )
    return tile_clusters.unionByName(_clusters_of_cubes(remaining, radius_m))


def _clusters_of_cubes(detections: DataFrame, radius_m: float) -> DataFrame:
    """Cluster points of any density or extent using the connected components of the cube graph."""
    cube_size = radius_m / math.sqrt(3) * (1 - 1e-6)
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    cartesian = detections.withColumns(to_cartesian_m(latitude, longitude))
    points = cartesian.withColumns(
        {f"cube_{axis}": F.floor(F.col(axis) / cube_size) for axis in _AXES}
    )
    cubes = checkpoint(
        points.groupBy(_CUBE_KEY).agg(
            F.min("detection_id").alias("node"),
            _summarise_points().alias("shape"),
            *fire_measures(),
            F.min(latitude).alias("min_lat"),
            F.max(latitude).alias("max_lat"),
            F.min(longitude).alias("min_lon"),
            F.max(longitude).alias("max_lon"),
        )
    )
    components = connected_components(
        _find_cube_edges(points, cubes, radius_m), _REGION_DAY_KEY
    )
    return (
        with_component(cubes, components)
        .groupBy(F.col("component").alias("cluster_id"), *_REGION_DAY_KEY)
        .agg(
            *summed_measures(),
            F.min("min_lat").alias("min_lat"),
            F.max("max_lat").alias("max_lat"),
            F.min("min_lon").alias("min_lon"),
            F.max("max_lon").alias("max_lon"),
        )
    )


def _find_cube_edges(points: DataFrame, cubes: DataFrame, radius_m: float) -> DataFrame:
    """Return the cube pairs (``a``, ``b``) that have a pair of points within ``radius_m`` of each other.

    A ``part`` is a cube or a subdivision of one. Like a cube, it is identified by its minimum ``detection_id``.
    """
    parts = cubes.select(*_CUBE_KEY, F.col("node").alias("part"), "shape")
    candidates = (
        join_neighbours(
            parts, _REGION_DAY_KEY, _CUBE_AXES, block_bits=4, reach=_SEARCH_RADIUS_CUBES
        )
        .filter("part < near.part")
        .select(
            *_REGION_DAY_KEY,
            "part",
            "part",
            "shape",
            "near.part",
            "near.part",
            "near.shape",
        )
        .toDF(*_REGION_DAY_KEY, "a", "part_a", "shape_a", "b", "part_b", "shape_b")
    )
    pairs = checkpoint(_prune_and_link_pairs(candidates, radius_m))
    edges = pairs.filter("linked")
    unresolved = pairs.filter("NOT linked")
    members, part_key = points, _CUBE_KEY
    while not unresolved.isEmpty():
        endpoints = unresolved.select(
            F.explode(F.array("part_a", "part_b")).alias("part")
        ).distinct()
        parts_to_split = parts.join(hint_shuffle_join(endpoints), "part", "left_semi")
        members = checkpoint(
            _assign_pieces(
                join_groups(members, parts_to_split, part_key, size="shape.points")
            )
        )
        part_key = ["whole", "piece"]
        parts = members.groupBy(part_key).agg(
            F.min("detection_id").alias("part"), _summarise_points().alias("shape")
        )
        pairs = checkpoint(
            _prune_and_link_pairs(
                _expand_to_piece_pairs(unresolved, parts), radius_m
            ).distinct()
        )
        edges = edges.unionByName(pairs.filter("linked"))
        unresolved = pairs.filter("NOT linked").join(
            hint_shuffle_join(pairs.filter("linked")), ["a", "b"], "left_anti"
        )
    return edges.select(*_REGION_DAY_KEY, "a", "b")


def _summarise_points() -> Column:
    """Aggregate points into a struct of their count, bounding box and a representative point."""
    fields = [F.count("*").alias("points")]
    for axis in _AXES:
        fields += [
            F.min(axis).alias(f"low_{axis}"),
            F.max(axis).alias(f"high_{axis}"),
            F.min_by(axis, "detection_id").alias(axis),
        ]
    return F.struct(*fields)


def _expand_to_piece_pairs(unresolved: DataFrame, pieces: DataFrame) -> DataFrame:
    """Expand each unresolved pair of parts into all pairs of their pieces."""
    pairs = unresolved.drop("linked")
    for side in ("a", "b"):
        children = pieces.select("whole", "part", "shape").toDF(
            "whole", f"part_{side}", f"shape_{side}"
        )
        pairs = (
            pairs.withColumnRenamed(f"part_{side}", "whole")
            .join(hint_shuffle_join(children), "whole")
            .drop("whole")
        )
    return pairs


def _prune_and_link_pairs(pairs: DataFrame, radius_m: float) -> DataFrame:
    """Prune pairs by bounding-box distance, and flag as ``linked`` those whose representative points are in range.

    Part IDs are set to null on linked pairs, so multiple matches for the same edge can be deduplicated.
    """
    a, b = F.col("shape_a"), F.col("shape_b")

    def is_within_radius(deltas: list[Column]) -> Column:
        return sum(delta * delta for delta in deltas) <= radius_m * radius_m

    bbox_gaps = [
        F.greatest(
            a[f"low_{axis}"] - b[f"high_{axis}"],
            b[f"low_{axis}"] - a[f"high_{axis}"],
            F.lit(0.0),
        )
        for axis in _AXES
    ]
    part_ids = [
        F.when(~F.col("linked"), F.col(name)).alias(name)
        for name in ("part_a", "part_b")
    ]
    return (
        pairs.filter(is_within_radius(bbox_gaps))
        .withColumn("linked", is_within_radius([a[axis] - b[axis] for axis in _AXES]))
        .select(*_REGION_DAY_KEY, "a", "b", "linked", *part_ids)
    )


def _assign_pieces(members: DataFrame) -> DataFrame:
    """Assign each point a ``piece`` ID within its parent part (``whole``), which ``shape`` summarises."""
    shape = F.col("shape")
    piece_id = F.lit(0)
    for axis in _AXES:
        low = shape[f"low_{axis}"]
        high = shape[f"high_{axis}"]
        bin_index = F.floor(
            F.try_divide(F.col(axis) - low, high - low) * _SPLITS_PER_AXIS
        )
        piece_id = piece_id * _SPLITS_PER_AXIS + F.least(
            bin_index, F.lit(_SPLITS_PER_AXIS - 1)
        )
    piece_id = F.when(
        shape.points <= _SPLITS_PER_AXIS ** len(_AXES), F.col("detection_id")
    ).otherwise(piece_id)
    return members.select(
        F.col("part").alias("whole"), piece_id.alias("piece"), "detection_id", *_AXES
    )
