"""Polygonize the pixels within a task into well-known text (WKT).

Vertices are indexed in row-major order within a plane. Each raster or polygon version gets its own plane, so that
one array can hold many of them. A pixel edge is encoded as 4 * start vertex + direction.
Directions are east, north, west and south, always with the pixel on the left.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cindergrid.arrays import (
    expand_ranges,
    union_find_roots,
    batch_ranges_by_size,
    find_cycle_roots,
)

FOREVER = 2**31 - 1

_ROW = 2**19
_PLANE = _ROW**2
_NORTH, _SOUTH = 1, 3
# Offsets indexed by direction: to the next vertex, to the adjacent pixel across the edge, and from the pixel's
# south-west corner to the edge's start vertex.
_ALONG = np.array([1, _ROW, -1, -_ROW])
_ACROSS = np.array([-_ROW, 1, _ROW, -1])
_START = np.array([0, 1, _ROW + 1, _ROW])
_SIDES_AT_ONCE = 1_000_000


class _BoundaryEdges(NamedTuple):
    """Boundary edges, each with its pixel's final connected component (``patch``) and its valid range of stages."""

    side: np.ndarray
    patch: np.ndarray
    since: np.ndarray
    until: np.ndarray


class PolygonVersions(NamedTuple):
    """Component geometries, each with its raster id (``picture``) and valid range of stages ``[since, until)``."""

    picture: np.ndarray
    since: np.ndarray
    until: np.ndarray
    outline: pa.Array


def polygonize_versions(
    x: np.ndarray,
    y: np.ndarray,
    stage: np.ndarray,
    raster_id: np.ndarray,
    pixels_per_degree: int,
) -> Iterator[PolygonVersions]:
    """Yield a MULTIPOLYGON for each version of each component, a set of a raster's pixels that eventually connect.

    Pixel (x, y) is present from its ``stage`` onwards. A component's last version is valid until ``FOREVER``.
    """
    vertex = raster_id * _PLANE + (y + _ROW // 2) * _ROW + x + _ROW // 2
    order = np.argsort(vertex)
    edges = _find_boundary_edges(vertex[order], stage[order])
    changes, spans = np.unique(
        edges.patch * (FOREVER + 1) + [edges.since, edges.until], return_inverse=True
    )
    (components, stages), (first, end) = np.divmod(changes, FOREVER + 1), spans.reshape(
        2, -1
    )
    added, removed = (
        np.bincount(bounds, minlength=len(changes)) for bounds in (first, end)
    )
    for start, stop in batch_ranges_by_size(np.cumsum(added - removed), _SIDES_AT_ONCE):
        edge_idx, version = expand_ranges(
            first.clip(start, stop), end.clip(start, stop)
        )
        polygons, version = _trace_polygons(
            np.sort((version - start) * 4 * _PLANE + edges.side[edge_idx]),
            pixels_per_degree,
        )
        change_idx = start + np.unique(version)
        outlines = _format_wkt_lists(polygons, version, "MULTIPOLYGON")
        yield PolygonVersions(
            raster_id[order[components[change_idx]]],
            stages[change_idx],
            stages[change_idx + 1],
            outlines,
        )


def _find_boundary_edges(vertex: np.ndarray, stage: np.ndarray) -> _BoundaryEdges:
    """Find the boundary edges of the pixels at these sorted vertices. An edge expires when the adjacent pixel appears."""
    adjacent = vertex + _ACROSS[:, None]
    neighbour = np.searchsorted(vertex[:-1], adjacent)
    has_neighbour = vertex[neighbour] == adjacent
    component = union_find_roots(
        len(vertex), np.nonzero(has_neighbour)[1], neighbour[has_neighbour]
    )

    until = np.where(has_neighbour, stage[neighbour], FOREVER)
    direction, pixel = np.nonzero(until > stage)
    edge = (vertex[pixel] % _PLANE + _START[direction]) * 4 + direction
    return _BoundaryEdges(edge, component[pixel], stage[pixel], until[direction, pixel])


def _trace_polygons(
    edges: np.ndarray, pixels_per_degree: int
) -> tuple[pa.Array, np.ndarray]:
    """Return the polygons enclosed by the sorted edges, and the plane of each. A ring's id is its first edge."""
    vertex, direction = np.divmod(edges, 4)
    next_edge = _find_next_edges(vertex, direction)
    ring, steps_to_first = find_cycle_roots(next_edge)
    shell = _find_exterior_rings(vertex, direction, ring)

    # A ring's first edge is also its last turn, which closes the ring.
    ring_starts = np.flatnonzero(steps_to_first == 0)
    turns = next_edge[direction[next_edge] != direction]
    points = np.r_[ring_starts, turns[np.argsort(-steps_to_first[turns])]]
    points = points[np.lexsort([ring[points], shell[points]])]
    rings = _format_wkt_lists(
        _format_coordinates(vertex[points], pixels_per_degree), ring[points]
    )
    return (
        _format_wkt_lists(rings, np.sort(shell[ring_starts])),
        vertex[np.unique(shell[ring_starts])] // _PLANE,
    )


def _find_next_edges(vertex: np.ndarray, direction: np.ndarray) -> np.ndarray:
    """Return each edge's successor. A vertex where two pixels touch only diagonally has two outgoing edges.

    Turning left there keeps the pixels separate. If that would create an invalid, self-touching ring,
    turn right instead so that the loop becomes a hole.
    """
    first_outgoing = np.searchsorted(vertex, vertex + _ALONG[direction])
    last_outgoing = first_outgoing + np.r_[np.diff(vertex) == 0, False][first_outgoing]
    left = np.where(
        direction[first_outgoing] == (direction + 1) % 4, first_outgoing, last_outgoing
    )
    right = first_outgoing + last_outgoing - left
    ring, _ = find_cycle_roots(left)
    return np.where(ring[right] == ring, right, left)


def _find_exterior_rings(
    vertex: np.ndarray, direction: np.ndarray, ring: np.ndarray
) -> np.ndarray:
    """Return the exterior ring of each edge's polygon.

    Only a hole starts northwards. The nearest edge to its west belongs to an earlier ring of the same polygon.
    """
    holes = np.unique(ring[direction[ring] == _NORTH])
    southward = direction == _SOUTH
    west_rings = ring[southward][
        np.searchsorted(vertex[southward], vertex[holes] + _ROW) - 1
    ]
    return union_find_roots(len(ring), holes, west_rings)[ring]


def _format_coordinates(vertex: np.ndarray, pixels_per_degree: int) -> pa.Array:
    latitude, longitude = (
        pa.array(np.round((index - _ROW // 2) / pixels_per_degree, 5)).cast(pa.string())
        for index in np.divmod(vertex % _PLANE, _ROW)
    )
    return pc.binary_join_element_wise(longitude, latitude, " ")


def _format_wkt_lists(
    elements: pa.Array, group: np.ndarray, prefix: str = ""
) -> pa.Array:
    """Join consecutive elements with the same ``group`` into a parenthesized, comma-separated list."""
    offsets = np.flatnonzero(np.r_[True, np.diff(group) != 0, True]).astype(np.int32)
    joined = pc.binary_join(pa.ListArray.from_arrays(offsets, elements), ",")
    return pc.binary_join_element_wise(f"{prefix}(", joined, ")", "")
