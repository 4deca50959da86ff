"""NumPy helpers for processing a batch of rows within a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np


def batch_ranges_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges, each with a positive total size that exceeds ``limit`` by at most one item."""
    starts = np.searchsorted(
        np.cumsum(sizes), np.arange(0, sizes.sum(), limit), "right"
    )
    return pairwise([*np.unique(starts).tolist(), len(sizes)])


def expand_ranges(start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the half-open ranges ``[start, stop)`` into parallel arrays of range indices and values."""
    range_ids = np.repeat(np.arange(len(start)), stop - start)
    return (
        range_ids,
        np.arange(len(range_ids)) + (stop - np.cumsum(stop - start))[range_ids],
    )


def find_cycle_roots(successors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the smallest index in each node's cycle and the number of steps to it, using pointer jumping."""
    roots = np.arange(len(successors))
    steps = np.zeros_like(successors)
    stride = 1
    while (improved := np.flatnonzero(roots[successors] < roots)).size:
        roots[improved], steps[improved] = (
            roots[successors[improved]],
            steps[successors[improved]] + stride,
        )
        successors = successors[successors]
        stride = 2 * stride
    return roots, steps


def union_find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given undirected edges (src, dst).

    Vectorised union-find: each pass attaches every root to its smallest adjacent root, then compresses paths.
    """
    parents = np.arange(num_nodes)
    edges = np.stack([src, dst])
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    return parents
