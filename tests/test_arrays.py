"""Test the array helpers against pure-Python reference implementations."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cindergrid.arrays import (
    expand_ranges,
    union_find_roots,
    batch_ranges_by_size,
    find_cycle_roots,
)
from tests import brute_force

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
pairs = st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)))


def as_arrays(items: list[tuple[int, int]]) -> np.ndarray:
    return np.array(items, dtype=np.int64).reshape(-1, 2).T


@deterministic_settings
@given(st.lists(st.integers(0, 25)), st.integers(1, 20))
def test_batches_cover_nonempty_items_once_and_respect_soft_limit(sizes, limit):
    batches = [
        sizes[start:stop]
        for start, stop in batch_ranges_by_size(np.array(sizes, dtype=np.int64), limit)
    ]
    assert [size for batch in batches for size in batch if size] == [
        size for size in sizes if size
    ]
    assert all(batch[0] > 0 and sum(batch[1:]) < limit for batch in batches)


@deterministic_settings
@given(pairs)
def test_expand_ranges_preserves_order(endpoints):
    ranges = [(min(pair), max(pair)) for pair in endpoints]
    expected = [
        (index, value)
        for index, bounds in enumerate(ranges)
        for value in range(*bounds)
    ]
    assert list(zip(*expand_ranges(*as_arrays(ranges)), strict=True)) == expected


@deterministic_settings
@given(st.permutations(range(40)))
def test_find_cycle_roots_returns_minimum_node_and_distance(successors):
    for node, actual in enumerate(
        zip(*find_cycle_roots(np.array(successors)), strict=True)
    ):
        cycle = [node]
        while successors[cycle[-1]] != node:
            cycle.append(successors[cycle[-1]])
        assert actual == (min(cycle), cycle.index(min(cycle)))


@deterministic_settings
@given(pairs)
def test_union_find_root_is_minimum_node_in_component(edges):
    components = brute_force.find_connected_components(
        range(30), lambda a, b: (a, b) in edges or (b, a) in edges
    )
    expected = {node: min(component) for component in components for node in component}
    assert dict(enumerate(union_find_roots(30, *as_arrays(edges)))) == expected
