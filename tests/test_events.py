"""Test fire events, ignitions and clusters against brute-force pairwise searches."""

import math
from functools import cache
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from cindergrid.frames import create_small_dataframe
from cindergrid.functions.sphere import METRES_PER_DEGREE
from cindergrid.operators.clusters import _clusters_of_cubes, cluster_detections
from cindergrid.operators.components import connected_components
from cindergrid.operators.detections import burning_cell_days, filter_valid_detections
from cindergrid.operators.ignitions import (
    TILE_KEYS,
    replicate_to_tiles,
    trace_ignitions,
)
from cindergrid.queries import fires
from cindergrid.queries.quality import RESOLVE_WEATHER_CONFLICTS_SQL
from tests import brute_force
from tests.builders import detection, make_dataframe, write_tables
from tests.compare import assert_same_rows, collect_rows, run_sql


def expected_events(detections: list[dict]) -> list[tuple]:
    return [
        (
            *origin,
            max(det.date for det in event_detections),
            len({det.cell_day[2:] for det in event_detections}),
            len({det.cell_day for det in event_detections}),
            len(event_detections),
            brute_force.total_frp(event_detections),
        )
        for origin, event_detections in brute_force.find_fire_events(detections).items()
    ]


def expected_ignitions(detections: list[dict]) -> list[tuple]:
    cell_days = sorted({det.cell_day for det in brute_force.usable(detections)})

    @cache
    def find_parents(child):
        return [
            other
            for other in cell_days
            if (child.date - other.date).days == 1 and child.is_beside(other)
        ]

    @cache
    def find_ignition(child):
        return min(map(find_ignition, find_parents(child)), default=child)

    return [
        (
            cell_day.region,
            cell_day.lat,
            cell_day.lon,
            cell_day.date,
            len(find_parents(cell_day)),
            *ignition[1:],
            (cell_day.date - ignition.date).days,
        )
        for cell_day in cell_days
        for ignition in [find_ignition(cell_day)]
    ]


def expected_clusters(detections: list[dict], metres: float = 1500) -> list[tuple]:
    def is_within_distance(a, b):
        return brute_force.haversine_metres(a.lat, a.lon, b.lat, b.lon) <= metres

    valid_detections = [
        det for det in brute_force.usable(detections) if det.is_on_globe
    ]
    return [
        (
            min(ids),
            *region_day,
            len(cluster),
            brute_force.total_frp(cluster),
            min(lats),
            max(lats),
            min(lons),
            max(lons),
        )
        for region_day, daily_detections in brute_force.group_by(
            valid_detections, lambda det: (det.region, det.date)
        ).items()
        for cluster in brute_force.find_connected_components(
            daily_detections, is_within_distance
        )
        for ids, _, _, lats, lons, *_ in [zip(*cluster, strict=True)]
    ]


def generate_spreading_fires(seed: int) -> list[dict]:
    """Generate one fire that crosses 150 cells in a straight line, plus many overlapping random-walk fires."""
    rng = Random(seed)
    rows = [detection(-10 + step / 4, 20 - step / 4, step) for step in range(150)]
    for _ in range(60):
        y = rng.randint(-10, 10)
        x = rng.randint(-10, 10)
        start_day = rng.randint(0, 30)
        for day_offset in range(start_day, start_day + rng.randint(1, 25)):
            y = y + rng.randint(-1, 1)
            x = x + rng.randint(-1, 1)
            rows.append(detection(y / 4, x / 4, day_offset))
    return rows


parametrize_queries = pytest.mark.parametrize(
    ("query", "expected"),
    [
        (fires.fire_events, expected_events),
        (fires.trace_ignitions, expected_ignitions),
        (fires.daily_fire_clusters, expected_clusters),
    ],
)


@parametrize_queries
def test_matches_brute_force_on_sample_tables(spark, sample_dir, query, expected):
    rows = pq.read_table(f"{sample_dir}/detections.parquet").to_pylist()
    region_groups = brute_force.group_by(rows, lambda row: row["region"]).values()
    assert_same_rows(
        query(spark, sample_dir),
        [row for region_rows in region_groups for row in expected(region_rows)],
    )


@parametrize_queries
def test_matches_brute_force_on_edge_cases_and_long_chains(
    spark, tmp_path, awkward, query, expected
):
    rows = awkward["detections"] + generate_spreading_fires(1)
    assert_same_rows(
        query(spark, write_tables(tmp_path, detections=rows)), expected(rows)
    )


def test_event_growth_counts_newly_burned_cells(spark, awkward_dir, awkward):
    resolved_rows = collect_rows(run_sql(RESOLVE_WEATHER_CONFLICTS_SQL, awkward_dir))
    weather = {
        (region, date, lat, lon): values[1:6]
        for region, lat, lon, date, *values in resolved_rows
    }
    expected = []
    for origin, event_detections in brute_force.find_fire_events(
        awkward["detections"]
    ).items():
        for date, daily_detections in brute_force.group_by(
            event_detections, lambda det: det.date
        ).items():
            cell_days = {det.cell_day for det in daily_detections}
            new_cells = {cell_day[2:] for cell_day in cell_days} - {
                det.cell_day[2:] for det in event_detections if det.date < date
            }
            means = map(
                brute_force.mean,
                zip(
                    *[weather.get(cell_day, [None] * 5) for cell_day in cell_days],
                    strict=True,
                ),
            )
            expected.append(
                (
                    *origin,
                    date,
                    len(cell_days),
                    len(new_cells),
                    len(daily_detections),
                    brute_force.total_frp(daily_detections),
                    *means,
                )
            )
    assert_same_rows(fires.fire_event_growth(spark, awkward_dir), expected)


def test_ignitions_propagate_across_tile_boundaries(spark):
    rows = generate_spreading_fires(2)[120:]
    traced_df = trace_ignitions(
        burning_cell_days(make_dataframe(spark, "detections", rows)),
        tile_cells=8,
        tile_days=5,
    )
    assert_same_rows(traced_df, expected_ignitions(rows))


def test_ignition_tracing_bounds_group_size_on_twelve_years_of_dense_data(spark):
    num_days, grid_size = 4475, 6
    dense_df = spark.range(num_days * grid_size**2).selectExpr(
        "'north' AS region",
        f"id % {grid_size} - 3 AS cell_y",
        f"id DIV {grid_size} % {grid_size} - 3 AS cell_x",
        f"date_add(DATE '2013-01-01', int(id DIV {grid_size**2})) AS date",
    )
    group_sizes = [
        row["count"]
        for row in replicate_to_tiles(dense_df, 32, 256)
        .groupBy(TILE_KEYS)
        .count()
        .collect()
    ]
    assert len(group_sizes) >= 4 * 18 and max(group_sizes) == 4 * 4 * 257
    # For each day traced back, an ancestor can be one cell further south-west.
    check_expr = (
        "ignition_date = DATE '2013-01-01' AND ignition_lat = greatest(grid_lat - age_days / 4, -0.75) "
        "AND ignition_lon = greatest(grid_lon - age_days / 4, -0.75)"
    )
    assert collect_rows(
        trace_ignitions(dense_df)
        .selectExpr(f"{check_expr} AS is_right")
        .groupBy("is_right")
        .count()
    ) == [(True, num_days * grid_size**2)]


def test_dense_clusters_merge_only_if_a_point_pair_is_within_distance(spark):
    """Two dense diagonal lines are just inside or outside the distance threshold; their bounding boxes are always inside."""
    rng = Random(3)
    rows = [
        detection(
            offset_m / METRES_PER_DEGREE,
            (offset_m + side * gap_m * math.sqrt(2)) / METRES_PER_DEGREE,
            day_offset,
        )
        for day_offset, gap_m in enumerate([1499.9, 1500.1])
        for side in (0, 1)
        for offset_m in [rng.uniform(0, 700) - side * 1060 for _ in range(250)]
    ]
    rows += [detection(0.0, 0.0, 1) for _ in range(100)]
    expected = expected_clusters(rows)
    assert len(expected) == 3
    assert_same_rows(
        cluster_detections(
            filter_valid_detections(make_dataframe(spark, "detections", rows))
        ),
        expected,
    )


@pytest.mark.parametrize("metres", [600, 1500])
def test_clusters_span_antimeridian_and_pole(spark, metres):
    rng = Random(4)
    spread = metres * 7 / METRES_PER_DEGREE
    rows = [
        detection(90 - rng.uniform(0, spread), rng.uniform(-180, 180))
        for _ in range(200)
    ]
    rows += [
        detection(
            rng.uniform(0, 2 * spread),
            rng.choice([-1, 1]) * (180 - rng.uniform(0, spread)),
        )
        for _ in range(250)
    ]
    clusters_df = cluster_detections(
        filter_valid_detections(make_dataframe(spark, "detections", rows)), metres
    )
    assert_same_rows(clusters_df, expected_clusters(rows, metres))


@pytest.mark.parametrize(
    ("max_tile_points", "points_left"), [(4096, 40), (250, 340), (0, 540)]
)
def test_reshuffles_only_boundary_clusters_and_oversized_tiles(
    spark, with_settings, monkeypatch, max_tile_points, points_left
):
    """One chain crosses the equator, a tile boundary. The scattered fires on the other two days are far from any boundary."""
    rng, point_counts = Random(6), []
    rows = [detection(step * 1400 / METRES_PER_DEGREE, 10.0) for step in range(-20, 20)]
    rows += [
        detection(
            rng.uniform(0.6, 0.8),
            rng.uniform(9.6, 9.8),
            day_offset,
            rng.choice([None, 1.5, 4.0]),
        )
        for day_offset in [1] * 200 + [2] * 300
    ]

    def count_and_cluster(points, reach):
        point_counts.append(points.count())
        return _clusters_of_cubes(points, reach)

    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 64})
    monkeypatch.setattr(
        "cindergrid.operators.tile_clusters.MAX_TILE_POINTS", max_tile_points
    )
    monkeypatch.setattr(
        "cindergrid.operators.clusters._clusters_of_cubes", count_and_cluster
    )
    assert_same_rows(
        cluster_detections(
            filter_valid_detections(make_dataframe(spark, "detections", rows))
        ),
        expected_clusters(rows),
    )
    assert point_counts == [points_left]


def test_connected_components_span_multiple_chunks(spark, with_settings):
    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 200})
    rng = Random(5)
    nodes = rng.sample(range(-5000, 5000), 1500)
    chain = nodes[:900]
    star = nodes[900:1400]
    pairs = nodes[1400:]
    groups = [chain, star, *zip(pairs[::2], pairs[1::2], strict=True)]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(star[0], node) for node in star],
        *groups[2:],
    ]
    edges_df = create_small_dataframe(
        spark,
        [(*edge, rng.random()) for edge in edges],
        "a bigint, b bigint, place double",
    )
    components_df = connected_components(edges_df, ["place"], chunk=200)
    assert_same_rows(
        components_df, [(node, min(group)) for group in groups for node in group]
    )


def test_event_centres_match_detection_centroids(spark, awkward_dir, awkward):
    def compute_centroid(
        detections: list[brute_force.Detection],
    ) -> tuple[float, float]:
        lat, lon = np.radians([(det.lat, det.lon) for det in detections]).T
        x, y, z = np.sum(
            [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1
        )
        return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(
            math.atan2(y, x)
        )

    valid_ids = {
        det.id for det in brute_force.usable(awkward["detections"]) if det.is_on_globe
    }
    tracks = {
        (tuple(row[:4]), row.date): row
        for row in fires.fire_event_tracks(spark, awkward_dir).collect()
    }
    for origin, event_detections in brute_force.find_fire_events(
        row for row in awkward["detections"] if row["detection_id"] in valid_ids
    ).items():
        prev_centroid = None
        for date, daily_detections in sorted(
            brute_force.group_by(event_detections, lambda det: det.date).items()
        ):
            row, centroid = tracks.pop((origin, date)), compute_centroid(
                daily_detections
            )
            assert row.detection_count == len(daily_detections)
            assert (
                brute_force.haversine_metres(row.centre_lat, row.centre_lon, *centroid)
                < 0.01
            )
            assert row.moved_m == (
                prev_centroid
                and round(brute_force.haversine_metres(*prev_centroid, *centroid))
            )
            prev_centroid = centroid
    assert not tracks


def test_track_bearing_is_null_without_movement(spark, tmp_path):
    positions = [(0, 0), (0.1, 0), (0.1, 0.1), (0.1, 0.1), (0, 0), (0, -0.1)]
    rows = [
        detection(*position, day_offset)
        for day_offset, position in enumerate(positions)
    ]
    track_df = fires.fire_event_tracks(
        spark, write_tables(tmp_path, detections=rows)
    ).orderBy("date")
    assert [row.bearing for row in track_df.collect()] == [None, 0, 90, None, 225, 270]
