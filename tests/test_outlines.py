"""Tests that rasterize fire outlines and compare them with a brute-force rasterization of detection footprints."""

import datetime as dt
import math
import re
from itertools import chain, pairwise, product
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cindergrid.functions.raster import PIXEL_HEIGHT_KM, PIXELS_PER_DEGREE
from cindergrid.operators import rings
from cindergrid.operators.burned_area import FootprintConfig
from cindergrid.operators.outlines import TILES_PER_DEGREE, get_outlines_as_of
from cindergrid.queries.fires import fire_event_outlines
from cindergrid.workspace import checkpoint
from tests import brute_force
from tests.builders import day, detection, write_tables

Pixels = set[tuple[int, int]]


def rasterize_multipolygon(wkt: str, scale: int) -> Pixels:
    """Validate a WKT MULTIPOLYGON and return the pixels it covers."""
    pixels = set()
    for polygon in re.findall(r"\(\([^()]+(?:\),\([^()]+)*\)\)", wkt):
        (interior, signed_area), *holes = (
            rasterize_ring(ring, scale) for ring in re.findall(r"\(([^()]+)\)", polygon)
        )
        assert signed_area > 0
        for hole, signed_area in holes:
            assert signed_area < 0 and hole < interior
            interior -= hole
        assert not interior & pixels
        pixels |= interior
    return pixels


def rasterize_ring(ring_text: str, scale: int) -> tuple[Pixels, int]:
    """Return the pixels a ring encloses and its signed area, which is negative for clockwise rings."""
    vertices = [
        tuple(round(float(value) * scale) for value in point.split())
        for point in ring_text.split(",")
    ]
    assert vertices[0] == vertices[-1] and len(set(vertices)) == len(vertices) - 1
    min_x, interior = min(vertices)[0], set()
    for (x, y), (_, next_y) in pairwise(vertices):
        interior ^= {
            (column, row)
            for column in range(min_x, x)
            for row in range(min(y, next_y), max(y, next_y))
        }
    return interior, sum(x * (next_y - y) for (x, y), (_, next_y) in pairwise(vertices))


def pixel_width_km(y: float) -> float:
    return PIXEL_HEIGHT_KM * math.cos(math.radians(y / PIXELS_PER_DEGREE))


def footprint_pixels(record: brute_force.Detection) -> Pixels:
    def rasterize_axis(
        degrees: float, km: float | None, pixel_km: float, limit: int
    ) -> set[int]:
        center = degrees * PIXELS_PER_DEGREE
        half_extent = (km if km and 0 < km <= 10 else 0.375) / pixel_km / 2
        candidates = range(
            math.floor(center - half_extent) - 1, math.ceil(center + half_extent) + 1
        )
        pixels = {
            math.floor(center),
            *[
                pixel
                for pixel in candidates
                if abs(pixel + 0.5 - center) <= half_extent
            ],
        }
        return {
            min(max(pixel, -limit * PIXELS_PER_DEGREE), limit * PIXELS_PER_DEGREE - 1)
            for pixel in pixels
        }

    if not record.is_on_globe:
        return set()
    columns = rasterize_axis(
        record.lon, record.scan, pixel_width_km(record.lat * PIXELS_PER_DEGREE), 180
    )
    return {
        (x, y)
        for x in columns
        for y in rasterize_axis(record.lat, record.track, PIXEL_HEIGHT_KM, 90)
    }


def area_km2(pixels: Pixels) -> float:
    return sum(pixel_width_km(y + 0.5) * PIXEL_HEIGHT_KM for _, y in pixels)


def perimeter_km(pixels: Pixels) -> float:
    return sum(
        edge_km
        for x, y in pixels
        for neighbor, edge_km in [
            ((x - 1, y), PIXEL_HEIGHT_KM),
            ((x + 1, y), PIXEL_HEIGHT_KM),
            ((x, y - 1), pixel_width_km(y)),
            ((x, y + 1), pixel_width_km(y + 1)),
        ]
        if neighbor not in pixels
    )


def assert_outlines_match_pixels(*rasters: list[list[tuple[int, int]]]) -> None:
    """Assert that outlines cover exactly the cumulative pixels. Each raster lists the pixels added at each stage."""
    x, y, stage, raster_id = np.array(
        [
            (*pixel, stage, raster_id)
            for raster_id, raster in enumerate(rasters)
            for stage, new_pixels in enumerate(raster)
            for pixel in new_pixels
        ]
    ).T
    rasterized = [
        (*version, rasterize_multipolygon(outline.as_py(), 2))
        for versions in rings.polygonize_versions(
            x, y, stage, raster_id, pixels_per_degree=2
        )
        for *version, outline in zip(*versions, strict=True)
    ]
    for raster_id, raster in enumerate(rasters):
        for stage in range(len(raster)):
            active = [
                pixels
                for key, start, end, pixels in rasterized
                if key == raster_id and start <= stage < end
            ]
            assert sorted(chain(*active)) == sorted(chain(*raster[: stage + 1]))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(st.permutations([(x, y) for x in range(-3, 4) for y in range(-3, 4)]))
def test_outline_matches_pixels_at_every_stage(pixels):
    assert_outlines_match_pixels([[pixel] for pixel in pixels])


@pytest.mark.parametrize("sides_at_once", [1, 700, 10**6])
def test_rasters_are_polygonized_independently_at_any_batch_size(
    monkeypatch, sides_at_once
):
    monkeypatch.setattr(rings, "_SIDES_AT_ONCE", sides_at_once)
    rng = Random(1)
    grid = list(product(range(-8, 8), repeat=2))
    pixel_samples = [rng.sample(grid, 200) for _ in range(3)]
    staged_rasters = [
        [[], pixels[:90], [], pixels[90:150], pixels[150:], []]
        for pixels in pixel_samples
    ]
    nested_rings = [[(x, y) for x, y in grid if max(abs(x), abs(y)) in (1, 3, 5)]]
    assert_outlines_match_pixels(*staged_rasters, nested_rings)


def test_daily_event_outline_area_and_perimeter_match_brute_force(
    spark, tmp_path, awkward
):
    rows = [
        row
        for row in awkward["detections"][:700]
        if not (row["latitude"] or "").startswith(("89", "90"))
    ]
    result = fire_event_outlines(
        spark, write_tables(tmp_path, detections=rows)
    ).collect()
    versions_by_event = brute_force.group_by(result, lambda row: tuple(row[:4]))
    for origin, detections in brute_force.find_fire_events(rows).items():
        burned_pixels, date, versions = (
            set(),
            origin.date,
            versions_by_event.pop(origin, []),
        )
        replaced_count = sum(
            not (km and 0 < km <= 10)
            for record in detections
            for km in (record.scan, record.track)
        )
        assert all(row.replaced_sizes == replaced_count for row in versions)
        while date <= max(record.date for record in detections):
            new_pixels = (
                set().union(
                    *[
                        footprint_pixels(record)
                        for record in detections
                        if record.date == date
                    ]
                )
                - burned_pixels
            )
            burned_pixels |= new_pixels
            active = [
                row
                for row in versions
                if row.valid_from <= date < (row.valid_to or dt.date.max)
            ]
            assert sorted(
                chain(
                    *[
                        rasterize_multipolygon(row.outline, PIXELS_PER_DEGREE)
                        for row in active
                    ]
                )
            ) == sorted(burned_pixels)
            new_versions = [row for row in active if row.valid_from == date]
            metrics = {
                (row.new_area_km2, row.burned_area_km2, row.perimeter_km)
                for row in new_versions
            }
            expected = pytest.approx(
                (
                    area_km2(new_pixels),
                    area_km2(burned_pixels),
                    perimeter_km(burned_pixels),
                ),
                abs=1e-5,
            )
            assert list(metrics) == ([expected] if new_pixels else [])
            date += dt.timedelta(days=1)
    assert not versions_by_event


def test_footprint_at_pole_covers_each_longitude_once(spark, tmp_path):
    tiles = fire_event_outlines(
        spark, write_tables(tmp_path, detections=[detection(90, 20)])
    ).collect()
    corners = sorted(
        (tile.tile_lat * TILES_PER_DEGREE, tile.tile_lon * TILES_PER_DEGREE)
        for tile in tiles
    )
    assert corners == [
        (90 * TILES_PER_DEGREE - 1, x)
        for x in range(-180 * TILES_PER_DEGREE, 180 * TILES_PER_DEGREE)
    ]


def test_as_of_outlines_preserve_footprint_size_and_cover_days_without_growth(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        detections=[
            detection(60.1, 10.1, offset, scan="16", track="6") for offset in (0, 0, 1)
        ],
    )
    versions_df = checkpoint(
        fire_event_outlines(spark, data_dir, FootprintConfig(nominal_km=2, max_km=20))
    )
    first_day, second_day, third_day = (
        get_outlines_as_of(versions_df, day(offset)).collect() for offset in range(3)
    )
    assert (
        sorted(row.outline for row in first_day)
        == sorted(row.outline for row in second_day)
        and not third_day
    )
    for rows, new_area in [(first_day, 96), (second_day, 0)]:
        (metrics,) = {
            (row.new_area_km2, row.burned_area_km2, row.perimeter_km) for row in rows
        }
        assert metrics == pytest.approx((new_area, 96, 44), rel=0.03)


def test_wkt_size_scales_linearly_with_day_count(spark, tmp_path):
    rng = Random(2)
    rows = [
        detection(
            rng.uniform(9.88, 10.12),
            rng.uniform(9.88, 10.12),
            offset,
            region=str(num_days),
        )
        for num_days in (100, 400)
        for offset in range(num_days)
    ]
    versions_df = fire_event_outlines(spark, write_tables(tmp_path, detections=rows))
    sizes = dict(
        versions_df.selectExpr("region", "length(outline) AS size")
        .groupBy("region")
        .sum("size")
        .collect()
    )
    assert 3 < sizes["400"] / sizes["100"] < 5
