"""Test queries on small synthetic inputs against hand-calculated results."""

import math

import pytest
from cindergrid.queries import all_queries
from tests.builders import archive, day, detection, moment, region, stored, write_tables
from tests.compare import assert_same_rows

CELL = ("north", 10.0, 10.0)


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: all_queries()[name](
        spark, write_tables(tmp_path, **tables)
    )


def test_hot_spots(run):
    """Two of the 25 cells have 4 and 1 fire days, giving a mean of 0.2 and a standard deviation of 0.8."""
    rows = [detection(0.5, 0.5, day_offset) for day_offset in [0, 1, 2, 3, 3]] + [
        detection(0, 0),
        detection(5, 5),
    ]
    centre_score = (4 - 9 * 0.2) / (0.8 * math.sqrt(9 * 16 / 24))
    corner_score = (1 - 4 * 0.2) / (0.8 * math.sqrt(4 * 21 / 24))
    result_df = run(
        "fire_hot_spots", detections=rows, study_regions=[region(bbox="0,0,1,1")]
    )
    assert_same_rows(
        result_df,
        [
            ("north", 0.5, 0.5, 4, 4, centre_score),
            ("north", 0.0, 0.0, 1, 1, corner_score),
        ],
    )


def test_reburn_intervals(run):
    rows = [detection(on=day_offset) for day_offset in [0, 89, 179, 179, 289, 689]] + [
        detection(10.02, on=500)
    ]
    expected = [("north", 0, 2, 100.0, 2 / 3), ("north", 1, 1, 400.0, 1 / 3)]
    assert_same_rows(run("reburn_intervals", detections=rows), expected)


def test_matched_day_contrast(run):
    """The contrast is 30 - (20 + 24) / 2 = 8 for Sundays and 14 - 10 = 4 for Mondays. Tuesday and February are unmatched."""
    weather = archive(
        days=[0, 7, 14, 1, 8, 2, 28],
        temp_max=[30.0, 20.0, 24.0, 14.0, 10.0, 50.0, -9.0],
    )
    result_df = run(
        "matched_day_contrast",
        detections=[detection(on=day_offset) for day_offset in range(3)],
        weather_archives=[weather],
    )
    assert_same_rows(
        result_df.filter("variable = 'temp_max'"), [("north", "temp_max", 2, 6.0, 2.0)]
    )


def test_nearest_and_interpolated_weather_joins(run):
    """At the equator, adjacent cells are 27,799 m apart. A diagonal neighbour is 39,313 m away and gets half the weight."""
    temp_by_coords = {
        (0.25, 0.0): 10.0,
        (-0.25, 0.0): 20.0,
        (0.25, 0.25): 40.0,
        (0.5, 0.0): 99.0,
    }
    tables = {
        "detections": [detection(0, 0), detection(0, 0, on=1)],
        "weather_archives": [
            archive(*coords, temp_max=[temp]) for coords, temp in temp_by_coords.items()
        ],
    }
    nearest_df = run("nearest_weather_join", **tables).select(
        "date", "weather_lat", "distance_m", "temp_max"
    )
    assert_same_rows(
        nearest_df, [(day(0), -0.25, 27_799, 20.0), (day(1), None, None, None)]
    )
    interpolated = sorted(
        run("interpolated_weather_join", **tables)
        .select("weather_cells", "temp_max")
        .collect()
    )
    assert interpolated == [
        (0, None),
        (3, pytest.approx((10 + 20 + 40 / 2) / 2.5, abs=1e-3)),
    ]


def test_local_day_join(run):
    """At UTC+10, the local date rolls over at 14:00 UTC."""
    rows = [
        detection(frp=1, acq_time="1359"),
        detection(frp=2, acq_time="1400"),
        detection(on=1, frp=4, acq_time="5"),
    ]
    weather = archive(days=[0, 1], temp_max=[20.0, 30.0], utc_offset_seconds=36_000)
    result_df = run(
        "local_day_join",
        detections=[*rows, detection(acq_time="2460")],
        weather_archives=[weather],
    )
    expected = [(day(0), 1, 1.0, 0, 20.0), (day(1), 2, 6.0, 1, 30.0)]
    assert_same_rows(
        result_df.select(
            "date", "detection_count", "total_frp", "shifted_count", "temp_max"
        ),
        expected,
    )


def test_vegetation_fires(run):
    high_confidence = {"confidence": "h", "type": "0"}
    rows = [
        detection(frp=1, **high_confidence),
        detection(frp=2, landed_at=moment(9), **high_confidence),
        detection(10.01, frp=4, confidence="n", type="0"),
        detection(10.02, frp=8, confidence="l", type="0"),
        detection(10.03, frp=16, **high_confidence),
        detection(10.03, frp=16, landed_at=moment(9), confidence="h", type="1"),
    ]
    archives = [archive(temp_max=[20.0]), archive(temp_max=[21.0], landed_at=moment(1))]
    result_df = run(
        "vegetation_cell_day_join", detections=rows, weather_archives=archives
    )
    assert_same_rows(
        result_df.select("detection_count", "total_frp", "temp_max"), [(2, 6.0, 21.0)]
    )


def test_delivery_delays(run):
    rows = [detection(landed_at=moment(days)) for days in [0.9, 1.0, 1.9, 30]] + [
        detection(acq_date="2020-1-5")
    ]
    expected = [("north", 0, 1, 0.25), ("north", 1, 2, 0.75), ("north", 30, 1, 1.0)]
    assert_same_rows(run("delivery_delays", detections=rows), expected)


def test_weather_drift(run):
    """The share of rows in the 10, 12 and null bins shifts from 3/4, 1/4 and 0 to 1/2, 0 and 1/2."""
    rows = [stored(temp_max=temp) for temp in [10.0, 11.0, 11.0, 12.0]]
    rows += [stored(on=1200, temp_max=temp) for temp in [10.5, None]]
    result_df = run("weather_drift", cell_day_history=rows).filter(
        "variable IN ('temp_max', 'humidity')"
    )
    assert_same_rows(
        result_df,
        [
            ("north", "temp_max", 4, 2, 11.0, 10.5, 0.5),
            ("north", "humidity", 4, 2, 1.0, 1.0, 0.0),
        ],
    )


@pytest.fixture
def series() -> dict[str, list[dict]]:
    """Return tables with rain on day 0, dry days 1-12 and 16, a gap on days 13-15, and fires on days 8 and 16."""
    temps = [10.0, None, None, 16.0, *map(float, range(20, 29)), None]
    weather = archive(
        days=[*range(13), 16], temp_max=temps, precipitation=[5.0, *[0.5] * 12, 0.0]
    )
    return {
        "weather_archives": [weather],
        "detections": [detection(on=8), detection(on=8), detection(on=16)],
    }


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("weather_gaps", [(day(13), day(15), 3)]),
        (
            "fill_weather_nulls",
            [
                (day(1), "temp_max", 12.0, "interpolated"),
                (day(2), "temp_max", 14.0, "interpolated"),
                (day(16), "temp_max", 0.0, "zero"),
            ],
        ),
        (
            "antecedent_weather",
            [(day(8), 3.5, 8.5, 8, 23.0, 8), (day(16), 2.0, 11.0, 13, 28.0, 16)],
        ),
        ("dry_spells", [(day(1), day(12), 12, 28.0, 2)]),
        ("temperature_anomalies", [(day(8), 24.0, 11, 2.0, 6 / 11)]),
    ],
)
def test_weather_series(run, series, name, expected):
    assert_same_rows(run(name, **series), [(*CELL, *row) for row in expected])


def test_fire_energy_inventory(run):
    """Power is 3 MW from 14:00 to 22:00, then 10 MW until 06:00. Days 37 and 38 fall in different time buckets."""
    readings = [
        (10.0, 37, "2000", 1),
        (10.01, 37, "2000", 9),
        (10.01, 37, "2000", 2),
        (10.0, 38, "0", 10),
    ]
    readings += [(10.0, 40, "600", 0), (10.0, 45, "1260", 5), (10.0, 46, "1200", -1)]
    rows = [
        detection(lat, on=day_offset, acq_time=time, frp=frp, type="0")
        for lat, day_offset, time, frp in readings
    ]
    hours_and_mwh_by_day = {37: (10, 8 * 3 + 2 * 10), 38: (6, 6 * 10), 40: (12, 0)}
    expected = [
        (
            *CELL,
            day(day_offset),
            hours * 3600,
            energy_mwh * 3600.0,
            energy_mwh * 3600 * 0.368,
        )
        for day_offset, (hours, energy_mwh) in hours_and_mwh_by_day.items()
    ]
    assert_same_rows(
        run("fire_energy_inventory", detections=[*rows, detection(type="1")]), expected
    )
