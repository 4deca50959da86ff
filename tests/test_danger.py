"""Test fire danger ratings against the published worked example and a sequential day-by-day reference."""

import math
from random import Random

import pyarrow as pa
import pytest

from cindergrid.operators import danger
from cindergrid.queries.weather import fire_danger_ratings, fire_rate_by_danger_class
from tests import brute_force
from tests.builders import archive, day, detection, write_tables
from tests.compare import assert_same_rows, collect_rows

APRIL_13 = 99
# Weather inputs and the six daily outputs for the first days of the worked example in Van Wagner and Pickett (1985).
EXAMPLE_WEATHER = {
    "temp_max": [17.0, 20.0, 8.5, 6.5, 13.0],
    "humidity": [42.0, 21.0, 40.0, 25.0, 34.0],
    "wind_max": [25.0, 25.0, 17.0, 6.0, 24.0],
    "precipitation": [0.0, 2.4, 0.0, 0.0, 0.0],
}
EXAMPLE_RATINGS = [
    (87.7, 8.5, 19.0, 10.9, 8.5, 10.1),
    (86.2, 10.4, 23.6, 8.8, 10.4, 9.3),
    (87.0, 11.8, 26.1, 6.5, 11.7, 7.6),
    (88.8, 13.2, 28.2, 4.9, 13.1, 6.2),
    (89.1, 15.4, 31.5, 12.6, 15.3, 14.8),
]


def test_ratings_match_published_example_in_both_hemispheres_six_months_apart(
    spark, tmp_path
):
    archives = [
        archive(lat, days=range(start_day, start_day + 5), **EXAMPLE_WEATHER)
        for lat, start_day in [
            (-45.0, APRIL_13 + 183),
            (45.0, APRIL_13),
            (45.0, APRIL_13 + 365),
        ]
    ]
    ratings = sorted(
        fire_danger_ratings(
            spark, write_tables(tmp_path, weather_archives=archives)
        ).collect()
    )
    assert [
        tuple(round(value, 1) for value in row[4:10]) for row in ratings
    ] == EXAMPLE_RATINGS * 3
    assert [row.danger_class for row in ratings[:5]] == ["low"] * 4 + ["moderate"]


def test_vectorized_moisture_codes_match_per_cell_reference(spark, tmp_path):
    rng = Random(1)
    archives, expected = [], []
    for lon in map(float, range(30)):
        days = sorted(rng.sample(range(500), rng.choice([1, 60, 400])))
        weather = {
            "temp_max": [rng.choice([None, -20.0, *[35.0] * 20]) for _ in days],
            "humidity": [
                rng.choice([101.0, 100.0, 0.0, *[rng.uniform(5, 60)] * 20])
                for _ in days
            ],
            "wind_max": [rng.uniform(-1, 50) for _ in days],
            "precipitation": [
                rng.choice([0.5, 1.6, 3.0, 80.0, *[0.0] * 30]) for _ in days
            ],
        }
        archives.append(archive(50.0, lon, days, **weather))
        last_rated_day, valid_readings = -math.inf, [{}, {}, {}]
        for day_offset, *readings, rain in zip(days, *weather.values(), strict=True):
            for by_day, value, min_value in zip(
                valid_readings, readings, [-90, 0, 0], strict=True
            ):
                if value is not None and min_value <= value <= 100:
                    by_day[day_offset] = value
            temp, humidity, wind = (
                next(
                    (
                        by_day[day_offset - lag]
                        for lag in range(8)
                        if day_offset - lag in by_day
                    ),
                    default,
                )
                for by_day, default in zip(valid_readings, [21.1, 45, 13], strict=True)
            )
            if day_offset - last_rated_day > 7:
                fine_fuel, duff, drought = 85, 6, 15
            month = day(day_offset).month - 1
            last_rated_day = day_offset
            fine_fuel = float(
                danger._next_fine_fuel_code(fine_fuel, temp, humidity, wind, rain)
            )
            duff = float(
                danger._next_duff_code(
                    duff, temp, humidity, rain, danger.DAYLIGHT_HOURS[month]
                )
            )
            drought = float(
                danger._next_drought_code(
                    drought, temp, rain, danger.SEASON_TERMS[month]
                )
            )
            expected.append((lon, day(day_offset), fine_fuel, duff, drought))
    ratings_df = fire_danger_ratings(
        spark, write_tables(tmp_path, weather_archives=archives)
    )
    assert_same_rows(
        ratings_df.select("grid_lon", "date", *danger.START_CODES), expected
    )
    assert all(0 <= row.danger_index < 1000 for row in ratings_df.collect())


def test_applies_rain_despite_null_humidity_and_flags_imputation_and_restarts(
    spark, tmp_path
):
    days = [*range(32), 38, 46]
    rain = [0.0] * 30 + [80.0, 0.0, None, 0.0]
    archives = [
        archive(
            45.0,
            lon,
            days,
            temp_max=[30.0] * 34,
            precipitation=rain,
            humidity=[25.0] * 30 + [rain_day_humidity] + [25.0] * 3,
        )
        for lon, rain_day_humidity in [(1.0, 25.0), (2.0, None)]
    ]
    ratings = sorted(
        fire_danger_ratings(
            spark, write_tables(tmp_path, weather_archives=archives)
        ).collect()
    )
    baseline_rows = ratings[:34]
    imputed_rows = ratings[34:]
    assert [row[3:11] for row in imputed_rows] == [row[3:11] for row in baseline_rows]
    assert imputed_rows[31].drought_code < imputed_rows[29].drought_code / 3
    assert {
        row.date: row.filled_readings for row in imputed_rows if row.filled_readings
    } == {
        day(30): "humidity",
        day(38): "precipitation",
    }
    assert [row.date for row in imputed_rows if row.restarted] == [day(0), day(46)]


@pytest.mark.parametrize("query", [fire_danger_ratings, fire_rate_by_danger_class])
def test_workers_limit_chunk_size_and_preserve_state_across_chunks(
    spark, tmp_path, with_settings, monkeypatch, query
):
    days = [*range(70), *range(90, 120)]
    archives = [
        archive(
            45.0,
            float(lon),
            days,
            temp_max=[20.0 + lon] * 100,
            precipitation=[9.0 * (day_offset == lon) for day_offset in days],
        )
        for lon in range(20)
    ]
    data_dir = write_tables(
        tmp_path,
        weather_archives=archives,
        detections=[detection(45.0, 3.0, day_offset) for day_offset in days],
    )
    expected = collect_rows(query(spark, data_dir))
    original_with_codes = danger._with_moisture_codes

    def compute_codes_with_size_check(*args):
        for batch in original_with_codes(*args):
            assert batch["drought_code"].get_total_buffer_size() <= 35 * 8
            yield batch

    with_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    monkeypatch.setattr(danger, "DAYS_PER_CHUNK", 35)
    monkeypatch.setattr(danger, "_with_moisture_codes", compute_codes_with_size_check)
    assert_same_rows(query(spark, data_dir), expected)


def test_processes_batches_lazily_and_splits_large_batches():
    cell = {"region": "north", "cell_y": 180, "cell_x": 4}
    base_row = {
        **cell,
        **danger.STANDARD_DAY,
        "daylight": 9.0,
        "season": 0.9,
        "filled_readings": None,
    }
    input_batch = pa.RecordBatch.from_pylist(
        [
            {**base_row, "date": day(day_offset), "restarted": day_offset % 25 == 0}
            for day_offset in range(60)
        ]
    )
    chunks = list(danger._with_moisture_codes(10, iter([input_batch])))
    consumed_offsets = []

    def iter_batches():
        for offset in range(0, 60, 10):
            consumed_offsets.append(offset)
            yield input_batch.slice(offset, 10)

    results = [
        (len(consumed_offsets), batch)
        for batch in danger._with_moisture_codes(danger.DAYS_PER_CHUNK, iter_batches())
    ]
    assert [count for count, _ in results] == [1, 2, 3, 4, 5, 6]
    assert [batch for _, batch in results] == chunks
    drought_codes = pa.Table.from_batches(chunks)["drought_code"].to_pylist()
    assert drought_codes == pytest.approx(
        [15 + 4.752 * (day_offset % 25 + 1) for day_offset in range(60)]
    )


def test_fire_rates_count_each_rated_day_once(spark, awkward_dir, awkward):
    detections_by_cell_day = brute_force.group_by(
        brute_force.usable(awkward["detections"]), lambda det: det.cell_day
    )
    ratings = fire_danger_ratings(spark, awkward_dir).collect()
    expected = []
    for group_key, rows in brute_force.group_by(
        ratings, lambda row: (row.region, row.danger_class)
    ).items():
        fire_days = [
            detections
            for row in rows
            if (
                detections := detections_by_cell_day.get(
                    (row.region, row.date, row.grid_lat, row.grid_lon)
                )
            )
        ]
        mean_frp = brute_force.mean(map(brute_force.total_frp, fire_days))
        expected.append(
            (
                *group_key,
                len(rows),
                len(fire_days),
                mean_frp,
                len(fire_days) / len(rows),
            )
        )
    assert_same_rows(fire_rate_by_danger_class(spark, awkward_dir), expected)
