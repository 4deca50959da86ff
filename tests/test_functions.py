"""Test column expressions on synthetic values, including deliberately malformed text."""

import math
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cindergrid.frames import create_small_dataframe
from cindergrid.functions import grid, payloads, text
from cindergrid.functions.keys import DETECTION_FEED
from cindergrid.functions.statistics import pearson, unit_poisson_quantile
from cindergrid.plans.period import Period
from tests import brute_force
from tests.builders import day

# Each example runs a full Spark job, so use few examples with many values each.
few_examples = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def apply_column_function(
    spark, function, values: list, data_type: str = "string"
) -> list:
    df = create_small_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_parses_only_finite_decimals(spark):
    valid_cases = {
        " 1.5 ": 1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "-1E-2": -0.01,
        "1e308": 1e308,
        "007": 7.0,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "NaN",
        "Infinity",
        "inf",
        "1e999",
        "-1e999",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "40.1°",
        "١",
    ]
    assert apply_column_function(
        spark, text.finite_decimal, [*valid_cases, *invalid_inputs]
    ) == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_decimal_parsing_matches_python_on_random_text(spark):
    rng = Random(1)
    texts = [
        "".join(rng.choices("0019+-.eE dx\t", k=rng.randint(1, 6))) for _ in range(3000)
    ]
    assert apply_column_function(spark, text.finite_decimal, texts) == list(
        map(brute_force.decimal, texts)
    )


def test_parses_only_valid_dates_in_strict_iso_format(spark):
    texts = [
        "2020-02-29",
        "2019-02-29",
        "2019-8-3",
        "2019-08",
        "2019/08/03",
        " 2019-08-03",
        "2019-08-03T10",
        None,
    ]
    assert apply_column_function(spark, text.valid_day, texts) == [day(55), *[None] * 7]


def test_minute_of_day_accepts_times_without_leading_zeros(spark):
    cases = {
        "5": 5,
        "0005": 5,
        "2359": 1439,
        "60": None,
        "2400": None,
        "00005": None,
        "": None,
    }
    assert apply_column_function(spark, text.minute_of_day, list(cases)) == list(
        cases.values()
    )


def test_plain_decimal_uses_fixed_point_notation(spark):
    assert apply_column_function(
        spark, text.plain_decimal, [39.0, -0.07, 4e-5, -0.0], "double"
    ) == ["39.0", "-0.07", "0.00004", "0.0"]


def test_snap_rounds_half_away_from_zero_and_normalizes_negative_zero(spark):
    cells = apply_column_function(
        spark,
        grid.snap,
        [0.125, -0.125, -119.375, 0.375, math.nextafter(0.125, 0), -0.1, None],
        "double",
    )
    assert list(map(repr, cells)) == [
        "0.25",
        "-0.25",
        "-119.5",
        "0.5",
        "0.0",
        "0.0",
        "None",
    ]


@few_examples
@given(st.lists(st.floats(-1e300, 1e300) | st.floats(-200, 200), min_size=100))
def test_cell_index_round_trips_to_snapped_coordinate(spark, values):
    values = [*values, 2.0**52, 2.0**52 - 0.5, math.nextafter(2.0**60, 0)]
    expected = list(map(brute_force.snapped, values))
    assert apply_column_function(spark, grid.snap, values, "double") == expected
    assert (
        apply_column_function(
            spark,
            lambda value: grid.cell_centre_degrees(grid.cell_index(value)),
            values,
            "double",
        )
        == expected
    )


def test_floor_to_multiple_rounds_towards_negative_infinity(spark):
    assert apply_column_function(
        spark,
        lambda value: grid.floor_to_multiple(value, 5),
        [-0.1, 0.0, 4.9, 5.0],
        "double",
    ) == [-5, 0, 0, 5]


def test_feed_matches_only_its_exact_key_pattern(spark):
    keys = [
        "firms/a/b.csv",
        "firms/a/b/c.csv",
        "firms/b.csv",
        "firms/a/b.CSV",
        "firms/a/b.csv.tmp",
        "x/firms/a/b.csv",
    ]
    assert apply_column_function(spark, DETECTION_FEED.owns, keys) == [
        True,
        *[False] * 5,
    ]


def test_detects_error_keyword_only_in_first_fifty_characters(spark):
    # Synthetic response bodies.
    assert apply_column_function(
        spark, payloads.looks_like_error, ["é" * 45 + "ERROR", "é" * 46 + "error"]
    ) == [True, False]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        (
            [(1.0, 6.0), (2.0, 4.0), (3.0, 2.0), (None, 9.0), (9.0, None)],
            pytest.approx(-1.0),
        ),
        ([(1.0, 0.1), (2.0, 0.1), (3.0, 0.1), (None, 9.0)], None),
        ([(1.0, 2.0)], None),
        ([], None),
    ],
)
def test_pearson_skips_incomplete_pairs_and_is_null_when_undefined(
    spark, pairs, expected
):
    df = create_small_dataframe(spark, pairs, "x double, y double")
    assert df.agg(pearson(F.col("x"), F.col("y"))).first()[0] == expected


def test_poisson_samples_have_unit_mean_and_variance(spark):
    sample = unit_poisson_quantile((F.col("id") + 0.5) / 100_000)
    assert spark.range(100_000).agg(
        F.avg(sample), F.var_pop(sample)
    ).first() == pytest.approx((1, 1), abs=1e-3)


def test_windows_extend_beyond_period_bounds(spark):
    period = Period(day(0), day(9), 5)
    assert apply_column_function(
        spark, period.window_of, [day(-1), day(0), day(4), day(12)], "date"
    ) == list(map(day, [-5, 0, 0, 10]))
    with pytest.raises(ValueError, match="holds no window"):
        Period(day(1), day(0))
