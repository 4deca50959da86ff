"""Model tests on synthetic data where FRP increases with temperature and wind and decreases with humidity."""

import datetime as dt
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame

from cindergrid.columns import WEATHER_COLUMNS
from cindergrid.frames import create_small_dataframe
from cindergrid.models.classifier import compute_calibration
from cindergrid.models.features import FIRST_TEST_DAY
from cindergrid.models.linear import fit_least_squares
from cindergrid.models.regimes import assign_regimes
from cindergrid.models.validation import predict_holdout, with_permuted_column
from cindergrid.queries import models
from tests.builders import archive, day, detection, make_dataframe, stored, write_tables
from tests.compare import assert_same_rows

FIRST_TEST_OFFSET = (FIRST_TEST_DAY - day()).days


def make_synthetic_row(rng: Random, region: str) -> dict:
    temp = rng.uniform(10, 40)
    wind = rng.uniform(0, 30)
    humidity = rng.uniform(10, 90)
    wind_effect = 9 if region == "windy" else 1.5
    frp = 100 + 4 * temp + wind_effect * wind - 0.5 * humidity + rng.gauss(0, 3)
    weather = {
        "temp_max": temp,
        "temp_min": rng.choice([None, rng.random()]),
        "precipitation": 0.0,
    }
    offset = rng.randrange(FIRST_TEST_OFFSET - 700, FIRST_TEST_OFFSET + 300)
    return stored(
        frp, offset, region=region, wind_max=wind, humidity=humidity, **weather
    )


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def history() -> list[dict]:
    rng = Random(1)
    region_sizes = {"a": 600, "B": 600, "c": 600, "windy": 100, "too_few": 29}
    rows = [
        make_synthetic_row(rng, region)
        for region, size in region_sizes.items()
        for _ in range(size)
    ]
    edge_case_rows = [
        stored(None, region="no_power"),
        stored(-5.0, region="a", **dict.fromkeys(WEATHER_COLUMNS)),
    ]
    return [*rows, *rows[:20], *edge_case_rows]


@pytest.fixture(scope="module")
def labelled(history) -> pd.DataFrame:
    return pd.DataFrame(history).dropna(subset="total_frp").fillna(0.0)


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory, history) -> str:
    archives = [
        archive(
            days=[0, 1, 2, 3],
            temp_max=[12.0, 38.0, 12.0, None],
            humidity=[50.0, 50.0, 50.0],
        ),
        archive(days=[0], temp_max=[99.0], landed_at=dt.datetime(2000, 1, 1)),
    ]
    return write_tables(
        tmp_path_factory.mktemp("models"),
        cell_day_history=history,
        weather_archives=archives,
    )


def test_feature_importances_match_synthetic_signal(spark, data_dir, labelled):
    result = (
        as_pandas(models.feature_importance(spark, data_dir))
        .set_index("feature")
        .sort_values("rank")
    )
    assert [result.index[0], *result.index[3:]] == [
        "temp_max",
        "temp_min",
        "precipitation",
    ]
    assert result.importance.is_monotonic_decreasing and list(result["rank"]) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert (
        result.importance.sum() == pytest.approx(1)
        and result.importance["precipitation"] == 0
    )
    assert set(result.training_rows) == {len(labelled)}


def test_trains_one_forest_per_region_with_enough_rows(spark, data_dir, labelled):
    result = as_pandas(models.regional_feature_importance(spark, data_dir))
    top_features = result[result["rank"] == 1].set_index("region")
    assert top_features.feature.to_dict() == {
        "a": "temp_max",
        "B": "temp_max",
        "c": "temp_max",
        "windy": "wind_max",
    }
    assert (
        top_features.training_rows.to_dict()
        == labelled.region.value_counts().drop("too_few").to_dict()
    )
    assert list(result.groupby("region").importance.sum()) == pytest.approx([1] * 4)


def test_forest_generalizes_to_holdout_years(spark, data_dir, labelled):
    result = as_pandas(models.frp_holdout_predictions(spark, data_dir))
    is_test = labelled.date >= FIRST_TEST_DAY
    assert sorted(result.total_frp) == sorted(labelled.total_frp[is_test])
    assert list(result.baseline_frp.unique()) == [
        pytest.approx(labelled.total_frp[~is_test].mean())
    ]
    assert result.predicted_frp.rank().corr(result.total_frp.rank()) > 0.8


def test_cross_validation_holds_out_whole_regions(spark, data_dir, labelled):
    result = as_pandas(models.forest_cross_validation(spark, data_dir))
    assert len(result) == 9 and (result.mae < result.baseline_mae).all()
    assert (
        list(result.max_depth[result.chosen])
        == [result.groupby("max_depth").mae.mean().idxmin()] * 3
    )
    folds = labelled.region.map({"B": 0, "a": 1, "c": 2, "too_few": 0, "windy": 1})
    for row in result.itertuples():
        train_frp = labelled.total_frp[folds != row.fold]
        test_frp = labelled.total_frp[folds == row.fold]
        assert (row.training_rows, row.test_rows) == (len(train_frp), len(test_frp))
        assert row.baseline_mae == pytest.approx(
            (test_frp - train_frp.mean()).abs().mean()
        )


def test_permutation_importances_match_synthetic_signal(spark, data_dir, labelled):
    result = as_pandas(models.permutation_importance(spark, data_dir)).set_index(
        "feature"
    )
    assert (
        result.increase.idxmax() == "temp_max" and result.increase["precipitation"] == 0
    )
    assert result.increase["wind_max"] > 1 > abs(result.increase["temp_min"])
    assert (
        result.model_mae < result.baseline_mae / 2
    ).all() and result.model_mae.nunique() == 1
    assert set(result.test_rows) == {(labelled.date >= FIRST_TEST_DAY).sum()}


def test_permutes_column_across_partitions(spark):
    pairs = as_pandas(
        with_permuted_column(spark.range(2000, numPartitions=4), "id", seed=1)
    )
    assert sorted(pairs.id) == sorted(pairs.partner) == list(range(2000))
    assert abs(pairs.id.corr(pairs.partner)) < 0.1


def test_scoring_uses_latest_weather(spark, data_dir):
    cool_day, hot_day, second_cool_day, imputed_day = sorted(
        models.score_weather_days(spark, data_dir).collect()
    )
    assert (
        cool_day.predicted_frp
        == second_cool_day.predicted_frp
        < hot_day.predicted_frp - 50
    )
    assert (cool_day.filled_features, imputed_day.filled_features) == (
        0,
        2,
    ) and imputed_day.predicted_frp is not None


def test_least_squares_matches_numpy(spark, awkward_dir, awkward):
    rows = (
        pd.DataFrame(awkward["cell_day_history"])
        .dropna(subset="total_frp")
        .fillna(0.0)
        .assign(intercept=1.0)
    )
    terms = ["intercept", *WEATHER_COLUMNS]
    coefficients, (rss,), *_ = np.linalg.lstsq(rows[terms], rows.total_frp)
    r_squared = float(1 - rss / len(rows) / rows.total_frp.var(ddof=0))
    expected = [
        (*term, len(rows), r_squared)
        for term in zip(terms, coefficients.tolist(), strict=True)
    ]
    assert_same_rows(models.frp_linear_model(spark, awkward_dir), expected)


@pytest.mark.parametrize("rain", ["0.0D", "2 * temp_max - wind_max"])
def test_least_squares_returns_nulls_when_rank_deficient(spark, history, rain):
    df = make_dataframe(spark, "cell_day_history", history).selectExpr(
        "* EXCEPT (precipitation)", f"{rain} AS precipitation"
    )
    assert [
        (row.coefficient, row.r_squared) for row in fit_least_squares(df).collect()
    ] == [(None, None)] * 6


def test_regimes_recover_six_synthetic_clusters(spark, tmp_path):
    rng = Random(2)
    centers = [
        {name: 20.0 * (index == cluster) for index, name in enumerate(WEATHER_COLUMNS)}
        for cluster in range(6)
    ]
    rows = [
        stored(
            float(cluster),
            **{name: value + rng.random() for name, value in centers[cluster].items()},
        )
        for cluster in rng.choices(range(6), k=600)
    ]
    data_dir = write_tables(
        tmp_path, cell_day_history=[*rows, *rows[:9], stored(humidity=None)]
    )
    result = as_pandas(models.weather_regimes(spark, data_dir))
    assert len(result) == 609
    assert sorted(result.groupby("total_frp").regime.unique().map(list)) == [
        [regime] for regime in range(6)
    ]


@pytest.mark.parametrize(
    ("heats", "sizes"),
    [([1, 2, 3], [1] * 3), ([1] * 500 + [2, 3, 4, 5, 6], [1] * 5 + [500])],
)
def test_assigns_up_to_six_distinct_values_to_separate_regimes(spark, heats, sizes):
    df = make_dataframe(
        spark, "cell_day_history", [stored(temp_max=float(temp)) for temp in heats]
    )
    counts = Counter(row.regime for row in assign_regimes(df).collect())
    assert (
        sorted(counts) == list(range(len(sizes))) and sorted(counts.values()) == sizes
    )


def test_regimes_separate_clusters_despite_extreme_outlier(spark):
    """One extreme outlier compresses five distinct clusters into 0.01 standard deviations."""
    rows = [
        stored(float(cluster), temp_max=10.0 * cluster + step / 50)
        for cluster in range(5)
        for step in range(50)
    ]
    regimes_df = assign_regimes(
        make_dataframe(spark, "cell_day_history", [*rows, stored(5.0, temp_max=1e5)])
    )
    assert sorted(
        row.regime
        for row in regimes_df.select("total_frp", "regime").distinct().collect()
    ) == list(range(6))


def test_classifier_ranks_fire_days_higher_without_label_leakage(
    spark, tmp_path_factory
):
    rng = Random(3)
    offsets = range(FIRST_TEST_OFFSET - 3000, FIRST_TEST_OFFSET + 600)
    temps = [rng.choice([None, *map(float, range(40))]) for _ in offsets]
    fire_days = [
        offset
        for offset, temp in zip(offsets, temps, strict=True)
        if rng.random() < ((temp or 0) / 40) ** 3
    ]

    def fit_and_predict(fire_offsets: list[int]) -> pd.DataFrame:
        data_dir = write_tables(
            tmp_path_factory.mktemp("classifier"),
            detections=[detection(on=offset) for offset in fire_offsets * 2]
            + [detection("n/a")],
            weather_archives=[archive(days=offsets, temp_max=temps), archive(None)],
        )
        return as_pandas(models.fire_day_classifier(spark, data_dir).orderBy("date"))

    result = fit_and_predict(fire_days)
    assert (
        list(result.burned) == [offset in fire_days for offset in offsets[3000:]]
        and result.probability.between(0, 1).all()
    )
    pos_scores = result.probability[result.burned].to_numpy()
    neg_scores = result.probability[~result.burned].to_numpy()
    assert (pos_scores[:, None] > neg_scores).mean() > 0.8
    result_without_test_fires = fit_and_predict(
        [offset for offset in fire_days if offset < FIRST_TEST_OFFSET]
    )
    assert list(result_without_test_fires.probability) == list(result.probability)


def test_classifier_recovers_fire_probabilities_with_imbalanced_classes(
    spark, tmp_path
):
    rng = Random(4)
    offsets = range(FIRST_TEST_OFFSET - 4000, FIRST_TEST_OFFSET + 2)
    temps = [35.0 if offset % 2 else 5.0 for offset in offsets]
    fires = [
        detection(on=offset)
        for offset, temp in zip(offsets, temps, strict=True)
        if rng.random() < temp / 250
    ]
    data_dir = write_tables(
        tmp_path,
        detections=fires,
        weather_archives=[archive(days=offsets, temp_max=temps)],
    )
    result = as_pandas(models.fire_day_classifier(spark, data_dir).orderBy("date"))
    assert list(result.probability) == pytest.approx(
        [temp / 250 for temp in temps[-2:]], abs=0.02
    )


def test_calibration_reports_hit_and_false_alarm_rates_per_threshold(spark):
    predictions = [
        (0.0, False),
        (0.009, False),
        (0.005, True),
        (0.25, False),
        (0.255, True),
        (1.0, True),
        (1.0, True),
    ]
    assert_same_rows(
        compute_calibration(
            create_small_dataframe(
                spark, predictions, "probability double, burned boolean"
            )
        ),
        [
            (0, 3, 1, 0.014 / 3, 1 / 3, 1.0, 1.0),
            (25, 2, 1, 0.2525, 0.5, 0.75, 1 / 3),
            (100, 2, 2, 1.0, 1.0, 0.5, 0.0),
        ],
    )


def test_effect_curves_recover_synthetic_slopes(spark, data_dir, labelled):
    curves = (
        as_pandas(models.weather_effect_curves(spark, data_dir))
        .sort_values("from_value")
        .groupby("feature")
    )
    assert curves.row_count.sum().to_dict() == dict.fromkeys(
        set(WEATHER_COLUMNS) - {"precipitation"}, len(labelled)
    )
    assert list(curves.accumulated_change.last()) == pytest.approx(
        list(curves.change.sum())
    )
    temp_bins = curves.get_group("temp_max")[1:-1]
    assert list(temp_bins.from_value[1:]) == list(temp_bins.to_value[:-1])
    assert temp_bins.change.sum() / (
        temp_bins.to_value.max() - temp_bins.from_value.min()
    ) == pytest.approx(4, rel=0.1)
    total_effect = curves.change.sum()
    assert (
        total_effect["humidity"]
        < -5
        < total_effect["temp_min"]
        < 5
        < total_effect["wind_max"]
    )
