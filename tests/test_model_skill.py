"""Model skill tests on the sample tables, where, unlike in synthetic data, FRP is heavy-tailed and fires are rare."""

import numpy as np
import pandas as pd
import pytest

from cindergrid.columns import GRID_CELL_DAY_KEY, WEATHER_COLUMNS
from cindergrid.functions.grid import with_grid_coordinates
from cindergrid.operators.weather import get_latest_weather
from cindergrid.queries import models
from cindergrid.sources.tables import InputTables


@pytest.fixture
def result_of(spark, sample_dir):
    def run_query(query) -> pd.DataFrame:
        return query(spark, sample_dir).toArrow().to_pandas()

    return run_query


def test_holdout_predictions_correlate_with_actual_frp(result_of):
    result = result_of(models.frp_holdout_predictions)
    assert result.predicted_frp.rank().corr(result.total_frp.rank()) > 0.6


def test_every_tree_depth_beats_mean_baseline_on_held_out_regions(result_of):
    result = result_of(models.forest_cross_validation)
    assert (result.mae < 0.9 * result.baseline_mae).all()


def test_fire_probabilities_exceed_minimum_auc_and_are_roughly_calibrated(result_of):
    bins = result_of(models.fire_probability_calibration).sort_values(
        "percent", ascending=False
    )
    hit_rates = np.r_[0, bins.hit_rate]
    false_alarm_rates = np.r_[0, bins.false_alarm_rate]
    assert np.diff(false_alarm_rates) @ (hit_rates[1:] + hit_rates[:-1]) / 2 > 0.6
    assert bins.mean_probability @ bins.weather_days == pytest.approx(
        bins.fire_days.sum(), rel=0.25
    )


def test_six_regimes_explain_most_weather_variance(result_of):
    result = result_of(models.weather_regimes)
    weather = result[WEATHER_COLUMNS]
    within_variance_ratio = (
        weather - weather.groupby(result.regime).transform("mean")
    ).var() / weather.var()
    assert result.regime.nunique() == 6 and within_variance_ratio.mean() < 0.5


def test_scores_increase_with_temperature_and_wind_and_decrease_with_humidity(
    spark, sample_dir
):
    weather_df = with_grid_coordinates(
        get_latest_weather(InputTables(spark, sample_dir).archives())
    )
    scored = (
        models.score_weather_days(spark, sample_dir)
        .join(weather_df, GRID_CELL_DAY_KEY)
        .toArrow()
        .to_pandas()
    )
    correlations = scored[WEATHER_COLUMNS].corrwith(scored.predicted_frp)
    assert correlations.humidity < 0 < min(correlations.temp_max, correlations.wind_max)


def test_spread_forecast_beats_persistence_baseline(result_of):
    result = result_of(models.next_day_spread_forecast)
    brier_scores = (
        result[["probability", "baseline"]]
        .sub(result.burned.astype(float), axis=0)
        .pow(2)
        .mean()
    )
    assert (
        result.probability.between(0, 1).all()
        and brier_scores.probability < 0.95 * brier_scores.baseline
    )
