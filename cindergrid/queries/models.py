"""Queries that model fire activity from weather features."""

from pyspark.sql import DataFrame, SparkSession

from cindergrid.columns import GRID_CELL_DAY_KEY, WEATHER_COLUMNS
from cindergrid.functions.grid import with_grid_coordinates
from cindergrid.jobs import analysis
from cindergrid.models import classifier, diagnostics, forest, validation
from cindergrid.models.analogues import find_analogues
from cindergrid.models.linear import fit_least_squares
from cindergrid.operators.detections import burning_cell_days
from cindergrid.operators.joins import mark_burned
from cindergrid.operators.weather import get_latest_weather
from cindergrid.queries import sql
from cindergrid.sources.tables import InputTables
from cindergrid.workspace import new_scratch_path


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five weather features by importance in a random forest that predicts fire radiative power (FRP)."""
    return forest.rank_features(InputTables(spark, data_dir).history())


def regional_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank weather features with one random forest per region, to compare their importance across regions."""
    return forest.rank_features_by_region(InputTables(spark, data_dir).history())


def frp_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's FRP predictions on the holdout set (2023 onwards)."""
    return validation.predict_holdout(InputTables(spark, data_dir).history())


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the random forest on held-out regions at three tree depths, and flag the best depth."""
    return validation.cross_validate_depth(InputTables(spark, data_dir).history())


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the increase in the random forest's holdout error when each weather feature is permuted."""
    return validation.permute_features(InputTables(spark, data_dir).history())


def score_weather_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the random forest, then use the saved model to score every cell-day that has weather."""
    tables = InputTables(spark, data_dir)
    model_path = new_scratch_path(spark, "forest")
    forest.Forest.fit(tables.history()).save(spark, model_path)
    return analysis.score_weather(
        tables.archives(), model_path, new_scratch_path(spark, "scores")
    )


def frp_linear_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-squares coefficients of FRP on the weather features, showing each effect's direction."""
    return fit_least_squares(InputTables(spark, data_dir).history())


def fire_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on pre-2023 data and return the label and burn probability for each later cell-day that has weather."""
    tables = InputTables(spark, data_dir)
    labelled_days = mark_burned(
        get_latest_weather(tables.archives()), burning_cell_days(tables.detections())
    )
    return with_grid_coordinates(classifier.predict_burning(labelled_days))


def fire_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the classifier's calibration and its warning performance at each probability threshold."""
    return classifier.compute_calibration(fire_day_classifier(spark, data_dir))


def weather_effect_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accumulated local effects (ALE) of each weather feature on the random forest's predictions."""
    return diagnostics.accumulated_local_effects(InputTables(spark, data_dir).history())


def weather_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure weather feature drift per region between the training period and 2023 onwards."""
    return diagnostics.measure_drift(InputTables(spark, data_dir).history())


WEATHER_DRIFT_SQL = f"""
    WITH stacked AS (
        SELECT region, date >= '2023-01-01' AS is_later, {sql.unpivot_columns()}, unnest([2, 4, 2, 4, 5]) AS width
        FROM cell_day_history
    ),
    sides AS (
        SELECT region, variable, count(*) FILTER (NOT is_later) AS earlier_rows,
            count(*) FILTER (is_later) AS later_rows, avg(value) FILTER (NOT is_later) AS earlier_mean,
            avg(value) FILTER (is_later) AS later_mean
        FROM stacked GROUP BY ALL
    ),
    bands AS (
        SELECT region, variable, sum(1 / CASE WHEN is_later THEN later_rows ELSE -earlier_rows END) AS gain
        FROM stacked JOIN sides USING (region, variable) WHERE earlier_rows > 0 AND later_rows > 0
        GROUP BY region, variable, floor(value / width)
    )
    FROM sides
    LEFT JOIN (SELECT region, variable, sum(abs(gain)) / 2 AS shift FROM bands GROUP BY ALL) USING (region, variable)
"""


def weather_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the rows of the history table into six weather regimes."""
    clustered = analysis.find_regimes(
        InputTables(spark, data_dir).history(), new_scratch_path(spark, "regimes")
    )
    return clustered.select(*GRID_CELL_DAY_KEY, "total_frp", *WEATHER_COLUMNS, "regime")


def weather_analogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fire day since 2023, find the ten earlier fire days in its region with the most similar weather."""
    return find_analogues(InputTables(spark, data_dir).history())


def next_day_spread_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next-day burn probability and observed outcome for each burning or adjacent cell since 2023."""
    tables = InputTables(spark, data_dir)
    return analysis.forecast_next_day(
        tables.detections(), tables.archives(), new_scratch_path(spark, "spread")
    )
