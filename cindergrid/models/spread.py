"""Forecast next-day fire spread from recent fire history and weather."""

import datetime as dt

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cindergrid.columns import CELL_KEY, CELL_DAY_KEY, WEATHER_COLUMNS
from cindergrid.frames import hint_shuffle_join
from cindergrid.functions.grid import explode_range
from cindergrid.functions.statistics import clamp
from cindergrid.models.features import FIRST_TEST_DAY, split_by_day, training_set
from cindergrid.models.forest import ForestSettings
from cindergrid.plans.period import LAST_DAY
from cindergrid.workspace import checkpoint

SPREAD_FOREST_SETTINGS = ForestSettings(trees=12, max_depth=8, min_leaf_rows=50)
_PREDICTORS = [
    *[
        "own_detections",
        "own_frp",
        "burning_neighbours",
        "burning_sides",
        "near_detections",
        "near_frp",
    ],
    *[
        "fire_days_in_week",
        "fire_days_in_month",
        "near_days_in_week",
        "has_weather",
        *WEATHER_COLUMNS,
    ],
]


def build_spread_candidates(fires: DataFrame, weather: DataFrame) -> DataFrame:
    """Build features and the ``burned`` label for cell-days where the cell or a neighbour burned the previous day.

    To avoid leakage, features only use detections from earlier days. A cell's window has at most one row per day.
    """
    north_offset = F.col("north")
    east_offset = F.col("east")
    manhattan_distance = F.abs(north_offset) + F.abs(east_offset)
    detection_count = F.col("detection_count")
    frp = F.col("total_frp")
    candidates = (
        fires.withColumn("north", explode_range(F.lit(-1), F.lit(1)))
        .withColumn("east", explode_range(F.lit(-1), F.lit(1)))
        .withColumns(
            {
                "cell_y": F.col("cell_y") + north_offset,
                "cell_x": F.col("cell_x") + east_offset,
                "date": F.col("date") + 1,
            }
        )
        .groupBy(CELL_DAY_KEY)
        .agg(
            F.bool_or(manhattan_distance == 0).alias("burned_before"),
            F.count_if(manhattan_distance > 0).cast("int").alias("burning_neighbours"),
            F.count_if(manhattan_distance == 1).alias("burning_sides"),
            F.sum(F.when(manhattan_distance == 0, detection_count)).alias(
                "own_detections"
            ),
            F.sum(F.when(manhattan_distance == 0, frp)).alias("own_frp"),
            F.sum(F.when(manhattan_distance > 0, detection_count)).alias(
                "near_detections"
            ),
            F.max(F.when(manhattan_distance > 0, frp)).alias("near_frp"),
        )
    )
    cell_window = Window.partitionBy(CELL_KEY).orderBy("day_number")
    week_window = cell_window.rangeBetween(-6, 0)
    month_window = cell_window.rangeBetween(-29, 0)
    rolling_features = {
        "fire_days_in_week": F.count_if("burned_before").over(week_window),
        "fire_days_in_month": F.count_if("burned_before").over(month_window),
        "near_days_in_week": F.sum("burning_neighbours").over(week_window),
    }
    return (
        candidates.join(
            hint_shuffle_join(fires.select(*CELL_DAY_KEY, F.lit(True).alias("burned"))),
            CELL_DAY_KEY,
            "left",
        )
        .join(
            hint_shuffle_join(
                weather.select(
                    *CELL_DAY_KEY, *WEATHER_COLUMNS, F.lit(1).alias("has_weather")
                )
            ),
            CELL_DAY_KEY,
            "left",
        )
        .fillna(False, ["burned"])
        .withColumn("day_number", F.unix_date("date"))
        .withColumns(rolling_features)
        .drop("day_number")
    )


def forecast_spread(
    candidates: DataFrame,
    first_test_day: dt.date = FIRST_TEST_DAY,
    last_day: dt.date = LAST_DAY,
    settings: ForestSettings = SPREAD_FOREST_SETTINGS,
) -> DataFrame:
    """Predict the fire ``probability`` for candidates in the test period, training on all earlier candidates.

    ``baseline`` is a persistence forecast: the training fire rate conditional on whether the cell burned the
    previous day. The forest uses regression trees, so each leaf predicts a fire rate.
    """
    training, test = split_by_day(
        checkpoint(candidates.filter(F.col("date") <= last_day)), first_test_day
    )
    label = F.col("burned").cast("double").alias("label")
    base_rates = (
        training.groupBy("burned_before")
        .agg(F.avg(label).alias("share"), F.count("*").alias("rows"))
        .collect()
    )
    baseline_cases = [
        F.when(F.col("burned_before") == group.burned_before, group.share)
        for group in base_rates
    ]
    scored = test.withColumn("prediction", F.lit(0.0))
    if base_rates:
        # Cast to float to remove rounding differences from FRP summation order, keeping training reproducible.
        feature_columns = [
            F.coalesce(name, F.lit(0)).cast("float").alias(name) for name in _PREDICTORS
        ]
        forest = RandomForestRegressor(
            numTrees=settings.trees,
            maxDepth=settings.max_depth,
            minInstancesPerNode=settings.min_leaf_rows,
            maxBins=settings.bins,
            featureSubsetStrategy="0.5",
            seed=settings.seed,
        )
        features = array_to_vector(F.array(*feature_columns))
        with training_set(
            training.select(label, *feature_columns),
            sum(group.rows for group in base_rates),
            features,
        ) as prepared:
            scored = forest.fit(prepared).transform(
                test.withColumn("features", features)
            )
    return scored.select(
        *[*CELL_DAY_KEY, "burned_before", "burning_neighbours", "burned"],
        F.coalesce(*baseline_cases, F.lit(0.0)).alias("baseline"),
        clamp(F.col("prediction"), 0.0, 1.0).alias("probability"),
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with the forecast count and the Brier scores (mean squared errors) of the model and baseline."""
    burned = F.col("burned").cast("double")
    return forecasts.agg(
        F.count("*").alias("forecasts"),
        F.avg((F.col("probability") - burned) ** 2).alias("forecast_error"),
        F.avg((F.col("baseline") - burned) ** 2).alias("baseline_error"),
    )
