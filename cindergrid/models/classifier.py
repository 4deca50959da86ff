"""Predict a cell's fire probability from weather, training on both fire and non-fire days."""

import datetime as dt

from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cindergrid.columns import CELL_DAY_KEY, WEATHER_COLUMNS
from cindergrid.functions.statistics import clamp
from cindergrid.models.features import (
    FIRST_TEST_DAY,
    SEED,
    feature_bands,
    feature_vector,
    split_by_day,
    training_set,
)
from cindergrid.workspace import checkpoint


def predict_burning(
    cell_days: DataFrame,
    first_test_day: dt.date = FIRST_TEST_DAY,
    max_depth: int = 6,
    min_leaf_days: int = 200,
) -> DataFrame:
    """Predict the ``probability`` of ``burned`` for each cell-day on or after ``first_test_day``.

    Earlier days are aggregated into weather bins, keeping the training set small regardless of input size.
    Fitting a tree to each bin's fire rate, weighted by row count, is equivalent to fitting the individual days.
    A regression tree is required: Spark merges classification tree leaves that have the same majority class,
    and non-fire days are the majority in any weather.
    """
    binned = cell_days.select(
        *CELL_DAY_KEY,
        "burned",
        *[bin_start.alias(name) for name, bin_start in feature_bands().items()]
    )
    training, test = split_by_day(checkpoint(binned), first_test_day)
    fire_rate = F.avg(F.col("burned").cast("double"))
    bin_stats = checkpoint(
        training.groupBy(WEATHER_COLUMNS).agg(
            fire_rate.alias("label"), F.count("*").alias("days")
        )
    )
    bin_count, day_count = bin_stats.agg(F.count("*"), F.sum("days")).first()
    if bin_count == 0:
        return test.select(*CELL_DAY_KEY, "burned", F.lit(0.0).alias("probability"))

    # Spark requires minWeightFractionPerNode to be below 0.5.
    min_leaf_fraction = min(min_leaf_days / day_count, 0.49)
    tree = DecisionTreeRegressor(
        weightCol="days", maxDepth=max_depth, minWeightFractionPerNode=min_leaf_fraction
    )
    with training_set(bin_stats, bin_count) as prepared:
        model = tree.setSeed(SEED).fit(prepared)
    scored = model.transform(test.withColumn("features", feature_vector()))
    return scored.select(
        *CELL_DAY_KEY,
        "burned",
        clamp(F.col("prediction"), 0.0, 1.0).alias("probability")
    )


def compute_calibration(predictions: DataFrame) -> DataFrame:
    """Compute the observed fire rate for each one-percent bin of predicted ``probability``.

    ``hit_rate`` and ``false_alarm_rate`` are the true and false positive rates when the bin's lower bound is
    used as the decision threshold. Together they form the ROC curve.
    """
    # Unpartitioned windows are safe here because there are at most 101 rows.
    cumulative_window = Window.orderBy(F.desc("percent"))
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weather_days = F.col("weather_days")
    fire_days = F.col("fire_days")
    class_counts = {
        "hit_rate": F.sum(fire_days),
        "false_alarm_rate": F.sum(weather_days - fire_days),
    }
    return (
        predictions.groupBy(
            F.floor(F.col("probability") * 100).cast("int").alias("percent")
        )
        .agg(
            F.count("*").alias("weather_days"),
            F.count_if("burned").alias("fire_days"),
            F.avg("probability").alias("mean_probability"),
        )
        .withColumn("fire_rate", fire_days / weather_days)
        .withColumns(
            {
                name: F.try_divide(n.over(cumulative_window), n.over(total_window))
                for name, n in class_counts.items()
            }
        )
    )
