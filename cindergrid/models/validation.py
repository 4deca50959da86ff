"""Random forest validation: temporal holdout, cross-validation by region and permutation importance."""

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from statistics import fmean
from typing import NamedTuple

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cindergrid.columns import GRID_CELL_DAY_KEY, WEATHER_COLUMNS
from cindergrid.frames import collect_distinct_values, create_small_dataframe
from cindergrid.models.features import (
    FIRST_TEST_DAY,
    LABEL,
    feature_values,
    filter_labelled,
    split_by_day,
    vector_with_replaced_feature,
)
from cindergrid.models.forest import (
    FULL_FOREST,
    SMALL_FOREST,
    Examples,
    Forest,
    ForestSettings,
    prepared,
)
from cindergrid.operators.ranking import with_running_count
from cindergrid.parallel import side_by_side
from cindergrid.workspace import checkpoint


class FoldScore(NamedTuple):
    """Metrics for one forest on one fold. The errors are None if the training or test set is empty."""

    max_depth: int
    fold: int
    training_rows: int
    test_rows: int
    baseline_mae: float | None = None
    mae: float | None = None


def predict_holdout(
    joined: DataFrame,
    first_test_day: dt.date = FIRST_TEST_DAY,
    settings: ForestSettings = FULL_FOREST,
) -> DataFrame:
    """Train a forest on the labelled rows before ``first_test_day`` and return predictions for the rest."""
    training, test = split_by_day(filter_labelled(joined), first_test_day)
    forest = Forest.fit(training, settings)
    baseline = F.lit(forest.labels.mean).alias("baseline_frp")
    return forest.predict(test).select(
        *GRID_CELL_DAY_KEY, LABEL, baseline, "predicted_frp"
    )


def cross_validate_depth(
    joined: DataFrame,
    depths: Sequence[int] = (3, 6, 9),
    num_folds: int = 3,
    settings: ForestSettings = SMALL_FOREST,
) -> DataFrame:
    """Cross-validate each depth with folds grouped by region, and flag the lowest mean MAE as ``chosen``.

    Neighbouring cell-days are highly correlated, so random row-level folds would favour deep trees.
    """
    spark = joined.sparkSession
    examples = filter_labelled(joined)
    regions = collect_distinct_values(examples, "region")
    in_fold = [
        F.col("region").isin(regions[fold::num_folds]) for fold in range(num_folds)
    ]
    fold_sizes = examples.agg(*[F.count_if(is_test) for is_test in in_fold]).first()

    def evaluate_depth(
        training: Examples, test: DataFrame, depth: int
    ) -> tuple[float, float]:
        forest = Forest.grow(training, replace(settings, max_depth=depth))
        predictions = F.lit(forest.labels.mean), F.col("predicted_frp")
        return (
            forest.predict(test)
            .agg(*[F.avg(_absolute_error(prediction)) for prediction in predictions])
            .first()
        )

    def score_fold(fold: int) -> list[FoldScore]:
        row_counts = sum(fold_sizes) - fold_sizes[fold], fold_sizes[fold]
        if 0 in row_counts:
            return [FoldScore(depth, fold, *row_counts) for depth in depths]
        with prepared(examples.filter(~in_fold[fold])) as training:
            depth_maes = side_by_side(
                spark,
                partial(evaluate_depth, training, examples.filter(in_fold[fold])),
                depths,
            )
        return [
            FoldScore(depth, fold, *row_counts, *maes)
            for depth, maes in zip(depths, depth_maes, strict=True)
        ]

    scores = [
        row
        for fold_scores in side_by_side(spark, score_fold, range(num_folds))
        for row in fold_scores
    ]

    def mean_error(depth: int) -> float:
        return fmean(
            [
                row.mae
                for row in scores
                if row.max_depth == depth and row.mae is not None
            ]
            or [0.0]
        )

    best_depth = min(sorted(depths), key=mean_error)
    return create_small_dataframe(
        spark,
        [(*row, row.max_depth == best_depth) for row in sorted(scores)],
        "max_depth int, fold int, training_rows bigint, test_rows bigint, baseline_mae double, mae double, "
        "chosen boolean",
    )


def permute_features(
    joined: DataFrame,
    first_test_day: dt.date = FIRST_TEST_DAY,
    settings: ForestSettings = FULL_FOREST,
) -> DataFrame:
    """Compute permutation importance: the increase in holdout MAE when each feature's values are permuted."""
    training, test = split_by_day(filter_labelled(joined), first_test_day)
    forest = Forest.fit(training, settings)
    examples = test.select(LABEL, F.array(*feature_values()).alias("own"))
    # Repartition explicitly: Spark sizes tasks by bytes, but each of these narrow rows costs six predictions.
    parallelism = joined.sparkSession.sparkContext.defaultParallelism
    paired = with_permuted_column(examples, "own", settings.seed).repartition(
        parallelism
    )
    original_predictions = forest.predict(paired, array_to_vector("own"))
    trials = original_predictions.select(
        LABEL,
        "own",
        "partner",
        _absolute_error(F.col("predicted_frp")).alias("model_error"),
        F.posexplode(F.lit(WEATHER_COLUMNS)).alias("place", "feature"),
    )
    return (
        forest.predict(
            trials,
            vector_with_replaced_feature(
                F.col("own"), F.col("place"), F.get("partner", "place")
            ),
        )
        .groupBy("feature")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(_absolute_error(F.lit(forest.labels.mean))).alias("baseline_mae"),
            F.avg("model_error").alias("model_mae"),
            F.avg(_absolute_error(F.col("predicted_frp"))).alias("shuffled_mae"),
        )
        .withColumn("increase", F.col("shuffled_mae") - F.col("model_mae"))
    )


def with_permuted_column(df: DataFrame, column_name: str, seed: int) -> DataFrame:
    """Add a ``partner`` column holding a random permutation of ``column_name`` across all rows.

    Rows are numbered in two independent random orders and joined on row number. The random sort keys are
    checkpointed first so that a retried task can't generate different values.
    """
    keyed = checkpoint(
        df.withColumns({"takes": F.rand(seed), "gives": F.rand(seed + 2**32)})
    )
    targets = with_running_count(keyed, [], ["takes"])
    sources = with_running_count(
        keyed.select("gives", F.col(column_name).alias("partner")), [], ["gives"]
    )
    return targets.join(sources, "rows_before").select(*df.columns, "partner")


def _absolute_error(prediction: Column) -> Column:
    return F.abs(prediction - F.col(LABEL))
