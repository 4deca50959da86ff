"""Model diagnostics: random forest feature effects and weather feature drift."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cindergrid.columns import WEATHER_COLUMNS
from cindergrid.frames import ensure_min_partitions
from cindergrid.functions.grid import floor_to_multiple
from cindergrid.models.features import (
    BIN_WIDTHS,
    FIRST_TEST_DAY,
    feature_values,
    filter_labelled,
    vector_with_replaced_feature,
)
from cindergrid.models.forest import SMALL_FOREST, Forest, ForestSettings


def accumulated_local_effects(
    joined: DataFrame, num_bins: int = 10, settings: ForestSettings = SMALL_FOREST
) -> DataFrame:
    """Compute each weather feature's effect on predicted fire radiative power across approximate quantile bins.

    Implements accumulated local effects (Apley and Zhu, 2020). Each row is evaluated only at the edges of its
    own bin, which avoids scoring unrealistic combinations such as frost at 40 degrees Celsius.
    """
    forest = Forest.fit(joined, settings)
    examples = filter_labelled(joined).select(feature_values())
    quantiles = examples.approxQuantile(
        WEATHER_COLUMNS, [i / num_bins for i in range(num_bins + 1)], 0.001
    )
    edges = F.col("edges")
    bin_index = F.greatest(
        F.size(F.filter(edges, lambda edge: edge < F.get("own", "place"))), F.lit(1)
    )
    perturbed = (
        ensure_min_partitions(examples)
        .select(
            F.array(WEATHER_COLUMNS).alias("own"),
            F.posexplode(F.lit([sorted(set(values)) for values in quantiles])).alias(
                "place", "edges"
            ),
        )
        .filter(F.size(edges) > 1)
        .select(
            "own",
            "place",
            F.get(edges, bin_index - 1).alias("from_value"),
            F.get(edges, bin_index).alias("to_value"),
        )
        .selectExpr("*", "stack(2, from_value, -1, to_value, 1) AS (value, sign)")
    )
    row_count = F.count_if(F.col("sign") > 0)
    return (
        forest.predict(
            perturbed,
            vector_with_replaced_feature(F.col("own"), F.col("place"), F.col("value")),
        )
        .groupBy(
            F.get(F.lit(WEATHER_COLUMNS), "place").alias("feature"),
            "from_value",
            "to_value",
        )
        .agg(
            row_count.alias("row_count"),
            (F.sum(F.col("sign") * F.col("predicted_frp")) / row_count).alias("change"),
        )
        .withColumn(
            "accumulated_change",
            F.sum("change").over(Window.partitionBy("feature").orderBy("from_value")),
        )
    )


def measure_drift(
    joined: DataFrame, first_test_day: dt.date = FIRST_TEST_DAY
) -> DataFrame:
    """Measure drift per region and weather feature, comparing rows from ``first_test_day`` onward to earlier rows.

    ``shift`` is the total variation distance: the fraction of later rows that would have to change bins to match
    the earlier distribution. Nulls have their own bin, so a feed that stops populating a column shows up as drift.
    """
    is_later = F.col("date") >= first_test_day
    value = F.col("value")
    width = F.coalesce(
        *[
            F.when(F.col("variable") == name, width)
            for name, width in BIN_WIDTHS.items()
        ]
    )
    periods = {"earlier": ~is_later, "later": is_later}
    feature_window = Window.partitionBy("region", "variable")
    earlier_fraction, later_fraction = (
        F.try_divide(f"{period}_rows", F.sum(f"{period}_rows").over(feature_window))
        for period in periods
    )
    return (
        joined.unpivot(["region", "date"], WEATHER_COLUMNS, "variable", "value")
        .withColumn("width", width)
        .groupBy("region", "variable", floor_to_multiple(value, F.col("width")))
        .agg(
            *[
                F.count_if(in_period).alias(f"{period}_rows")
                for period, in_period in periods.items()
            ],
            *[
                F.count(F.when(in_period, value)).alias(f"{period}_known")
                for period, in_period in periods.items()
            ],
            *[
                F.sum(F.when(in_period, value)).alias(f"{period}_sum")
                for period, in_period in periods.items()
            ],
        )
        .withColumn("difference", F.abs(later_fraction - earlier_fraction))
        .groupBy("region", "variable")
        .agg(
            *[F.sum(f"{period}_rows").alias(f"{period}_rows") for period in periods],
            *[
                F.try_divide(F.sum(f"{period}_sum"), F.sum(f"{period}_known")).alias(
                    f"{period}_mean"
                )
                for period in periods
            ],
            (F.sum("difference") / 2).alias("shift"),
        )
    )
