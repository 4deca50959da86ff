"""Load audits: weather join coverage and reconciliation against the stored table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cindergrid.columns import CELL_KEY, CELL_DAY_KEY, GRID_CELL_DAY_KEY
from cindergrid.operators.detections import locate_detections
from cindergrid.operators.weather import weather_rows


def audit_weather_coverage(
    detections: DataFrame, archives: DataFrame, regions: DataFrame
) -> DataFrame:
    """Count the detections with matching weather per region, and break down unmatched ones by reason.

    Both feeds are unioned and aggregated from cell-day to cell to region, so each is read once and
    duplicate weather rows can't inflate the detection counts.
    """
    fires = locate_detections(detections).select(
        *CELL_DAY_KEY, F.lit(1).alias("hits"), F.lit(False).alias("covered")
    )
    weather = weather_rows(archives).select(
        *CELL_DAY_KEY, F.lit(0).alias("hits"), F.lit(True).alias("covered")
    )
    has_valid_key = (
        F.col("cell_y").isNotNull()
        & F.col("cell_x").isNotNull()
        & F.col("date").isNotNull()
    )
    cell_counts = (
        fires.unionByName(weather)
        .groupBy(CELL_DAY_KEY)
        .agg(F.sum("hits").alias("hits"), F.bool_or("covered").alias("covered"))
        .groupBy(CELL_KEY)
        .agg(
            F.sum("hits").alias("hits"),
            F.sum(F.when(has_valid_key, F.col("hits")).otherwise(0)).alias("usable"),
            F.sum(F.when(F.col("covered"), F.col("hits")).otherwise(0)).alias(
                "matched"
            ),
            F.bool_or("covered").alias("covered"),
        )
    )
    unmatched = F.col("usable") - F.col("matched")
    metrics = {
        "detection_count": F.col("hits"),
        "unusable": F.col("hits") - F.col("usable"),
        "no_weather_cell": F.when(~F.col("covered"), unmatched),
        "no_weather_day": F.when(F.col("covered"), unmatched),
        "matched": F.col("matched"),
    }
    return (
        cell_counts.filter(F.col("hits") > 0)
        .unionByName(regions.select("region"), allowMissingColumns=True)
        .groupBy("region")
        .agg(
            *[
                F.coalesce(F.sum(count), F.lit(0)).alias(name)
                for name, count in metrics.items()
            ]
        )
        .withColumn("matched_share", F.try_divide("matched", "detection_count"))
    )


def reconcile(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compare two joined tables and classify each cell-day as 'added', 'removed', 'same' or 'changed'."""
    combined = stored.select(
        *GRID_CELL_DAY_KEY, F.col("detection_count").alias("stored")
    ).unionByName(
        incoming.select(*GRID_CELL_DAY_KEY, F.col("detection_count").alias("fresh")),
        allowMissingColumns=True,
    )
    counts_match = (F.col("stored_rows") == F.col("fresh_rows")) & (
        F.col("stored_count") == F.col("fresh_count")
    )
    change_type = (
        F.when(F.col("stored_rows") == 0, "added")
        .when(F.col("fresh_rows") == 0, "removed")
        .when(counts_match, "same")
        .otherwise("changed")
    )
    return (
        combined.groupBy(GRID_CELL_DAY_KEY)
        .agg(
            F.count("stored").alias("stored_rows"),
            F.count("fresh").alias("fresh_rows"),
            F.max("stored").alias("stored_count"),
            F.max("fresh").alias("fresh_count"),
        )
        .withColumn("change", change_type)
    )
