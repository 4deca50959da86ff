"""Daily health metrics for the detection feed, to catch outages and format changes early."""

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cindergrid.columns import columns_ddl
from cindergrid.functions.grid import explode_range
from cindergrid.operators.detections import LOCATION_DATE_COLUMNS, locate_detections
from cindergrid.sources.versioned import VersionedTable
from cindergrid.streaming.runner import for_each_batch

_COUNT_COLUMNS = ["row_count", "unusable_count", "without_frp_count"]
HEALTH_SCHEMA = f"region string, landed_on date, {columns_ddl(_COUNT_COLUMNS, 'bigint')}, longest_delay_days int"


def keep_feed_health(
    detections: DataFrame, path: str, today: dt.date | None = None
) -> DataFrame:
    """Update the metrics per region and landing date, regardless of processing time, and return all dates.

    Each region has one row per day from its first delivery to ``today``, with zero counts for missing days. ``today``
    defaults to the latest landing date, so pass the actual date to detect an outage of the whole feed.
    """
    table = VersionedTable(
        detections.sparkSession, path, HEALTH_SCHEMA, F.year("landed_on")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        landed_on = F.col("landed_at").cast("date")
        metrics = locate_detections(batch_df).select(
            "region",
            landed_on.alias("landed_on"),
            F.lit(1).alias("row_count"),
            F.greatest(*map(F.isnull, LOCATION_DATE_COLUMNS))
            .cast("int")
            .alias("unusable_count"),
            F.isnull("frp").cast("int").alias("without_frp_count"),
            F.datediff(landed_on, "date").alias("longest_delay_days"),
        )
        table.merge(_aggregate_by_day(metrics), _aggregate_by_day, batch_id)

    for_each_batch(detections, path, process_batch)
    return _fill_missing_days(table.read(), today)


def _aggregate_by_day(rows: DataFrame) -> DataFrame:
    max_delay = F.max("longest_delay_days").alias("longest_delay_days")
    return rows.groupBy("region", "landed_on").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS], max_delay
    )


def _fill_missing_days(daily_metrics: DataFrame, today: dt.date | None) -> DataFrame:
    day = F.col("landed_on")
    is_missing = F.col("silent_for") > 0
    last_day = F.greatest(daily_metrics.agg(F.max(day)).scalar(), F.lit(today))
    next_landed_on = F.coalesce(
        F.lead(day).over(Window.partitionBy("region").orderBy(day)), last_day + 1
    )
    return (
        daily_metrics.withColumn("gap", F.datediff(next_landed_on, day))
        .withColumn("silent_for", explode_range(F.lit(0), F.col("gap") - 1))
        .select(
            "region",
            F.date_add(day, "silent_for").alias("landed_on"),
            *[
                F.when(is_missing, 0).otherwise(F.col(name)).alias(name)
                for name in _COUNT_COLUMNS
            ],
            F.when(~is_missing, F.col("longest_delay_days")).alias(
                "longest_delay_days"
            ),
        )
    )
