"""Streaming detection totals per cell-day, and per region and fetch window."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cindergrid.functions.text import valid_day
from cindergrid.jobs.totals import merge_fire_totals, totals_table
from cindergrid.operators.detections import burning_cell_days, filter_valid_detections
from cindergrid.plans.period import STUDY_PERIOD, Period
from cindergrid.sources.versioned import PartitionLayout, VersionedTable
from cindergrid.streaming.runner import for_each_batch
from cindergrid.workspace import checkpoint

WINDOWS_SCHEMA = (
    "region string, period_start date, on_time_count bigint, late_count bigint, total_frp double, "
    "last_arrival date, is_closed boolean"
)
LATE_SCHEMA = (
    "detection_id bigint, region string, period_start date, landed_at timestamp_ntz, "
    "latitude double, longitude double, date date, frp double"
)


def keep_cell_day_totals(
    detections: DataFrame, path: str, layout: PartitionLayout = PartitionLayout()
) -> DataFrame:
    """Merge new detections into the stored cell-day totals, with no lateness limit, and return the totals."""
    table = totals_table(detections.sparkSession, path, layout)
    for_each_batch(
        detections,
        path,
        lambda batch_df, batch_id: merge_fire_totals(
            burning_cell_days(batch_df), table, batch_id
        ),
    )
    return table.read()


def keep_window_totals(
    detections: DataFrame, path: str, grace_days: int = 7, period: Period = STUDY_PERIOD
) -> tuple[DataFrame, DataFrame]:
    """Aggregate detections per region and window, routing late rows to a separate table; return both tables.

    A window closes ``grace_days`` after it ends. Rows that land from then on are only counted as late, so the
    on-time totals are final once ``is_closed`` is true. Lateness is based on each row's ``landed_at``,
    so unlike a watermark it doesn't depend on batch boundaries.
    """
    spark = detections.sparkSession
    windows_table = VersionedTable(spark, f"{path}/windows", WINDOWS_SCHEMA)
    late_table = VersionedTable(spark, f"{path}/late", LATE_SCHEMA, F.year("landed_at"))

    def is_after_grace(day: Column) -> Column:
        return F.datediff(day, "period_start") >= period.window_days + grace_days

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        windowed = batch_df.withColumn(
            "period_start", period.window_of(valid_day(F.col("acq_date")))
        )
        arrival_date = F.col("landed_at").cast("date")
        is_late = is_after_grace(arrival_date)
        late_table.append(filter_valid_detections(windowed.filter(is_late)), batch_id)
        changes = filter_valid_detections(windowed).select(
            "region",
            "period_start",
            (~is_late).cast("bigint").alias("on_time_count"),
            is_late.cast("bigint").alias("late_count"),
            F.when(~is_late, F.col("frp")).alias("total_frp"),
            arrival_date.alias("last_arrival"),
        )
        totals = checkpoint(
            changes.unionByName(windows_table.read().drop("is_closed"))
            .groupBy("region", "period_start")
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ["on_time_count", "late_count", "total_frp"]
                ],
                F.max("last_arrival").alias("last_arrival"),
            )
        )
        latest_arrival = totals.agg(F.max("last_arrival")).scalar()
        windows_table.replace(
            totals.withColumn("is_closed", is_after_grace(latest_arrival)),
            batch=batch_id,
        )

    for_each_batch(detections, path, process_batch)
    late_table.compact()
    return windows_table.read(), late_table.read()
