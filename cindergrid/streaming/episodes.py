"""Incremental sessionization of out-of-order detections into fire episodes per grid cell."""

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cindergrid.columns import GRID_CELL_KEY
from cindergrid.frames import collect_distinct_values, hint_shuffle_join
from cindergrid.functions.grid import explode_range, with_grid_coordinates
from cindergrid.operators.detections import burning_cell_days, summed_measures
from cindergrid.sources.versioned import PartitionLayout, VersionedTable
from cindergrid.streaming.runner import for_each_batch
from cindergrid.workspace import checkpoint

EPISODES_SCHEMA = (
    "region string, grid_lat double, grid_lon double, start_date date, end_date date, days array<date>, "
    "detection_count bigint, total_frp double"
)


def merge_episodes(episodes: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each cell's episodes that overlap or are at most ``max_gap_days`` apart.

    Input is pre-aggregated per day or episode, so the history length bounds each window partition and ``days`` array.
    """
    cell_window = Window.partitionBy(GRID_CELL_KEY).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        cell_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episodes.withColumn(
            "follows_gap", F.datediff("start_date", prev_max_end) > max_gap_days
        )
        .withColumn("episode", F.count_if("follows_gap").over(cell_window))
        .groupBy(*GRID_CELL_KEY, "episode")
        .agg(
            F.min("start_date").alias("start_date"),
            F.max("end_date").alias("end_date"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_list("days")))).alias(
                "days"
            ),
            *summed_measures(),
        )
        .drop("episode")
    )


def keep_episodes(
    detections: DataFrame,
    path: str,
    max_gap_days: int = 2,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Merge new detections into the stored episodes and return all episodes with their ``active_days``.

    Episodes are partitioned by region, start period and end period. Each batch reads only the partitions within
    ``max_gap_days`` of its dates, and rewrites only those that contain a changed episode.
    """
    partition = layout.partition("start_date", "end_date")
    table = VersionedTable(detections.sparkSession, path, EPISODES_SCHEMA, partition)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        fires = checkpoint(with_grid_coordinates(burning_cell_days(batch_df)))
        date = F.col("date")
        candidates = table.read(
            _find_affected_partitions(table, fires, max_gap_days, layout)
        )
        same_cell = [candidates[name] == fires[name] for name in GRID_CELL_KEY]
        within_gap = date.between(
            F.col("start_date") - max_gap_days, F.col("end_date") + max_gap_days
        )
        affected_labels = table.labels_of(
            candidates.join(
                hint_shuffle_join(fires), [*same_cell, within_gap], "left_semi"
            )
        )
        new_episodes = fires.withColumns(
            {"start_date": date, "end_date": date, "days": F.array(date)}
        ).drop("date")
        table.replace(
            merge_episodes(
                table.read(affected_labels).unionByName(new_episodes), max_gap_days
            ),
            affected_labels,
            batch_id,
        )

    for_each_batch(detections, path, process_batch)
    table.compact()
    return (
        table.read()
        .withColumn("days", F.size("days").cast("bigint"))
        .withColumnRenamed("days", "active_days")
    )


def _find_affected_partitions(
    table: VersionedTable, fires: DataFrame, max_gap_days: int, layout: PartitionLayout
) -> list[str]:
    """Return the partitions whose date range is within ``max_gap_days`` of a fire in the same region."""
    expanded = fires.withColumn(
        "offset", explode_range(F.lit(-max_gap_days), F.lit(max_gap_days))
    )
    periods_by_region = defaultdict(list)
    for period_label in collect_distinct_values(
        expanded, layout.partition(F.date_add("date", "offset"))
    ):
        period, region = period_label.split(" ", 1)
        periods_by_region[region].append(period)

    def is_affected(label: str) -> bool:
        start_period, end_period, region = label.split(" ", 2)
        return any(
            start_period <= period <= end_period for period in periods_by_region[region]
        )

    return list(filter(is_affected, table.version().folders))
