"""Streaming deduplication of satellite detections, keeping the first arrival."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cindergrid.columns import ARRIVAL_ORDER, DETECTION_DEDUP_KEY
from cindergrid.frames import broadcast_if_small, hint_shuffle_join
from cindergrid.functions.text import valid_day
from cindergrid.sources.versioned import PartitionLayout, VersionedTable
from cindergrid.streaming.runner import for_each_batch
from cindergrid.workspace import checkpoint


def keep_first_deliveries(
    detections: DataFrame, path: str, layout: PartitionLayout = PartitionLayout()
) -> DataFrame:
    """Append the first arrival of each detection per region to a table, and return the table.

    The table also serves as the deduplication state. Duplicates share a region and ``acq_date``, so each batch
    reads only the matching partitions and shuffles only the stored rows for its own dates.
    """
    partition = layout.partition(valid_day(F.col("acq_date")))
    table = VersionedTable(
        detections.sparkSession, path, detections.schema.toNullable().toDDL(), partition
    )
    dedup_key = [*DETECTION_DEDUP_KEY, "region"]
    day_key = ["region", "acq_date"]
    value_columns = [
        name for name in table.columns if name not in [*dedup_key, *ARRIVAL_ORDER]
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_arrival = F.min(F.struct(*ARRIVAL_ORDER, *value_columns)).alias("first")
        deduplicated = checkpoint(
            batch_df.groupBy(dedup_key).agg(first_arrival).select(*dedup_key, "first.*")
        )
        days = checkpoint(deduplicated.select(day_key).distinct())
        existing = _null_safe_join(
            table.read(table.labels_of(days)).select(dedup_key),
            broadcast_if_small(days),
            day_key,
            "left_semi",
        )
        table.append(
            _null_safe_join(
                deduplicated, hint_shuffle_join(existing), dedup_key, "left_anti"
            ),
            batch_id,
        )

    for_each_batch(detections, path, process_batch)
    table.compact()
    return table.read()


def _null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Semi- or anti-join on ``join_keys`` using null-safe equality."""
    conditions = [
        F.col(f"rows.{key}").eqNullSafe(F.col(f"others.{key}")) for key in join_keys
    ]
    return left.alias("rows").join(right.alias("others"), conditions, how)
