"""Incrementally aggregate cell-day totals without reprocessing old detections."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cindergrid.columns import (
    CELL_DAY_KEY,
    FIRE_MEASURES,
    GRID_CELL_DAY_KEY,
    TOTALS_SCHEMA,
)
from cindergrid.frames import hint_shuffle_join
from cindergrid.functions.grid import with_grid_coordinates
from cindergrid.functions.keys import DETECTION_FEED
from cindergrid.operators.detections import (
    fire_measures,
    locate_detections,
    summed_measures,
)
from cindergrid.sources.feeds import read_detection_lines
from cindergrid.sources.landing import LandedFiles, LandingFolder
from cindergrid.sources.storage import overwrite_table
from cindergrid.sources.versioned import PartitionLayout, VersionedTable
from cindergrid.workspace import checkpoint


class IncrementalLoadResult(NamedTuple):
    """The number of files a run ingested, and all files that remain unreadable, with their status and an excerpt."""

    added: int
    rejected: DataFrame


def totals_table(
    spark: SparkSession, path: str, layout: PartitionLayout = PartitionLayout()
) -> VersionedTable:
    """Return the cell-day totals table. Updates rewrite only the affected partitions."""
    return VersionedTable(spark, path, TOTALS_SCHEMA, layout.partition("date"))


def aggregate_detection_files(files: LandedFiles) -> tuple[DataFrame, DataFrame]:
    """Return the burning cell-days aggregated from detection files, and the files with an invalid header.

    Rejected files go through the same aggregation as the totals, so that each file is read only once.
    """
    is_rejected = F.col("status") != "ok"
    rejection_cols = ["object_key", "status", "excerpt"]
    totals = checkpoint(
        locate_detections(read_detection_lines(files))
        .withColumn("object_key", F.when(is_rejected, F.col("object_key")))
        .groupBy(*CELL_DAY_KEY, *rejection_cols)
        .agg(*fire_measures())
    )
    fires = totals.dropna(subset=CELL_DAY_KEY).select(*CELL_DAY_KEY, *FIRE_MEASURES)
    return fires, totals.filter(is_rejected).select(rejection_cols)


def merge_fire_totals(
    fires: DataFrame, table: VersionedTable, batch_id: int | None = None
) -> None:
    """Add burning cell-days to the totals for their dates, however late they arrive. Idempotent per ``batch_id``."""
    table.merge(
        with_grid_coordinates(fires),
        lambda df: df.groupBy(GRID_CELL_DAY_KEY).agg(*summed_measures()),
        batch_id,
    )


def ingest_new_files(
    folder: LandingFolder, table: VersionedTable
) -> IncrementalLoadResult:
    """Ingest the landed detection files that aren't in the totals yet.

    Each run writes a file manifest under its batch ID before updating the totals. The manifest takes effect only
    once that batch is committed. Unreadable files are omitted from it, so they are ingested once repaired.
    """
    batch_id = table.version().last_batch + 1
    manifest_path = f"{table.path}/applied_files"
    new_files = folder.feed(DETECTION_FEED)
    if batch_id > 0:
        applied = table.spark.read.schema("object_key string, batch int").parquet(
            manifest_path
        )
        unapplied = new_files.listing.join(
            hint_shuffle_join(applied.filter(F.col("batch") < batch_id)),
            "object_key",
            "left_anti",
        )
        new_files = folder.chosen(checkpoint(unapplied))
    fires, bad_headers = aggregate_detection_files(new_files)
    valid_files = new_files.listing.join(
        hint_shuffle_join(bad_headers), "object_key", "left_anti"
    ).select("object_key")
    file_count = overwrite_table(
        valid_files, f"{manifest_path}/batch={batch_id}"
    ).count()
    if file_count:
        merge_fire_totals(fires, table, batch_id)
    return IncrementalLoadResult(file_count, bad_headers)
