"""Load jobs for the joined table: full, incremental, resumable, per-region reload and upsert."""

import logging
from collections.abc import Callable, Sequence
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cindergrid.columns import GRID_CELL_DAY_KEY, JOINED_SCHEMA
from cindergrid.frames import collect_distinct_values
from cindergrid.functions.grid import with_cell
from cindergrid.functions.keys import DETECTION_FEED, WEATHER_FEED, extract_region
from cindergrid.functions.payloads import excerpt
from cindergrid.jobs.totals import (
    ingest_new_files,
    aggregate_detection_files,
    totals_table,
)
from cindergrid.operators.detections import burning_cell_days
from cindergrid.operators.joins import join_cell_days
from cindergrid.operators.summaries import rows_by_region
from cindergrid.operators.weather import weather_rows
from cindergrid.parallel import side_by_side
from cindergrid.sources.feeds import parse_weather_files
from cindergrid.sources.landing import LandingFolder
from cindergrid.sources.storage import JsonRecordStore, overwrite_table
from cindergrid.sources.versioned import PartitionLayout, VersionedTable
from cindergrid.workspace import checkpoint

log = logging.getLogger(__name__)


def joined_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of burning cell-days joined with weather, partitioned by region."""
    return VersionedTable(spark, path, JOINED_SCHEMA, F.col("region"))


def join_feeds(
    detections: DataFrame, archives: DataFrame, regions: Sequence[str] | None = None
) -> DataFrame:
    """Join burning cell-days with weather, optionally filtered to ``regions``."""
    region_filter = (
        F.lit(True) if regions is None else F.col("region").isin(list(regions))
    )
    return join_cell_days(
        burning_cell_days(detections.filter(region_filter)),
        weather_rows(archives.filter(region_filter)),
    )


def load_from_landing(
    folder: LandingFolder, regions: DataFrame, table: VersionedTable
) -> dict[str, int]:
    """Rebuild the table from the configured regions' landed files and return the row count per region.

    Unreadable files don't fail the load. They are recorded in the table's ``rejected_files`` directory.
    """
    region_names = collect_distinct_values(regions, "region")
    return _load(
        folder,
        region_names,
        table,
        lambda: aggregate_detection_files(folder.feed(DETECTION_FEED, region_names)),
    )


def refresh_from_landing(
    folder: LandingFolder,
    regions: DataFrame,
    table: VersionedTable,
    layout: PartitionLayout = PartitionLayout(),
) -> dict[str, int]:
    """Like ``load_from_landing``, but skip detection files that an earlier refresh has ingested.

    Their totals are stored in the table's ``totals`` directory. This assumes that readable detection files are
    never modified or deleted, which holds for all jobs here. Weather data gets revised, so it is reread in full.
    """
    region_names = collect_distinct_values(regions, "region")
    totals = totals_table(table.spark, f"{table.path}/totals", layout)

    def read_fires() -> tuple[DataFrame, DataFrame]:
        result = ingest_new_files(folder, totals)
        log.info("added %d new detection files", result.added)
        fires = with_cell(totals.read(), "grid_lat", "grid_lon").drop(
            "grid_lat", "grid_lon"
        )
        return fires, result.rejected.filter(
            extract_region(F.col("object_key")).isin(region_names)
        )

    return _load(folder, region_names, table, read_fires)


def reload_regions(
    detections: DataFrame,
    archives: DataFrame,
    regions: Sequence[str],
    table: VersionedTable,
) -> None:
    """Overwrite only the given regions' partitions. A region with no new rows ends up empty."""
    table.replace(join_feeds(detections, archives, regions), regions)


def upsert(updates: DataFrame, table: VersionedTable) -> DataFrame:
    """Upsert by cell-day, replacing all existing rows with a matching key. Only affected partitions are rewritten.

    Returns the upserted cell-days with their ``action``, 'updated' or 'inserted'.
    """
    updates = checkpoint(updates)
    affected_partitions = table.labels_of(updates)
    existing = table.read(affected_partitions)
    table.replace(
        existing.join(updates, GRID_CELL_DAY_KEY, "left_anti").unionByName(updates),
        affected_partitions,
    )
    existing_keys = (
        existing.select(GRID_CELL_DAY_KEY)
        .distinct()
        .withColumn("action", F.lit("updated"))
    )
    return (
        updates.select(GRID_CELL_DAY_KEY)
        .join(existing_keys, GRID_CELL_DAY_KEY, "left")
        .fillna("inserted", ["action"])
    )


class ResumableLoad:
    """A full load that writes a batch of regions per step and can resume after an interruption.

    Each step writes to staging directories hidden from readers and records its progress under ``load_id``.
    The table keeps its old rows until the last step completes. Use a new ``load_id`` for each new load.
    """

    def __init__(
        self,
        detections: DataFrame,
        archives: DataFrame,
        table: VersionedTable,
        load_id: str,
    ) -> None:
        self._detections = detections
        self._archives = archives
        self._table = table
        self._progress = JsonRecordStore(table.spark, f"{table.path}/loads/{load_id}")

    def pending_regions(self) -> list[str]:
        """Return the regions not yet written. Regions without weather produce no rows and are skipped."""
        completed = {region for step in self._steps() for region in step["regions"]}
        return [
            region
            for region in collect_distinct_values(self._archives, "region")
            if region not in completed
        ]

    def write_step(self, regions: Sequence[str]) -> None:
        """Stage the rows for a subset of ``pending_regions`` and mark those regions as completed."""
        step = {
            "regions": list(regions),
            "folders": self._table.stage(
                join_feeds(self._detections, self._archives, regions)
            ),
            "table_version": self._table.version().number,
        }
        self._progress.add_record(f"{len(self._progress.names()):06d}.json", step)
        log.info("wrote regions %s", ", ".join(regions))

    def finish(self, regions_per_step: int = 25) -> None:
        """Stage all pending regions, then publish the load, replacing the table's contents."""
        pending = self.pending_regions()
        for start in range(0, len(pending), regions_per_step):
            self.write_step(pending[start : start + regions_per_step])
        steps = self._steps()
        current_version = self._table.version()
        staged_folders = {
            partition: paths
            for step in steps
            for partition, paths in step["folders"].items()
        }
        if staged_folders == current_version.folders:
            return
        if any(step["table_version"] != current_version.number for step in steps):
            raise RuntimeError(
                "the table has changed since this load began; start one with a new id"
            )
        self._table.publish(staged_folders)

    def _steps(self) -> list[dict]:
        return [self._progress.read_record(name) for name in self._progress.names()]


def _load(
    folder: LandingFolder,
    region_names: list[str],
    table: VersionedTable,
    read_fires: Callable[[], tuple[DataFrame, DataFrame]],
) -> dict[str, int]:
    """Join the regions' weather with the cell-days from ``read_fires``, and record both feeds' rejected files."""

    def read_weather() -> DataFrame:
        return checkpoint(
            parse_weather_files(folder.feed(WEATHER_FEED, region_names).bodies())
        )

    (fires, bad_headers), documents = side_by_side(
        table.spark, call, [read_fires, read_weather]
    )
    bad_documents = documents.filter(F.col("status") != "ok").withColumn(
        "excerpt", excerpt(F.col("body"))
    )
    rejected = bad_headers.unionByName(bad_documents.select(bad_headers.columns))
    writes = [
        lambda: table.replace(join_cell_days(fires, weather_rows(documents))),
        lambda: overwrite_table(
            rejected.hint("rebalance"), f"{table.path}/rejected_files"
        ),
    ]
    side_by_side(table.spark, call, writes)
    counts = dict(sorted(rows_by_region(table.read()).collect()))
    log.info("joined rows per region: %s", counts)
    return counts
