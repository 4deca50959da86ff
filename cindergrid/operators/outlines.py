"""Build versioned outlines of each fire event, with burned area and perimeter, for mapping.

The burned area is split into small map tiles, and each tile into disconnected patches. A patch is polygonized only
on days when it grows, and each version is valid until the next. Output size therefore scales with burned area rather
than fire duration, and no row or task holds more than one tile's pixels of an event.
"""

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cindergrid.arrays import batch_ranges_by_size
from cindergrid.columns import CELL_DAY_KEY
from cindergrid.frames import hint_shuffle_join
from cindergrid.functions.raster import (
    BITS_PER_ROW,
    BLOCK_HEIGHT,
    BLOCK_WIDTH,
    PIXELS_PER_DEGREE,
    strip_halo,
)
from cindergrid.operators.burned_area import (
    BLOCK_KEY,
    FootprintConfig,
    burned_blocks,
    compute_daily_growth,
)
from cindergrid.operators.detections import fire_measures
from cindergrid.operators.events import EVENT_KEY, label_events, summarise_events
from cindergrid.operators.rings import FOREVER, polygonize_versions
from cindergrid.workspace import checkpoint

TILES_PER_DEGREE = 32

_TILE_KEYS = ["tile_lat", "tile_lon"]
_SIZE_COLUMNS = ["burned_area_km2", "perimeter_km"]
_OUTLINE_SCHEMA = "event bigint, tile_lat double, tile_lon double, valid_from date, valid_to date, outline string"
_BLOCKS_PER_CHUNK = 20_000


def build_outline_versions(
    detections: DataFrame, footprint_config: FootprintConfig
) -> DataFrame:
    """Return one row per version of each event patch, valid from ``valid_from`` until ``valid_to`` (exclusive).

    The latest version has a null ``valid_to``. ``tile_lat`` and ``tile_lon`` are the south-west corner of the patch's
    tile. The areas and perimeter describe the whole event as of ``valid_from``. ``replaced_sizes`` counts the footprint
    sizes rejected by ``footprint_config`` over the event's full duration.
    """
    replaced_count = F.sum(footprint_config.replaced_sizes()).alias("replaced_sizes")
    cell_days = checkpoint(
        label_events(
            detections.groupBy(CELL_DAY_KEY).agg(*fire_measures(), replaced_count)
        )
    )
    blocks = checkpoint(burned_blocks(detections, cell_days, footprint_config))
    events = summarise_events(cell_days).select("event", *EVENT_KEY, "end_date")
    events = events.join(
        cell_days.groupBy("event").agg(F.sum("replaced_sizes").alias("replaced_sizes")),
        "event",
    )
    daily_growth = compute_daily_growth(blocks, events).withColumnRenamed(
        "date", "valid_from"
    )

    new_pixels = strip_halo(F.col("after") - F.col("before"))
    tile_coordinates = [
        (
            F.floor(F.col(block) * size * TILES_PER_DEGREE / PIXELS_PER_DEGREE)
            / TILES_PER_DEGREE
        ).alias(name)
        for name, block, size in zip(
            _TILE_KEYS, BLOCK_KEY, (BLOCK_HEIGHT, BLOCK_WIDTH), strict=True
        )
    ]
    outlines = (
        blocks.filter(new_pixels != 0)
        .groupBy("event", *tile_coordinates)
        .agg(
            F.collect_list(
                F.struct("date", *BLOCK_KEY, new_pixels.alias("pixels"))
            ).alias("blocks")
        )
        .mapInArrow(_polygonize_batches, _OUTLINE_SCHEMA)
    )
    return outlines.join(
        hint_shuffle_join(daily_growth), ["event", "valid_from"]
    ).select(
        *EVENT_KEY,
        "end_date",
        "replaced_sizes",
        "valid_from",
        "valid_to",
        "new_area_km2",
        *_SIZE_COLUMNS,
        *_TILE_KEYS,
        "outline",
    )


def get_outlines_as_of(versions: DataFrame, day: dt.date) -> DataFrame:
    """Return the patches of events active on ``day``, each with its event's areas and perimeter as of that day."""
    valid_from = F.col("valid_from")
    valid_to = F.col("valid_to")
    active_versions = versions.filter(
        (valid_from <= day)
        & (valid_to.isNull() | (valid_to > day))
        & (F.col("end_date") >= day)
    )
    event_sizes = active_versions.groupBy(EVENT_KEY).agg(
        F.max(F.when(valid_from == day, F.col("new_area_km2")).otherwise(0.0)).alias(
            "new_area_km2"
        ),
        *[F.max_by(name, valid_from).alias(name) for name in _SIZE_COLUMNS],
    )
    return event_sizes.join(
        hint_shuffle_join(active_versions.select(*EVENT_KEY, *_TILE_KEYS, "outline")),
        EVENT_KEY,
    )


def _polygonize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in batch_ranges_by_size(
            batch["blocks"].value_lengths().to_numpy(), _BLOCKS_PER_CHUNK
        ):
            yield from _polygonize_tiles(batch[start:stop])


def _polygonize_tiles(tiles: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    date, block_y, block_x, pixels = (
        np.asarray(field) for field in tiles["blocks"].flatten().flatten()
    )
    block, bit = np.nonzero(
        (pixels[:, None] >> np.arange(BLOCK_HEIGHT * BITS_PER_ROW)) & 1
    )
    x = block_x[block] * BLOCK_WIDTH + bit % BITS_PER_ROW
    y = block_y[block] * BLOCK_HEIGHT + bit // BITS_PER_ROW
    tile = tiles["blocks"].value_parent_indices().to_numpy()[block]
    first_day = date.min()
    for versions in polygonize_versions(
        x, y, (date[block] - first_day).astype(np.int64), tile, PIXELS_PER_DEGREE
    ):
        yield (
            tiles.select(["event", *_TILE_KEYS])
            .take(versions.picture)
            .append_column("valid_from", pa.array(first_day + versions.since))
            .append_column(
                "valid_to",
                pa.array(
                    first_day + versions.until % FOREVER, mask=versions.until == FOREVER
                ),
            )
            .append_column("outline", versions.outline)
        )
