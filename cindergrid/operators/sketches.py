"""Approximate aggregations with known error, using mergeable sketches that stay small at any number of detections."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cindergrid.columns import CELL_KEY
from cindergrid.functions.grid import SITES_PER_DEGREE, with_grid_coordinates, snap
from cindergrid.functions.text import finite_decimal
from cindergrid.workspace import checkpoint

# 2**14 registers take at most 16 kB and have a standard error of 0.8%.
FOOTPRINT_SKETCH_BITS = 14


def estimate_frp_quantiles(
    detections: DataFrame,
    probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.95, 0.99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate quantiles of per-detection FRP by region, each within ``rank_error`` of its true rank."""
    # Target a fifth of the allowed error to leave headroom for merging many sketches.
    accuracy = math.ceil(5 / rank_error)
    quantiles = F.percentile_approx("frp", list(probabilities), accuracy)
    return (
        detections.select("region", finite_decimal(F.col("frp")).alias("frp"))
        .groupBy("region")
        .agg(F.count("frp").alias("n"), quantiles.alias("frp"))
        .select(
            "region",
            "n",
            F.inline(F.arrays_zip(F.lit(list(probabilities)).alias("p"), "frp")),
        )
        .select("region", "p", "n", "frp")
    )


def build_footprint_sketches(detections: DataFrame) -> DataFrame:
    """Return the detection count and a HyperLogLog ``sketch`` of the fine-grid squares for each region and year."""
    square_hash = F.xxhash64(
        snap(F.col("latitude"), SITES_PER_DEGREE),
        snap(F.col("longitude"), SITES_PER_DEGREE),
    )
    return (
        detections.select(
            "region", F.year("date").alias("year"), square_hash.alias("square")
        )
        .groupBy("region", "year")
        .agg(
            F.count("*").alias("detection_count"),
            F.hll_sketch_agg("square", FOOTPRINT_SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_footprints(sketches: DataFrame) -> DataFrame:
    """Estimate distinct burned squares per region and year. Rows with a null year roll up all of a region's years."""
    return sketches.groupingSets(
        [["region", "year"], ["region"]], "region", "year"
    ).agg(
        F.sum("detection_count").alias("detection_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("squares"),
    )


def find_heavy_hitter_cells(
    detections: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return the cells that account for more than ``1 / inverse_support`` of all detections.

    The grid bounds the number of cells, so per-cell counts are already small, mergeable and exact.
    A frequent-items sketch would need the same scan and would merge in a single task.
    """
    counts = checkpoint(
        detections.groupBy(CELL_KEY).agg(F.count("*").alias("estimated_count"))
    )
    total = counts.agg(F.sum("estimated_count")).first()[0]
    heavy_hitters = counts.withColumn(
        "total_detections", F.lit(total).cast("bigint")
    ).filter(F.col("estimated_count") * inverse_support > F.col("total_detections"))
    return with_grid_coordinates(heavy_hitters)
