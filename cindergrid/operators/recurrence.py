"""Fire recurrence statistics: reburn intervals, significant hot spots and return levels of fire power."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cindergrid.columns import CELL_KEY
from cindergrid.frames import broadcast_if_small
from cindergrid.functions.grid import (
    SITES_PER_DEGREE,
    cell_index,
    with_grid_coordinates,
    snap,
)
from cindergrid.operators.neighbours import join_neighbours
from cindergrid.operators.regions import BOX_EDGES, parse_region_boxes
from cindergrid.operators.skew import join_groups
from cindergrid.plans.period import COMPLETE_YEARS
from cindergrid.workspace import checkpoint

DAYS_PER_YEAR = 365.25
EULER_GAMMA = 0.5772156649015329


def count_reburns(detections: DataFrame, min_gap_days: int = 90) -> DataFrame:
    """Count reburns of fine-grid sites by region and ``interval_years``, the whole years since the last detection.

    Detections less than ``min_gap_days`` apart belong to the same fire, so a persistent heat source has no
    reburns. Each site's window partition has one row per day.
    """
    site_key = ["region", "site_lat", "site_lon"]
    site_days = detections.select(
        "region",
        snap(F.col("latitude"), SITES_PER_DEGREE),
        snap(F.col("longitude"), SITES_PER_DEGREE),
        "date",
    ).toDF(*site_key, "date")
    return (
        site_days.distinct()
        .withColumn(
            "gap",
            F.datediff(
                "date", F.lag("date").over(Window.partitionBy(site_key).orderBy("date"))
            ),
        )
        .filter(F.col("gap") >= min_gap_days)
        .groupBy(
            "region",
            F.floor(F.col("gap") / DAYS_PER_YEAR).cast("int").alias("interval_years"),
        )
        .agg(F.count("*").alias("reburns"), F.avg("gap").alias("mean_gap_days"))
        .withColumn(
            "share_of_reburns",
            F.col("reburns") / F.sum("reburns").over(Window.partitionBy("region")),
        )
    )


def score_hot_spots(fires: DataFrame, regions: DataFrame) -> DataFrame:
    """Score each burned cell by how far the fire days in its neighbourhood exceed the expected count.

    ``z_score`` is the Gi* statistic of Ord and Getis (1995) over a 3x3 neighbourhood, relative to all cells in
    the region's bounding box. Unburned cells count as implicit zeros and need no rows.
    """
    boxes = parse_region_boxes(regions).withColumns(
        {edge: cell_index(F.col(edge)) for edge in BOX_EDGES}
    )
    y = F.col("cell_y")
    x = F.col("cell_x")
    fire_days = F.col("fire_days")
    west, south, east, north = map(F.col, BOX_EDGES)
    cells = checkpoint(
        fires.groupBy(CELL_KEY)
        .agg(F.count("*").alias("fire_days"))
        .join(broadcast_if_small(boxes), "region")
        .filter(y.between(south, north) & x.between(west, east))
        .select(
            *CELL_KEY,
            fire_days,
            (
                _count_cells_between(south, north) * _count_cells_between(west, east)
            ).alias("box_cells"),
            (
                _count_axis_neighbours(y, south, north)
                * _count_axis_neighbours(x, west, east)
            ).alias("window_cells"),
        )
    )
    n, w = F.col("box_cells"), F.col("window_cells")
    moments = cells.groupBy("region").agg(
        F.count("*").alias("burned_cells"),
        (F.sum(fire_days) / F.max(n)).alias("mean"),
        (F.sum(fire_days * fire_days) / F.max(n)).alias("mean_square"),
    )
    neighbourhood_totals = (
        join_neighbours(cells, ["region"], ["cell_y", "cell_x"], block_bits=3)
        .groupBy("block", *cells.columns)
        .agg(F.sum("near.fire_days").alias("nearby_fire_days"))
    )
    variance = (F.col("mean_square") - F.col("mean") ** 2) * F.try_divide(
        w * (n - w), n - 1
    )
    z_score = F.try_divide(
        F.col("nearby_fire_days") - w * F.col("mean"), F.sqrt(variance)
    )
    cell_stats = join_groups(
        neighbourhood_totals, moments, ["region"], size="burned_cells"
    )
    return with_grid_coordinates(
        cell_stats.select(
            *CELL_KEY, fire_days, "nearby_fire_days", z_score.alias("z_score")
        )
    )


def estimate_return_levels(
    joined: DataFrame,
    return_periods: Sequence[int] = (2, 10, 50),
    years: range = COMPLETE_YEARS,
    min_years: int = 5,
) -> DataFrame:
    """Estimate, per region, the annual maximum cell-day power exceeded once every ``return_years`` on average.

    Power is heavy-tailed, so a Gumbel distribution is fitted by the method of moments to the log annual maxima of
    the ``burning_years``. The exceedance probability is scaled up to account for years without fire. The level is 0
    if fire occurs at most once per return period. Otherwise, it is null if there are fewer than ``min_years``
    burning years to fit.
    """
    burning_years = F.col("burning_years")
    return_period = F.col("return_years")
    is_eligible = (F.col("total_frp") > 0) & F.year("date").between(years[0], years[-1])
    scale = F.stddev("peak") * math.sqrt(6) / math.pi
    reduced_variate = -F.ln(-F.log1p(-len(years) / (return_period * burning_years)))
    return_level = F.exp(
        F.col("mean") + F.col("scale") * (reduced_variate - EULER_GAMMA)
    )
    return (
        joined.groupBy("region", F.year("date"))
        .agg(F.ln(F.max(F.when(is_eligible, F.col("total_frp")))).alias("peak"))
        .groupBy("region")
        .agg(
            F.count("peak").alias("burning_years"),
            F.avg("peak").alias("mean"),
            scale.alias("scale"),
        )
        .withColumn("return_years", F.explode(F.lit(list(return_periods))))
        .withColumn(
            "total_frp",
            F.when(return_period * burning_years <= len(years), 0.0).when(
                burning_years >= min_years, return_level
            ),
        )
        .select(
            "region",
            return_period,
            F.lit(len(years)).alias("years"),
            burning_years,
            "total_frp",
        )
    )


def _count_cells_between(first: Column, last: Column) -> Column:
    return (last - first + 1).cast("double")


def _count_axis_neighbours(cell: Column, first: Column, last: Column) -> Column:
    """Count the indices from ``cell - 1`` to ``cell + 1`` that lie between ``first`` and ``last``, inclusive."""
    return _count_cells_between(F.greatest(cell - 1, first), F.least(cell + 1, last))
