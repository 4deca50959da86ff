"""Estimate fire radiative energy and fuel consumption from instantaneous satellite power readings."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cindergrid.columns import CELL_KEY
from cindergrid.frames import with_pushdown_barrier
from cindergrid.functions.grid import explode_range, with_grid_coordinates
from cindergrid.functions.text import minute_of_day, valid_day
from cindergrid.operators.detections import filter_valid_detections
from cindergrid.operators.joins import SECONDS_PER_DAY
from cindergrid.operators.quality import VEGETATION_TYPE, get_latest_detections
from cindergrid.operators.skew import build_hot_key_condition

# Kilograms of dry fuel per megajoule radiated, from Wooster et al. (2005).
FUEL_KG_PER_MJ = 0.368
# Sorting and aggregating this many detections uses about 80 MB per task.
DETECTIONS_PER_TASK = 150_000

_STRETCH_SECONDS = 64 * SECONDS_PER_DAY


def aggregate_overpasses(detections: DataFrame) -> DataFrame:
    """Sum the ``power`` of deduplicated vegetation fire detections per cell and ``moment`` (epoch seconds).

    Deduplication and aggregation share one shuffle by region and moment, with the partition count based on the row
    count. Hot keys bypass it: their rows are partitioned by deduplication key, using two shuffles with partial
    aggregation.
    """

    def sum_power(df: DataFrame) -> DataFrame:
        vegetation_fires = get_latest_detections(
            df, "frp", "type", derived=["moment"]
        ).filter(F.col("type") == VEGETATION_TYPE)
        return (
            filter_valid_detections(vegetation_fires)
            .filter("frp >= 0")
            .groupBy(*CELL_KEY, "moment")
            .agg(F.sum("frp").alias("power"))
        )

    # A valid date has only one string representation, so parsing it first does not affect deduplication.
    parsed = detections.withColumn("acq_date", valid_day(F.col("acq_date")))
    overpass_time = (
        F.unix_date("acq_date").cast("bigint") * SECONDS_PER_DAY
        + minute_of_day(F.col("acq_time")) * 60
    )
    timestamped = with_pushdown_barrier(
        parsed.withColumn("moment", overpass_time), "moment"
    ).dropna(subset="moment")
    is_hot_key = build_hot_key_condition(timestamped, ["region", "moment"])
    parallelism = detections.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, math.ceil(detections.count() / DETECTIONS_PER_TASK)
    )
    non_skewed_totals = sum_power(
        timestamped.filter(~is_hot_key).repartition(num_partitions, "region", "moment")
    )
    # The second filter lets Spark prune this branch from the plan when there are no hot keys.
    return non_skewed_totals.union(
        sum_power(timestamped.filter(is_hot_key)).filter(is_hot_key)
    )


def daily_energy(
    overpasses: DataFrame,
    reach_hours: float = 6,
    fuel_kg_per_mj: float = FUEL_KG_PER_MJ,
) -> DataFrame:
    """Compute covered seconds, radiated energy and fuel burned per cell and UTC day from ``aggregate_overpasses``.

    A cell's power at any instant is that of its nearest overpass within ``reach_hours``. To keep window partitions
    small, time is split into buckets (``stretch``), each including every overpass whose coverage overlaps it. Buckets
    span whole days, so the daily aggregation reuses the window's partitioning.
    """
    reach_seconds = round(reach_hours * 3600)
    overpass_time = F.col("moment")
    time_bucket = F.col("stretch")
    bucket_window = Window.partitionBy(*CELL_KEY, time_bucket).orderBy(overpass_time)

    def get_midpoint(adjacent_time: Column) -> Column:
        return F.floor((overpass_time + adjacent_time.over(bucket_window)) / 2)

    def explode_periods(start: Column, stop: Column, period_seconds: int) -> Column:
        return explode_range(
            F.floor(start / period_seconds), F.floor((stop - 1) / period_seconds)
        )

    start = F.col("start")
    stop = F.col("stop")
    day_start = F.col("day") * SECONDS_PER_DAY
    covered_seconds = F.least(stop, day_start + SECONDS_PER_DAY) - F.greatest(
        start, day_start
    )
    coverage_bounds = {
        "start": F.greatest(
            overpass_time - reach_seconds,
            get_midpoint(F.lag(overpass_time)),
            time_bucket * _STRETCH_SECONDS,
        ),
        "stop": F.least(
            overpass_time + reach_seconds,
            get_midpoint(F.lead(overpass_time)),
            (time_bucket + 1) * _STRETCH_SECONDS,
        ),
    }
    return with_grid_coordinates(
        overpasses.withColumn(
            "stretch",
            explode_periods(
                overpass_time - reach_seconds,
                overpass_time + reach_seconds,
                _STRETCH_SECONDS,
            ),
        )
        .withColumns(coverage_bounds)
        .filter(start < stop)
        .withColumn("day", explode_periods(start, stop, SECONDS_PER_DAY))
        .groupBy(
            *CELL_KEY,
            time_bucket,
            F.date_from_unix_date(F.col("day").cast("int")).alias("date"),
        )
        .agg(
            F.sum(covered_seconds).cast("int").alias("covered_seconds"),
            F.sum(F.col("power") * covered_seconds).alias("energy_mj"),
        )
        .drop("stretch")
        .withColumn("fuel_kg", F.col("energy_mj") * fuel_kg_per_mj)
    )
