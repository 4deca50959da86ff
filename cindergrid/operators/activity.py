"""Fire activity aggregates by calendar, resolution and neighbourhood, plus persistent sites, seasons and trends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cindergrid.columns import CELL_KEY, CELL_DAY_KEY, FIRE_MEASURES
from cindergrid.functions.grid import SITES_PER_DEGREE, with_grid_coordinates, snap
from cindergrid.operators.detections import fire_measures, summed_measures
from cindergrid.operators.neighbours import join_neighbours
from cindergrid.operators.skew import join_groups
from cindergrid.plans.period import COMPLETE_YEARS
from cindergrid.workspace import checkpoint

SEASON_PERCENTILES = {"onset_date": 10, "middle_date": 50, "end_date": 90}


def monthly_totals_by_resolution(
    detections: DataFrame, resolutions: Sequence[int] = (1, 2, 4, 8, 16)
) -> DataFrame:
    """Aggregate the fire measures by cell and month at each resolution, given in cells per degree.

    Fine cells don't nest in coarse ones, but every grid boundary is a multiple of half the finest cell size.
    Detections are pre-aggregated once on these half cells, and only the totals are exploded per resolution.
    """
    if any(resolution < 1 or resolution.bit_count() != 1 for resolution in resolutions):
        raise ValueError(f"resolutions must be powers of two, not {resolutions}")
    half_cell = 1 / (2 * max(resolutions))
    truncated_coords = [
        (F.col(name) - F.col(name) % half_cell).alias(name)
        for name in ["latitude", "longitude"]
    ]
    resolution = F.col("cells_per_degree")
    return (
        detections.groupBy(
            "region", *truncated_coords, F.trunc("date", "month").alias("month")
        )
        .agg(*fire_measures())
        .withColumn("cells_per_degree", F.explode(F.lit(sorted(set(resolutions)))))
        .groupBy(
            resolution,
            "region",
            snap(F.col("latitude"), resolution).alias("grid_lat"),
            snap(F.col("longitude"), resolution).alias("grid_lon"),
            "month",
        )
        .agg(*summed_measures())
    )


def calendar_rollup(fires: DataFrame) -> DataFrame:
    """Roll up fire activity by region, year and month, with year and region subtotals and a grand total."""
    # A rollup of empty input returns no rows. A zero-count placeholder row guarantees a grand total.
    placeholder = fires.sparkSession.range(1).select(
        F.lit(0).cast("bigint").alias("detection_count")
    )
    level = F.get(
        F.lit(["month", "year", "region", "all"]), F.bit_count(F.grouping_id())
    )
    return (
        fires.unionByName(placeholder, allowMissingColumns=True)
        .withColumns({"year": F.year("date"), "month": F.month("date")})
        .rollup("region", "year", "month")
        .agg(
            level.alias("level"),
            *summed_measures(),
            F.count_distinct(*CELL_KEY).alias("active_cells"),
            F.count_distinct("date").alias("active_days"),
        )
        .filter((F.col("detection_count") > 0) | (F.col("level") == "all"))
        .select(
            "level",
            "region",
            "year",
            "month",
            *FIRE_MEASURES,
            "active_cells",
            "active_days",
        )
    )


def aggregate_neighbourhoods(fires: DataFrame) -> DataFrame:
    """Return each active cell-day with the totals of its 3x3 neighbourhood."""
    totals = (
        join_neighbours(
            checkpoint(fires), ["region", "date"], ["cell_y", "cell_x"], block_bits=3
        )
        # Including the block in the grouping keys avoids an extra shuffle.
        .groupBy("block", *CELL_DAY_KEY, "detection_count").agg(
            F.count("*").cast("int").alias("active_cells"),
            F.sum("near.detection_count").alias("nearby_count"),
            F.sum("near.total_frp").alias("nearby_frp"),
        )
    )
    return with_grid_coordinates(totals.drop("block"))


def find_persistent_sites(detections: DataFrame, min_months: int = 12) -> DataFrame:
    """Return fine-grid sites active in at least ``min_months`` months, with their share of the region's detections."""
    site_key = ["region", "site_lat", "site_lon"]
    sites = checkpoint(
        detections.withColumns(
            {
                "site_lat": snap(F.col("latitude"), SITES_PER_DEGREE),
                "site_lon": snap(F.col("longitude"), SITES_PER_DEGREE),
            }
        )
        .groupBy(site_key)
        .agg(
            F.count_distinct(F.trunc("date", "month")).alias("active_months"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            *fire_measures(),
        )
    )
    regions = sites.groupBy("region").agg(
        F.sum("detection_count").alias("region_count"), F.count("*").alias("sites")
    )
    return (
        join_groups(
            sites.filter(F.col("active_months") >= min_months),
            regions,
            ["region"],
            size="sites",
        )
        .withColumn("share_of_region", F.col("detection_count") / F.col("region_count"))
        .drop("region_count", "sites")
    )


def compute_season_timing(detections: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute the onset, middle, end and peak of each region's fire seasons. Southern seasons start on 1 July.

    Detections are pre-aggregated by day, so each window partition has at most 366 rows.
    """
    started_previous_year = (F.col("lat") < 0) & (F.month("date") < 7)
    window = Window.partitionBy("region", "season")
    daily_counts = (
        detections.groupBy("region", "date")
        .agg(F.count("*").alias("hits"))
        .join(regions.select("region", "lat"), "region")
        .withColumn("season", F.year("date") - started_previous_year.cast("int"))
        .withColumns(
            {
                "so_far": F.sum("hits").over(window.orderBy("date")),
                "all": F.sum("hits").over(window),
            }
        )
    )

    def percentile_date(percent: int) -> Column:
        return F.min(
            F.when(F.col("so_far") * 100 >= F.col("all") * percent, F.col("date"))
        )

    return daily_counts.groupBy("region", "season").agg(
        F.sum("hits").alias("detection_count"),
        *[
            percentile_date(percent).alias(name)
            for name, percent in SEASON_PERCENTILES.items()
        ],
        F.min_by("date", F.struct(-F.col("hits"), "date")).alias("peak_date"),
    )


def fire_day_trends(fires: DataFrame, years: range = COMPLETE_YEARS) -> DataFrame:
    """Compute the least-squares trend in annual fire days for each cell.

    Years are centred on the period's midpoint, so a year without fires adds nothing to the slope and needs no row.
    """
    mean_year = (years[0] + years[-1]) / 2
    sum_of_squares = sum((year - mean_year) ** 2 for year in years)
    slope = F.try_divide(
        F.sum((F.col("year") - mean_year) * F.col("days")), F.lit(sum_of_squares)
    )
    trends = (
        fires.withColumn("year", F.year("date"))
        .filter(F.col("year").between(years[0], years[-1]))
        .groupBy(*CELL_KEY, "year")
        .agg(F.count("*").alias("days"))
        .groupBy(CELL_KEY)
        .agg(
            F.sum("days").alias("fire_days"),
            F.count("*").cast("int").alias("active_years"),
            F.round(slope, 9).alias("slope"),
            F.min_by("year", F.struct(-F.col("days"), "year")).alias("peak_year"),
        )
    )
    return with_grid_coordinates(trends)
