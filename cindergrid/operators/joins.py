"""Join fire activity with weather by cell and day, by local day or by region."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cindergrid.columns import (
    CELL_KEY,
    CELL_DAY_KEY,
    FIRE_MEASURES,
    JOINED_COLUMNS,
    WEATHER_COLUMNS,
)
from cindergrid.frames import (
    broadcast_if_small,
    with_pushdown_barrier,
    hint_shuffle_join,
)
from cindergrid.functions.grid import explode_range, with_grid_coordinates, with_cell
from cindergrid.functions.text import minute_of_day
from cindergrid.operators.detections import (
    fire_measures,
    summed_measures,
    filter_valid_detections,
)
from cindergrid.operators.weather import get_latest_weather

SECONDS_PER_DAY = 86_400


def join_cell_days(fires: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the joined table by inner-joining ``weather_rows`` output with the fire totals per cell-day.

    Adding a hash to the join keys forces dedicated shuffles, in which Spark can split a skewed
    weather key. It can't do that when reusing the shuffle from the fire aggregation.
    """
    weather, fires = (
        df.withColumn("hash", F.hash(*CELL_KEY)) for df in (weather, fires)
    )
    return with_grid_coordinates(
        hint_shuffle_join(weather).join(fires, ["hash", *CELL_DAY_KEY])
    ).select(JOINED_COLUMNS)


def join_latest_weather(fires: DataFrame, weather: DataFrame) -> DataFrame:
    """Build the joined table from ``get_latest_weather``. Both sides are already unique and partitioned by cell-day."""
    return with_grid_coordinates(
        hint_shuffle_join(weather).join(fires, CELL_DAY_KEY)
    ).select(JOINED_COLUMNS)


def mark_burned(weather: DataFrame, fires: DataFrame) -> DataFrame:
    """Add the cell-day's ``detection_count`` (0 if there are none) and a ``burned`` flag to every weather row."""
    joined = hint_shuffle_join(weather).join(
        fires.select(*CELL_DAY_KEY, "detection_count"), CELL_DAY_KEY, "left"
    )
    return joined.fillna(0, ["detection_count"]).withColumn(
        "burned", F.col("detection_count") > 0
    )


def join_local_days(detections: DataFrame, archives: DataFrame) -> DataFrame:
    """Aggregate the detections that fall within the local day of each latest weather row.

    Each document has its own UTC offset, so detections can't be converted to local time before the join.
    Instead, each local day is joined to per-minute totals on the one or two UTC days that it overlaps.
    """
    with_minute = filter_valid_detections(detections).withColumn(
        "minute", minute_of_day(F.col("acq_time"))
    )
    minute_totals = (
        with_pushdown_barrier(with_minute, "minute")
        .filter(F.col("minute").isNotNull())
        .groupBy(
            *CELL_KEY, F.unix_date("date").cast("bigint").alias("utc_day"), "minute"
        )
        .agg(*fire_measures())
    )
    day_start = F.unix_date("date").cast("bigint") * SECONDS_PER_DAY - F.coalesce(
        "utc_offset_seconds", F.lit(0)
    )
    day_end = day_start + (SECONDS_PER_DAY - 1)
    local_days = get_latest_weather(archives, "utc_offset_seconds").withColumn(
        "utc_day",
        explode_range(
            F.floor(day_start / SECONDS_PER_DAY), F.floor(day_end / SECONDS_PER_DAY)
        ),
    )
    detection_time = F.col("utc_day") * SECONDS_PER_DAY + F.col("minute") * 60
    shifted_count = F.when(
        F.col("utc_day") != F.unix_date("date"), F.col("detection_count")
    ).otherwise(0)
    daily_totals = (
        hint_shuffle_join(local_days)
        .join(minute_totals, [*CELL_KEY, "utc_day"])
        .filter(detection_time.between(day_start, day_end))
        .groupBy(*CELL_DAY_KEY, *WEATHER_COLUMNS)
        .agg(*summed_measures(), F.sum(shifted_count).alias("shifted_count"))
    )
    return with_grid_coordinates(
        daily_totals.select(
            *CELL_DAY_KEY, *FIRE_MEASURES, "shifted_count", *WEATHER_COLUMNS
        )
    )


def join_region_centres(
    fires: DataFrame, archives: DataFrame, regions: DataFrame
) -> DataFrame:
    """Join region-wide daily fire totals with the weather at each region's centre, keeping days without fires."""
    centres = broadcast_if_small(with_cell(regions, "lat", "lon").select(CELL_KEY))
    centre_weather = get_latest_weather(
        with_cell(archives).join(centres, CELL_KEY, "left_semi")
    )
    activity = fires.groupBy("region", "date").agg(
        *summed_measures(), F.count("*").alias("cell_count")
    )
    return (
        hint_shuffle_join(centre_weather)
        .join(activity, ["region", "date"], "left")
        .fillna(0, ["detection_count", "cell_count"])
        .select(
            "region",
            "date",
            "detection_count",
            "cell_count",
            "total_frp",
            *WEATHER_COLUMNS,
        )
    )
