"""Queries that snap detections and weather to the grid and join them."""

from pyspark.sql import DataFrame, SparkSession

from cindergrid.columns import DETECTION_DEDUP_KEY, WEATHER_COLUMNS
from cindergrid.functions.grid import with_grid_coordinates
from cindergrid.jobs.loading import join_feeds
from cindergrid.operators import joins, nearby
from cindergrid.operators.detections import (
    burning_cell_days,
    locate_detections,
    snap_detections,
    aggregate_by_cell_day,
)
from cindergrid.operators.quality import filter_trusted_vegetation_fires
from cindergrid.operators.regions import assign_regions
from cindergrid.operators.weather import unnest_daily, get_latest_weather
from cindergrid.queries import sql
from cindergrid.sources.tables import InputTables


def grid_snap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detection's parsed coordinates and the centre of its quarter-degree cell."""
    return snap_detections(InputTables(spark, data_dir).detections())


GRID_SNAP_SQL = f"WITH {sql.FIRE_CTES} SELECT detection_id, latitude, longitude, grid_lat, grid_lon FROM located"


def cell_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate detection count and FRP by region, cell and day. Unparseable rows are grouped under null keys."""
    return with_grid_coordinates(
        aggregate_by_cell_day(
            locate_detections(InputTables(spark, data_dir).detections())
        )
    )


CELL_DAY_TOTALS_SQL = f"WITH {sql.FIRE_CTES} SELECT {sql.CELL_DAY_KEYS}, {sql.MEASURES} FROM located GROUP BY ALL"


def weather_unnest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode weather archives into one row per point and day, with the point's grid cell."""
    return with_grid_coordinates(
        unnest_daily(InputTables(spark, data_dir).archives())
    ).select(
        "archive_id",
        "position",
        "region",
        "latitude",
        "longitude",
        "grid_lat",
        "grid_lon",
        "date",
        *WEATHER_COLUMNS,
    )


WEATHER_UNNEST_SQL = f"""
    WITH {sql.WEATHER_CTES}
    SELECT archive_id, position, region, latitude, longitude, grid_lat, grid_lon, date, {sql.VALUES} FROM unnested
"""


def cell_day_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each burning cell-day's detection count and FRP to every matching weather row."""
    tables = InputTables(spark, data_dir)
    return join_feeds(tables.detections(), tables.archives())


CELL_DAY_JOIN_SQL = (
    f"WITH {sql.FIRE_CTES}, {sql.WEATHER_CTES}, {sql.FRESH_JOIN_CTE} FROM fresh"
)


def vegetation_cell_day_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join vegetation fires to the latest weather, returning one row per cell-day.

    Duplicates, low-confidence detections, volcanoes and static sources are excluded.
    """
    tables = InputTables(spark, data_dir)
    fires = burning_cell_days(filter_trusted_vegetation_fires(tables.detections()))
    return joins.join_latest_weather(fires, get_latest_weather(tables.archives()))


VEGETATION_CELL_DAY_JOIN_SQL = f"""
    WITH trusted AS (
        FROM detections
        QUALIFY trim(type, ' ') = '0' AND trim(confidence, ' ') IN ('n', 'h') AND row_number() OVER (
            PARTITION BY region, {", ".join(DETECTION_DEDUP_KEY)} ORDER BY landed_at DESC, detection_id DESC
        ) = 1
    ),
    {sql.build_fire_ctes("trusted")}, {sql.LATEST_WEATHER_CTES}
    SELECT {sql.JOINED} FROM fires JOIN winners USING ({sql.CELL_DAY_KEYS})
"""


def region_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each detection that has coordinates to every configured region whose bounding box contains it."""
    tables = InputTables(spark, data_dir)
    return assign_regions(tables.detections(), tables.regions())


REGION_ASSIGN_SQL = f"""
    WITH {sql.FIRE_CTES}
    SELECT detection_id, box.region AS box_region, located.region AS filed_region,
        box.region IS NOT DISTINCT FROM located.region AS same_region
    FROM located
    LEFT JOIN ({sql.REGION_BOXES}) AS box
        ON latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL
"""


def nearest_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each burning cell-day to the nearest same-day weather within 50 km."""
    tables = InputTables(spark, data_dir)
    return nearby.join_nearest(
        burning_cell_days(tables.detections()), get_latest_weather(tables.archives())
    )


_NEARBY_WEATHER_CTES = f"""
    {sql.FIRE_CTES}, {sql.LATEST_WEATHER_CTES},
    in_reach AS (
        SELECT region, f.grid_lat, f.grid_lon, date, w.grid_lat AS weather_lat, w.grid_lon AS weather_lon,
            round(2 * 6371000 * asin(sqrt(least(1, abs(
                pow(sin(radians(w.grid_lat - f.grid_lat) / 2), 2)
                + pow(sin(radians(w.grid_lon - f.grid_lon) / 2), 2)
                    * cos(radians(f.grid_lat)) * cos(radians(w.grid_lat))
            )))))::INTEGER AS distance_m,
            {sql.VALUES}
        FROM fires AS f JOIN winners AS w USING (region, date)
        WHERE abs(f.grid_lat) <= 90 AND abs(f.grid_lon) <= 180 AND abs(w.grid_lat) <= 90 AND abs(w.grid_lon) <= 180
            AND distance_m <= 50000
    )"""
NEAREST_WEATHER_JOIN_SQL = f"""
    WITH {_NEARBY_WEATHER_CTES}
    SELECT * EXCLUDE (total_frp) FROM fires LEFT JOIN (
        FROM in_reach
        QUALIFY row_number() OVER (PARTITION BY {sql.CELL_DAY_KEYS} ORDER BY distance_m, weather_lat, weather_lon) = 1
    ) USING ({sql.CELL_DAY_KEYS})
"""


def interpolated_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each burning cell-day to its weather, falling back to inverse distance weighting within 50 km."""
    tables = InputTables(spark, data_dir)
    return nearby.join_interpolated(
        burning_cell_days(tables.detections()), get_latest_weather(tables.archives())
    )


_INTERPOLATED_VALUES = ", ".join(
    f"coalesce(avg({name}) FILTER (distance_m = 0), sum({name} * weight) / sum(weight) FILTER ({name} NOTNULL)) {name}"
    for name in WEATHER_COLUMNS
)
INTERPOLATED_WEATHER_JOIN_SQL = f"""
    WITH {_NEARBY_WEATHER_CTES}
    SELECT {sql.CELL_DAY_KEYS}, detection_count, count(distance_m) AS weather_cells, {_INTERPOLATED_VALUES}
    FROM fires LEFT JOIN (SELECT *, pow(nullif(distance_m, 0), -2) AS weight FROM in_reach) USING ({sql.CELL_DAY_KEYS})
    GROUP BY ALL
"""


def local_day_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join detections to weather on the weather's local date, and count detections whose UTC date differs."""
    tables = InputTables(spark, data_dir)
    return joins.join_local_days(tables.detections(), tables.archives())


LOCAL_DAY_JOIN_SQL = f"""
    WITH {sql.FIRE_CTES}, {sql.LATEST_WEATHER_CTES},
    timed AS (
        SELECT {sql.CELL_KEYS}, date AS utc_date, frp,
            CASE WHEN regexp_full_match(acq_time, '[0-9]{{1,4}}') THEN try_cast(acq_time AS INTEGER) END AS clock
        FROM usable
    )
    SELECT {sql.CELL_DAY_KEYS}, {sql.MEASURES}, count(*) FILTER (utc_date <> date) AS shifted_count, {sql.VALUES}
    FROM timed JOIN winners USING ({sql.CELL_KEYS})
    WHERE clock // 100 < 24 AND clock % 100 < 60
        AND date - utc_date = floor((clock // 100 * 3600 + clock % 100 * 60 + coalesce(utc_offset_seconds, 0)) / 86400)
    GROUP BY ALL
"""


def region_day_centre_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each region's daily fire totals to the weather at its centre, including days with no detections."""
    tables = InputTables(spark, data_dir)
    return joins.join_region_centres(
        burning_cell_days(tables.detections()), tables.archives(), tables.regions()
    )


REGION_DAY_CENTRE_JOIN_SQL = f"""
    WITH {sql.FIRE_CTES}, {sql.LATEST_WEATHER_CTES},
    centres AS (SELECT region, {sql.snap("lat")} AS grid_lat, {sql.snap("lon")} AS grid_lon FROM study_regions),
    activity AS (SELECT region, date, {sql.SUMMED_MEASURES}, count(*) AS cell_count FROM fires GROUP BY ALL)
    SELECT region, date, coalesce(detection_count, 0) AS detection_count, coalesce(cell_count, 0) AS cell_count,
        total_frp, {sql.VALUES}
    FROM winners JOIN centres USING ({sql.CELL_KEYS}) LEFT JOIN activity USING (region, date)
"""
