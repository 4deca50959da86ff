"""Detection-based fire activity queries: aggregates, trends, events and approximate statistics."""

from pyspark.sql import DataFrame, SparkSession

from cindergrid.columns import DETECTION_DEDUP_KEY
from cindergrid.operators import activity, energy, ignitions, recurrence, sketches
from cindergrid.operators.burned_area import FootprintConfig
from cindergrid.operators.clusters import cluster_detections
from cindergrid.operators.detections import burning_cell_days, filter_valid_detections
from cindergrid.operators.events import (
    summarise_event_days,
    label_events,
    summarise_events,
    track_centroids,
)
from cindergrid.operators.outlines import build_outline_versions
from cindergrid.operators.weather import get_latest_weather
from cindergrid.queries import sql
from cindergrid.sources.storage import overwrite_table
from cindergrid.sources.tables import InputTables
from cindergrid.workspace import new_scratch_path

# Nominal footprint of the detection feed's sensor, with an upper bound larger than any fire sensor's footprint.
FEED_SENSOR = FootprintConfig(nominal_km=0.375, max_km=10.0)


def _load_usable_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_detections(InputTables(spark, data_dir).detections())


def _load_fire_cell_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return burning_cell_days(InputTables(spark, data_dir).detections())


def multi_resolution_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate detections by month at five grid resolutions, from 1 to 16 cells per degree."""
    return activity.monthly_totals_by_resolution(
        _load_usable_detections(spark, data_dir)
    )


MULTI_RESOLUTION_GRID_SQL = f"""
    WITH {sql.FIRE_CTES}
    SELECT k AS cells_per_degree, region, {sql.snap("latitude", "k")} AS grid_lat,
        {sql.snap("longitude", "k")} AS grid_lon, date_trunc('month', date)::DATE AS month, {sql.MEASURES}
    FROM (SELECT region, latitude, longitude, date, frp, unnest([1, 2, 4, 8, 16]) AS k FROM usable)
    GROUP BY ALL
"""


def calendar_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up fire activity by region, year and month, with subtotals and a grand total."""
    return activity.calendar_rollup(_load_fire_cell_days(spark, data_dir))


CALENDAR_TOTALS_SQL = f"""
    WITH {sql.FIRE_CTES}
    SELECT CASE grouping(region, year, month) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'region' ELSE 'all' END
            AS level,
        region, year, month, {sql.MEASURES},
        count(DISTINCT ({sql.CELL_KEYS})) AS active_cells, count(DISTINCT date) AS active_days
    FROM (SELECT *, year(date)::INTEGER AS year, month(date)::INTEGER AS month FROM usable)
    GROUP BY ROLLUP (region, year, month)
"""


def neighbourhood_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each burning cell-day with its eight neighbours to capture fires that span cell boundaries."""
    return activity.aggregate_neighbourhoods(_load_fire_cell_days(spark, data_dir))


NEIGHBOURHOOD_TOTALS_SQL = f"""
    WITH {sql.FIRE_CTES}
    SELECT region, own.grid_lat, own.grid_lon, date, own.detection_count, count(*)::INTEGER AS active_cells,
        sum(near.detection_count)::BIGINT AS nearby_count, sum(near.total_frp) AS nearby_frp
    FROM fires AS own JOIN fires AS near USING (region, date)
    WHERE abs(own.grid_lat - near.grid_lat) <= 0.25 AND abs(own.grid_lon - near.grid_lon) <= 0.25
    GROUP BY ALL
"""


def persistent_heat_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sites with detections in at least 12 distinct months, such as vents and flares."""
    return activity.find_persistent_sites(_load_usable_detections(spark, data_dir))


PERSISTENT_HEAT_SITES_SQL = f"""
    WITH {sql.FIRE_CTES}
    SELECT region, {sql.snap("latitude", 128)} AS site_lat, {sql.snap("longitude", 128)} AS site_lon,
        count(DISTINCT date_trunc('month', date)) AS active_months, min(date) AS first_date, max(date) AS last_date,
        {sql.MEASURES}, count(*) / max(region_count) AS share_of_region
    FROM (SELECT *, count(*) OVER (PARTITION BY region) AS region_count FROM usable)
    GROUP BY ALL HAVING active_months >= 12
"""


def season_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fire season's onset, peak and end dates for each region and year."""
    return activity.compute_season_timing(
        _load_usable_detections(spark, data_dir), InputTables(spark, data_dir).regions()
    )


SEASON_TIMING_SQL = f"""
    WITH {sql.FIRE_CTES},
    numbered AS (
        SELECT region, date, (year(date) - (lat < 0 AND month(date) < 7)::INTEGER)::INTEGER AS season,
            row_number() OVER (PARTITION BY region, season ORDER BY date) AS place,
            count(*) OVER (PARTITION BY region, season) AS n, count(*) OVER (PARTITION BY region, date) AS on_day
        FROM usable JOIN study_regions USING (region)
    )
    SELECT region, season, count(*) AS detection_count, min(date) FILTER (place * 10 >= n) AS onset_date,
        min(date) FILTER (place * 2 >= n) AS middle_date, min(date) FILTER (place * 10 >= n * 9) AS end_date,
        first(date ORDER BY on_day DESC, date) AS peak_date
    FROM numbered GROUP BY ALL
"""


def yearly_cell_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's linear trend in annual fire days from 2013 to 2024."""
    return activity.fire_day_trends(_load_fire_cell_days(spark, data_dir))


YEARLY_CELL_TREND_SQL = f"""
    WITH {sql.FIRE_CTES},
    years AS (
        SELECT {sql.CELL_KEYS}, year, count(*) FILTER (year(date) = year) AS days
        FROM (SELECT *, unnest(range(2013, 2025))::INTEGER AS year FROM fires) GROUP BY ALL
    )
    SELECT {sql.CELL_KEYS}, sum(days)::BIGINT AS fire_days, (count(*) FILTER (days > 0))::INTEGER AS active_years,
        round(regr_slope(days, year), 9) + 0.0 AS slope, first(year ORDER BY days DESC, year) AS peak_year
    FROM years GROUP BY ALL HAVING fire_days > 0
"""


def reburn_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of reburn intervals, in years, for each region."""
    return recurrence.count_reburns(_load_usable_detections(spark, data_dir))


REBURN_INTERVALS_SQL = f"""
    WITH {sql.FIRE_CTES},
    gaps AS (
        SELECT region, date - lag(date) OVER (square ORDER BY date) AS gap FROM usable
        WINDOW square AS (PARTITION BY region, {sql.snap("latitude", 128)}, {sql.snap("longitude", 128)})
    )
    SELECT region, floor(gap / 365.25)::INTEGER AS interval_years, count(*) AS reburns, avg(gap) AS mean_gap_days,
        count(*) / sum(count(*)) OVER (PARTITION BY region) AS share_of_reburns
    FROM gaps WHERE gap >= 90 GROUP BY region, interval_years
"""


def fire_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cell's Getis-Ord Gi* z-score for fire days, relative to its region's bounding box."""
    return recurrence.score_hot_spots(
        _load_fire_cell_days(spark, data_dir), InputTables(spark, data_dir).regions()
    )


FIRE_HOT_SPOTS_SQL = f"""
    WITH {sql.FIRE_CTES},
    box_cells AS (
        SELECT region, grid_lat,
            unnest(generate_series(round(min_lon * 4)::BIGINT, round(max_lon * 4)::BIGINT)) / 4 AS grid_lon
        FROM (
            SELECT *, unnest(generate_series(round(min_lat * 4)::BIGINT, round(max_lat * 4)::BIGINT)) / 4 AS grid_lat
            FROM ({sql.REGION_BOXES})
        )
    ),
    cells AS (
        SELECT {sql.CELL_KEYS}, count(date) AS fire_days, count(*) OVER box AS n, avg(count(date)) OVER box AS mean,
            stddev_pop(count(date)) OVER box AS deviation
        FROM box_cells LEFT JOIN fires USING ({sql.CELL_KEYS}) GROUP BY {sql.CELL_KEYS} WINDOW box AS (PARTITION BY region)
    ),
    around AS (
        SELECT {sql.CELL_KEYS}, sum(fire_days)::BIGINT AS nearby_fire_days, count(*) AS w
        FROM (
            SELECT * REPLACE (grid_lat + (step // 3 - 1) / 4 AS grid_lat, grid_lon + (step % 3 - 1) / 4 AS grid_lon)
            FROM (SELECT *, unnest(range(9)) AS step FROM cells)
        )
        GROUP BY ALL
    )
    SELECT {sql.CELL_KEYS}, fire_days, nearby_fire_days,
        (nearby_fire_days - w * mean) / nullif(deviation * sqrt(w * (n - w) / nullif(n - 1, 0)), 0) AS z_score
    FROM cells JOIN around USING ({sql.CELL_KEYS}) WHERE fire_days > 0
"""


def fire_energy_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the energy released and fuel burned per cell-day, for estimating smoke emissions."""
    overpasses = energy.aggregate_overpasses(InputTables(spark, data_dir).detections())
    return overwrite_table(
        energy.daily_energy(overpasses), new_scratch_path(spark, "energy")
    )


FIRE_ENERGY_INVENTORY_SQL = f"""
    WITH newest AS (
        FROM detections
        QUALIFY type = '0' AND row_number() OVER (
            PARTITION BY region, {", ".join(DETECTION_DEDUP_KEY)} ORDER BY landed_at DESC, detection_id DESC
        ) = 1
    ),
    {sql.build_fire_ctes("newest")},
    overpasses AS (
        SELECT {sql.CELL_KEYS}, epoch(date) + clock // 100 * 3600 + clock % 100 * 60 AS moment, sum(frp) AS power
        FROM (SELECT *, try_cast(acq_time AS INTEGER) AS clock FROM usable)
        WHERE regexp_full_match(acq_time, '[0-9]{{1,4}}') AND clock < 2400 AND clock % 100 < 60 AND frp >= 0
        GROUP BY ALL
    ),
    spans AS (
        SELECT *, greatest(moment - 21600, (moment + lag(moment) OVER cell) / 2) AS start,
            least(moment + 21600, (moment + lead(moment) OVER cell) / 2) AS stop
        FROM overpasses WINDOW cell AS (PARTITION BY {sql.CELL_KEYS} ORDER BY moment)
    ),
    days AS (
        SELECT *, least(stop, (day + 1) * 86400) - greatest(start, day * 86400) AS seconds
        FROM (SELECT *, unnest(range(floor(start / 86400)::BIGINT, ceil(stop / 86400)::BIGINT)) AS day FROM spans)
    )
    SELECT {sql.CELL_KEYS}, DATE '1970-01-01' + day::INTEGER AS date, sum(seconds)::INTEGER AS covered_seconds,
        sum(power * seconds) AS energy_mj, sum(power * seconds) * 0.368 AS fuel_kg
    FROM days GROUP BY ALL
"""


def fire_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group burning cell-days adjacent in space and time into events, with their duration, extent and power."""
    return summarise_events(label_events(_load_fire_cell_days(spark, data_dir))).drop(
        "event"
    )


def fire_event_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each fire event's daily spread into new cells, joined with that day's weather."""
    return summarise_event_days(
        _load_fire_cell_days(spark, data_dir),
        get_latest_weather(InputTables(spark, data_dir).archives()),
    )


def fire_event_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and direction that each fire event's centroid moves from day to day."""
    return track_centroids(_load_usable_detections(spark, data_dir))


def trace_ignitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each burning cell-day to the earliest ignition from which it could have spread."""
    return ignitions.trace_ignitions(_load_fire_cell_days(spark, data_dir))


def daily_fire_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each day's detections into individual fires by linking those at most 1,500 metres apart."""
    return cluster_detections(_load_usable_detections(spark, data_dir))


def fire_event_outlines(
    spark: SparkSession, data_dir: str, sensor: FootprintConfig = FEED_SENSOR
) -> DataFrame:
    """Build versioned outline polygons for each fire event, with validity dates, burned area and perimeter."""
    return build_outline_versions(_load_usable_detections(spark, data_dir), sensor)


def approx_frp_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper quantiles of detection FRP per region, within a rank error of 0.001."""
    return sketches.estimate_frp_quantiles(InputTables(spark, data_dir).detections())


def approx_burned_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch of burned fine-grid cells per region and year, then estimate distinct counts from the sketches."""
    footprint_sketches = overwrite_table(
        sketches.build_footprint_sketches(_load_usable_detections(spark, data_dir)),
        new_scratch_path(spark, "footprints"),
    )
    return sketches.estimate_footprints(footprint_sketches)


def approx_busiest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter cells that each account for more than 0.1% of all detections."""
    return sketches.find_heavy_hitter_cells(_load_usable_detections(spark, data_dir))


APPROX_BUSIEST_CELLS_SQL = f"""
    WITH {sql.FIRE_CTES}
    SELECT {sql.CELL_KEYS}, count(*) AS estimated_count, (SELECT count(*) FROM usable) AS total_detections
    FROM usable GROUP BY {sql.CELL_KEYS} HAVING estimated_count * 1000 > total_detections
"""
