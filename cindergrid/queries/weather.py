"""Queries on per-cell weather time series and their relationship to fire activity."""

from pyspark.sql import DataFrame, SparkSession

from cindergrid.columns import WEATHER_COLUMNS
from cindergrid.functions.grid import with_grid_coordinates
from cindergrid.operators import danger, weather_series
from cindergrid.operators.correlations import pearson_by_lag
from cindergrid.operators.detections import burning_cell_days
from cindergrid.operators.weather import weather_rows, get_latest_weather
from cindergrid.queries import sql
from cindergrid.sources.tables import InputTables


def _load_fires_and_weather(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = InputTables(spark, data_dir)
    return burning_cell_days(tables.detections()), get_latest_weather(tables.archives())


def weather_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing date ranges within each cell's weather series."""
    return weather_series.find_gaps(
        weather_rows(InputTables(spark, data_dir).archives())
    )


WEATHER_GAPS_SQL = f"""
    WITH {sql.WEATHER_CTES}
    SELECT {sql.CELL_KEYS}, date + 1 AS gap_start, following - 1 AS gap_end, (following - date - 1)::INTEGER AS days
    FROM (
        SELECT *, lead(date) OVER (PARTITION BY {sql.CELL_KEYS} ORDER BY date) AS following
        FROM weather WHERE coalesce({sql.VALUES}) IS NOT NULL
    )
    WHERE following - date > 1
"""


def fill_weather_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an imputed value for each weather null: linearly interpolated for short gaps, otherwise zero."""
    return weather_series.fill_holes(
        get_latest_weather(InputTables(spark, data_dir).archives())
    )


FILL_WEATHER_NULLS_SQL = f"""
    WITH {sql.LATEST_WEATHER_CTES},
    series AS (SELECT {sql.CELL_DAY_KEYS}, {sql.unpivot_columns()} FROM winners),
    known AS (SELECT *, date AS known_on FROM series WHERE value IS NOT NULL)
    SELECT {sql.CELL_DAY_KEYS}, variable,
        CASE WHEN b.known_on - a.known_on <= 7
            THEN round(a.value + (b.value - a.value) * (date - a.known_on) / (b.known_on - a.known_on), 6)
            ELSE 0 END AS filled_value,
        CASE WHEN b.known_on - a.known_on <= 7 THEN 'interpolated' ELSE 'zero' END AS method
    FROM (SELECT *, DATE '2000-01-01' - date AS countdown FROM series WHERE value IS NULL) AS hole
    ASOF LEFT JOIN known AS a USING (variable, {sql.CELL_DAY_KEYS})
    ASOF LEFT JOIN (SELECT * EXCLUDE (date), DATE '2000-01-01' - date AS countdown FROM known) AS b
        USING (variable, {sql.CELL_KEYS}, countdown)
"""


def antecedent_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing rainfall, trailing maximum temperature and days since rain for each burning cell-day."""
    return weather_series.compute_antecedent_weather(
        *_load_fires_and_weather(spark, data_dir)
    )


ANTECEDENT_WEATHER_SQL = f"""
    WITH {sql.FIRE_CTES}, {sql.LATEST_WEATHER_CTES}
    SELECT {sql.CELL_DAY_KEYS},
        round(sum(precipitation) FILTER (age BETWEEN 1 AND 7), 6) AS rain_7d,
        round(sum(precipitation) FILTER (age BETWEEN 1 AND 30), 6) AS rain_30d,
        (count(precipitation) FILTER (age BETWEEN 1 AND 30))::INTEGER AS known_days_30d,
        max(temp_max) FILTER (age BETWEEN 1 AND 7) AS temp_max_7d,
        (min(age) FILTER (age > 0 AND precipitation >= 1))::INTEGER AS days_since_rain
    FROM (
        SELECT {sql.CELL_KEYS}, fires.date, fires.date - winners.date AS age, precipitation, temp_max
        FROM fires LEFT JOIN winners USING ({sql.CELL_KEYS})
    )
    GROUP BY ALL
"""


def dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of ten or more consecutive dry days per cell, with the detection count for each run."""
    return weather_series.find_dry_spells(*_load_fires_and_weather(spark, data_dir))


DRY_SPELLS_SQL = f"""
    WITH {sql.FIRE_CTES}, {sql.LATEST_WEATHER_CTES}
    SELECT {sql.CELL_KEYS}, min(date) AS start_date, max(date) AS end_date, count(*)::INTEGER AS days,
        max(temp_max) AS peak_temp_max, coalesce(sum(detection_count), 0)::BIGINT AS detection_count
    FROM (
        SELECT *, date - (row_number() OVER (PARTITION BY {sql.CELL_KEYS} ORDER BY date))::INTEGER AS spell
        FROM winners LEFT JOIN fires USING ({sql.CELL_DAY_KEYS}) WHERE precipitation < 1
    )
    GROUP BY {sql.CELL_KEYS}, spell HAVING count(*) >= 10
"""


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each burning cell-day's temperature anomaly against the baseline for its cell and calendar month."""
    return weather_series.compute_temperature_anomalies(
        *_load_fires_and_weather(spark, data_dir)
    )


TEMPERATURE_ANOMALIES_SQL = f"""
    WITH {sql.FIRE_CTES}, {sql.LATEST_WEATHER_CTES},
    heat AS (SELECT {sql.CELL_DAY_KEYS}, month(date) AS month, temp_max FROM winners WHERE temp_max IS NOT NULL)
    SELECT {sql.CELL_KEYS}, own.date, own.temp_max, count(*) AS baseline_days,
        round(own.temp_max - avg(other.temp_max), 9) AS anomaly,
        count(*) FILTER (other.temp_max < own.temp_max) / count(*) AS share_cooler
    FROM (FROM heat SEMI JOIN fires USING ({sql.CELL_DAY_KEYS})) AS own JOIN heat AS other USING ({sql.CELL_KEYS}, month)
    GROUP BY {sql.CELL_KEYS}, own.date, own.temp_max
"""


def fire_rate_by_weather_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fire rate per temperature and humidity band, including non-fire days in the denominator."""
    return weather_series.compute_fire_rates(*_load_fires_and_weather(spark, data_dir))


FIRE_RATE_BY_WEATHER_BAND_SQL = f"""
    WITH {sql.FIRE_CTES}, {sql.LATEST_WEATHER_CTES}
    SELECT region, floor(temp_max / 5) * 5 + 0.0 AS temp_band, floor(humidity / 10) * 10 + 0.0 AS humidity_band,
        count(*) AS weather_days, count(detection_count) AS fire_days, count(detection_count) / count(*) AS fire_rate
    FROM winners LEFT JOIN fires USING ({sql.CELL_DAY_KEYS}) GROUP BY ALL
"""


def lagged_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate cell-day fire radiative power (FRP) with each weather variable at lags of 0 to 14 days."""
    return pearson_by_lag(*_load_fires_and_weather(spark, data_dir))


LAGGED_CORRELATIONS_SQL = f"""
    WITH {sql.FIRE_CTES}, {sql.LATEST_WEATHER_CTES},
    lagged AS (
        SELECT {sql.CELL_KEYS}, date - lag_days AS date, lag_days, total_frp
        FROM (SELECT *, unnest(range(15))::INTEGER AS lag_days FROM fires WHERE total_frp IS NOT NULL)
    ),
    pairs AS (SELECT lag_days, total_frp, {sql.unpivot_columns()} FROM lagged JOIN winners USING ({sql.CELL_DAY_KEYS}))
    SELECT lag_days, variable, count(value) AS n, {sql.pearson("total_frp", "value")} AS r
    FROM (SELECT range::INTEGER AS lag_days, unnest({WEATHER_COLUMNS}) AS variable FROM range(15))
    LEFT JOIN pairs USING (lag_days, variable)
    GROUP BY ALL
"""


def matched_day_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weather on fire days and non-fire days, matched by cell, month and weekday."""
    return weather_series.compare_with_non_fire_days(
        *_load_fires_and_weather(spark, data_dir)
    )


MATCHED_DAY_CONTRAST_SQL = f"""
    WITH {sql.FIRE_CTES}, {sql.LATEST_WEATHER_CTES},
    days AS (
        SELECT {sql.CELL_KEYS}, strftime(date, '%Y-%m %a') AS stratum, detection_count IS NOT NULL AS burned,
            {sql.unpivot_columns()}
        FROM winners LEFT JOIN fires USING ({sql.CELL_DAY_KEYS})
    ),
    strata AS (
        SELECT {sql.CELL_KEYS}, stratum, variable, avg(burning.value - quiet.value) AS difference
        FROM days AS burning JOIN days AS quiet USING ({sql.CELL_KEYS}, stratum, variable)
        WHERE burning.burned AND NOT quiet.burned GROUP BY ALL
    )
    SELECT region, variable, count(*) AS strata, avg(difference) AS mean_difference,
        stddev(difference) / sqrt(count(*)) AS std_error
    FROM strata WHERE difference IS NOT NULL GROUP BY ALL
"""


def fire_danger_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fuel moisture and fire danger, which capture cumulative drying that single readings miss."""
    return with_grid_coordinates(
        danger.compute_danger_ratings(
            get_latest_weather(InputTables(spark, data_dir).archives())
        )
    )


def fire_rate_by_danger_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fire frequency and intensity per danger class to validate the ratings in each region."""
    fires_df, weather_df = _load_fires_and_weather(spark, data_dir)
    return danger.fires_by_danger_class(
        fires_df, danger.compute_danger_ratings(weather_df)
    )
