"""Data quality, join coverage and reconciliation queries for the detection and weather feeds."""

from pyspark.sql import DataFrame, SparkSession

from cindergrid.columns import DETECTION_DEDUP_KEY
from cindergrid.jobs import curation
from cindergrid.jobs.loading import join_feeds
from cindergrid.operators.coverage import audit_weather_coverage, reconcile
from cindergrid.operators.quality import (
    count_by_delay,
    deduplicate_with_delivery_stats,
    shared_hits,
)
from cindergrid.operators.weather import audit_archives, resolve_conflicts
from cindergrid.queries import sql
from cindergrid.sources.tables import InputTables
from cindergrid.workspace import new_scratch_path


def validate_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split detections into clean and quarantine tables, and return each row's validation status from those tables."""
    tables = InputTables(spark, data_dir)
    clean, quarantined = curation.validate(
        tables.detections(), tables.regions(), new_scratch_path(spark, "validated")
    )
    columns = ["detection_id", "region", "status"]
    return clean.select(columns).unionByName(quarantined.select(columns))


VALIDATE_DETECTIONS_SQL = f"""
    WITH {sql.build_fire_ctes("(SELECT *, frp AS frp_text FROM detections)")}
    SELECT detection_id, region,
        CASE WHEN NOT coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) THEN 'bad_coordinate'
            WHEN date IS NULL THEN 'bad_date'
            WHEN region NOT IN (SELECT region FROM study_regions) THEN 'unknown_region'
            WHEN NOT coalesce(latitude BETWEEN min_lat AND max_lat AND longitude BETWEEN min_lon AND max_lon, false)
                THEN 'outside_box'
            WHEN date NOT BETWEEN window_start AND window_start + 4 THEN 'outside_window'
            WHEN trim(frp_text, ' ') <> '' AND coalesce(frp < 0, true) THEN 'bad_frp'
            ELSE 'ok' END AS status
    FROM located LEFT JOIN ({sql.REGION_BOXES}) USING (region)
"""


def dedupe_detections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate detections, keeping the latest delivery so that refetched windows are not double-counted."""
    return deduplicate_with_delivery_stats(InputTables(spark, data_dir).detections())


DEDUPE_DETECTIONS_SQL = f"""
    SELECT detection_id, region, {sql.decimal("frp")} AS frp, deliveries, revised
    FROM (
        SELECT *, count(*) OVER hit AS deliveries, count(DISTINCT [frp]) OVER hit > 1 AS revised
        FROM detections
        WINDOW hit AS (PARTITION BY region, {", ".join(DETECTION_DEDUP_KEY)})
        QUALIFY row_number() OVER (hit ORDER BY landed_at DESC, detection_id DESC) = 1
    )
"""


def delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count detections by region and delivery delay in days, to show how long a window should accept late data."""
    return count_by_delay(InputTables(spark, data_dir).detections())


DELIVERY_DELAYS_SQL = f"""
    WITH {sql.FIRE_CTES}
    SELECT region, delay_days, count(*) AS detection_count, share_landed
    FROM (
        SELECT region, (landed_at::DATE - date)::INTEGER AS delay_days,
            cume_dist() OVER (PARTITION BY region ORDER BY delay_days) AS share_landed
        FROM located WHERE date IS NOT NULL
    )
    GROUP BY ALL
"""


def region_overlap_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the detections shared by each pair of overlapping regions, which a union would double-count."""
    return shared_hits(InputTables(spark, data_dir).detections())


REGION_OVERLAP_HITS_SQL = f"""
    WITH hits AS (
        SELECT *, count(*) OVER (PARTITION BY region) AS region_hits
        FROM (
            SELECT DISTINCT region, {", ".join(DETECTION_DEDUP_KEY)} FROM detections
            WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND acq_date IS NOT NULL
        )
    )
    SELECT a.region AS region_a, b.region AS region_b, count(*) AS shared_hits,
        count(*) / max(a.region_hits) AS share_of_a, count(*) / max(b.region_hits) AS share_of_b
    FROM hits AS a JOIN hits AS b
        ON a.region < b.region AND {" AND ".join(f"a.{name} IS NOT DISTINCT FROM b.{name}" for name in DETECTION_DEDUP_KEY)}
    GROUP BY ALL
"""


def weather_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each weather archive for data that a load would silently drop, pad or misinterpret."""
    return audit_archives(InputTables(spark, data_dir).archives())


WEATHER_ARCHIVE_AUDIT_SQL = f"""
    SELECT archive_id,
        CASE WHEN error THEN 'refused'
            WHEN latitude IS NULL OR longitude IS NULL THEN 'no_point'
            WHEN list_count(lengths) < 6 THEN 'null_array'
            WHEN longest = 0 THEN 'empty'
            WHEN list_min(lengths) < longest THEN 'ragged'
            ELSE 'ok' END AS status,
        longest, len(days) - list_count(days) AS invalid_days,
        list_count(days) - len(list_distinct(days)) AS repeated_days,
        {" + ".join(f"coalesce(len({array}) - list_count({array}), 0)" for array in sql.DAILY[1:])} AS null_values,
        len([
            n FOR n IN generate_series(1, longest)
            IF daily.temperature_2m_min[n] > daily.temperature_2m_max[n] OR daily.precipitation_sum[n] < 0
                OR daily.windspeed_10m_max[n] < 0 OR daily.relative_humidity_2m_mean[n] NOT BETWEEN 0 AND 100
        ]) AS impossible_days
    FROM (
        SELECT *, [{", ".join(f"len({array})" for array in sql.DAILY)}] AS lengths,
            coalesce(list_max(lengths), 0) AS longest,
            [{sql.day("day_text")} FOR day_text IN coalesce(daily.time, [])] AS days
        FROM weather_archives
    )
"""


def resolve_weather_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest weather row per cell-day, with the candidate count and a flag for conflicting values."""
    return resolve_conflicts(InputTables(spark, data_dir).archives())


RESOLVE_WEATHER_CONFLICTS_SQL = f"""
    WITH {sql.LATEST_WEATHER_CTES}
    SELECT {sql.CELL_DAY_KEYS}, archive_id, {sql.VALUES}, candidates, conflicting
    FROM winners JOIN (
        SELECT {sql.CELL_DAY_KEYS}, count(*) AS candidates, count(DISTINCT [{sql.VALUES}]) > 1 AS conflicting
        FROM weather GROUP BY ALL
    ) USING ({sql.CELL_DAY_KEYS})
"""


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the detections matched by the weather join per region, and break down unmatched ones by reason."""
    tables = InputTables(spark, data_dir)
    return audit_weather_coverage(
        tables.detections(), tables.archives(), tables.regions()
    )


JOIN_COVERAGE_SQL = f"""
    WITH {sql.FIRE_CTES}, {sql.WEATHER_CTES},
    classified AS (
        SELECT region,
            CASE WHEN grid_lat IS NULL OR grid_lon IS NULL OR date IS NULL THEN 'unusable'
                WHEN has_day THEN 'matched' WHEN has_cell THEN 'no_weather_day' ELSE 'no_weather_cell' END AS class
        FROM located
        LEFT JOIN (SELECT DISTINCT {sql.CELL_KEYS}, true AS has_cell FROM weather) USING ({sql.CELL_KEYS})
        LEFT JOIN (SELECT DISTINCT {sql.CELL_DAY_KEYS}, true AS has_day FROM weather) USING ({sql.CELL_DAY_KEYS})
        UNION ALL
        SELECT region, NULL FROM study_regions
    )
    SELECT region, count(class) AS detection_count, count(*) FILTER (class = 'unusable') AS unusable,
        count(*) FILTER (class = 'no_weather_cell') AS no_weather_cell,
        count(*) FILTER (class = 'no_weather_day') AS no_weather_day,
        count(*) FILTER (class = 'matched') AS matched, matched / nullif(detection_count, 0) AS matched_share
    FROM classified GROUP BY region
"""


def reconcile_stored_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored table with a fresh load, marking each cell-day as added, removed, changed or the same."""
    tables = InputTables(spark, data_dir)
    return reconcile(
        tables.history(), join_feeds(tables.detections(), tables.archives())
    )


RECONCILE_STORED_TABLE_SQL = f"""
    WITH {sql.FIRE_CTES}, {sql.WEATHER_CTES}, {sql.FRESH_JOIN_CTE},
    old AS (SELECT {sql.CELL_DAY_KEYS}, count(*) AS n, max(detection_count) AS hits FROM cell_day_history GROUP BY ALL),
    new AS (SELECT {sql.CELL_DAY_KEYS}, count(*) AS n, max(detection_count) AS hits FROM fresh GROUP BY ALL)
    SELECT {sql.CELL_DAY_KEYS}, coalesce(old.n, 0) AS stored_rows, coalesce(new.n, 0) AS fresh_rows,
        old.hits AS stored_count, new.hits AS fresh_count,
        CASE WHEN old.n IS NULL THEN 'added' WHEN new.n IS NULL THEN 'removed'
            WHEN old.n = new.n AND old.hits = new.hits THEN 'same' ELSE 'changed' END AS change
    FROM old FULL JOIN new USING ({sql.CELL_DAY_KEYS})
"""
