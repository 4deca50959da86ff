"""Queries that plan requests, land their responses and audit the landing folder."""

from pyspark.sql import DataFrame, SparkSession

from cindergrid.columns import DAILY_ARRAY_FIELDS, REQUIRED_FIELDS
from cindergrid.jobs import curation, fetching, landing
from cindergrid.plans.backfill import plan_backfill_requests
from cindergrid.plans.requests import (
    plan_detection_requests,
    find_missing_windows,
    plan_weather_requests,
)
from cindergrid.queries import sql
from cindergrid.sources.feeds import header_layouts
from cindergrid.sources.http import Fetcher
from cindergrid.sources.tables import InputTables
from cindergrid.workspace import new_scratch_path


def fetch_window_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan one detection request per region and five-day window, with the object key for its response."""
    return plan_detection_requests(InputTables(spark, data_dir).regions())


FETCH_WINDOW_PLAN_SQL = """
    SELECT region, window_start, window_start + 4 AS window_end,
        'firms/' || region || '/' || window_start || '.csv' AS object_key,
        bbox || '/5/' || window_start AS request_path
    FROM (
        SELECT *, unnest(generate_series(DATE '2013-01-01', DATE '2025-03-31', INTERVAL 5 DAY))::DATE AS window_start
        FROM study_regions
    )
"""


def weather_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a weather request for each region's centre and flag those that would overwrite an existing file."""
    tables = InputTables(spark, data_dir)
    return plan_weather_requests(tables.regions(), tables.landed())


WEATHER_REQUEST_PLAN_SQL = f"""
    SELECT region, 'weather/' || region || '/2013-01-01_to_2025-03-31.json' AS object_key,
        'latitude=' || lat || '&longitude=' || lon || '&start_date=2013-01-01&end_date=2025-03-31'
            || '&daily={",".join(DAILY_ARRAY_FIELDS.values())}&timezone=auto' AS request_query,
        object_key IN (SELECT landed.object_key FROM landing_objects AS landed) AS overwrites
    FROM study_regions
"""


def missing_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned detection windows that have no readable file in the landing folder."""
    tables = InputTables(spark, data_dir)
    return find_missing_windows(tables.regions(), tables.landed())


MISSING_WINDOWS_SQL = rf"""
    WITH files AS (
        SELECT {sql.KEY_REGION} AS region, {sql.HAS_HEADER} AS readable,
            regexp_extract(object_key, '/(\d\d\d\d-\d\d-\d\d)(_\d+)?\.csv$', 1) AS first_day
        FROM landing_objects WHERE {sql.IS_DETECTION_KEY}
    )
    SELECT planned.region, window_start, count(first_day) AS file_count,
        CASE WHEN count(first_day) = 0 THEN 'absent' ELSE 'unreadable' END AS status
    FROM ({FETCH_WINDOW_PLAN_SQL}) AS planned
    LEFT JOIN files ON files.region = planned.region AND first_day = window_start::VARCHAR
    GROUP BY planned.region, window_start
    HAVING NOT coalesce(bool_or(readable), false)
"""


def weather_backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan backfill requests for fire days with no matching weather, prioritised by detection count."""
    tables = InputTables(spark, data_dir)
    return plan_backfill_requests(tables.detections(), tables.archives())


WEATHER_BACKFILL_PLAN_SQL = f"""
    WITH {sql.FIRE_CTES}, {sql.WEATHER_CTES},
    requests AS (
        SELECT {sql.CELL_KEYS}, year(date)::INTEGER AS year, min(date) AS start_date, max(date) AS end_date,
            count(DISTINCT date) AS lost_days, count(*) AS detection_count
        FROM (FROM usable WHERE abs(latitude) <= 90 AND abs(longitude) <= 180)
        ANTI JOIN weather USING ({sql.CELL_DAY_KEYS})
        GROUP BY ALL
    )
    SELECT *,
        row_number() OVER (PARTITION BY region ORDER BY detection_count DESC, year, grid_lat, grid_lon) AS priority
    FROM requests
"""


def _one_response_per_key(sort_order: str, condition: str) -> str:
    return f"""(
        FROM fetch_responses WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY fetched_at {sort_order}, response_id {sort_order}) = 1
    )"""


def land_detection_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land detection responses, skipping existing object keys, and return metadata for every detection file."""
    tables = InputTables(spark, data_dir)
    folder = landing.restore(tables.landed(), new_scratch_path(spark, "landing"))
    written = landing.land_detections(folder, tables.responses())
    return landing.describe_detection_files(folder, tables.responses(), written)


LANDED_DETECTION_BODIES_SQL = f"""
    SELECT object_key, coalesce(old.body, new.body) AS body,
        CASE WHEN old.body IS NULL THEN 'landed' ELSE 'kept' END AS action,
        CASE WHEN old.body IS NULL THEN response_id END AS response_id
    FROM (FROM landing_objects WHERE {sql.IS_DETECTION_KEY}) AS old
    FULL JOIN {_one_response_per_key("ASC", sql.IS_DETECTION_KEY)} AS new USING (object_key)
"""
LAND_DETECTION_FILES_SQL = f"""
    SELECT object_key, {sql.KEY_REGION} AS region, action, response_id,
        strlen(body) AS size_bytes, sha256(body) AS sha256,
        (
            SELECT count(DISTINCT other.response_id) FROM fetch_responses AS other
            WHERE other.object_key = file.object_key AND other.response_id IS DISTINCT FROM file.response_id
        ) AS skipped
    FROM ({LANDED_DETECTION_BODIES_SQL}) AS file
"""


def land_weather_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the latest weather response per key, overwriting any file, and return metadata for every weather file."""
    tables = InputTables(spark, data_dir)
    folder = landing.restore(tables.landed(), new_scratch_path(spark, "landing"))
    return landing.describe_weather_files(
        folder, landing.land_weather(folder, tables.responses())
    )


LANDED_WEATHER_BODIES_SQL = f"""
    SELECT object_key, coalesce(new.body, old.body) AS body,
        CASE WHEN new.body IS NULL THEN 'kept' WHEN old.body IS NULL THEN 'landed' ELSE 'replaced' END AS action,
        response_id
    FROM (FROM landing_objects WHERE {sql.IS_WEATHER_KEY}) AS old
    FULL JOIN {_one_response_per_key("DESC", sql.IS_WEATHER_KEY)} AS new USING (object_key)
"""
LAND_WEATHER_ARCHIVES_SQL = f"""
    SELECT object_key, {sql.KEY_REGION} AS region, action, response_id,
        strlen(body) AS size_bytes, sha256(body) AS sha256,
        CASE WHEN {sql.LOOKS_LIKE_ERROR} THEN left(body, 300) END AS warning
    FROM ({LANDED_WEATHER_BODIES_SQL})
"""


def fetch_and_land_feeds(
    spark: SparkSession, data_dir: str, services: tuple[Fetcher, Fetcher] | None = None
) -> DataFrame:
    """Fetch both feeds, store each response as it arrives, and return the outcome for each object key.

    ``services`` is a (detection, weather) pair of fetchers. If omitted, recorded responses are replayed and their
    object keys are requested in addition to the planned ones.
    """
    tables = InputTables(spark, data_dir)
    folder = landing.restore(tables.landed(), new_scratch_path(spark, "landing"))
    requests = fetching.plan_requests(tables.regions())
    if services is None:
        services = fetching.create_replay_services(tables.responses())
        requests = (
            requests.select("object_key")
            .union(tables.responses().select("object_key"))
            .distinct()
        )
    return fetching.with_file_metadata(
        folder, fetching.fetch_feeds(folder, requests, *services)
    )


FETCH_AND_LAND_FEEDS_SQL = f"""
    WITH requested AS (
        SELECT object_key FROM ({FETCH_WINDOW_PLAN_SQL})
        UNION SELECT object_key FROM ({WEATHER_REQUEST_PLAN_SQL})
        UNION SELECT object_key FROM fetch_responses WHERE {sql.IS_DETECTION_KEY} OR {sql.IS_WEATHER_KEY}
    ),
    answers AS (
        {_one_response_per_key("ASC", sql.IS_DETECTION_KEY)}
        UNION ALL {_one_response_per_key("DESC", sql.IS_WEATHER_KEY)}
    ),
    outcomes AS (
        SELECT object_key, status_code,
            CASE WHEN {sql.IS_DETECTION_KEY} AND old.body IS NOT NULL THEN 'skipped'
                WHEN new.body IS NULL THEN 'unreachable' ELSE 'stored' END AS outcome,
            CASE WHEN outcome = 'stored' THEN new.body ELSE old.body END AS file
        FROM requested
        LEFT JOIN landing_objects AS old USING (object_key) LEFT JOIN answers AS new USING (object_key)
    )
    SELECT object_key, {sql.KEY_REGION} AS region, outcome,
        CASE WHEN outcome = 'stored' THEN status_code END AS status_code,
        strlen(file) AS size_bytes, sha256(file) AS sha256
    FROM outcomes
"""


def repair_bad_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite stored error bodies with valid responses from a later fetch, and list every file that was invalid."""
    tables = InputTables(spark, data_dir)
    return landing.repair(
        landing.restore(tables.landed(), new_scratch_path(spark, "landing")),
        tables.responses(),
    )


_IS_GOOD = f"CASE WHEN {sql.IS_DETECTION_KEY} THEN {sql.HAS_HEADER} WHEN {sql.IS_WEATHER_KEY} THEN {sql.HAS_DAILY} END"
REPAIR_BAD_OBJECTS_SQL = f"""
    SELECT object_key, response_id IS NOT NULL AS repaired, response_id,
        strlen(coalesce(new.body, old.body)) AS size_bytes, sha256(coalesce(new.body, old.body)) AS sha256
    FROM (FROM landing_objects WHERE NOT {_IS_GOOD}) AS old
    LEFT JOIN {_one_response_per_key("DESC", _IS_GOOD)} AS new USING (object_key)
"""


def payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landed file as accepted or quarantined, and return the union of both sets."""
    accepted, quarantined = curation.audit(
        InputTables(spark, data_dir).landed(), new_scratch_path(spark, "audit")
    )
    return accepted.unionByName(quarantined)


PAYLOAD_AUDIT_SQL = f"""
    SELECT object_key,
        CASE WHEN {sql.IS_DETECTION_KEY} THEN 'detections' WHEN {sql.IS_WEATHER_KEY} THEN 'weather' ELSE 'other' END
            AS kind,
        CASE WHEN kind = 'other' THEN 'stray'
            WHEN body = '' THEN 'empty'
            WHEN {sql.LOOKS_LIKE_ERROR} THEN 'error_text'
            WHEN kind = 'detections' AND NOT {sql.HAS_HEADER} THEN 'bad_header'
            WHEN kind = 'weather' AND NOT {sql.IS_JSON_OBJECT} THEN 'bad_json'
            WHEN kind = 'weather' AND NOT {sql.HAS_DAILY} THEN 'no_daily'
            ELSE 'ok' END AS status,
        strlen(body) AS size_bytes,
        CASE WHEN status <> 'ok' THEN left(body, 300) END AS excerpt
    FROM landing_objects
"""


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in landed detection files by comparing each CSV header with the most common one."""
    return header_layouts(InputTables(spark, data_dir).landed())


CSV_HEADER_DRIFT_SQL = f"""
    WITH layouts AS (
        SELECT {sql.LINES}[1] AS header, count(*) AS file_count, count(DISTINCT {sql.KEY_REGION}) AS region_count,
            sum(len([line FOR line IN {sql.LINES}[2:] IF line <> '']))::BIGINT AS line_count
        FROM landing_objects
        WHERE {sql.IS_DETECTION_KEY} AND list_has_any({sql.HEADER_NAMES}, {REQUIRED_FIELDS})
        GROUP BY ALL
    ),
    compared AS (
        SELECT *, string_split(header, ',') AS own,
            string_split(first(header) OVER (ORDER BY file_count DESC, header), ',') AS usual
        FROM layouts
    )
    SELECT header, file_count, region_count, line_count, own = usual AS is_usual,
        array_to_string(list_sort(list_distinct([n FOR n IN usual IF NOT list_contains(own, n)])), ',') AS missing,
        array_to_string(list_sort(list_distinct([n FOR n IN own IF NOT list_contains(usual, n)])), ',') AS added,
        len([n FOR n IN {REQUIRED_FIELDS} IF list_position(own, n) <> list_position(usual, n)]) > 0 AS moved
    FROM compared
"""
