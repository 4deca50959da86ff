"""Streaming queries that replay the input tables in batches, restarting the job after each batch."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cindergrid.columns import ARRIVAL_ORDER, DETECTION_DEDUP_KEY, REQUIRED_FIELDS
from cindergrid.frames import ensure_min_partitions
from cindergrid.queries import sql
from cindergrid.sources.landing import LandingFolder
from cindergrid.sources.tables import InputTables
from cindergrid.streaming.episodes import keep_episodes
from cindergrid.streaming.health import keep_feed_health
from cindergrid.streaming.hits import keep_first_deliveries
from cindergrid.streaming.ingest import ingest_detection_files
from cindergrid.streaming.joins import (
    enrich_detections,
    join_two_feeds,
    materialize_weather,
)
from cindergrid.streaming.replay import REPLAY_LAYOUT, split_into_batches, replay
from cindergrid.streaming.runner import small_state_session
from cindergrid.streaming.statistics import keep_regional_statistics
from cindergrid.streaming.totals import keep_cell_day_totals, keep_window_totals
from cindergrid.workspace import new_scratch_path


def _load_detections_for_replay(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Load only the required detection columns plus ``extra_columns``, because a replay copies its input."""
    return (
        InputTables(spark, data_dir)
        .detections()
        .select(*ARRIVAL_ORDER, "region", *REQUIRED_FIELDS, *extra_columns)
    )


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each detection file to a typed table as it lands, then aggregate the table by file."""
    landing_folder = LandingFolder(spark, new_scratch_path(spark, "landing"))
    output_path = new_scratch_path(spark, "ingested")
    for batch_df in split_into_batches(InputTables(spark, data_dir).landed()):
        landing_folder.write(ensure_min_partitions(batch_df))
        ingested_df, _ = ingest_detection_files(landing_folder, output_path)
    is_usable = (
        F.isnotnull("latitude") & F.isnotnull("longitude") & F.isnotnull("acq_date")
    )
    return ingested_df.groupBy("object_key", "region").agg(
        F.count("*").alias("row_count"),
        F.count_if(is_usable).alias("usable_count"),
        F.sum("frp").alias("total_frp"),
    )


STREAM_FILE_INGEST_SQL = f"""
    WITH {sql.detection_lines()}, {sql.build_fire_ctes("detection_lines")}
    SELECT object_key, region, count(*) AS row_count,
        count(*) FILTER (latitude IS NOT NULL AND longitude IS NOT NULL AND date IS NOT NULL) AS usable_count,
        sum(frp) AS total_frp
    FROM located GROUP BY ALL
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track row counts, invalid rows and arrival delay per region and day, including days with no detections."""
    return replay(
        partial(keep_feed_health, path=new_scratch_path(spark, "health")),
        _load_detections_for_replay(spark, data_dir),
    )


STREAM_FEED_HEALTH_SQL = f"""
    WITH {sql.FIRE_CTES},
    spans AS (
        SELECT region, min(landed_at::DATE) AS first_day, max(max(landed_at::DATE)) OVER () AS last_day
        FROM detections GROUP BY region
    ),
    days AS (SELECT region, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS landed_on FROM spans)
    SELECT region, landed_on, count(detection_id) AS row_count,
        count(detection_id) FILTER (latitude IS NULL OR longitude IS NULL OR date IS NULL) AS unusable_count,
        count(detection_id) - count(frp) AS without_frp_count, max(landed_on - date)::INTEGER AS longest_delay_days
    FROM days LEFT JOIN (SELECT *, landed_at::DATE AS landed_on FROM located) USING (region, landed_on)
    GROUP BY ALL
"""


def stream_cell_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update cell-day totals, including detections that arrive months late."""
    job = partial(
        keep_cell_day_totals,
        path=new_scratch_path(spark, "totals"),
        layout=REPLAY_LAYOUT,
    )
    return replay(job, _load_detections_for_replay(spark, data_dir))


STREAM_CELL_DAY_TOTALS_SQL = f"WITH {sql.FIRE_CTES} FROM fires"


def stream_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate five-day windows per region with a one-week grace period, counting later arrivals separately."""
    job = partial(keep_window_totals, path=new_scratch_path(spark, "windows"))
    window_totals_df, _ = replay(job, _load_detections_for_replay(spark, data_dir))
    return window_totals_df.select(
        "region", "period_start", "on_time_count", "late_count", "total_frp"
    )


STREAM_WINDOW_TOTALS_SQL = f"""
    WITH {sql.FIRE_CTES}
    SELECT region, period_start, count(*) FILTER (NOT is_late) AS on_time_count,
        count(*) FILTER (is_late) AS late_count, sum(frp) FILTER (NOT is_late) AS total_frp
    FROM (
        SELECT *, DATE '2013-01-01' + (floor((date - DATE '2013-01-01') / 5) * 5)::INTEGER AS period_start,
            landed_at::DATE >= period_start + 12 AS is_late
        FROM usable
    )
    GROUP BY ALL
"""


def stream_distinct_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the detection stream, keeping the earliest arrival of each detection."""
    job = partial(
        keep_first_deliveries,
        path=new_scratch_path(spark, "hits"),
        layout=REPLAY_LAYOUT,
    )
    deduplicated_df = replay(
        job, _load_detections_for_replay(spark, data_dir, "acq_time", "satellite")
    )
    return deduplicated_df.select(
        "detection_id", "region", "latitude", "longitude", "acq_date", "acq_time", "frp"
    )


STREAM_DISTINCT_HITS_SQL = f"""
    SELECT detection_id, region, latitude, longitude, acq_date, acq_time, frp FROM detections
    QUALIFY row_number() OVER (PARTITION BY region, {", ".join(DETECTION_DEDUP_KEY)} ORDER BY landed_at, detection_id) = 1
"""


def stream_weather_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each incoming detection with the stored weather for its cell and day."""
    weather = materialize_weather(
        InputTables(spark, data_dir).archives(),
        new_scratch_path(spark, "weather"),
        REPLAY_LAYOUT,
    )
    job = partial(
        enrich_detections,
        weather=weather,
        path=new_scratch_path(spark, "enriched"),
        layout=REPLAY_LAYOUT,
    )
    return replay(job, _load_detections_for_replay(spark, data_dir))


STREAM_WEATHER_ENRICHMENT_SQL = f"""
    WITH {sql.FIRE_CTES}, {sql.LATEST_WEATHER_CTES}
    SELECT detection_id, {sql.CELL_DAY_KEYS}, archive_id, {sql.VALUES} FROM usable LEFT JOIN winners USING ({sql.CELL_DAY_KEYS})
"""


def stream_two_feed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the joined table as detections and weather revisions arrive."""
    job = partial(
        join_two_feeds, path=new_scratch_path(spark, "two-feeds"), layout=REPLAY_LAYOUT
    )
    return replay(
        job,
        _load_detections_for_replay(spark, data_dir),
        InputTables(spark, data_dir).archives(),
    )


STREAM_TWO_FEED_JOIN_SQL = f"""
    WITH {sql.FIRE_CTES}, {sql.LATEST_WEATHER_CTES} SELECT {sql.JOINED} FROM fires JOIN winners USING ({sql.CELL_DAY_KEYS})
"""


def stream_cell_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each cell's detections into fire episodes, merging episodes that a late detection connects."""
    job = partial(
        keep_episodes, path=new_scratch_path(spark, "episodes"), layout=REPLAY_LAYOUT
    )
    return replay(job, _load_detections_for_replay(spark, data_dir))


STREAM_CELL_EPISODES_SQL = f"""
    WITH {sql.FIRE_CTES},
    gaps AS (SELECT *, date - lag(date) OVER (PARTITION BY {sql.CELL_KEYS} ORDER BY date) AS gap FROM fires)
    SELECT {sql.CELL_KEYS}, min(date) AS start_date, max(date) AS end_date, count(*) AS active_days, {sql.SUMMED_MEASURES}
    FROM (SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY {sql.CELL_KEYS} ORDER BY date) AS episode FROM gaps)
    GROUP BY {sql.CELL_KEYS}, episode
"""


def stream_regional_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update regional means and weather correlations as joined rows are appended."""
    job = partial(keep_regional_statistics, path=new_scratch_path(spark, "statistics"))
    return replay(
        job, InputTables(small_state_session(spark), data_dir).history(), arrival="date"
    )


STREAM_REGIONAL_STATISTICS_SQL = f"""
    SELECT region, variable, count(total_frp + value) AS n, regr_avgy(total_frp, value) AS mean_frp,
        regr_avgx(total_frp, value) AS mean_value, round({sql.pearson("total_frp", "value")}, 9) AS r
    FROM (SELECT region, total_frp, {sql.unpivot_columns()} FROM cell_day_history)
    GROUP BY ALL
"""
