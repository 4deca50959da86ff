"""Plan the requests that cover the observation period, and find those still outstanding.

Requests contain no host or credentials; ``sources.http`` adds them at send time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cindergrid.columns import DAILY_ARRAY_FIELDS
from cindergrid.frames import hint_shuffle_join
from cindergrid.functions.keys import DETECTION_FEED, WEATHER_FEED, extract_region
from cindergrid.functions.payloads import has_detection_header
from cindergrid.functions.text import plain_decimal
from cindergrid.plans.period import STUDY_PERIOD, Period


def plan_detection_requests(
    regions: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Plan one request per region and window, with the object key for its response."""
    start_date = F.col("window_start").cast("string")
    return regions.withColumn("window_start", F.explode(period.window_starts())).select(
        "region",
        "window_start",
        F.date_add("window_start", period.window_days - 1).alias("window_end"),
        DETECTION_FEED.key(F.col("region"), start_date).alias("object_key"),
        F.concat("bbox", F.lit(f"/{period.window_days}/"), start_date).alias(
            "request_path"
        ),
    )


def build_weather_requests(
    regions: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Build one request per region centre covering the whole period, with the object key for its response."""
    query = F.format_string(
        f"latitude=%s&longitude=%s&start_date={period.start}&end_date={period.end}"
        f"&daily={','.join(DAILY_ARRAY_FIELDS.values())}&timezone=auto",
        plain_decimal(F.col("lat")),
        plain_decimal(F.col("lon")),
    )
    key = _weather_key(F.col("region"), period)
    return regions.select(
        "region", key.alias("object_key"), query.alias("request_query")
    )


def plan_weather_requests(
    regions: DataFrame, landed_files: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the rows of ``build_weather_requests``, flagging whether each response ``overwrites`` an existing file."""
    # Only one file per region can have this key, so both sides of the join are small.
    is_planned_key = F.col("object_key") == _weather_key(
        extract_region(F.col("object_key")), period
    )
    existing = landed_files.filter(is_planned_key).select(
        "object_key", F.lit(True).alias("overwrites")
    )
    return (
        build_weather_requests(regions, period)
        .join(existing, "object_key", "left")
        .select(
            "region",
            "object_key",
            "request_query",
            F.isnotnull("overwrites").alias("overwrites"),
        )
    )


def find_missing_windows(
    regions: DataFrame, files: DataFrame, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Find planned windows without a readable file. The status is 'absent' if no file exists, else 'unreadable'."""
    # Additional files for a window have a numeric suffix after the date, e.g. START_2.csv.
    planned_key = F.regexp_replace("object_key", r"_[0-9]+(?=\.[a-z]+\z)", "")
    file_counts = (
        files.filter(DETECTION_FEED.owns(F.col("object_key")))
        .groupBy(planned_key.alias("object_key"))
        .agg(
            F.count("*").alias("file_count"),
            F.count_if(has_detection_header(F.col("body"))).alias("readable"),
        )
    )
    return (
        plan_detection_requests(regions, period)
        .join(hint_shuffle_join(file_counts), "object_key", "left")
        .fillna(0, ["file_count", "readable"])
        .filter("readable = 0")
        .select(
            "region",
            "window_start",
            "file_count",
            F.when(F.col("file_count") == 0, "absent")
            .otherwise("unreadable")
            .alias("status"),
        )
    )


def _weather_key(region: Column, period: Period) -> Column:
    return WEATHER_FEED.key(region, F.lit(f"{period.start}_to_{period.end}"))
