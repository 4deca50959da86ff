"""Fetch missing data from the detection and weather services and write the responses to the landing folder.

Each task writes a response before sending its next request, so an interrupted fetch keeps everything it has
received. Requests that get no response are reported and don't affect the others.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cindergrid.frames import hint_shuffle_join
from cindergrid.functions import payloads
from cindergrid.functions.keys import DETECTION_FEED, WEATHER_FEED, extract_region
from cindergrid.jobs.landing import fingerprint, one_per_key, warn_of_errors
from cindergrid.plans.period import STUDY_PERIOD, Period
from cindergrid.plans.requests import (
    plan_detection_requests,
    find_missing_windows,
    build_weather_requests,
)
from cindergrid.sources.http import RecordedFetcher, Fetcher
from cindergrid.sources.landing import LandingFolder

log = logging.getLogger(__name__)


def plan_requests(regions: DataFrame, period: Period = STUDY_PERIOD) -> DataFrame:
    """Return the ``object_key`` and ``request`` for every file a study needs from both feeds."""
    detections = plan_detection_requests(regions, period).select(
        "object_key", F.col("request_path").alias("request")
    )
    return detections.union(
        build_weather_requests(regions, period).select("object_key", "request_query")
    )


def create_replay_services(
    responses: DataFrame,
) -> tuple[RecordedFetcher, RecordedFetcher]:
    """Create fetchers that replay the first recorded response per detection key and the last per weather key."""
    return tuple(
        RecordedFetcher(
            one_per_key(
                responses.filter(feed.owns(F.col("object_key"))),
                agg_func,
                "status_code",
            )
        )
        for feed, agg_func in [(DETECTION_FEED, F.min_by), (WEATHER_FEED, F.max_by)]
    )


def fetch_feeds(
    folder: LandingFolder, requests: DataFrame, detections: Fetcher, weather: Fetcher
) -> DataFrame:
    """Fetch both feeds. Detection keys that already have a file are not requested and are marked 'skipped'."""
    key = F.col("object_key")
    landed_files = hint_shuffle_join(folder.list_feed(DETECTION_FEED))
    detection_requests = requests.filter(DETECTION_FEED.owns(key))
    skipped = detection_requests.join(landed_files, "object_key", "left_semi").select(
        key, F.lit("skipped").alias("outcome")
    )
    detection_outcomes = fetch(
        folder,
        detection_requests.join(landed_files, "object_key", "left_anti"),
        detections,
    )
    weather_outcomes = _fetch_weather(
        folder, requests.filter(WEATHER_FEED.owns(key)), weather
    )
    return detection_outcomes.union(weather_outcomes).unionByName(
        skipped, allowMissingColumns=True
    )


def fetch(folder: LandingFolder, requests: DataFrame, service: Fetcher) -> DataFrame:
    """Eagerly send each ``request`` and store the response at its ``object_key``, even if it is an error.

    Returns each key with its ``outcome`` ('stored' or 'unreachable') and the stored response's ``status_code``.
    """
    results = folder.write_as_made(
        service.assign(requests), service.answer, "object_key string, status_code int"
    )
    status = F.col("status_code")
    unreachable_key = F.when(status.isNull(), F.col("object_key"))
    counts = results.agg(
        F.count(status),
        F.count_if(status != 200),
        F.count(unreachable_key),
        F.min(unreachable_key),
    )
    num_stored, num_errors, num_unreachable, example_key = counts.first()
    log.info("landed %d answers, of which %d are refusals", num_stored, num_errors)
    if num_unreachable:
        log.warning(
            "%d requests could not be reached, such as that for %s",
            num_unreachable,
            example_key,
        )
    outcome = F.when(status.isNull(), "unreachable").otherwise("stored")
    return results.select("object_key", outcome.alias("outcome"), status)


def windows_to_fetch(
    folder: LandingFolder, regions: DataFrame, period: Period
) -> DataFrame:
    """Run ``find_missing_windows`` on a landing folder, reading only the header of each file."""
    return find_missing_windows(
        regions, folder.peek(folder.list_feed(DETECTION_FEED)), period
    )


def fetch_detections(
    folder: LandingFolder, regions: DataFrame, service: Fetcher, period: Period
) -> DataFrame:
    """Fetch each window that has no readable file, overwriting error responses from earlier runs."""
    missing_windows = windows_to_fetch(folder, regions, period)
    requests = plan_detection_requests(regions, period).join(
        missing_windows, ["region", "window_start"], "left_semi"
    )
    return fetch(
        folder,
        requests.select("object_key", F.col("request_path").alias("request")),
        service,
    )


def fetch_weather(
    folder: LandingFolder, regions: DataFrame, service: Fetcher, period: Period
) -> DataFrame:
    """Refetch every region's weather, because the service revises its data."""
    requests = build_weather_requests(regions, period).select(
        "object_key", F.col("request_query").alias("request")
    )
    return _fetch_weather(folder, requests, service)


def with_file_metadata(folder: LandingFolder, outcomes: DataFrame) -> DataFrame:
    """Enrich fetch outcomes with each key's ``region`` and, if its file exists, the file size and checksum."""
    bodies = (
        folder.feed(DETECTION_FEED).bodies().union(folder.feed(WEATHER_FEED).bodies())
    )
    enriched = outcomes.join(
        hint_shuffle_join(bodies.select("object_key", *fingerprint())),
        "object_key",
        "left",
    )
    region = extract_region(F.col("object_key")).alias("region")
    return enriched.select(
        "object_key", region, "outcome", "status_code", "size_bytes", "sha256"
    )


def _fetch_weather(
    folder: LandingFolder, requests: DataFrame, service: Fetcher
) -> DataFrame:
    outcomes = fetch(folder, requests, service)
    excerpts = folder.peek(
        outcomes.filter("outcome = 'stored'"), payloads.EXCERPT_BYTES
    )
    warn_of_errors(excerpts.filter(payloads.looks_like_error(F.col("body"))))
    return outcomes
