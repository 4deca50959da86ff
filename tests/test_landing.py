"""Tests for fetching, landing and repairing files. All response bodies, error messages and credentials are fake."""

import io
import json
import urllib.error
import urllib.request

import pytest
from cindergrid.jobs.fetching import fetch_feeds, plan_requests
from cindergrid.sources.http import HttpFetcher
from cindergrid.sources.storage import resolve_arrow_file_system
from tests.builders import (
    csv_body,
    day,
    landed,
    region,
)

VALID_CSV_BODY = csv_body("10,10,2020-01-05,1")


@pytest.mark.parametrize(
    ("statuses", "expected"),
    [([None, 503, 404], 404), ([400], 400), ([429, 429, 429], 429), ([None] * 3, None)],
)
def test_retries_only_transient_errors(monkeypatch, statuses, expected):
    """Each request consumes the next entry in ``statuses``; None simulates a connection reset."""
    remaining_statuses = list(statuses)

    def fake_urlopen(url, timeout):
        if status := remaining_statuses.pop(0):
            raise urllib.error.HTTPError(url, status, "", {}, io.BytesIO(b"refused"))
        raise ConnectionResetError

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    fetcher = HttpFetcher("https://service.invalid/made-up-key/", pause_seconds=0)
    if expected is None:
        with pytest.raises(ConnectionResetError):
            fetcher.get("request")
    else:
        assert fetcher.get("request") == (expected, "refused")
    assert not remaining_statuses and "made-up-key" not in repr(fetcher)


def test_arrow_file_system_uses_session_s3a_settings(spark, with_settings):
    settings = {
        "endpoint": "http://store.invalid:9",
        "endpoint.region": "local",
        "access.key": "a",
        "secret.key": "b",
    }
    with_settings({f"fs.s3a.{name}": value for name, value in settings.items()})
    with_settings(
        {"fs.s3a.bucket.bucket.session.token": "own", "fs.s3a.session.token": "general"}
    )
    file_system, root = resolve_arrow_file_system(spark, "s3a://bucket/landing/")
    _, (options,) = file_system.__reduce__()
    assert root == "bucket/landing"
    forwarded = [
        options[name]
        for name in ["endpoint_override", "region", "access_key", "secret_key"]
    ]
    assert forwarded == list(settings.values()) and options["session_token"] == "own"
