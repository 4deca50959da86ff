"""Getting the answers to planned requests, in tasks: from a web service, or from answers recorded earlier."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
from pyspark.sql import DataFrame

from cindergrid.frames import hint_shuffle_join

# HTTP statuses after which asking again may help.
TRANSIENT_STATUSES = (429, 500, 502, 503, 504)
_NETWORK_ERRORS = (OSError, http.client.HTTPException)
_RESPONSE_SCHEMA = pa.schema(
    {"object_key": pa.string(), "status_code": pa.int32(), "body": pa.string()}
)


class Fetcher(Protocol):
    """Something that answers rows of ``object_key`` and ``request``."""

    def assign(self, requests: DataFrame) -> DataFrame:
        """The requests, divided among the tasks that are to ask."""

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A task's keys with their ``status_code`` and ``body`` as they come. Both are null without an answer."""


@dataclass(frozen=True)
class HttpFetcher:
    """A web service. Each request is appended to ``base_url``, which may hold a key and is never logged.

    A refusal is an answer like any other.
    """

    base_url: str = field(repr=False)
    connections: int = 4
    attempts: int = 3
    pause_seconds: float = 2.0
    timeout_seconds: float = 120.0

    def assign(self, requests: DataFrame) -> DataFrame:
        return requests.repartition(self.connections, "object_key")

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                try:
                    status, body = self.get(row["request"])
                except _NETWORK_ERRORS:
                    status = body = None
                yield pa.record_batch(
                    [[row["object_key"]], [status], [body]], schema=_RESPONSE_SCHEMA
                )

    def get(self, request: str) -> tuple[int, str]:
        """The status and body of the answer to one request, after retrying what may be a passing fault."""
        for attempt in range(self.attempts - 1):
            try:
                status, body = self._get_once(request)
                if status not in TRANSIENT_STATUSES:
                    return status, body
            except _NETWORK_ERRORS:
                pass
            time.sleep(self.pause_seconds * 2**attempt)
        return self._get_once(request)

    def _get_once(self, request: str) -> tuple[int, str]:
        try:
            answer = urllib.request.urlopen(
                self.base_url + request, timeout=self.timeout_seconds
            )
        except urllib.error.HTTPError as refusal:
            answer = refusal
        with answer:
            # A mirror reached through a file URL answers without a status.
            return answer.status or 200, answer.read().decode(errors="replace")


@dataclass(frozen=True)
class RecordedFetcher:
    """Answers from a table with one row of ``status_code`` and ``body`` for each ``object_key`` that has any."""

    answers: DataFrame

    def assign(self, requests: DataFrame) -> DataFrame:
        return requests.join(
            hint_shuffle_join(self.answers), "object_key", "left"
        ).select(_RESPONSE_SCHEMA.names)

    @staticmethod
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batches
