"""End-to-end pipeline from the two services' responses to the verified joined table, in named and timed steps."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from cindergrid.jobs.fetching import fetch_detections, fetch_weather
from cindergrid.jobs.landing import land_detections, land_weather
from cindergrid.jobs.loading import load_from_landing, refresh_from_landing
from cindergrid.plans.period import Period
from cindergrid.sources.database import DatabaseTable
from cindergrid.sources.http import Fetcher
from cindergrid.sources.landing import LandingFolder
from cindergrid.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepOutcome:
    """The result of a pipeline step. ``detail`` holds a summary of its output, or the error message."""

    step: str
    succeeded: bool
    seconds: float
    detail: str


class StepFailed(RuntimeError):
    """Raised when a step fails. Subsequent steps are not run."""


@dataclass
class Run:
    """An idempotent pipeline run that updates the joined ``table`` and the optional ``database``.

    An ``incremental`` run reads only new detection files. ``outcomes`` records each executed step, including failures.
    """

    folder: LandingFolder
    regions: DataFrame
    table: VersionedTable
    database: DatabaseTable | None = None
    incremental: bool = False
    outcomes: list[StepOutcome] = field(default_factory=list)
    unreachable: int = 0

    def from_responses(self, responses: DataFrame) -> None:
        """Land previously fetched responses, then load them."""
        self._prepare()
        self._step(
            "land detections",
            lambda: land_detections(self.folder, responses).count(),
            "files",
        )
        self._step(
            "land weather",
            lambda: land_weather(self.folder, responses).count(),
            "files",
        )
        self.from_landed_files()

    def from_services(
        self, detections: Fetcher, weather: Fetcher, period: Period
    ) -> None:
        """Fetch, land and load missing or unreadable data. Requests with no response count as ``unreachable``."""

        def fetch_and_count(fetch: Callable[..., DataFrame], service: Fetcher) -> int:
            counts = dict(
                fetch(self.folder, self.regions, service, period)
                .groupBy("outcome")
                .count()
                .collect()
            )
            self.unreachable += counts.get("unreachable", 0)
            return counts.get("stored", 0)

        self._prepare()
        self._step(
            "fetch detections",
            lambda: fetch_and_count(fetch_detections, detections),
            "files",
        )
        self._step(
            "fetch weather", lambda: fetch_and_count(fetch_weather, weather), "files"
        )
        self.from_landed_files()

    def from_landed_files(self) -> None:
        """Rebuild the joined table from the current contents of the landing folder, and publish it."""
        load = refresh_from_landing if self.incremental else load_from_landing
        self._step(
            "load and count rows",
            lambda: sum(load(self.folder, self.regions, self.table).values()),
            "rows",
        )
        if self.database is not None:
            self._step(
                "publish to the database",
                lambda: self.database.replace(self.table.read()),
                "rows",
            )

    def _prepare(self) -> None:
        self._step("prepare the landing folder", self.folder.create)

    def _step(
        self, name: str, action: Callable[[], int | None], unit: str = ""
    ) -> None:
        """Run ``action`` and record its outcome. The action returns the count written, measured in ``unit``."""
        start_time = time.monotonic()
        try:
            num_written = action()
        except Exception as error:
            self.outcomes.append(
                StepOutcome(name, False, time.monotonic() - start_time, str(error))
            )
            log.error("%s: failed after %.1f s", name, self.outcomes[-1].seconds)
            raise StepFailed(f"step '{name}' failed: {error}") from error
        outcome = StepOutcome(
            name,
            True,
            time.monotonic() - start_time,
            f"{num_written} {unit} written" if unit else "done",
        )
        self.outcomes.append(outcome)
        log.info("%s: %s (%.1f s)", name, outcome.detail, outcome.seconds)
