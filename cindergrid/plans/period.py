"""The observation period and its division into fetch windows."""

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The study period, and the maximum number of days that the detection service returns per request.
FIRST_DAY = dt.date(2013, 1, 1)
LAST_DAY = dt.date(2025, 3, 31)
WINDOW_DAYS = 5
COMPLETE_YEARS = range(FIRST_DAY.year, LAST_DAY.year)


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``start`` to ``end``. The last window may extend past ``end``."""

    start: dt.date = FIRST_DAY
    end: dt.date = LAST_DAY
    window_days: int = WINDOW_DAYS

    def __post_init__(self) -> None:
        if self.end < self.start or self.window_days < 1:
            raise ValueError(f"{self} holds no window")

    def window_starts(self) -> Column:
        """Return an array with the start date of every window."""
        offsets = F.sequence(
            F.lit(0), F.lit((self.end - self.start).days), F.lit(self.window_days)
        )
        return F.transform(
            offsets, lambda offset: F.date_add(F.lit(self.start), offset)
        )

    def window_of(self, date: Column) -> Column:
        """Return the start date of the window containing ``date``, even if it is outside the period."""
        return F.date_sub(
            date, F.pmod(F.datediff(date, F.lit(self.start)), F.lit(self.window_days))
        )


STUDY_PERIOD = Period()
