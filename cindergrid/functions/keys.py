"""Object keys: file paths relative to the landing folder."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Feed:
    """A source feed whose landed files have keys of the form ``folder/REGION/NAME.extension``."""

    kind: str
    folder: str
    extension: str

    def key(self, region: Column, name: Column) -> Column:
        return F.concat(
            F.lit(f"{self.folder}/"),
            region,
            F.lit("/"),
            name,
            F.lit(f".{self.extension}"),
        )

    def owns(self, key: Column) -> Column:
        return key.rlike(rf"\A{self.folder}/[^/]+/[^/]*\.{self.extension}\z")


DETECTION_FEED = Feed("detections", "firms", "csv")
WEATHER_FEED = Feed("weather", "weather", "json")


def extract_region(key: Column) -> Column:
    """Extract the region segment from a feed's object key."""
    return F.split_part(key, F.lit("/"), F.lit(2))
