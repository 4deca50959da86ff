"""Schemas and readers for the six input tables, stored as ``NAME.parquet`` in one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cindergrid.columns import (
    DETECTION_FIELDS,
    JOINED_SCHEMA,
    WEATHER_DOCUMENT_SCHEMA,
    columns_ddl,
)
from cindergrid.frames import ensure_min_partitions

TABLE_SCHEMAS = {
    "study_regions": "region string, bbox string, lat double, lon double",
    "detections": (
        "detection_id bigint, region string, window_start date, landed_at timestamp_ntz, "
        + columns_ddl(DETECTION_FIELDS, "string")
    ),
    "weather_archives": (
        f"archive_id bigint, region string, landed_at timestamp_ntz, {WEATHER_DOCUMENT_SCHEMA}"
    ),
    "landing_objects": "object_key string, landed_at timestamp_ntz, body string",
    "fetch_responses": (
        "response_id bigint, object_key string, fetched_at timestamp_ntz, status_code int, body string"
    ),
    "cell_day_history": JOINED_SCHEMA,
}


@dataclass(frozen=True)
class InputTables:
    """Reads each input table with an explicit schema to avoid schema inference."""

    spark: SparkSession
    folder: str

    def path_of(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def read(self, table_name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
            self.path_of(table_name)
        )

    def regions(self) -> DataFrame:
        """Read the configured study regions, each with a bounding box and a centre."""
        return self.read("study_regions")

    def detections(self) -> DataFrame:
        """Read the raw satellite detections, with all source fields as unparsed strings."""
        return self.read("detections")

    def archives(self) -> DataFrame:
        """Read the nested weather documents. Each explodes to a hundred rows or more."""
        return ensure_min_partitions(self.read("weather_archives"))

    def landed(self) -> DataFrame:
        """Read the snapshot of the landing folder, with one row per file."""
        return self.read("landing_objects")

    def responses(self) -> DataFrame:
        """Read the detection and weather API responses not yet written to the landing folder."""
        return self.read("fetch_responses")

    def history(self) -> DataFrame:
        """Read the joined cell-day table written by previous loads."""
        return self.read("cell_day_history")
