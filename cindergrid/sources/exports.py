"""Write and read exports in the source feed formats (detection CSV and weather JSON), partitioned by region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cindergrid.columns import (
    CELL_KEY,
    DAILY_ARRAY_FIELDS,
    DETECTION_FIELDS,
    WEATHER_DOCUMENT_SCHEMA,
    WEATHER_COLUMNS,
    columns_ddl,
)
from cindergrid.functions.grid import with_grid_coordinates
from cindergrid.sources.storage import partitioned_writer, overwrite_output

# Preserve leading and trailing whitespace. Quote a field only when needed to keep the row parseable.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_detection_csv(detections: DataFrame, path: str) -> None:
    """Overwrite the CSV export at ``path`` with the 15 raw string fields of each detection."""
    writer = partitioned_writer(
        detections.select("region", *DETECTION_FIELDS), "region"
    )
    overwrite_output(
        detections.sparkSession, writer.format("csv").options(**_CSV_OPTIONS), path
    )


def read_detection_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a detection CSV export with its ``region`` partition column. A header mismatch fails the read."""
    reader = spark.read.schema(columns_ddl([*DETECTION_FIELDS, "region"], "string"))
    return (
        reader.options(**_CSV_OPTIONS, multiLine=True, enforceSchema=False)
        .csv(path)
        .fillna("", ["region"])
    )


def write_weather_json(weather: DataFrame, path: str) -> None:
    """Overwrite the JSON Lines export at ``path`` with one nested document per cell and year.

    Expects the deduplicated output of ``get_latest_weather``, so that a document holds at most 366 days.
    """
    cell_years_df = weather.groupBy(*CELL_KEY, F.year("date")).agg(
        F.sort_array(F.collect_list(F.struct("date", *WEATHER_COLUMNS))).alias("days")
    )
    daily_struct = F.struct(
        F.col("days.date").cast("array<string>").alias("time"),
        *[
            F.col(f"days.{name}").alias(source)
            for name, source in DAILY_ARRAY_FIELDS.items()
        ],
    )
    documents_df = with_grid_coordinates(cell_years_df).select(
        "region",
        F.col("grid_lat").alias("latitude"),
        F.col("grid_lon").alias("longitude"),
        daily_struct.alias("daily"),
    )
    overwrite_output(
        weather.sparkSession,
        partitioned_writer(documents_df, "region").format("json"),
        path,
    )


def read_weather_json(spark: SparkSession, path: str) -> DataFrame:
    """Read a weather JSON export with its ``region`` partition column. A malformed document fails the read."""
    reader = spark.read.schema(f"{WEATHER_DOCUMENT_SCHEMA}, region string")
    return reader.option("mode", "FAILFAST").json(path).fillna("", ["region"])
