"""Snapshot a study's landing folder and joined table as input tables for the built-in queries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cindergrid.frames import create_small_dataframe
from cindergrid.functions.text import valid_day
from cindergrid.sources.feeds import parse_detection_files, parse_weather_files
from cindergrid.sources.landing import LandingFolder
from cindergrid.sources.storage import overwrite_table
from cindergrid.sources.tables import TABLE_SCHEMAS, InputTables


def write_input_tables(
    folder: LandingFolder, regions: DataFrame, joined: DataFrame, path: str
) -> InputTables:
    """Overwrite the input tables under ``path``. Generated IDs are unique but not stable across snapshots.

    ``landed_at`` is the file's modification time. All responses have already landed, so ``fetch_responses`` is empty.
    """
    tables = InputTables(folder.spark, path)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        return overwrite_table(
            df.select(StructType.fromDDL(TABLE_SCHEMAS[name]).names),
            tables.path_of(name),
        )

    files = write_table("landing_objects", folder.chosen(folder.list_all()).bodies())
    filename_date = valid_day(
        F.left(F.substring_index("object_key", "/", -1), F.lit(10))
    )
    detections = parse_detection_files(files, "landed_at").filter(
        F.col("status") == "ok"
    )
    detections = detections.withColumn(
        "window_start", F.coalesce(filename_date, F.col("landed_at").cast("date"))
    )
    archives = parse_weather_files(files, "landed_at").filter(
        F.col("status") != "corrupt"
    )
    write_table(
        "detections",
        detections.withColumn("detection_id", F.monotonically_increasing_id()),
    )
    write_table(
        "weather_archives",
        archives.withColumn("archive_id", F.monotonically_increasing_id()),
    )
    write_table("study_regions", regions)
    write_table("cell_day_history", joined)
    write_table(
        "fetch_responses",
        create_small_dataframe(folder.spark, [], TABLE_SCHEMAS["fetch_responses"]),
    )
    return tables
