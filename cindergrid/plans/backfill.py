"""Plan backfill requests for fire days that the join drops because their weather is missing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cindergrid.columns import CELL_KEY, CELL_DAY_KEY
from cindergrid.functions.grid import with_grid_coordinates
from cindergrid.functions.sphere import is_valid_coordinate
from cindergrid.operators.detections import (
    aggregate_by_cell_day,
    filter_valid_detections,
)
from cindergrid.operators.ranking import with_running_count
from cindergrid.operators.skew import anti_join_groups
from cindergrid.operators.weather import weather_rows


def plan_backfill_requests(detections: DataFrame, archives: DataFrame) -> DataFrame:
    """Plan a request per cell and year with unmatched fire days. A region's ``priority`` 1 recovers the most detections."""
    valid = filter_valid_detections(detections).filter(
        is_valid_coordinate(F.col("latitude"), F.col("longitude"))
    )
    weather_keys = weather_rows(archives).select(CELL_DAY_KEY).distinct()
    requests = (
        anti_join_groups(aggregate_by_cell_day(valid), weather_keys, CELL_DAY_KEY)
        .groupBy(*CELL_KEY, F.year("date").alias("year"))
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("lost_days"),
            F.sum("detection_count").alias("detection_count"),
        )
    )
    ranked = with_running_count(
        requests, ["region"], [F.desc("detection_count"), "year", "cell_y", "cell_x"]
    )
    return with_grid_coordinates(
        ranked.select(*requests.columns, (F.col("rows_before") + 1).alias("priority"))
    )
