"""Parse raw detections and aggregate them by grid cell and day."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cindergrid.columns import CELL_DAY_KEY, DECIMAL_FIELDS, FIRE_MEASURES
from cindergrid.frames import with_pushdown_barrier
from cindergrid.functions.grid import CELLS_PER_DEGREE, snap, with_cell
from cindergrid.functions.reuse import built_once
from cindergrid.functions.text import finite_decimal, valid_day

LOCATION_DATE_COLUMNS = ["latitude", "longitude", "date"]


def cast_detection_fields(detections: DataFrame) -> DataFrame:
    """Cast the numeric fields to doubles and ``acq_date`` to a date. Unparseable values become null.

    Already typed fields are left unchanged, so this accepts both raw and compacted tables.
    """
    string_columns = {
        name for name, data_type in detections.dtypes if data_type == "string"
    }
    return detections.withColumns(
        {
            name: parsed
            for name, parsed in _parsed_fields().items()
            if name in string_columns
        }
    )


def locate_detections(detections: DataFrame) -> DataFrame:
    """Return all detections, typed, with their grid cell and ``date``. Either is null if it can't be parsed."""
    typed = cast_detection_fields(detections).withColumnRenamed("acq_date", "date")
    return with_cell(with_pushdown_barrier(typed, *LOCATION_DATE_COLUMNS))


def filter_valid_detections(detections: DataFrame) -> DataFrame:
    """Assign detections to grid cells and drop those with a null coordinate or date."""
    return locate_detections(detections).dropna(subset=LOCATION_DATE_COLUMNS)


def snap_detections(
    detections: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return each detection's coordinates and the centre of its grid cell."""
    return cast_detection_fields(detections).select(
        "detection_id",
        "latitude",
        "longitude",
        snap(F.col("latitude"), cells_per_degree).alias("grid_lat"),
        snap(F.col("longitude"), cells_per_degree).alias("grid_lon"),
    )


def fire_measures() -> list[Column]:
    """Return aggregate expressions for the detection count and total fire radiative power (FRP)."""
    return [F.count("*").alias("detection_count"), F.sum("frp").alias("total_frp")]


def summed_measures() -> list[Column]:
    """Return aggregate expressions that sum pre-aggregated ``fire_measures``."""
    return [F.sum(name).alias(name) for name in FIRE_MEASURES]


def aggregate_by_cell_day(detections: DataFrame) -> DataFrame:
    """Aggregate the fire measures by region, cell and day.

    Partial aggregation reduces a skewed cell to one row per task and day.
    """
    return detections.groupBy(CELL_DAY_KEY).agg(*fire_measures())


def burning_cell_days(detections: DataFrame) -> DataFrame:
    """Return the fire measures for every cell-day with valid detections."""
    return aggregate_by_cell_day(filter_valid_detections(detections))


@built_once
def _parsed_fields() -> dict[str, Column]:
    return {
        **{name: finite_decimal(F.col(name)) for name in DECIMAL_FIELDS},
        "acq_date": valid_day(F.col("acq_date")),
    }
