"""Group burning cell-days into fire events: connected components in space and time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cindergrid.columns import CELL_KEY, CELL_DAY_KEY, WEATHER_COLUMNS
from cindergrid.frames import hint_shuffle_join
from cindergrid.functions.grid import cell_centre_degrees
from cindergrid.functions.sphere import (
    bearing,
    to_cartesian_m,
    to_geographic,
    great_circle_m,
    is_valid_coordinate,
)
from cindergrid.operators.components import connected_components, with_component
from cindergrid.operators.detections import fire_measures, summed_measures
from cindergrid.operators.neighbours import join_neighbours
from cindergrid.workspace import checkpoint

# An event is identified by its region and its minimum (date, cell_y, cell_x).
EVENT_KEY = ["region", "start_date", "origin_lat", "origin_lon"]

# Few events last longer than this, so most components are resolved within one region and time bucket.
_DAYS_PER_BUCKET = 32


def label_events(fires: DataFrame) -> DataFrame:
    """Add a numeric ``event`` ID to each burning cell-day, shared by all cell-days of the same event."""
    # Checkpoint to keep the IDs stable, since a retried task could assign different ones.
    nodes = checkpoint(fires.withColumn("node", F.monotonically_increasing_id()))
    lattice = nodes.select("node", *CELL_KEY, F.unix_date("date").alias("day"))
    edges = (
        join_neighbours(lattice, ["region"], ["day", "cell_y", "cell_x"], block_bits=2)
        .filter("node < near.node")
        .selectExpr(
            "node AS a",
            "near.node AS b",
            "region",
            f"day DIV {_DAYS_PER_BUCKET} AS stretch",
        )
    )
    components = connected_components(edges, ["region", "stretch"])
    return (
        with_component(nodes, components)
        .withColumnRenamed("component", "event")
        .drop("node")
    )


def summarise_events(labelled_fires: DataFrame) -> DataFrame:
    """Aggregate ``label_events`` output to one row per ``event``, with its key, duration, extent and fire measures."""
    cells = labelled_fires.groupBy("event", *CELL_KEY).agg(
        F.min("date").alias("date"),
        F.max("date").alias("end_date"),
        F.count("*").alias("days"),
        *summed_measures(),
    )
    events = cells.groupBy("event", "region").agg(
        _event_origin(),
        F.max("end_date").alias("end_date"),
        F.count("*").alias("cell_count"),
        F.sum("days").alias("cell_day_count"),
        *summed_measures(),
    )
    return _with_event_id(events)


def summarise_event_days(fires: DataFrame, weather: DataFrame) -> DataFrame:
    """Return the burning cell count, newly burning cell count and mean weather per event and day."""
    is_new = F.col("date") == F.min("date").over(Window.partitionBy("event", *CELL_KEY))
    event_days = _aggregate_by_event_day(
        label_events(
            fires.join(hint_shuffle_join(weather), CELL_DAY_KEY, "left")
        ).withColumn("is_new", is_new),
        F.count("*").alias("burning_cells"),
        F.count_if("is_new").alias("new_cells"),
        *summed_measures(),
        *[F.avg(name).alias(name) for name in WEATHER_COLUMNS],
    )
    return event_days.drop("event")


def track_centroids(detections: DataFrame) -> DataFrame:
    """Return each event's daily centroid, with its distance and bearing from the previous day's centroid.

    Positions are averaged in 3D Cartesian coordinates, so a fire surrounding a pole is centred on the pole.
    Detections with invalid coordinates are excluded.
    """
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    cartesian_columns = to_cartesian_m(latitude, longitude)
    axis_sums = [F.sum(axis).alias(axis) for axis in cartesian_columns]
    points = detections.filter(is_valid_coordinate(latitude, longitude)).withColumns(
        cartesian_columns
    )
    fires = points.groupBy(CELL_DAY_KEY).agg(*fire_measures(), *axis_sums)
    lat, lon = to_geographic(*map(F.col, cartesian_columns))
    centroid = {"centre_lat": lat, "centre_lon": lon}
    event_days = _aggregate_by_event_day(
        label_events(fires), *summed_measures(), *axis_sums
    ).withColumns(centroid)

    endpoints = [
        *[
            F.lag(name).over(Window.partitionBy("event").orderBy("date"))
            for name in centroid
        ],
        *map(F.col, centroid),
    ]
    return (
        event_days.withColumn(
            "moved_m", F.round(great_circle_m(*endpoints)).cast("int")
        )
        .withColumn(
            "bearing",
            F.when(
                F.col("moved_m") > 0,
                F.pmod(F.round(bearing(*endpoints)), 360).cast("int"),
            ),
        )
        .drop("event", *cartesian_columns)
    )


def _aggregate_by_event_day(
    labelled_fires: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate by event and day and add the event key. The dataset's date range bounds the window size."""
    event_days = labelled_fires.groupBy("event", "region", "date").agg(
        _event_origin(), *aggregates
    )
    return _with_event_id(
        event_days.withColumn(
            "origin",
            F.first("origin").over(Window.partitionBy("event").orderBy("date")),
        )
    )


def _event_origin() -> Column:
    return F.min(F.struct("date", "cell_y", "cell_x")).alias("origin")


def _with_event_id(events: DataFrame) -> DataFrame:
    """Replace the ``origin`` struct with the ``EVENT_KEY`` columns."""
    return events.select(
        "event",
        "region",
        F.col("origin.date").alias("start_date"),
        cell_centre_degrees(F.col("origin.cell_y")).alias("origin_lat"),
        cell_centre_degrees(F.col("origin.cell_x")).alias("origin_lon"),
        *events.drop("event", "region", "origin").columns,
    )
