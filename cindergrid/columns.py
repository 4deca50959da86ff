"""Column names and schemas shared across jobs."""

# Operators key cells by integer indices; results and stored tables use the cell centre in degrees.
CELL_KEY = ["region", "cell_y", "cell_x"]
CELL_DAY_KEY = [*CELL_KEY, "date"]
GRID_CELL_KEY = ["region", "grid_lat", "grid_lon"]
GRID_CELL_DAY_KEY = [*GRID_CELL_KEY, "date"]

FIRE_MEASURES = ["detection_count", "total_frp"]

# Maps each weather column to its daily array field in the weather service's response.
DAILY_ARRAY_FIELDS = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "precipitation": "precipitation_sum",
    "wind_max": "windspeed_10m_max",
    "humidity": "relative_humidity_2m_mean",
}
WEATHER_COLUMNS = list(DAILY_ARRAY_FIELDS)

# Detection CSV fields, in the detection service's usual order.
DETECTION_FIELDS = [
    "latitude",
    "longitude",
    "bright_ti4",
    "scan",
    "track",
    "acq_date",
    "acq_time",
    "satellite",
    "instrument",
    "confidence",
    "version",
    "bright_ti5",
    "frp",
    "daynight",
    "type",
]
DECIMAL_FIELDS = [
    "latitude",
    "longitude",
    "bright_ti4",
    "scan",
    "track",
    "bright_ti5",
    "frp",
]
REQUIRED_FIELDS = ["latitude", "longitude", "acq_date", "frp"]
# Records with identical raw text in these fields are duplicates of the same detection.
DETECTION_DEDUP_KEY = ["latitude", "longitude", "acq_date", "acq_time", "satellite"]
ARRIVAL_ORDER = ["landed_at", "detection_id"]

JOINED_COLUMNS = [
    "grid_lat",
    "grid_lon",
    "date",
    *FIRE_MEASURES,
    *WEATHER_COLUMNS,
    "region",
]


def columns_ddl(names, data_type: str) -> str:
    """Return a DDL schema string for columns that share one data type."""
    return ", ".join(f"{name} {data_type}" for name in names)


TOTALS_SCHEMA = "region string, grid_lat double, grid_lon double, date date, detection_count bigint, total_frp double"
JOINED_SCHEMA = (
    "grid_lat double, grid_lon double, date date, detection_count bigint, total_frp double, "
    f"{columns_ddl(WEATHER_COLUMNS, 'double')}, region string"
)
WEATHER_DOCUMENT_SCHEMA = (
    "latitude double, longitude double, utc_offset_seconds int, elevation double, "
    f"daily struct<time array<string>, {columns_ddl(DAILY_ARRAY_FIELDS.values(), 'array<double>')}>, "
    "error boolean, reason string"
)
