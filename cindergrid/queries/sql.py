"""Pieces of DuckDB SQL that the statements beside the queries share."""

from cindergrid.columns import (
    DAILY_ARRAY_FIELDS,
    JOINED_COLUMNS,
    REQUIRED_FIELDS,
    WEATHER_COLUMNS,
)

CELL_KEYS = "region, grid_lat, grid_lon"
CELL_DAY_KEYS = f"{CELL_KEYS}, date"
VALUES = ", ".join(WEATHER_COLUMNS)
JOINED = ", ".join(JOINED_COLUMNS)
MEASURES = "count(*) AS detection_count, sum(frp) AS total_frp"
SUMMED_MEASURES = (
    "sum(detection_count)::BIGINT AS detection_count, sum(total_frp) AS total_frp"
)
DAILY = ["daily.time", *[f"daily.{source}" for source in DAILY_ARRAY_FIELDS.values()]]

IS_DETECTION_KEY = r"regexp_full_match(object_key, 'firms/[^/]+/[^/]*\.csv')"
IS_WEATHER_KEY = r"regexp_full_match(object_key, 'weather/[^/]+/[^/]*\.json')"
KEY_REGION = "split_part(object_key, '/', 2)"
LINES = r"regexp_split_to_array(body, '\r?\n')"
HEADER_NAMES = f"string_split({LINES}[1], ',')"
HAS_HEADER = f"list_has_all({HEADER_NAMES}, {REQUIRED_FIELDS})"
IS_JSON_OBJECT = (
    "(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END)"
)
HAS_DAILY = f"coalesce(CASE WHEN {IS_JSON_OBJECT} THEN json_type(body, '$.daily') <> 'NULL' END, false)"
LOOKS_LIKE_ERROR = "contains(lower(left(body, 50)), 'error')"


def decimal(text: str) -> str:
    """The number, if the text is a finite decimal."""
    is_decimal = rf"regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
    return f"CASE WHEN {is_decimal} AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def day(text: str) -> str:
    """The date, if the text is exactly a real day."""
    is_day = rf"regexp_full_match({text}, '\d\d\d\d-\d\d-\d\d') AND {text} >= '0001'"
    return f"CASE WHEN {is_day} THEN try_cast({text} AS DATE) END"


def snap(degrees: str, cells_per_degree: int | str = 4) -> str:
    """The centre of a coordinate's cell."""
    return f"round({degrees} * {cells_per_degree}) / {cells_per_degree} + 0.0"


def pearson(x: str, y: str) -> str:
    """The correlation, or null if either side is constant."""
    both = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    return f"CASE WHEN count(DISTINCT {x}) {both} > 1 AND count(DISTINCT {y}) {both} > 1 THEN corr({x}, {y}) END"


def unpivot_columns(
    name: str = "variable", value: str = "value", columns: list[str] = WEATHER_COLUMNS
) -> str:
    """Select items that repeat a row for each of the columns, with the column's name and value."""
    return f"unnest({columns}) AS {name}, unnest([{', '.join(columns)}]::DOUBLE[]) AS {value}"


def build_fire_ctes(source: str = "detections") -> str:
    """``located`` and ``usable`` detections, and ``fires``, their totals per cell-day."""
    return f"""
    located AS (
        SELECT *, {snap("latitude")} AS grid_lat, {snap("longitude")} AS grid_lon
        FROM (
            SELECT * REPLACE (
                    {decimal("latitude")} AS latitude, {decimal("longitude")} AS longitude, {decimal("frp")} AS frp
                ),
                {day("acq_date")} AS date
            FROM {source}
        )
    ),
    usable AS (FROM located WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND date IS NOT NULL),
    fires AS (SELECT {CELL_DAY_KEYS}, {MEASURES} FROM usable GROUP BY ALL)"""


def weather(source: str = "weather_archives") -> str:
    """``unnested`` documents, and ``weather``, those of their rows that have a cell and a day."""
    return f"""
    unnested AS (
        SELECT *, {snap("latitude")} AS grid_lat, {snap("longitude")} AS grid_lon, {day("day_text")} AS date
        FROM (
            SELECT * EXCLUDE (daily),
                unnest(range(greatest({", ".join(f"len({array})" for array in DAILY)})))::INTEGER AS position,
                unnest(daily.time) AS day_text,
                {", ".join(f"unnest(daily.{array}) AS {name}" for name, array in DAILY_ARRAY_FIELDS.items())}
            FROM {source}
            WHERE {" AND ".join(f"{array} IS NOT NULL" for array in DAILY)}
        )
    ),
    weather AS (FROM unnested WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND date IS NOT NULL)"""


def detection_lines(files: str = "landing_objects") -> str:
    """``detection_lines``: the required fields of every data line of the readable detection files."""
    fields = ", ".join(
        f"string_split(line, ',')[list_position(names, '{name}')] AS {name}"
        for name in REQUIRED_FIELDS
    )
    return f"""
    detection_lines AS (
        SELECT object_key, {KEY_REGION} AS region, {fields}
        FROM (
            SELECT object_key, {HEADER_NAMES} AS names, unnest({LINES}[2:]) AS line
            FROM {files} WHERE {IS_DETECTION_KEY} AND {HAS_HEADER}
        )
        WHERE line <> ''
    )"""


def weather_documents(files: str = "landing_objects") -> str:
    """``weather_documents``: every weather file, whether it ``is_object``, and its fields."""
    arrays = ", ".join(
        f'"{source}": ["DOUBLE"]' for source in DAILY_ARRAY_FIELDS.values()
    )
    structure = (
        '{"latitude": "DOUBLE", "longitude": "DOUBLE", "error": "BOOLEAN", "reason": "VARCHAR", '
        f'"daily": {{"time": ["VARCHAR"], {arrays}}}}}'
    )
    return f"""
    weather_documents AS (
        SELECT object_key, {KEY_REGION} AS region, {IS_JSON_OBJECT} AS is_object,
            unnest(json_transform(CASE WHEN {IS_JSON_OBJECT} THEN body ELSE '{{}}' END, '{structure}'))
        FROM {files} WHERE {IS_WEATHER_KEY}
    )"""


FIRE_CTES = build_fire_ctes()
WEATHER_CTES = weather()
LATEST_WEATHER_CTES = f"""{WEATHER_CTES},
    winners AS (
        FROM weather
        QUALIFY row_number() OVER (
            PARTITION BY {CELL_DAY_KEYS} ORDER BY landed_at DESC, archive_id DESC, position DESC
        ) = 1
    )"""
FRESH_JOIN_CTE = (
    f"fresh AS (SELECT {JOINED} FROM fires JOIN weather USING ({CELL_DAY_KEYS}))"
)
REGION_BOXES = f"""
    SELECT region, edges[1] AS min_lon, edges[2] AS min_lat, edges[3] AS max_lon, edges[4] AS max_lat
    FROM (SELECT region, [{decimal("edge")} FOR edge IN string_split(bbox, ',')] AS edges FROM study_regions)
    WHERE len(edges) = 4"""
