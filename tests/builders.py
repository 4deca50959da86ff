"""Builders for small test inputs. All data is synthetic."""

import datetime as dt
import json
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cindergrid.columns import DAILY_ARRAY_FIELDS, WEATHER_COLUMNS
from cindergrid.plans.period import Period
from cindergrid.sources.tables import TABLE_SCHEMAS

HEADER = "latitude,longitude,acq_date,frp"
_ids = count(1)


def day(offset: int = 0) -> dt.date:
    """Return the date ``offset`` days after 2020-01-05, which is the start of a fetch window."""
    return dt.date(2020, 1, 5) + dt.timedelta(days=offset)


def moment(days: float = 0) -> dt.datetime:
    return dt.datetime.combine(day(), dt.time()) + dt.timedelta(days=days)


def region(name="north", bbox="0,0,20,20", lat=10.0, lon=10.0) -> dict:
    return {"region": name, "bbox": bbox, "lat": lat, "lon": lon}


def detection(lat=10.0, lon=10.0, on: int = 0, frp=1.0, **overrides) -> dict:
    string_fields = {"latitude": lat, "longitude": lon, "acq_date": day(on), "frp": frp}
    return {
        "detection_id": next(_ids),
        "region": "north",
        "window_start": day(on - on % 5),
        "landed_at": moment(on + 1),
        "acq_time": "1200",
        "satellite": "K",
        **{
            name: None if value is None else str(value)
            for name, value in string_fields.items()
        },
        **overrides,
    }


def weather_document(lat=10.0, lon=10.0, days=(0,), **arrays) -> dict:
    """Build a weather document. ``days`` holds offsets or strings; omitted weather arrays are filled with 1.0."""
    daily = {
        source: arrays.get(name, [1.0] * len(days))
        for name, source in DAILY_ARRAY_FIELDS.items()
    }
    dates = [str(day(item)) if isinstance(item, int) else item for item in days]
    return {"latitude": lat, "longitude": lon, "daily": {"time": dates, **daily}}


def archive(lat=10.0, lon=10.0, days=(0,), **overrides) -> dict:
    arrays = {
        name: overrides.pop(name) for name in WEATHER_COLUMNS if name in overrides
    }
    metadata = {"archive_id": next(_ids), "region": "north", "landed_at": moment()}
    return {**metadata, **weather_document(lat, lon, days, **arrays), **overrides}


def stored(frp=1.0, on: int = 0, **overrides) -> dict:
    key_fields = {
        "region": "north",
        "grid_lat": 10.0,
        "grid_lon": 10.0,
        "date": day(on),
    }
    return {
        **key_fields,
        "detection_count": 1,
        "total_frp": frp,
        **dict.fromkeys(WEATHER_COLUMNS, 1.0),
        **overrides,
    }


def landed(key: str, body: str | dict, days: float = 0) -> dict:
    return {
        "object_key": key,
        "landed_at": moment(days),
        "body": body if isinstance(body, str) else json.dumps(body),
    }


def response(key: str, body: str | dict, days: float = 0, **overrides) -> dict:
    return {
        "response_id": next(_ids),
        "fetched_at": moment(days),
        "status_code": 200,
        **landed(key, body),
        **overrides,
    }


def csv_body(*lines: str, header: str = HEADER, newline: str = "\n") -> str:
    return newline.join([header, *lines]) + newline


def make_dataframe(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(table, rows), StructType.fromDDL(TABLE_SCHEMAS[table])
    )


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Write all six input tables as Parquet. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def read_files(root: Path) -> dict[str, bytes]:
    return {
        path.relative_to(root).as_posix(): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }


def get_file_signatures(root: Path) -> dict[Path, tuple[int, int]]:
    """Return each file's inode and modification time, to detect rewrites even when the content is unchanged."""
    return {
        path: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in root.rglob("*")
        if path.is_file()
    }


def mirror(
    root: Path, period: Period, windows: dict[int, str], weather: str
) -> tuple[str, str]:
    """Write mock detection and weather API responses for the default ``region`` and return the two base URLs."""
    query = (
        f"latitude=10.0&longitude=10.0&start_date={period.start}&end_date={period.end}"
        f"&daily={','.join(DAILY_ARRAY_FIELDS.values())}&timezone=auto"
    )
    responses = {
        f"detections/0,0,20,20/5/{day(offset)}": body
        for offset, body in windows.items()
    }
    for request_path, body in {**responses, f"weather/{query}": weather}.items():
        (root / request_path).parent.mkdir(parents=True, exist_ok=True)
        (root / request_path).write_text(body)
    return f"{root.as_uri()}/detections/", f"{root.as_uri()}/weather/"


def _to_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))
    )
