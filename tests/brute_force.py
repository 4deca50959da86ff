"""Plain-Python reference implementation of the detection logic: slow, but simple enough to verify by inspection."""

import datetime as dt
import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from fractions import Fraction
from typing import NamedTuple


class CellDay(NamedTuple):
    region: str
    date: dt.date
    lat: float
    lon: float

    def is_beside(self, other: "CellDay") -> bool:
        return (
            self.region == other.region
            and abs(self.lat - other.lat) <= 0.25
            and abs(self.lon - other.lon) <= 0.25
        )

    def touches(self, other: "CellDay") -> bool:
        return abs((self.date - other.date).days) <= 1 and self.is_beside(other)


class Detection(NamedTuple):
    id: int
    region: str
    date: dt.date
    lat: float
    lon: float
    frp: float | None
    scan: float | None
    track: float | None

    @property
    def cell_day(self) -> CellDay:
        return CellDay(self.region, self.date, snapped(self.lat), snapped(self.lon))

    @property
    def is_on_globe(self) -> bool:
        return abs(self.lat) <= 90 and abs(self.lon) <= 180


def decimal(text: str | None) -> float | None:
    if text is None or set(text.strip(" ")) - set("0123456789+-.eE"):
        return None
    try:
        return number if math.isfinite(number := float(text)) else None
    except ValueError:
        return None


def parse_date(text: str | None) -> dt.date | None:
    try:
        return date if str(date := dt.date.fromisoformat(text or "")) == text else None
    except ValueError:
        return None


def snapped(degrees: float, cells_per_degree: int = 4) -> float:
    cells = math.floor(abs(Fraction(degrees)) * cells_per_degree + Fraction(1, 2))
    return math.copysign(cells / cells_per_degree, degrees) + 0.0


def usable(rows: Iterable[dict]) -> list[Detection]:
    detections = [
        Detection(
            row["detection_id"],
            row["region"],
            parse_date(row["acq_date"]),
            *[
                decimal(row.get(name))
                for name in ["latitude", "longitude", "frp", "scan", "track"]
            ],
        )
        for row in rows
    ]
    return [
        detection
        for detection in detections
        if None not in (detection.date, detection.lat, detection.lon)
    ]


def group_by[Item](
    items: Iterable[Item], key: Callable[[Item], Hashable]
) -> dict[Hashable, list[Item]]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def total_frp(hits: Iterable[Detection]) -> float | None:
    frp_values = [detection.frp for detection in hits if detection.frp is not None]
    return math.fsum(frp_values) if frp_values else None


def mean(values: Iterable[float | None]) -> float | None:
    non_null = [value for value in values if value is not None]
    return math.fsum(non_null) / len(non_null) if non_null else None


def find_connected_components[Item](
    items: Iterable[Item], has_edge: Callable[[Item, Item], bool]
) -> list[list[Item]]:
    """Return the connected components, using an all-pairs comparison."""
    components, unvisited = [], list(items)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbour_mask = [has_edge(node, other) for other in unvisited]
            component += [
                other
                for other, adjacent in zip(unvisited, neighbour_mask, strict=True)
                if adjacent
            ]
            unvisited = [
                other
                for other, adjacent in zip(unvisited, neighbour_mask, strict=True)
                if not adjacent
            ]
        components.append(component)
    return components


def find_fire_events(detections: Iterable[dict]) -> dict[CellDay, list[Detection]]:
    """Return the detections of each fire event, keyed by the event's minimum cell-day."""
    detections_by_cell_day = group_by(
        usable(detections), lambda detection: detection.cell_day
    )
    return {
        min(component): [
            detection
            for cell_day in component
            for detection in detections_by_cell_day[cell_day]
        ]
        for component in find_connected_components(
            detections_by_cell_day, CellDay.touches
        )
    }


def haversine_metres(lat_a: float, lon_a: float, lat_b: float, lon_b: float) -> float:
    lat_a, lon_a, lat_b, lon_b = map(math.radians, (lat_a, lon_a, lat_b, lon_b))
    hav_lat = math.sin((lat_b - lat_a) / 2) ** 2
    hav_lon = math.sin((lon_b - lon_a) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(
            math.sqrt(min(1, hav_lat + math.cos(lat_a) * math.cos(lat_b) * hav_lon))
        )
    )
