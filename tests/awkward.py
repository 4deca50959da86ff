"""Small input tables with a high rate of edge cases. All data, including the corrupt text, is synthetic."""

import json
from random import Random

from cindergrid.columns import WEATHER_COLUMNS
from tests.builders import (
    archive,
    day,
    detection,
    weather_document,
    landed,
    moment,
    region,
    response,
    stored,
)

EDGE_CASE_REGIONS = [
    region("north", "-1,-1,0.25,0.25", 0.0, -0.07),
    region("North", "0.25,-1, 1 ,1e0", -0.125, 0.0004),
    region("007", "179,70,180,90", 80.0, 180.0),
    region("_far_north", "-180,70,180,90", 89.9, -179.9),
    region("upside_down", "1,1,-1,-1", -39.0, 22.0),
    region("three_edges", "-1,-1,1", -0.3, 0.3),
    region("wordy", "a,b,c,d", 5.0, 5.0),
]
FOLDER_NAMES = [
    "north",
    "north",
    "North",
    "007",
    "_far_north",
    "three_edges",
    "retired",
]
REGION_NAMES = [*FOLDER_NAMES, "a/b=c%20 é", "north ", ""]

# Near the origin, on both sides of the antimeridian and at the pole.
_CENTRES = [
    (0, 0),
    (0, 0),
    (0, 0),
    (80, 179.75),
    (80, -179.75),
    (89.75, 20),
    (89.75, -160),
]
_INVALID_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "Infinity",
    "n/a",
    "40.1°",
    "1d",
    "0x1p3",
    "\t1",
    "1\n",
    "1e999",
    "١",
    "1,5",
]
_EDGE_CASE_NUMBERS = [
    " 0.125 ",
    "+.125",
    "-1.25E-1",
    "0.",
    "-0.0",
    "-999",
    "1e30",
    "-3.5e200",
    "4503599627370497",
]
_INVALID_DATES = [
    None,
    "",
    "2020-1-5",
    "2020-01",
    "2020/01/05",
    "2020-02-30",
    "2020-01-05 ",
    "2020-01-05\n",
    "0000-01-01",
]
_TIMES = [
    "0",
    "5",
    "59",
    "60",
    "100",
    "0030",
    "1200",
    "2359",
    "2400",
    "12:00",
    " 100",
    "00100",
    None,
]
_EDGE_CASE_TEXTS = [
    None,
    "",
    " pad ",
    "a,b",
    'say "so"',
    '"',
    "two\nlines",
    "cr\r\nlf",
    "cr\rx",
    "back\\",
    "#1",
    "🔥é",
]
_ERROR_BODIES = [
    "",
    "\n",
    "Error: made up",
    "🔥" * 45 + "ERROR" + "é" * 400,
    "x" * 46 + "error",
    "<html>\n</html>",
]
_EDGE_CASE_JSON = [
    "{}",
    "null",
    "[]",
    "7",
    '{"daily":null}',
    '{"daily":{}}',
    '{"error":true,"reason":"made up"}',
    "{'a':1}",
]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    detections = [_random_detection(rng) for _ in range(2500)]
    duplicates = [
        detection(
            **{**row, "detection_id": -row["detection_id"], **rng.choice(overrides)}
        )
        for row in rng.sample(detections, 400)
        for overrides in [
            [
                {},
                {"frp": None},
                {"frp": "9"},
                {"landed_at": moment(400)},
                {"region": "North"},
            ]
        ]
    ]
    history = [_random_stored_row(rng) for _ in range(900)]
    keys = sorted({_key(rng) for _ in range(260)})
    responses = [
        response(key, _random_body(rng, key), rng.randrange(3))
        for key in rng.choices(keys, k=300)
    ]
    return {
        "study_regions": EDGE_CASE_REGIONS,
        "detections": [*detections, *duplicates, detection(region="only_fire")],
        "weather_archives": [
            *[_random_archive(rng) for _ in range(400)],
            archive(region="only_weather"),
        ],
        "cell_day_history": [
            *history,
            *history[:30],
            stored(None, region="no_power"),
            stored(0.2, region="one_row"),
        ],
        "landing_objects": [
            landed(key, _random_body(rng, key), rng.randrange(9))
            for key in rng.sample(keys, 130)
        ],
        "fetch_responses": responses + responses[:20],
    }


def _maybe_edge_case(rng: Random, default, edge_cases: list, probability: float = 0.06):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _random_point(rng: Random) -> tuple[float, float]:
    lat, lon = rng.choice(_CENTRES)
    return lat + rng.randint(-4, 4) / 16, lon + rng.randint(-4, 4) / 16


def _random_day_offset(rng: Random) -> int:
    return _maybe_edge_case(rng, rng.randint(-8, 12), range(-2700, 2000, 29), 0.25)


def _random_detection(rng: Random) -> dict:
    day_offset = _random_day_offset(rng)
    lat, lon = _random_point(rng) if abs(day_offset) < 20 else (0.125, -0.125)
    lat, lon = (
        _maybe_edge_case(rng, value, _INVALID_NUMBERS + _EDGE_CASE_NUMBERS)
        for value in (lat, lon)
    )
    return detection(
        lat,
        lon,
        day_offset,
        _maybe_edge_case(rng, rng.randint(-4, 400) / 4, _INVALID_NUMBERS, 0.3),
        region=rng.choice(REGION_NAMES),
        acq_date=_maybe_edge_case(
            rng, str(day(day_offset)), [*_INVALID_DATES, str(day(day_offset + 5))]
        ),
        acq_time=rng.choice(_TIMES),
        satellite=rng.choice(["K", "k", None]),
        landed_at=moment(day_offset + rng.randint(-4, 60) / 4),
        bright_ti4=_maybe_edge_case(rng, "300.5", _INVALID_NUMBERS, 0.5),
        scan=_maybe_edge_case(rng, "0.5", [*_INVALID_NUMBERS, "-1", "1e9"], 0.3),
        version=rng.choice(_EDGE_CASE_TEXTS),
        confidence=_maybe_edge_case(
            rng, rng.choice("lnh"), [*_EDGE_CASE_TEXTS, " n", "N"], 0.3
        ),
        type=_maybe_edge_case(rng, "0", [*_EDGE_CASE_TEXTS, "0 ", "1", "2"], 0.5),
    )


def _random_daily_arrays(rng: Random) -> dict:
    start_offset = rng.randint(-45, 10)
    length = rng.choice([0, 1, 5, 20, 40])
    days = [
        _maybe_edge_case(rng, start_offset + i, [*_INVALID_DATES, start_offset], 0.03)
        for i in range(length)
    ]
    arrays = {}
    for name in WEATHER_COLUMNS:
        choices = (
            [0.0] * 20 + [0.9, 1.0, 7.3, -1.0]
            if name == "precipitation"
            else [-0.1, 0.0, 5.0, 14.9, 30.0, 101.0]
        )
        values = [_maybe_edge_case(rng, rng.choice(choices), [None]) for _ in days]
        arrays[name] = _maybe_edge_case(
            rng, values, [None, [], values[:3], [*values, 2.0], [None] * length]
        )
    return {"days": days, **arrays}


def _random_archive(rng: Random) -> dict:
    lat, lon = (
        _maybe_edge_case(rng, value, [None, 1e30], 0.03) for value in _random_point(rng)
    )
    row = archive(
        lat,
        lon,
        **_random_daily_arrays(rng),
        region=rng.choice(REGION_NAMES),
        landed_at=moment(rng.randint(-2, 2) * 300),
        utc_offset_seconds=rng.choice([None, 0, 30, -39600, 34200, 43200, -200_000]),
    )
    return _maybe_edge_case(
        rng,
        row,
        [
            {**row, "daily": None},
            {**row, "daily": None, "latitude": None, "error": True},
        ],
    )


def _random_stored_row(rng: Random) -> dict:
    region_name = rng.choice(REGION_NAMES)
    weather = {
        name: _maybe_edge_case(rng, rng.randint(0, 300) / 10, [None])
        for name in WEATHER_COLUMNS
    }
    if region_name == "007":
        weather["precipitation"] = 0.1
    frp = round(rng.lognormvariate(1, 1), 2)
    return stored(
        _maybe_edge_case(
            rng,
            frp,
            [None, 0.0, -0.0, -500.0, 0.2, 0.5, 1e-7, 4.999999999999999, 1000.0],
            0.2,
        ),
        _random_day_offset(rng),
        region=region_name,
        grid_lat=rng.randint(-1, 1) / 4,
        grid_lon=rng.randint(-1, 1) / 4,
        detection_count=rng.choice([1, 1, 1, 2, 3]),
        **weather,
    )


def _key(rng: Random) -> str:
    folder = rng.choice(FOLDER_NAMES)
    start_date = day(rng.choice([0, 1, 5, 10, 15, 20]))
    suffix = _maybe_edge_case(rng, "", ["_2", "_10", "_x"], 0.4)
    standard_keys = [
        f"firms/{folder}/{start_date}{suffix}.csv",
        f"weather/{folder}/{start_date}_to_{day(30)}{suffix}.json",
    ]
    edge_cases = [
        f"firms/{folder}/.hidden.csv",
        f"firms/{folder}/{start_date}.CSV",
        f"firms/{folder}/{start_date}.csv.gz",
        f"firms/{folder}/deeper/{start_date}.csv",
        f"old/firms/{folder}/{start_date}.csv",
        f"weather/{folder}/2013-01-01_to_2025-03-31.json",
        f"weather/{folder}/{start_date}.csv",
        "firms/loose.csv",
        "notes.txt",
    ]
    return _maybe_edge_case(rng, rng.choice(standard_keys), edge_cases, 0.2)


def _random_body(rng: Random, key: str) -> str:
    if key.endswith(".json"):
        text = json.dumps(
            weather_document(*_random_point(rng), **_random_daily_arrays(rng)),
            indent=rng.choice([None, 1]),
        )
        edge_cases = [
            *_EDGE_CASE_JSON,
            text[:-1],
            text + "}",
            text + text,
            f"{text},{text}",
            f"[{text}]",
            f" {text}\n",
        ]
        return _maybe_edge_case(
            rng, text.replace(".0,", ","), edge_cases + _ERROR_BODIES, 0.45
        )
    columns = rng.sample(
        ["latitude", "longitude", "acq_date", "frp", "note"],
        rng.choice([4, 5, 5, 5, 5]),
    )
    columns = _maybe_edge_case(
        rng, columns, [["latitude", "longitude", "acq_date", "frp"]], 0.3
    )
    rows = [_random_detection(rng) for _ in range(rng.choice([0, 1, 30, 30]))]
    lines = [
        ",".join((row.get(name) or "").replace("\n", "") for name in columns)
        for row in rows
    ]
    lines = [
        _maybe_edge_case(rng, line, ["", " ", line[:9], line + ",,", ",".join(columns)])
        for line in lines
    ]
    newline = rng.choice(["\n", "\r\n"])
    text = newline.join([",".join(columns), *lines]) + rng.choice(["", newline])
    return _maybe_edge_case(rng, text, [*_ERROR_BODIES, newline + text], 0.25)
