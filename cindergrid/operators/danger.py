"""Daily fire danger from the Canadian Fire Weather Index (FWI) system, which tracks fuel moisture over time.

The equations and coefficients follow Van Wagner (1987), Development and Structure of the Canadian
Forest Fire Weather Index System. They were fitted to noon readings. Daily maximum temperature, maximum wind and
mean humidity are used as proxies here, so ratings are comparable across days and locations but aren't official.
"""

from collections.abc import Iterator
from functools import partial
from math import exp, log, sqrt

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cindergrid.columns import CELL_KEY, CELL_DAY_KEY, columns_ddl
from cindergrid.frames import hint_shuffle_join
from cindergrid.functions.grid import cell_centre_degrees

# The three moisture codes, from the fastest drying fuel to the slowest, with their standard starting values.
START_CODES = {"fine_fuel_code": 85.0, "duff_code": 6.0, "drought_code": 15.0}
# The valid range of each reading, and its default value from the FWI standard day.
READING_RANGES = {
    "temp_max": (-90, 70),
    "humidity": (0, 100),
    "wind_max": (0, 500),
    "precipitation": (0, 2000),
}
STANDARD_DAY = {
    "temp_max": 21.1,
    "humidity": 45.0,
    "wind_max": 13.0,
    "precipitation": 0.0,
}
# Effective daylight hours and the drought code's seasonal term, January to December in the northern hemisphere.
DAYLIGHT_HOURS = [6.5, 7.5, 9.0, 12.8, 13.9, 13.9, 12.4, 10.9, 9.4, 8.0, 7.0, 6.0]
SEASON_TERMS = [-1.6, -1.6, -1.6, 0.9, 3.8, 5.8, 6.4, 5.0, 2.4, 0.4, -1.6, -1.6]
# Day length barely varies within this many degrees of the equator, so the annual mean of each list is used.
TROPICS_DEGREES = 15
# The conventional danger classes and their minimum index values.
DANGER_CLASSES = {
    "low": 0.0,
    "moderate": 11.2,
    "high": 21.3,
    "very_high": 38.0,
    "extreme": 50.0,
}
# Workers process one Arrow batch at a time. Batches with more rows than this are sliced into chunks.
DAYS_PER_CHUNK = 250_000

_READINGS = [*READING_RANGES, "daylight", "season"]
_PASSED_ON = ["date", "wind_max", "filled_readings", "restarted"]


def compute_danger_ratings(weather: DataFrame, max_gap_days: int = 7) -> DataFrame:
    """Compute the moisture codes, indices and ``danger_class`` for each cell-day from ``get_latest_weather``.

    Valid readings are always used. Others are imputed and listed in ``filled_readings``: rain defaults to zero, and
    the rest are forward-filled per cell for up to ``max_gap_days``, falling back to the standard day. After a
    longer gap in a cell's weather, the codes reset to their starting values and the day is flagged ``restarted``.

    Each code depends on the previous day's, a recurrence that window functions can't express. Rows are therefore
    streamed through Python in cell and date order, keeping only the last day's three codes as state between batches.
    """
    # The imputation windows have already partitioned the data by cell.
    daily_readings = (
        _impute_readings(weather, max_gap_days)
        .sortWithinPartitions(*CELL_KEY, "day_number")
        .withColumns(
            {
                "daylight": _seasonal_factor(DAYLIGHT_HOURS),
                "season": _seasonal_factor(SEASON_TERMS),
            }
        )
        .drop("day_number")
    )
    schema = (
        "region string, cell_y bigint, cell_x bigint, date date, wind_max double, filled_readings string, "
        f"restarted boolean, {columns_ddl(START_CODES, 'double')}"
    )
    index = F.col("danger_index")
    classes = [
        F.when(index >= threshold, name)
        for name, threshold in reversed(DANGER_CLASSES.items())
    ]
    return (
        daily_readings.mapInArrow(partial(_with_moisture_codes, DAYS_PER_CHUNK), schema)
        .withColumns(
            {"spread_index": _spread_index(), "buildup_index": _buildup_index()}
        )
        .withColumn("danger_index", _danger_index())
        .select(
            *[*CELL_DAY_KEY, *START_CODES, "spread_index", "buildup_index", index],
            *[
                F.coalesce(*classes).alias("danger_class"),
                "filled_readings",
                "restarted",
            ],
        )
    )


def fires_by_danger_class(fires: DataFrame, ratings: DataFrame) -> DataFrame:
    """Compute the share of rated cell-days with fire, and their mean total FRP, by region and danger class."""
    return (
        hint_shuffle_join(ratings)
        .join(fires, CELL_DAY_KEY, "left")
        .groupBy("region", "danger_class")
        .agg(
            F.count("*").alias("rated_days"),
            F.count("detection_count").alias("fire_days"),
            F.avg("total_frp").alias("mean_total_frp"),
        )
        .withColumn("fire_rate", F.col("fire_days") / F.col("rated_days"))
    )


def _impute_readings(weather: DataFrame, max_gap_days: int) -> DataFrame:
    cell_window = Window.partitionBy(CELL_KEY).orderBy("day_number")
    lookback = cell_window.rangeBetween(-max_gap_days, 0)
    validated = {
        name: F.when(F.col(name).between(*bounds), F.col(name))
        for name, bounds in READING_RANGES.items()
    }
    filled = {
        name: F.last(name, ignorenulls=True).over(lookback)
        for name in ["temp_max", "humidity", "wind_max"]
    }
    missing_names = F.concat_ws(
        ",", *[F.when(F.isnull(name), name) for name in READING_RANGES]
    )
    gap_days = F.col("day_number") - F.lag("day_number").over(cell_window)
    return weather.withColumns({**validated, "day_number": F.unix_date("date")}).select(
        *CELL_DAY_KEY,
        "day_number",
        *[
            F.coalesce(filled.get(name, name), F.lit(default)).alias(name)
            for name, default in STANDARD_DAY.items()
        ],
        F.nullif(missing_names, F.lit("")).alias("filled_readings"),
        F.coalesce(gap_days > max_gap_days, F.lit(True)).alias("restarted"),
    )


def _seasonal_factor(northern_factors: list[float]) -> Column:
    latitude = cell_centre_degrees(F.col("cell_y"))
    month = (F.month("date") - 1 + F.when(latitude < 0, 6).otherwise(0)) % 12
    yearly_mean = sum(northern_factors) / 12
    return F.when(F.abs(latitude) < TROPICS_DEGREES, yearly_mean).otherwise(
        F.get(F.lit(northern_factors), month)
    )


def _spread_index() -> Column:
    moisture = _fine_fuel_moisture(F.col("fine_fuel_code"))
    moisture_factor = 91.9 * F.exp(-0.1386 * moisture) * (1 + moisture**5.31 / 4.93e7)
    return 0.208 * F.exp(0.05039 * F.col("wind_max")) * moisture_factor


def _buildup_index() -> Column:
    duff = F.col("duff_code")
    drought = F.col("drought_code")
    weight = F.try_divide(0.8 * drought, duff + 0.4 * drought)
    buildup = F.when(weight >= 1, duff * weight).otherwise(
        duff - (1 - weight) * (0.92 + (0.0114 * duff) ** 1.7)
    )
    return F.greatest(buildup, F.lit(0.0))


def _danger_index() -> Column:
    buildup = F.col("buildup_index")
    fuel = F.when(buildup <= 80, 0.626 * buildup**0.809 + 2).otherwise(
        1000 / (25 + 108.64 * F.exp(-0.023 * buildup))
    )
    intensity = 0.1 * F.col("spread_index") * fuel
    return F.when(
        intensity > 1, F.exp(2.72 * (0.434 * F.ln(intensity)) ** 0.647)
    ).otherwise(intensity)


def _slice_batches(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, size)
        for batch in batches
        for offset in range(0, batch.num_rows, size)
    )


def _with_moisture_codes(
    chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute the moisture codes, carrying state across rows and chunks and resetting it on ``restarted`` rows."""
    initial_state = state = tuple(START_CODES.values())
    for batch in _slice_batches(chunk, batches):
        columns = [
            batch[name].to_numpy(zero_copy_only=False).tolist()
            for name in ["restarted", *_READINGS]
        ]
        codes = []
        for restarted, temperature, humidity, wind, rain, daylight, season in zip(
            *columns, strict=True
        ):
            fine_fuel, duff, drought = initial_state if restarted else state
            state = (
                _next_fine_fuel_code(fine_fuel, temperature, humidity, wind, rain),
                _next_duff_code(duff, temperature, humidity, rain, daylight),
                _next_drought_code(drought, temperature, rain, season),
            )
            codes.append(state)
        passthrough = batch.select([*CELL_KEY, *_PASSED_ON])
        code_arrays = [
            pa.array(code, pa.float64()) for code in zip(*codes, strict=True)
        ]
        yield pa.record_batch(
            [*passthrough.columns, *code_arrays],
            [*passthrough.column_names, *START_CODES],
        )


def _fine_fuel_moisture(code):
    return 147.2 * (101 - code) / (59.5 + code)


def _next_fine_fuel_code(code, temperature, humidity, wind, rain):
    """Update the Fine Fuel Moisture Code: add rain net of canopy interception, then move towards equilibrium."""
    moisture = _fine_fuel_moisture(code)
    net_rain = rain - 0.5
    if net_rain > 0:
        absorbed = (
            42.5 * net_rain * exp(-100 / (251 - moisture)) * (1 - exp(-6.93 / net_rain))
        )
        moisture = min(
            moisture + absorbed + 0.0015 * max(moisture - 150, 0) ** 2 * sqrt(net_rain),
            250,
        )

    temp_term = 0.18 * (21.1 - temperature) * (1 - exp(-0.115 * humidity))
    rh_term = exp((humidity - 100) / 10)
    wetting_emc = 0.618 * humidity**0.753 + 10 * rh_term
    drying_emc = 0.942 * humidity**0.679 + 11 * rh_term
    equilibrium = min(max(moisture, wetting_emc + temp_term), drying_emc + temp_term)
    humidity_factor = (humidity if moisture > equilibrium else 100 - humidity) / 100
    rate = 0.424 * (1 - humidity_factor**1.7) + 0.0694 * sqrt(wind) * (
        1 - humidity_factor**8
    )
    moisture = equilibrium + (moisture - equilibrium) * 10 ** (
        -rate * 0.581 * exp(0.0365 * temperature)
    )
    return min(max(59.5 * (250 - moisture) / (147.2 + moisture), 0), 101)


def _next_duff_code(code, temperature, humidity, rain, daylight):
    """Update the Duff Moisture Code: wetting from rain over 1.5 mm, drying from temperature, humidity and daylight."""
    if rain > 1.5:
        net_rain = 0.92 * rain - 1.27
        log_code = log(max(code, 1))
        slope = (
            100 / (0.5 + 0.3 * code)
            if code <= 33
            else 14 - 1.3 * log_code if code <= 65 else 6.2 * log_code - 17.2
        )
        moisture = exp(5.6348 - code / 43.43) + 1000 * net_rain / (
            48.77 + slope * net_rain
        )
        code = max(244.72 - 43.43 * log(moisture), 0)
    return code + 1.894e-4 * max(temperature + 1.1, 0) * (100 - humidity) * daylight


def _next_drought_code(code, temperature, rain, season):
    """Update the Drought Code: wetting from rain over 2.8 mm, drying from temperature and the seasonal term."""
    if rain > 2.8:
        moisture = 800 * exp(-code / 400) + 3.937 * (0.83 * rain - 1.27)
        code = max(400 * log(800 / moisture), 0)
    return code + 0.5 * max(0.36 * max(temperature + 2.8, 0) + season, 0)
