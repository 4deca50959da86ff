"""Time series operators on each cell's weather.

All operators take the output of ``get_latest_weather``, which has one row per cell and day. A window partitioned by
cell is therefore bounded by the dataset's date range, however many documents or detections the cell has.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cindergrid.columns import CELL_KEY, CELL_DAY_KEY, WEATHER_COLUMNS
from cindergrid.frames import hint_shuffle_join
from cindergrid.functions.grid import with_grid_coordinates, floor_to_multiple
from cindergrid.operators.joins import mark_burned

RAIN_THRESHOLD_MM = 1.0


def _cell_window_by_day() -> WindowSpec:
    return Window.partitionBy(CELL_KEY).orderBy("day_number")


def _with_day_number(df: DataFrame) -> DataFrame:
    return df.withColumn("day_number", F.unix_date("date"))


def find_gaps(weather: DataFrame) -> DataFrame:
    """Find the date ranges with no weather values between a cell's covered days.

    If passed ``weather_rows`` without deduplication, a day counts as covered if any of its rows has a value.
    """
    covered = (
        weather.filter(F.coalesce(*WEATHER_COLUMNS).isNotNull())
        .select(CELL_DAY_KEY)
        .distinct()
    )
    gaps = _with_day_number(covered).select(
        *CELL_KEY,
        (F.lag("date").over(_cell_window_by_day()) + 1).alias("gap_start"),
        (F.col("date") - 1).alias("gap_end"),
    )
    return with_grid_coordinates(
        gaps.withColumn("days", F.datediff("gap_end", "gap_start") + 1).filter(
            "days > 0"
        )
    )


def fill_holes(weather: DataFrame, max_span_days: int = 7) -> DataFrame:
    """Impute each null: interpolate if the surrounding values are at most ``max_span_days`` apart, else use 0."""

    def build_imputation_struct(name: str) -> Column:
        observation_sql = (
            f"CASE WHEN {name} IS NOT NULL THEN struct(day_number, {name} AS value) END"
        )
        return F.struct(
            F.lit(name).alias("variable"),
            F.col(name).isNull().alias("is_hole"),
            F.expr(f"lag({observation_sql}) IGNORE NULLS")
            .over(_cell_window_by_day())
            .alias("before"),
            F.expr(f"lead({observation_sql}) IGNORE NULLS")
            .over(_cell_window_by_day())
            .alias("after"),
        )

    missing_values = (
        _with_day_number(weather)
        .select(
            *CELL_DAY_KEY,
            "day_number",
            F.array(*[build_imputation_struct(name) for name in WEATHER_COLUMNS]).alias(
                "variables"
            ),
        )
        .select(*CELL_DAY_KEY, "day_number", F.inline("variables"))
        .filter("is_hole")
    )
    before, after = F.col("before"), F.col("after")
    span = after.day_number - before.day_number
    can_interpolate = span <= max_span_days
    interpolated = (
        before.value
        + (after.value - before.value)
        * (F.col("day_number") - before.day_number)
        / span
    )
    imputed = missing_values.select(
        *CELL_DAY_KEY,
        "variable",
        F.when(can_interpolate, F.round(interpolated, 6))
        .otherwise(0.0)
        .alias("filled_value"),
        F.when(can_interpolate, "interpolated").otherwise("zero").alias("method"),
    )
    return with_grid_coordinates(imputed)


def compute_antecedent_weather(fires: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute trailing rainfall, trailing maximum temperature and days since rain for each fire cell-day."""
    days = hint_shuffle_join(weather).join(
        fires.select(*CELL_DAY_KEY, F.lit(True).alias("burned")), CELL_DAY_KEY, "full"
    )
    prior_7d = _cell_window_by_day().rangeBetween(-7, -1)
    prior_30d = _cell_window_by_day().rangeBetween(-30, -1)
    all_prior = _cell_window_by_day().rowsBetween(Window.unboundedPreceding, -1)
    rainy_day = F.when(F.col("precipitation") >= RAIN_THRESHOLD_MM, F.col("day_number"))
    features = _with_day_number(days).select(
        *CELL_DAY_KEY,
        "burned",
        F.sum("precipitation").over(prior_7d).alias("rain_7d"),
        F.sum("precipitation").over(prior_30d).alias("rain_30d"),
        F.count("precipitation").over(prior_30d).cast("int").alias("known_days_30d"),
        F.max("temp_max").over(prior_7d).alias("temp_max_7d"),
        (F.col("day_number") - F.max(rainy_day).over(all_prior)).alias(
            "days_since_rain"
        ),
    )
    rounded = {name: F.round(name, 6) for name in ["rain_7d", "rain_30d"]}
    return with_grid_coordinates(
        features.filter("burned").drop("burned").withColumns(rounded)
    )


def find_dry_spells(
    fires: DataFrame, weather: DataFrame, min_days: int = 10
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive dry days in each cell, with the detection count of each run."""
    dry_days = mark_burned(
        weather.filter(F.col("precipitation") < RAIN_THRESHOLD_MM), fires
    )
    # Gaps and islands: day number minus row number is constant across consecutive days.
    spell_id = F.col("day_number") - F.row_number().over(_cell_window_by_day())
    spells = (
        _with_day_number(dry_days)
        .withColumn("spell", spell_id)
        .groupBy(*CELL_KEY, "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").cast("int").alias("days"),
            F.max("temp_max").alias("peak_temp_max"),
            F.sum("detection_count").alias("detection_count"),
        )
    )
    return with_grid_coordinates(spells.filter(F.col("days") >= min_days).drop("spell"))


def compute_temperature_anomalies(fires: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare each fire cell-day's maximum temperature with all days of the same cell and calendar month."""
    temp_window = Window.partitionBy(*CELL_KEY, "month").orderBy("temp_max")
    baseline_window = temp_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_baseline = (
        mark_burned(weather.filter(F.col("temp_max").isNotNull()), fires)
        .withColumn("month", F.month("date"))
        .withColumns(
            {
                "baseline_days": F.count("*").over(baseline_window),
                "usual": F.avg("temp_max").over(baseline_window),
                "cooler_days": F.rank().over(temp_window) - 1,
            }
        )
    )
    anomalies = with_baseline.filter("burned").select(
        *CELL_DAY_KEY,
        "temp_max",
        "baseline_days",
        F.round(F.col("temp_max") - F.col("usual"), 9).alias("anomaly"),
        (F.col("cooler_days") / F.col("baseline_days")).alias("share_cooler"),
    )
    return with_grid_coordinates(anomalies)


def compute_fire_rates(
    fires: DataFrame,
    weather: DataFrame,
    temp_step: float = 5,
    humidity_step: float = 10,
) -> DataFrame:
    """Compute the fraction of weather cell-days with a fire, by region, temperature band and humidity band."""
    return (
        mark_burned(weather, fires)
        .groupBy(
            "region",
            floor_to_multiple(F.col("temp_max"), temp_step).alias("temp_band"),
            floor_to_multiple(F.col("humidity"), humidity_step).alias("humidity_band"),
        )
        .agg(
            F.count("*").alias("weather_days"), F.count_if("burned").alias("fire_days")
        )
        .withColumn("fire_rate", F.col("fire_days") / F.col("weather_days"))
    )


def compare_with_non_fire_days(fires: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute the mean difference between fire days and matched non-fire days, per region and weather variable.

    This is a case-crossover design. Days are compared only within a stratum of the same cell, month and
    weekday, to control for confounding by climate, seasonality and day of week.
    """
    burned = F.col("burned")
    differences = [
        (
            F.avg(F.when(burned, F.col(name))) - F.avg(F.when(~burned, F.col(name)))
        ).alias(name)
        for name in WEATHER_COLUMNS
    ]
    return (
        mark_burned(weather, fires)
        .groupBy(*CELL_KEY, F.trunc("date", "month"), F.weekday("date"))
        .agg(*differences)
        .unpivot("region", WEATHER_COLUMNS, "variable", "difference")
        .dropna(subset="difference")
        .groupBy("region", "variable")
        .agg(
            F.count("*").alias("strata"),
            F.avg("difference").alias("mean_difference"),
            (F.stddev("difference") / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )
