"""Joins of a detection stream with static or streaming weather data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cindergrid.columns import (
    CELL_DAY_KEY,
    FIRE_MEASURES,
    GRID_CELL_DAY_KEY,
    JOINED_SCHEMA,
    TOTALS_SCHEMA,
    WEATHER_COLUMNS,
    columns_ddl,
)
from cindergrid.functions.grid import with_grid_coordinates
from cindergrid.operators.detections import summed_measures, filter_valid_detections
from cindergrid.operators.skew import build_hot_key_condition, salted_join
from cindergrid.operators.weather import (
    weather_ranking_struct,
    weather_rows,
    get_latest_weather,
)
from cindergrid.sources.versioned import PLACEMENT, PartitionLayout, VersionedTable
from cindergrid.streaming.runner import for_each_batch
from cindergrid.workspace import checkpoint

_WEATHER_VALUES_DDL = columns_ddl(WEATHER_COLUMNS, "double")
WEATHER_SCHEMA = f"region string, grid_lat double, grid_lon double, date date, archive_id bigint, {_WEATHER_VALUES_DDL}"
ENRICHED_SCHEMA = f"detection_id bigint, {WEATHER_SCHEMA}"
JOIN_STATE_SCHEMA = f"{TOTALS_SCHEMA}, weather struct<landed_at timestamp_ntz, archive_id bigint, position int, {_WEATHER_VALUES_DDL}>"


def materialize_weather(
    archives: DataFrame, path: str, layout: PartitionLayout = PartitionLayout()
) -> VersionedTable:
    """Write the latest weather to a table partitioned by period, to avoid unnesting the archives in every batch."""
    table = VersionedTable(
        archives.sparkSession, path, WEATHER_SCHEMA, layout.partition("date")
    )
    table.replace(with_grid_coordinates(get_latest_weather(archives)))
    return table


def enrich_detections(
    detections: DataFrame,
    weather: VersionedTable,
    path: str,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Left-join valid detections to the stored weather by cell-day, append the result and return the table."""
    enriched = VersionedTable(
        detections.sparkSession, path, ENRICHED_SCHEMA, layout.partition("date")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        key_counts = checkpoint(batch_df.groupBy(GRID_CELL_DAY_KEY).count())
        batch_weather = weather.read(weather.labels_of(key_counts))
        enriched.append(
            salted_join(batch_df, batch_weather, key_counts, "left"), batch_id
        )

    for_each_batch(
        with_grid_coordinates(
            filter_valid_detections(detections).select("detection_id", *CELL_DAY_KEY)
        ),
        path,
        process_batch,
    )
    enriched.compact()
    return enriched.read()


def join_two_feeds(
    detections: DataFrame,
    archives: DataFrame,
    path: str,
    layout: PartitionLayout = PartitionLayout(),
) -> DataFrame:
    """Incrementally join the two streams, regardless of arrival order, and return the joined table.

    The ``sides`` state table retains each cell-day's totals and latest weather indefinitely, matched or not.
    A native stream-stream join could neither do that nor update a row it has already emitted.
    """
    spark = detections.sparkSession
    partition = layout.partition("date")
    state_table = VersionedTable(spark, f"{path}/sides", JOIN_STATE_SCHEMA, partition)
    joined_table = VersionedTable(spark, f"{path}/joined", JOINED_SCHEMA, partition)

    def merge_state(df: DataFrame) -> DataFrame:
        is_hot_key = build_hot_key_condition(df, GRID_CELL_DAY_KEY)
        preaggregated = (
            df.filter(is_hot_key)
            .groupBy(GRID_CELL_DAY_KEY)
            .agg(*summed_measures(), F.max("weather").alias("weather"))
        )
        repartitioned = state_table.laid_out(
            df.filter(~is_hot_key).unionByName(preaggregated), GRID_CELL_DAY_KEY
        )
        # A window sorts each task's rows once, whereas a groupBy on floating-point keys would sort them twice.
        rank_window = Window.partitionBy(*PLACEMENT, *GRID_CELL_DAY_KEY).orderBy(
            F.desc("weather")
        )
        totals_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        totals = {name: F.sum(name).over(totals_window) for name in FIRE_MEASURES}
        return repartitioned.withColumns(
            {**totals, "rank": F.row_number().over(rank_window)}
        ).filter("rank = 1")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A cell-day has many detections but few weather rows, so only detections justify a pre-aggregation shuffle.
        fires = (
            batch_df.filter(F.isnull("weather"))
            .groupBy(CELL_DAY_KEY)
            .agg(*summed_measures())
        )
        changes = with_grid_coordinates(
            fires.unionByName(
                batch_df.filter(F.isnotnull("weather")), allowMissingColumns=True
            )
        )
        affected_labels = state_table.merge(changes, merge_state, batch_id)
        matched = state_table.read(affected_labels).dropna(
            subset=["detection_count", "weather"]
        )
        joined_table.replace(
            matched.select("*", "weather.*"), affected_labels, batch_id
        )

    detection_measures = filter_valid_detections(detections).select(
        *CELL_DAY_KEY,
        F.lit(1).alias("detection_count"),
        F.col("frp").alias("total_frp"),
    )
    weather = weather_rows(archives).select(
        *CELL_DAY_KEY, weather_ranking_struct().alias("weather")
    )
    for_each_batch(
        detection_measures.unionByName(weather, allowMissingColumns=True),
        path,
        process_batch,
    )
    return joined_table.read()
