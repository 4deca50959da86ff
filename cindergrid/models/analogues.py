"""Exact k-nearest-neighbour search matching recent fire days to earlier ones in the same region by weather.

Each region's history is partitioned into boxes along all five weather features, with finer boxes for more rows. Each
query (a recent day) first searches its own box to get an upper bound on the neighbour distance, then searches the
other boxes within that radius. Oversized boxes are sharded by hash to bound the number of rows per task.
"""

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cindergrid.columns import GRID_CELL_DAY_KEY, WEATHER_COLUMNS
from cindergrid.frames import broadcast_if_small, hint_shuffle_join
from cindergrid.functions.grid import explode_range
from cindergrid.models.features import (
    FIRST_TEST_DAY,
    LABEL,
    split_by_day,
    standardise_features,
)
from cindergrid.workspace import checkpoint

ROWS_PER_BOX = 1_000
QUERIES_PER_TASK = 20_000
_DISTANCE_BATCH_SIZE = 2**18
_ANALOGUE_COLUMNS = ["analogue_lat", "analogue_lon", "analogue_date", "analogue_frp"]
_QUERY_COLUMNS = ["grid_lat", "grid_lon", "date", LABEL]
_TASK_KEY = ["region", "box", "shard", "block"]


def find_analogues(
    joined: DataFrame,
    first_recent_day: dt.date = FIRST_TEST_DAY,
    k: int = 10,
    rows_per_box: int = ROWS_PER_BOX,
) -> DataFrame:
    """Return up to ``k`` nearest historical cell-days for each recent cell-day, numbered by ``rank``.

    Rows missing fire radiative power (FRP) or any weather value are dropped. Duplicate cell-days keep the row with
    the highest FRP. ``distance`` is Euclidean, on features standardised over the history of all regions.
    """
    max_frp_row = F.max(F.struct(LABEL, *WEATHER_COLUMNS)).alias("kept")
    deduplicated = (
        joined.dropna(subset=[LABEL, *WEATHER_COLUMNS])
        .groupBy(GRID_CELL_DAY_KEY)
        .agg(max_frp_row)
    )
    deduplicated = checkpoint(deduplicated.select(*GRID_CELL_DAY_KEY, "kept.*"))
    point = F.array(
        *standardise_features(split_by_day(deduplicated, first_recent_day)[0])
    )
    history, queries = split_by_day(
        deduplicated.select("region", *_QUERY_COLUMNS, point.alias("point")),
        first_recent_day,
    )
    # No query can need more than ``k`` historical rows with identical weather.
    history = checkpoint(
        _top_k_per_group(
            history, k, ["region", "point"], "date", "grid_lat", "grid_lon"
        ).drop("rank")
    )

    boundaries = broadcast_if_small(
        checkpoint(_compute_box_boundaries(history, rows_per_box))
    )
    own_box = F.zip_with("point", "cuts", _bin_index)
    history = history.join(boundaries, "region").withColumn("box", own_box).drop("cuts")
    queries = queries.join(boundaries, "region")
    own_box_neighbours = checkpoint(
        _keep_nearest(
            _search_boxes(queries.withColumn("box", own_box), history, k, rows_per_box),
            k,
        )
    )
    radii = own_box_neighbours.filter(F.col("rank") == k).select(
        *GRID_CELL_DAY_KEY, "distance"
    )
    probes = _explode_candidate_boxes(
        queries.join(hint_shuffle_join(radii), GRID_CELL_DAY_KEY, "left")
    ).filter(F.col("box") != own_box)
    neighbours = _keep_nearest(
        own_box_neighbours.drop("rank").unionByName(
            _search_boxes(probes, history, k, rows_per_box)
        ),
        k,
    )
    return neighbours.select(
        *GRID_CELL_DAY_KEY, "rank", LABEL, *_ANALOGUE_COLUMNS, "distance"
    )


def _top_k_per_group(
    df: DataFrame, k: int, partition_by: list[str], *order_by: str
) -> DataFrame:
    """Keep the top ``k`` rows per group. Spark applies the limit per task before the shuffle, avoiding a full sort."""
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(partition_by).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= k)


def _keep_nearest(candidates: DataFrame, k: int) -> DataFrame:
    return _top_k_per_group(
        candidates,
        k,
        GRID_CELL_DAY_KEY,
        "distance",
        "analogue_date",
        "analogue_lat",
        "analogue_lon",
    )


def _compute_box_boundaries(history: DataFrame, rows_per_box: int) -> DataFrame:
    """Compute the quantiles used as box boundaries for each region and weather feature."""
    probabilities = [percent / 100 for percent in range(100)]
    percentiles = F.array(
        *[
            F.percentile_approx(F.col("point")[axis], probabilities)
            for axis in range(len(WEATHER_COLUMNS))
        ]
    )
    bins_per_axis = F.greatest(
        F.round((F.count("*") / rows_per_box) ** (1 / len(WEATHER_COLUMNS))), F.lit(1)
    ).cast("int")
    region_stats = history.groupBy("region").agg(
        percentiles.alias("percentiles"), bins_per_axis.alias("slots")
    )
    inner_edges_sql = "slice(sequence(0, slots), 2, slots - 1)"
    return region_stats.selectExpr(
        "region",
        f"transform(percentiles, axis -> transform({inner_edges_sql}, cut -> axis[100 * cut DIV slots])) AS cuts",
    )


def _bin_index(value: Column, cuts: Column) -> Column:
    return F.size(F.filter(cuts, lambda cut: cut <= value))


def _explode_candidate_boxes(queries: DataFrame) -> DataFrame:
    """Emit one row per query and ``box`` within ``distance`` on every axis. A null distance matches all boxes."""
    radius = F.coalesce(F.col("distance") * (1 + 1e-9), F.lit(float("inf")))
    probes = queries.withColumn("box", F.array().cast("array<int>"))
    for axis in range(len(WEATHER_COLUMNS)):
        first_bin, last_bin = (
            _bin_index(F.col("point")[axis] + offset, F.col("cuts")[axis])
            for offset in (-radius, radius)
        )
        probes = probes.withColumn("slot", explode_range(first_bin, last_bin))
        probes = probes.withColumn("box", F.concat("box", F.array("slot")))
    return probes


def _search_boxes(
    probes: DataFrame, history: DataFrame, k: int, rows_per_box: int
) -> DataFrame:
    """Return at least the ``k`` nearest historical rows in the box for each (query, box) pair in ``probes``."""
    columns = ["region", "box", *_QUERY_COLUMNS, "point"]
    probes = checkpoint(probes.select(columns))

    def count_splits(
        df: DataFrame, rows_per_split: int, output_column: str
    ) -> DataFrame:
        return df.groupBy("region", "box").agg(
            F.ceil(F.count("*") / rows_per_split).alias(output_column)
        )

    split_counts = count_splits(history, 4 * rows_per_box, "shards").join(
        count_splits(probes, QUERIES_PER_TASK, "blocks"), ["region", "box"]
    )
    split_counts = broadcast_if_small(checkpoint(split_counts))

    def salt_and_replicate(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        salted = df.join(split_counts, ["region", "box"]).withColumn(
            salt_column, F.pmod(F.xxhash64(*_QUERY_COLUMNS), F.col(f"{salt_column}s"))
        )
        return salted.select(
            *columns,
            salt_column,
            explode_range(F.lit(0), F.col(f"{replica_column}s") - 1).alias(
                replica_column
            ),
        )

    combined = salt_and_replicate(probes, "block", "shard").withColumn(
        "is_past", F.lit(False)
    )
    combined = combined.unionByName(
        salt_and_replicate(history, "shard", "block").withColumn("is_past", F.lit(True))
    )
    analogue_columns = [
        F.col(source).alias(target)
        for source, target in zip(_QUERY_COLUMNS, _ANALOGUE_COLUMNS, strict=True)
    ]
    output_template = combined.select(
        "region", *_QUERY_COLUMNS, *analogue_columns, F.lit(0.0).alias("distance")
    )
    return combined.groupBy(_TASK_KEY).applyInArrow(
        lambda table: _search_box(k, table), output_template.schema
    )


def _search_box(k: int, table: pa.Table) -> pa.Table:
    points = (
        table["point"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    is_past = table["is_past"].to_numpy()
    query_idx = np.flatnonzero(~is_past)
    history_idx = np.flatnonzero(is_past)
    k = min(k, len(history_idx))
    neighbour_batches = []
    for batch_idx in np.array_split(
        query_idx, len(query_idx) * len(history_idx) // _DISTANCE_BATCH_SIZE + 1
    ):
        squared_distances = sum(
            (axis[batch_idx, None] - axis[history_idx]) ** 2 for axis in points.T
        )
        neighbour_batches.append(
            history_idx[np.argpartition(squared_distances, k - 1)[:, :k].ravel()]
        )
    repeated_query_idx = np.repeat(query_idx, k)
    neighbour_idx = np.concatenate(neighbour_batches)
    distance = np.linalg.norm(
        points[repeated_query_idx] - points[neighbour_idx], axis=1
    )
    columns = [
        *table.select(["region", *_QUERY_COLUMNS]).take(repeated_query_idx).columns,
        *table.select(_QUERY_COLUMNS).take(neighbour_idx).columns,
        distance,
    ]
    return pa.table(
        columns, names=["region", *_QUERY_COLUMNS, *_ANALOGUE_COLUMNS, "distance"]
    )
