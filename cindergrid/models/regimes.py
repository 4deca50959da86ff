"""Cluster weather into regimes using k-means on standardised weather features."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cindergrid.columns import WEATHER_COLUMNS
from cindergrid.models.features import SEED, standardise_features, training_set
from cindergrid.parallel import side_by_side
from cindergrid.workspace import checkpoint

Centroids = list[list[float]]

# Outliers dominate the first k-means|| steps, so Spark's default of two would leave few seeds for the remaining data.
_INIT_STEPS = 5


def assign_regimes(
    joined: DataFrame, num_regimes: int = 6, num_runs: int = 3, seed: int = SEED
) -> DataFrame:
    """Assign a ``regime`` cluster ID to each row, dropping rows with any missing weather value.

    K-means converges to a local optimum, so the best of ``num_runs`` runs is kept. No cluster is left empty
    unless there are fewer distinct points than regimes.
    """
    complete_rows = joined.dropna(subset=WEATHER_COLUMNS)
    scaled_features = standardise_features(complete_rows)
    points = complete_rows.withColumn("features", F.array(*scaled_features))
    centroids = _reseed_empty_clusters(
        points,
        _fit_k_means(
            complete_rows.select(scaled_features), num_regimes, num_runs, seed
        ),
        num_regimes,
    )
    return points.withColumn("regime", _nearest_centroid(centroids).regime).drop(
        "features"
    )


def profile_regimes(assignments: DataFrame) -> DataFrame:
    """Compute the row count, mean weather values and mean fire radiative power for each regime."""
    means = [
        F.avg(name).alias(f"mean_{name}") for name in [*WEATHER_COLUMNS, "total_frp"]
    ]
    return assignments.groupBy("regime").agg(F.count("*").alias("row_count"), *means)


def _fit_k_means(
    points: DataFrame, num_regimes: int, num_runs: int, seed: int
) -> Centroids:
    """Fit k-means on distinct points weighted by frequency. If there are too few, each becomes a centroid."""
    distinct_points = checkpoint(
        points.groupBy(WEATHER_COLUMNS).agg(F.count("*").alias("weight"))
    )
    point_count = distinct_points.count()
    if point_count <= num_regimes:
        return [
            list(point) for point in sorted(distinct_points.drop("weight").collect())
        ] or [[0.0] * len(WEATHER_COLUMNS)]
    with training_set(distinct_points, point_count) as prepared:

        def fit_once(run_index: int) -> tuple[float, Centroids]:
            model = KMeans(
                k=num_regimes,
                seed=seed + run_index,
                initSteps=_INIT_STEPS,
                weightCol="weight",
            ).fit(prepared)
            return model.summary.trainingCost, [
                centroid.tolist() for centroid in model.clusterCenters()
            ]

        return min(side_by_side(points.sparkSession, fit_once, range(num_runs)))[1]


def _nearest_centroid(centroids: Centroids) -> Column:
    """Return a struct with the squared ``distance`` from ``features`` to the nearest centroid and its ``regime``."""

    def build_distance_struct(regime: int, centroid: list[float]) -> str:
        distance_sql = " + ".join(
            f"pow(features[{index}] - {value!r}D, 2)"
            for index, value in enumerate(centroid)
        )
        return f"struct({distance_sql} AS distance, {regime} AS regime)"

    return F.expr(
        f"array_min(array({', '.join(build_distance_struct(*pair) for pair in enumerate(centroids))}))"
    )


def _reseed_empty_clusters(
    points: DataFrame, centroids: Centroids, num_regimes: int
) -> Centroids:
    """Replace the centroids of empty clusters with the points farthest from their nearest centroid."""
    while True:
        clusters = (
            points.select("features", _nearest_centroid(centroids).alias("nearest"))
            .groupBy("nearest.regime")
            .agg(
                F.max(F.struct("nearest.distance", "features")).alias("farthest"),
                (F.min("features") != F.max("features")).alias("is_mixed"),
            )
            .collect()
        )
        seed_candidates = [
            cluster.farthest
            for cluster in clusters
            if cluster.is_mixed and cluster.farthest.distance > 0
        ]
        centroids = [
            centroids[regime]
            for regime in sorted(cluster.regime for cluster in clusters)
        ] or centroids
        if len(centroids) == num_regimes or not seed_candidates:
            return centroids
        centroids.append(max(seed_candidates).features)
