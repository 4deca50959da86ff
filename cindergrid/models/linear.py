"""A linear baseline for fire radiative power, whose signed coefficients show the direction of each effect."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cindergrid.columns import WEATHER_COLUMNS
from cindergrid.frames import create_small_dataframe
from cindergrid.models.features import LABEL, feature_values, filter_labelled

# Features are numerically collinear if their correlation matrix has an eigenvalue below this threshold.
_RANK_TOLERANCE = 1e-12


def fit_least_squares(joined: DataFrame) -> DataFrame:
    """Return the least-squares intercept, coefficients and R-squared. All are null if the solution isn't unique.

    Means and covariances come from a single aggregation, regardless of row count. Spark ML's regression is
    not used because it would silently pick one of many solutions when features are collinear.
    """
    columns = [*WEATHER_COLUMNS, LABEL]
    summary = (
        filter_labelled(joined)
        .select(*feature_values(), LABEL)
        .agg(
            F.count("*").alias("rows"),
            F.array(*[F.min(name) < F.max(name) for name in columns]).alias("varies"),
            F.array(*[F.avg(name) for name in columns]).alias("means"),
            F.array(
                *[
                    F.covar_pop(a, b)
                    for a, b in combinations_with_replacement(columns, 2)
                ]
            ).alias("covariances"),
        )
        .first()
    )
    terms = ["intercept", *WEATHER_COLUMNS]
    coefficients, r_squared = [None] * len(terms), None
    *features_vary, label_varies = summary.varies
    if all(features_vary):
        covariance = _build_symmetric_matrix(summary.covariances, len(columns))
        slopes = _solve_coefficients(covariance[:-1, :-1], covariance[:-1, -1])
        if slopes is not None:
            coefficients = [
                summary.means[-1] - float(slopes @ summary.means[:-1]),
                *slopes.tolist(),
            ]
            r_squared = (
                float(slopes @ covariance[:-1, -1] / covariance[-1, -1])
                if label_varies
                else None
            )
    return create_small_dataframe(
        joined.sparkSession,
        [
            (term, value, summary.rows, r_squared)
            for term, value in zip(terms, coefficients, strict=True)
        ],
        "term string, coefficient double, training_rows bigint, r_squared double",
    )


def _build_symmetric_matrix(upper_triangle: list[float], size: int) -> np.ndarray:
    matrix = np.zeros((size, size))
    matrix[np.triu_indices(size)] = upper_triangle
    return matrix + np.triu(matrix, 1).T


def _solve_coefficients(
    feature_covariance: np.ndarray, feature_label_covariance: np.ndarray
) -> np.ndarray | None:
    """Solve for the slopes using the correlation matrix, so feature units don't affect the rank check."""
    scale = np.sqrt(np.diag(feature_covariance))
    correlation = feature_covariance / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation).min() < _RANK_TOLERANCE:
        return None
    return np.linalg.solve(correlation, feature_label_covariance / scale) / scale
