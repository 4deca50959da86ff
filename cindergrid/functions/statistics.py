"""Aggregates and sampling functions that Spark lacks, or whose built-in versions can fail."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp(value: Column, low: float | Column, high: float | Column) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def pearson(x: Column, y: Column) -> Column:
    """Compute Pearson's r over rows where both values are non-null; null if either is constant over those rows.

    The built-in ``corr`` raises on a constant column in ANSI mode. Constant columns are detected by min and max,
    because merging partial variances can leave rounding error instead of an exact zero.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    has_variance = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(has_variance, clamp(r, -1.0, 1.0))


def hashed_uniform(*values: Column) -> Column:
    """Hash the values to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / 2.0**53


def unit_poisson_quantile(uniform: Column) -> Column:
    """Sample a Poisson distribution with mean 1 by inverting its CDF at a uniform value in [0, 1)."""
    cdf = math.exp(-1)
    quantile = F.when(uniform < cdf, 0)
    # Beyond 17, the CDF is indistinguishable from 1 in double precision.
    for count in range(1, 18):
        cdf += math.exp(-1) / math.factorial(count)
        quantile = quantile.when(uniform < cdf, count)
    return quantile.otherwise(18)
