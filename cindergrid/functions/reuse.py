"""Helpers for reusing large expressions. Each construction step is a JVM call, and together they can take a second."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def built_once[Built](build: Callable[..., Built]) -> Callable[..., Built]:
    """Cache the expressions returned by ``build``, keyed by SparkContext and column names."""

    @lru_cache
    def build_cached(spark_context: SparkContext, *column_names: str) -> Built:
        return build(*column_names)

    @wraps(build)
    def wrapper(*column_names: str) -> Built:
        return build_cached(SparkContext.getOrCreate(), *column_names)

    return wrapper


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once no matter how often ``body`` or its lambdas use it."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
