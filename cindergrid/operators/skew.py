"""Joins and shuffles that keep partitions balanced under arbitrary key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cindergrid.frames import is_broadcastable, hint_shuffle_join
from cindergrid.functions.grid import explode_range
from cindergrid.session import PARTITIONS_SETTING
from cindergrid.workspace import checkpoint

ROWS_PER_SALT = 100_000
# Any group outside the largest 10,000 holds less than a ten-thousandth of the rows, and is joined unsalted.
MAX_SALTED_GROUPS = 10_000
# A bucket is hot above twice the mean, so any other key holds at most a quarter of an average partition's rows.
BUCKETS_PER_PARTITION = 8
# A single task handles this many rows easily, regardless of their share of the total.
HARMLESS_ROWS = 10_000


def build_hot_key_condition(
    df: DataFrame, keys: Sequence[Column | str], min_threshold: int = HARMLESS_ROWS
) -> Column:
    """Build a non-null predicate on ``keys`` that matches the hot keys of ``df``, which would overload a shuffle task.

    Scans ``df`` once and counts rows per hash bucket, so the collected result doesn't grow with key cardinality.
    The predicate also matches keys that share a bucket with a hot key.
    """
    num_buckets = BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get(PARTITIONS_SETTING)
    )
    bucket = F.pmod(F.xxhash64(*keys), num_buckets)
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    threshold = max(min_threshold, 2 * sum(bucket_sizes.values()) / num_buckets)
    return bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold]
    )


def join_groups(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Inner join ``df`` with ``groups``, which has one row per key and that key's row count in column ``size``.

    Counts the groups first. If there are few enough, they are broadcast to avoid shuffling ``df``.
    """
    groups = checkpoint(groups)
    if is_broadcastable(groups):
        return df.join(F.broadcast(groups), list(keys))
    return salted_join(df, groups, groups.select(*keys, F.col(size).alias("count")))


def salted_join(
    df: DataFrame, lookup: DataFrame, counts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``df`` with a ``lookup`` of any size, salting each hot key in proportion to its row count.

    ``counts`` holds the join key columns and the row ``count`` for each key.
    """
    keys = counts.drop("count").columns
    num_salts = F.col("salts")
    hot_keys = (
        counts.select(*keys, F.ceil(F.col("count") / ROWS_PER_SALT).alias("salts"))
        .filter(num_salts > 1)
        .orderBy(num_salts.desc(), *keys)
        .limit(MAX_SALTED_GROUPS)
    )

    def with_salt(unsalted: DataFrame, salt: Column) -> DataFrame:
        with_num_salts = unsalted.join(F.broadcast(hot_keys), keys, "left").fillna(
            1, ["salts"]
        )
        return with_num_salts.withColumn("salt", salt).drop("salts")

    # Unlike a random salt, the partition id is stable across task retries.
    salted = with_salt(df, F.spark_partition_id() % num_salts)
    replicated_lookup = with_salt(lookup, explode_range(F.lit(0), num_salts - 1))
    return salted.join(hint_shuffle_join(replicated_lookup), [*keys, "salt"], how).drop(
        "salt"
    )


def anti_join_groups(
    groups: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the aggregated ``groups`` whose keys aren't in ``other``.

    Avoids a native anti join, which Spark may push below the aggregation, shuffling a hot key's rows unaggregated.
    """
    flagged_keys = hint_shuffle_join(
        other.select(*keys, F.lit(True).alias("is_matched"))
    )
    return (
        groups.join(flagged_keys, list(keys), "left")
        .filter(F.col("is_matched").isNull())
        .drop("is_matched")
    )
