"""Backfill streaming jobs by replaying stored tables through them."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cindergrid.sources.versioned import PartitionLayout
from cindergrid.workspace import new_scratch_path

DEFAULT_NUM_BATCHES = 3
# Each batch spans several years and all regions, so finer partitioning would only create more files.
REPLAY_LAYOUT = PartitionLayout("year", by_region=False)
# Input sorted by arrival time yields few files per batch. Small row groups let many tasks read them in parallel.
ROW_GROUP_BYTES = 2 * 2**20


def split_into_batches(
    df: DataFrame, arrival: str = "landed_at", num_batches: int = DEFAULT_NUM_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into consecutive batches of roughly equal size by a time column, which must be non-null."""
    batch_index = _batch_index(df, arrival, num_batches)
    return [df.filter(batch_index == i) for i in range(num_batches)]


def replay[Result](
    job: Callable[..., Result],
    *tables: DataFrame,
    arrival: str = "landed_at",
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> Result:
    """Run ``job`` once per batch, streaming one more batch of each table on every run.

    Each run restarts from the job's checkpoint, as a scheduled run would. Returns the result of the last run.
    """
    spark = tables[0].sparkSession
    sources = {new_scratch_path(spark, "inbox"): df for df in tables}
    for path, df in sources.items():
        batched = df.withColumn("delivery", _batch_index(df, arrival, num_batches))
        batched.write.partitionBy("delivery").option(
            "parquet.block.size", ROW_GROUP_BYTES
        ).parquet(path)
    for count in range(1, num_batches + 1):
        partition_glob = "delivery={" + ",".join(map(str, range(count))) + "}"
        streams = [
            spark.readStream.schema(df.schema).parquet(f"{path}/{partition_glob}")
            for path, df in sources.items()
        ]
        result = job(*streams)
    return result


def _batch_index(df: DataFrame, arrival: str, num_batches: int) -> Column:
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    bounds = (
        df.agg(
            F.percentile_approx(arrival, quantiles, 100).cast("array<string>")
        ).first()[0]
        or []
    )
    exceeds_bounds = [
        F.col(arrival) > F.lit(bound).cast(df.schema[arrival].dataType)
        for bound in bounds[:-1]
    ]
    return sum((condition.cast("int") for condition in exceeds_bounds), F.lit(0))
