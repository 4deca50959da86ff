"""SparkSession setup tuned for these jobs. The settings do not affect query results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution (AQE) sizes shuffle partitions and output files, and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression slows down the building of wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# AQE coalesces small partitions but doesn't split aggregation partitions, so start with a high count on a cluster.
CLUSTER_PARTITIONS = 8000
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
LISTING_JOB_SETTING = "spark.sql.sources.parallelPartitionDiscovery.threshold"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("cindergrid").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    sc = spark.sparkContext
    parallelism_defaults = {PARTITIONS_SETTING: CLUSTER_PARTITIONS}
    if sc.master.startswith("local"):
        # In local mode, listing a few hundred directories on the driver is faster than launching a listing job.
        parallelism_defaults = {
            PARTITIONS_SETTING: sc.defaultParallelism,
            LISTING_JOB_SETTING: 512,
        }
    for key, value in parallelism_defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
