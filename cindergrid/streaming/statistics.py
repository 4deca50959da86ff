"""Streaming aggregation of joined rows into regional means and correlations."""

from pyspark.sql import DataFrame

from cindergrid.operators.correlations import power_statistics
from cindergrid.sources.versioned import VersionedTable
from cindergrid.streaming.runner import run_available_now

STATISTICS_SCHEMA = "region string, variable string, n bigint, mean_frp double, mean_value double, r double"


def keep_regional_statistics(joined: DataFrame, path: str) -> DataFrame:
    """Publish ``power_statistics`` after each batch and return the latest result.

    The state store holds a few statistical moments per region and weather variable, so old rows are never reread.
    Because the state is so small, the stream is best read in a ``small_state_session``.
    """
    table = VersionedTable(joined.sparkSession, path, STATISTICS_SCHEMA)

    def publish_batch(statistics: DataFrame, batch_id: int) -> None:
        # Compute the batch even on a replay, because that is what commits the state store.
        table.publish(table.stage(statistics), batch=batch_id)

    writer = (
        power_statistics(joined)
        .writeStream.outputMode("complete")
        .foreachBatch(publish_batch)
    )
    run_available_now(writer, path)
    return table.read()
