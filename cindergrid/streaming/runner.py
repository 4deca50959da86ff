"""Helpers for running streaming queries that write to tables.

Detections can arrive months late, so no watermark could safely evict their state. Most jobs therefore keep
state in the target table, where it uses no executor memory and each batch reads only the affected
partitions. The table also records the last batch ID, which makes replays idempotent.
"""

from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from cindergrid.session import PARTITIONS_SETTING

SMALL_STATE_PARTITIONS = 4


def run_available_now(writer: DataStreamWriter, table_path: str) -> None:
    """Process all new data, then stop. The checkpoint is stored under the table path, so it moves with the table."""
    query = (
        writer.option("checkpointLocation", f"{table_path}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame, table_path: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Run the stream with ``run_available_now``, passing each micro-batch and its ID to ``process_batch``."""
    run_available_now(stream.writeStream.foreachBatch(process_batch), table_path)


def small_state_session(spark: SparkSession) -> SparkSession:
    """Create a session configured like ``spark``, for streams whose state is only a few values per region.

    Every state store partition writes files in every batch. A stream takes its partition count from its session,
    and the shared session's count is sized for full tables.
    """
    session = spark.newSession()
    parent_conf = spark.conf.getAll
    initial_conf = session.conf.getAll
    for key in initial_conf.keys() - parent_conf.keys():
        session.conf.unset(key)
    for key, value in parent_conf.items() - initial_conf.items():
        # Spark rejects changes to application-level settings, which both sessions share anyway.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.conf.set(PARTITIONS_SETTING, SMALL_STATE_PARTITIONS)
    return session
