"""Exactly-once ingestion of newly landed detection files into a typed table.

Spark's file source skips empty, hidden and replaced files. Instead, a distributed join finds new files and appends
them to the ``arrivals`` table. The job streams from that table, and each batch reads the files it lists.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cindergrid.frames import hint_shuffle_join, create_small_dataframe
from cindergrid.functions.keys import DETECTION_FEED
from cindergrid.operators.detections import cast_detection_fields
from cindergrid.sources.feeds import parse_detection_files, read_detection_lines
from cindergrid.sources.landing import LISTING_SCHEMA, LandingFolder
from cindergrid.sources.storage import JsonRecordStore
from cindergrid.sources.versioned import VersionedTable
from cindergrid.streaming.runner import for_each_batch
from cindergrid.workspace import checkpoint

_ARRIVAL_KEYS = ["object_key", "landed_at"]
_QUARANTINE = "quarantine"


def ingest_detection_files(
    folder: LandingFolder, path: str
) -> tuple[DataFrame, DataFrame]:
    """Ingest new files as typed rows, quarantining files with invalid headers; return accepted and quarantined rows.

    A quarantined file is reprocessed when it is replaced. An accepted file is never reprocessed.
    """
    spark = folder.spark
    empty_df = create_small_dataframe(spark, [], f"{LISTING_SCHEMA}, body string")
    schema = (
        cast_detection_fields(parse_detection_files(empty_df, "landed_at"))
        .schema.toNullable()
        .toDDL()
    )
    partition = F.when(
        F.col("status") == "ok", F.date_format("landed_at", "yyyy-MM-dd")
    ).otherwise(_QUARANTINE)
    table = VersionedTable(spark, f"{path}/lines", schema, partition)

    def process_batch(arrivals: DataFrame, batch_id: int) -> None:
        latest = arrivals.groupBy("object_key").agg(
            F.max(F.struct("landed_at", "size_bytes")).alias("file")
        )
        files = folder.chosen(checkpoint(latest.select("object_key", "file.*")))
        table.append(
            cast_detection_fields(read_detection_lines(files, "landed_at")), batch_id
        )

    _find_new_files(folder, path, table.read([_QUARANTINE])).write.mode(
        "append"
    ).parquet(f"{path}/arrivals")
    for_each_batch(
        spark.readStream.schema(LISTING_SCHEMA).parquet(f"{path}/arrivals"),
        path,
        process_batch,
    )
    table.compact()
    return table.read(table.version().folders.keys() - {_QUARANTINE}), table.read(
        [_QUARANTINE]
    )


def _find_new_files(
    folder: LandingFolder, path: str, quarantined: DataFrame
) -> DataFrame:
    spark = folder.spark
    listing = folder.list_feed(DETECTION_FEED)
    if not JsonRecordStore(spark, path).has("arrivals"):
        return listing
    arrivals = spark.read.schema(LISTING_SCHEMA).parquet(f"{path}/arrivals")
    accepted = arrivals.join(quarantined, _ARRIVAL_KEYS, "left_anti")
    new_or_modified = listing.join(
        hint_shuffle_join(arrivals), _ARRIVAL_KEYS, "left_anti"
    )
    return new_or_modified.join(hint_shuffle_join(accepted), "object_key", "left_anti")
