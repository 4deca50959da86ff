"""Versioned Parquet tables with atomic in-place updates.

Spark's overwrite modes delete before they write, and can't empty a partition. Instead, this module writes rows to
new folders and then commits a small manifest listing the folders that make up the table::

    TABLE/data/WRITE/part=LABEL/*.parquet
    TABLE/versions/0000000007.json

A job that fails before committing its manifest leaves the table unchanged. Concurrent writers are not supported.
"""

import posixpath
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cindergrid.frames import (
    collect_distinct_values,
    collect_bounded,
    create_small_dataframe,
)
from cindergrid.sources.storage import JsonRecordStore, partitioned_writer
from cindergrid.workspace import checkpoint

# Maps each partition label to its folders, relative to the table path.
PartitionFolders = dict[str, list[str]]

# Columns added by ``VersionedTable.laid_out``: the partition label and the write task ID.
PLACEMENT = ["_label", "_task"]
# A task needs about 40 MB to sort this many cell-days.
ROWS_PER_TASK = 150_000

_LABEL_COLUMN = "part"
_EMPTY_LABEL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. ``last_batch`` is the ID of the last committed incremental batch."""

    number: int = 0
    folders: PartitionFolders = field(default_factory=dict)
    last_batch: int = -1


@dataclass(frozen=True)
class PartitionLayout:
    """Partitioning by 'month' or 'year', and optionally by region. Finer partitions make late rows cheaper to merge."""

    grain: str = "month"
    by_region: bool = True

    def partition(self, *days: Column | str) -> Column:
        """Build the partition label: each date truncated to the grain, then the region, separated by spaces."""
        periods = [
            F.coalesce(F.trunc(day, self.grain).cast("string"), F.lit("-"))
            for day in days
        ]
        return F.concat_ws(" ", *periods, "region" if self.by_region else F.lit("all"))


class VersionedTable:
    """A table with a declared ``schema``, optionally partitioned by the ``partition`` expression."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._schema = schema
        self._is_partitioned = partition is not None
        self._label = (
            F.coalesce(partition.cast("string"), F.lit(""))
            if self._is_partitioned
            else F.lit("")
        )
        self._versions = JsonRecordStore(spark, f"{path}/versions")

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self._schema).names

    def version(self) -> TableVersion:
        return TableVersion(**(self._versions.last_record(_version_file_name) or {}))

    def includes(self, batch: int | None) -> bool:
        """Return whether this incremental batch has already been committed."""
        return batch is not None and batch <= self.version().last_batch

    def labels_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition labels of the rows in ``df``."""
        return (
            collect_distinct_values(df, self._label) if self._is_partitioned else [""]
        )

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions (default: all). Later writes don't affect the result."""
        folders = self.version().folders
        selected_labels = (
            folders.keys() if labels is None else folders.keys() & set(labels)
        )
        paths = [
            f"{self.path}/{folder}"
            for label in sorted(selected_labels)
            for folder in folders[label]
        ]
        if not paths:
            return create_small_dataframe(self.spark, [], self._schema)
        return (
            self.spark.read.schema(self._schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def replace(
        self,
        df: DataFrame,
        labels: Collection[str] | None = None,
        batch: int | None = None,
    ) -> None:
        """Drop the given partitions (default: all) and add ``df``. An already committed ``batch`` is skipped."""
        if not self.includes(batch):
            self.publish(self.stage(df), labels, batch)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df``. An already committed ``batch`` is skipped."""
        self.replace(df, [], batch)

    def merge(
        self,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: int | None = None,
    ) -> list[str]:
        """Rewrite the partitions affected by ``changes`` and return their labels.

        ``merge_fn`` takes the union of their existing rows and the changes, and returns the replacement rows.
        """
        changes = checkpoint(changes)
        labels = self.labels_of(changes)
        self.replace(merge_fn(self.read(labels).unionByName(changes)), labels, batch)
        return labels

    def laid_out(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition rows by write task, co-locating equal ``keys``, and add the ``PLACEMENT`` columns.

        This avoids another shuffle for the write or for a window over the placement and keys. Tasks are sized by row
        count and packed in partition order: a small partition gets one or two files, and a skewed one spans many tasks.
        """
        label_col, task_col = PLACEMENT
        labelled = df.withColumn(label_col, self._label)
        row_counts = dict(sorted(collect_bounded(labelled.groupBy(label_col).count())))
        *offsets, total_rows = accumulate(row_counts.values(), initial=0)
        records = list(zip(row_counts, offsets, row_counts.values(), strict=True))
        row_ranges = create_small_dataframe(
            self.spark, records, f"{label_col} string, _start bigint, _size bigint"
        )
        position = F.col("_start") + F.pmod(F.xxhash64(*keys), "_size")
        return (
            labelled.join(F.broadcast(row_ranges), label_col)
            .select(
                *labelled.columns,
                (position / ROWS_PER_TASK).cast("int").alias(task_col),
            )
            .repartitionById(total_rows // ROWS_PER_TASK + 1, task_col)
        )

    def compact(self, max_folders: int = 32) -> None:
        """Compact each partition with more than ``max_folders`` folders into a single folder."""
        fragmented = [
            label
            for label, folders in self.version().folders.items()
            if len(folders) > max_folders
        ]
        if fragmented:
            self.replace(self.read(fragmented), fragmented)

    def stage(self, df: DataFrame) -> PartitionFolders:
        """Write rows to new folders that stay invisible to readers until published.

        Output of ``laid_out`` is written without a shuffle. Other input is first repartitioned by partition label.
        """
        validated = self._conforming(df)
        write_dir = f"data/{uuid.uuid4().hex}"
        target = f"{self.path}/{write_dir}"
        if not self._is_partitioned:
            validated.write.parquet(target)
            return {"": [write_dir]}
        label_col, _ = PLACEMENT
        if label_col in df.columns:
            prepartitioned = df.select(
                *validated.columns, F.col(label_col).alias(_LABEL_COLUMN)
            )
            prepartitioned.write.partitionBy(_LABEL_COLUMN).parquet(target)
        else:
            partitioned_writer(
                validated.withColumn(_LABEL_COLUMN, self._label), _LABEL_COLUMN
            ).parquet(target)
        return {
            _parse_partition_label(folder): [folder]
            for folder in self._folders_in(write_dir)
        }

    def publish(
        self,
        staged: PartitionFolders,
        drop_labels: Collection[str] | None = None,
        batch: int | None = None,
    ) -> None:
        """Atomically drop the given partitions (default: all) and add the ``staged`` folders."""
        current = self.version()
        retained_labels = (
            set() if drop_labels is None else current.folders.keys() - set(drop_labels)
        )
        folders = {label: current.folders[label] for label in sorted(retained_labels)}
        for label, new_folders in staged.items():
            folders[label] = folders.get(label, []) + new_folders
        version = TableVersion(
            current.number + 1, folders, current.last_batch if batch is None else batch
        )
        self._versions.add_record(_version_file_name(version.number), asdict(version))

    def unused_folders(self) -> list[str]:
        """List folders the current version doesn't reference. Expire them only while no job or load is in progress."""
        referenced = {
            folder for folders in self.version().folders.values() for folder in folders
        }
        referenced_parents, candidates = {
            posixpath.dirname(folder) for folder in referenced
        }, []
        for write_dir in self._folders_in("data"):
            candidates += (
                self._folders_in(write_dir)
                if write_dir in referenced_parents
                else [write_dir]
            )
        return [
            f"{self.path}/{folder}" for folder in candidates if folder not in referenced
        ]

    def _folders_in(self, parent: str) -> list[str]:
        return [
            f"{parent}/{name}"
            for name in JsonRecordStore(self.spark, f"{self.path}/{parent}").names()
        ]

    def _conforming(self, df: DataFrame) -> DataFrame:
        expected = StructType.fromDDL(self._schema)
        projected = df.select(expected.names)
        if projected.schema.simpleString() != expected.simpleString():
            raise TypeError(
                f"{self.path} holds {expected.simpleString()}, not {projected.schema.simpleString()}"
            )
        return projected


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _parse_partition_label(folder: str) -> str:
    escaped = posixpath.basename(folder).removeprefix(f"{_LABEL_COLUMN}=")
    return "" if escaped == _EMPTY_LABEL_FOLDER else unquote(escaped)
