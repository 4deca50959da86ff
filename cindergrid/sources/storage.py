"""Storage helpers for tables and small metadata files on any file system that Spark is configured for."""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable

from pyarrow import fs
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Maps PyArrow S3FileSystem options to the corresponding Hadoop S3A config key suffixes.
_S3_SETTINGS = {
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
}


def get_hadoop_configuration(spark: SparkSession):
    """Return the Hadoop configuration that the session uses for file I/O."""
    return spark._jsparkSession.sessionState().newHadoopConf()


def resolve_arrow_file_system(
    spark: SparkSession, uri: str
) -> tuple[fs.FileSystem, str]:
    """Resolve a path or URI as Spark would, returning a PyArrow file system for use in tasks and the path within it.

    For S3, per-bucket settings override global ones, and secrets may come from Hadoop credential providers.
    """
    if "://" not in uri:
        uri = JsonRecordStore(spark, uri).qualified()
    scheme, _, path = uri.partition(":")
    path = path.strip("/")
    if scheme == "file":
        return fs.LocalFileSystem(), f"/{path}"
    if scheme != "s3a":
        return fs.FileSystem.from_uri(uri.rstrip("/"))
    hadoop_conf = get_hadoop_configuration(spark)
    options = {}
    for prefix in ("fs.s3a", f"fs.s3a.bucket.{path.partition('/')[0]}"):
        for arrow_option, key_suffix in _S3_SETTINGS.items():
            if value_chars := hadoop_conf.getPassword(f"{prefix}.{key_suffix}"):
                options[arrow_option] = spark._jvm.java.lang.String.valueOf(value_chars)
        if ssl_enabled := hadoop_conf.get(f"{prefix}.connection.ssl.enabled"):
            options["scheme"] = "https" if ssl_enabled.lower() == "true" else "http"
    return fs.S3FileSystem(**options, allow_bucket_creation=True), path


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class JsonRecordStore:
    """A directory of small JSON records, accessed through the same Hadoop file system that Spark writes to."""

    def __init__(self, spark: SparkSession, uri: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(uri)
        self._files = self._path.getFileSystem(get_hadoop_configuration(spark))

    def qualified(self) -> str:
        """Return the directory's fully qualified URI, as Spark reports it in file paths."""
        return self._files.makeQualified(self._path).toString()

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_type(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_record(self, name: str) -> dict:
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def last_record(self, get_record_name: Callable[[int], str]) -> dict | None:
        """Return the last record numbered consecutively from 1, or None. Binary search avoids a directory listing."""
        upper_bound = 1
        while self.has(get_record_name(upper_bound)):
            upper_bound *= 2
        last_number = bisect_left(
            range(1, upper_bound),
            True,
            upper_bound // 2,
            key=lambda number: not self.has(get_record_name(number)),
        )
        return self.read_record(get_record_name(last_number)) if last_number else None

    def add_record(self, name: str, record: dict) -> None:
        """Write a new record atomically. Raises ``FileExistsError`` if the name already exists."""
        temp_path, final_path = (
            self._path_type(self._path, filename)
            for filename in (f".{uuid.uuid4().hex}", name)
        )
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps(record, indent=1).encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, final_path):
            raise FileExistsError(f"{final_path.toString()} was written by another job")


def partitioned_writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that partitions its output by the ``partition_by`` columns.

    Rebalancing writes a small partition as one file and splits a skewed one across tasks according to its size.
    """
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def overwrite_output(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Overwrite the output at ``path``. Raises ``FileExistsError`` if its contents don't look like Spark output."""
    output_dir = JsonRecordStore(spark, path)
    if not output_dir.has("_SUCCESS") and any(
        "=" not in name and not name.startswith("part-") for name in output_dir.names()
    ):
        raise FileExistsError(f"{path} holds files that aren't the output of a job")
    writer.mode("overwrite").option("partitionOverwriteMode", "static").save(path)


def overwrite_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    writer = partitioned_writer(df, *partition_by) if partition_by else df.write
    overwrite_output(df.sparkSession, writer.format("parquet"), path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def with_target_table(df: DataFrame) -> DataFrame:
    """Add the ``table`` partition column: 'accepted' if ``status`` is 'ok', otherwise 'quarantine'."""
    return df.withColumn(
        "table", F.when(F.col("status") == "ok", "accepted").otherwise("quarantine")
    )


def read_accepted_and_quarantined(
    spark: SparkSession, path: str, schema: StructType | str
) -> tuple[DataFrame, DataFrame]:
    """Read output routed by ``with_target_table`` and return its accepted and quarantined rows."""
    routed_df = spark.read.schema(schema).parquet(path)
    is_accepted = F.col("table") == "accepted"
    return routed_df.filter(is_accepted).drop("table"), routed_df.filter(
        ~is_accepted
    ).drop("table")


def write_with_quarantine(df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite the ``table=accepted`` and ``table=quarantine`` partitions under ``path`` and return both.

    One job writes both, so the input is read once and every row lands in exactly one of them.
    """
    routed_df = with_target_table(df)
    overwrite_output(
        df.sparkSession, routed_df.write.partitionBy("table").format("parquet"), path
    )
    return read_accepted_and_quarantined(df.sparkSession, path, routed_df.schema)
