"""Read corpus tables, stored as ``NAME.parquet`` in one directory, and materialise intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from cindergrid.workspace import checkpoint, new_scratch_path

TASKS_PER_CORE = 2

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as Parquet in shared storage. Unlike a checkpoint, it is compressed and columnar."""
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpoint_and_coalesce(df: DataFrame) -> DataFrame:
    """Checkpoint a result much smaller than the corpus, and coalesce it so reads take only a few tasks per core."""
    return checkpoint(df).coalesce(
        TASKS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
