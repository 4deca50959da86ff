"""From raw documents to token ids: identify languages, drop near duplicates, sanitise, mix and encode.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. Every stage except the last
returns only the columns of the ``documents`` table. Empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cindergrid.llm import bpe, jaccard, language, mixing, personal_data
from cindergrid.llm.pieces import vocabulary_path
from cindergrid.llm.queries import DOMAIN_WEIGHTS, ENCODING_RANKS, with_domains
from cindergrid.llm.tables import read_table, stored
from cindergrid.session import build_session

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train language ID models on the labelled documents and set ``lang`` to each document's predicted language.

    Drops documents whose text is null, contains no letters or clearly matches none of the languages.
    """
    filtered = language.filter_by_language_score(
        docs.select(COLUMNS), language.train_language_models(docs)
    )
    return filtered.withColumn("lang", F.col("lang_pred")).select(COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents transitively at 80% Jaccard similarity of 5-word shingles; keep each cluster's lowest id."""
    return jaccard.drop_near_duplicates(
        docs.select(COLUMNS), jaccard.SimilarityConfig(width=5, percent=80)
    )


def sanitise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and terms that disclose them. Keep all documents and update ``n_chars`` for modified ones."""
    sanitised = personal_data.sanitise(docs.select(COLUMNS))
    n_chars = F.when(F.size("spans") > 0, F.length("sanitised")).otherwise(
        F.col("n_chars")
    )
    return sanitised.withColumns(
        {"text": F.col("sanitised"), "n_chars": n_chars}
    ).select(COLUMNS)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the domain weights while preserving the total token count."""
    mixture = mixing.compute_domain_mixture(
        docs.select(COLUMNS), with_domains(spark, docs, sf_dir), DOMAIN_WEIGHTS
    )
    return mixing.resample(mixture).select(COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its BPE token ids and flag whether they round-trip. Null text yields no tokens."""
    encoded = bpe.encode(
        docs.select(COLUMNS), vocabulary_path(ENCODING_RANKS), round_trip=True
    )
    is_lossless = (
        F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    ).alias("is_lossless")
    return encoded.select(
        "doc_id", "lang", "source", "n_chars", "n_tokens", "token_ids", is_lossless
    )


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", sanitise),
    ("mixing", mix_domains),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
