"""Entry points that run each operator with its production settings on a full table in a corpus directory.

Where a result can be expressed in plain SQL, the function is followed by an equivalent DuckDB query, and the tests
compare the two.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cindergrid.frames import broadcast_if_small, create_small_dataframe
from cindergrid.llm import (
    bpe,
    hamming,
    jaccard,
    language,
    mixing,
    personal_data,
    quality,
    url_rules,
    warc,
)
from cindergrid.llm.pieces import vocabulary_path
from cindergrid.llm.tables import read_table
from cindergrid.llm.token_counts import count_tokens
from cindergrid.workspace import checkpoint, new_scratch_path

# Training mixture weights: high-quality text by language, plus a small share for all text labelled low quality.
LOW_QUALITY = "low_quality"
DOMAIN_WEIGHTS = {"en": 0.48, "de": 0.18, "fr": 0.18, "es": 0.12, LOW_QUALITY: 0.04}
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"
TOKEN_LIMIT = 512


def with_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str, how: str = "inner"
) -> DataFrame:
    """Join each document's ``text`` and ``lang`` with its worst labels: minimum ``quality`` and maximum ``toxic``."""
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id")
    worst_labels = checkpoint(
        labels.agg(F.min("quality").alias("quality"), F.max("toxic").alias("toxic"))
    )
    return docs.select("doc_id", "text", "lang").join(
        broadcast_if_small(worst_labels), "doc_id", how
    )


def with_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return labelled documents with a ``domain``: the language if high quality, or ``LOW_QUALITY`` if low quality."""
    domain = F.when(F.col("quality") == 0, LOW_QUALITY).when(
        F.col("quality") == 1, F.col("lang")
    )
    return with_labels(spark, docs, data_dir).withColumn("domain", domain)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates so that each domain's expected token share matches its weight."""
    docs = read_table(spark, data_dir, "documents")
    mixture = mixing.compute_domain_mixture(
        docs.select("doc_id", "source", "text"),
        with_domains(spark, docs, data_dir),
        DOMAIN_WEIGHTS,
    )
    posterior = F.to_json("posterior").alias("posterior")
    return mixture.select(
        "doc_id", "source", "domain", "n_tokens", "rate", "n_copies", posterior
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's identifiers, and list them and the terms that disclose them as kind:start:end."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.concat_ws(",", formatted)

    return personal_data.sanitise(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in personal_data.IDENTIFIER_KINDS
        ],
        F.sha2(format_spans(filter_spans(*personal_data.IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow or block verdict and the matching rule for each page URL."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.apply_url_rules(
        pages, create_small_dataframe(spark, URL_RULES, url_rules.RULE_SCHEMA)
    ).drop("url")


URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
addresses AS (
    SELECT page_id,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages),
best AS (
    SELECT a.host, a.path, r.host || r.path AS rule, r.verdict
    FROM (SELECT DISTINCT host, path FROM addresses) a
    JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY a.host, a.path ORDER BY length(r.host || r.path) DESC) = 1)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM addresses LEFT JOIN best USING (host, path)
"""


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    return jaccard.cluster_near_duplicates(
        read_table(spark, data_dir, "documents"),
        jaccard.SimilarityConfig(width=3, percent=90),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, using revisit records for duplicate payloads, and read the records back."""
    archive_dir = new_scratch_path(spark, "archives")
    archives = warc.write_archives(
        warc.pages_to_chunks(read_table(spark, data_dir, "pages"), datetime.now(UTC)),
        archive_dir,
    )
    records = warc.chunks_to_records(warc.read_chunks(archives, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = f"""
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS largest
    FROM pages),
judged AS (
    SELECT *, payload_bytes >= {warc.MIN_REVISIT_BYTES} AND page_id IS DISTINCT FROM largest AS revisits FROM payloads)
SELECT page_id, payload_bytes, payload_digest, CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
    CASE WHEN revisits THEN largest END AS refers_to
FROM judged
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding, find the ten nearest of all embeddings by Hamming distance on sign bits."""
    codes = read_table(spark, data_dir, "embeddings").select(
        "vec_id", hamming.binary_quantise("embedding").alias("code")
    )
    return hamming.find_nearest_codes(
        codes.filter(F.col("vec_id") % 20 == 0), codes, k=10
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length in bytes and tokens, and whether it exceeds the context limit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, vocabulary_path(COUNTING_TOKENIZER)).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that pass the heuristic rules and resemble those labelled high quality and not toxic."""
    docs = read_table(spark, data_dir, "documents")
    is_trusted = F.expr("quality = 1 AND toxic IS DISTINCT FROM 1")
    log_ratios = quality.fit_log_ratios(
        with_labels(spark, docs, data_dir, "left").withColumn("is_trusted", is_trusted)
    )
    return quality.score_quality(docs.select("doc_id", "text"), log_ratios).drop("text")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Models are trained on two thirds of the documents, excluding null ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents")
    models = language.train_language_models(docs.filter(~held_out))
    predictions = language.identify_language(docs.select("doc_id", "text"), models)
    return predictions.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning checksums of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = bpe.encode(
        docs, vocabulary_path(ENCODING_RANKS), packed=True, round_trip=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded.select("doc_id", "n_tokens", *digests)
