"""Compression-based language identification using byte-level prediction by partial matching (PPM).

Each language has a tree of contexts of up to ``order`` bytes, with counts of the bytes that followed them. A byte
is encoded in the longest context in which it was observed. Each longer known context costs an escape, weighted by
its number of distinct successors (method C), and those successors are excluded from shorter contexts. Counts are
not updated during encoding, and the language with the shortest code length is predicted.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cindergrid.frames import collect_distinct_values
from cindergrid.llm.batches import (
    SLICE_BYTES,
    Computation,
    flatten_binary,
    map_batches,
    slice_batches,
    with_arrow_columns,
)
from cindergrid.llm.tables import checkpoint_and_coalesce

UNDETERMINED = "und"
MAX_ORDER = 6


@dataclass(frozen=True)
class LanguageModels:
    """Sorted n-grams (context and next byte packed into an integer) and counts, per language and context length."""

    order: int
    counts: dict[str, list[tuple[np.ndarray, np.ndarray]]]


def train_language_models(
    labelled: DataFrame, order: int = 3, max_grams: int = 2_000_000
) -> LanguageModels:
    """Count byte n-grams in ``text`` for each ``lang``, skipping rows where either is null.

    ``max_grams`` caps the total model size and is split equally among languages. A tree that exceeds its share is
    pruned of its rarest n-grams, which then back off to shorter contexts.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            for lang in batch["lang"].unique():
                for _, _, ngrams in _iter_ngram_windows(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    ngrams, counts = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "n": counts,
                        }
                    )

    partial_counts = map_batches(
        labelled.select("lang", "text").dropna(),
        count_ngrams,
        "lang string, gram bigint, n bigint",
    )
    max_order_counts = partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    suffixes = F.array(
        *[
            F.col("gram").bitwiseAND(_suffix_mask(depth + 1))
            for depth in range(order + 1)
        ]
    )
    suffix_counts = max_order_counts.select(
        "lang", "n", F.posexplode(suffixes).alias("depth", "gram")
    )
    ngrams = checkpoint_and_coalesce(
        suffix_counts.groupBy("lang", "depth", "gram").agg(F.sum("n").alias("n"))
    )
    languages = collect_distinct_values(ngrams, "lang")
    table = (
        _prune_ngrams(ngrams, max_grams // max(len(languages), 1))
        .toArrow()
        .sort_by("gram")
    )

    def get_level(lang: str, depth: int) -> tuple[np.ndarray, np.ndarray]:
        rows = table.filter((pc.field("lang") == lang) & (pc.field("depth") == depth))
        return rows["gram"].to_numpy(), rows["n"].to_numpy()

    return LanguageModels(
        order,
        {
            lang: [get_level(lang, depth) for depth in range(order + 1)]
            for lang in languages
        },
    )


def identify_language(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``code_bits``, computed from the full ``text`` without truncation.

    The score is the predicted language's posterior among all languages and a baseline of 8 bits per byte, so it is
    near 0 for text in an unknown script. Ties are broken by language name. Null texts and texts without letters get
    'und' with score 0, as do all texts if the models contain no languages. Duplicate rows get identical results.
    """
    order = models.order
    languages = sorted(models.counts)
    broadcast_counts = docs.sparkSession.sparkContext.broadcast(
        [models.counts[lang] for lang in languages]
    )

    def make_predictor() -> Computation:
        trees = [ContextTree(levels) for levels in broadcast_counts.value]

        def predict(texts: pa.Array) -> list:
            if not trees:
                return [[None] * len(texts)] * 3
            bits = _code_lengths(texts, trees, order)
            baseline_bits = 8.0 * pc.binary_length(texts).fill_null(0).to_numpy()
            min_bits = bits.min(axis=0)
            neg_log_posterior = np.logaddexp2.reduce(
                min_bits - np.vstack([bits, baseline_bits]), axis=0
            )
            return [
                pa.array(languages).take(bits.argmin(axis=0)),
                np.exp2(-neg_log_posterior),
                min_bits,
            ]

        return predict

    predictions = with_arrow_columns(
        docs, "text", "lang_pred string, score double, code_bits double", make_predictor
    )
    return predictions.withColumns(
        {
            "lang_pred": F.coalesce(
                F.when(_has_letter(), F.col("lang_pred")), F.lit(UNDETERMINED)
            ),
            "score": F.coalesce(F.when(_has_letter(), F.col("score")), F.lit(0.0)),
        }
    )


def filter_by_language_score(
    docs: DataFrame, models: LanguageModels, min_score: float = 0.5
) -> DataFrame:
    """Run ``identify_language`` and keep rows that contain a letter and score at least ``min_score``.

    If the models contain no languages, scores are uninformative, so every text containing a letter is kept.
    """
    predictions = identify_language(docs.filter(_has_letter()), models)
    return (
        predictions.filter(F.col("score") >= min_score)
        if models.counts
        else predictions
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _prune_ngrams(ngrams: DataFrame, limit: int) -> DataFrame:
    """Keep at most ``limit`` n-grams per language. None is more frequent than its suffix, so they still form a tree.

    The cutoff is chosen from at most a few hundred log-frequency buckets, regardless of corpus size.
    """
    bucketed = ngrams.withColumn("level", F.floor(8 * F.log2("n")))
    cutoffs = (
        bucketed.groupBy("lang", "level")
        .count()
        .withColumn(
            "as_common",
            F.sum("count").over(Window.partitionBy("lang").orderBy(F.desc("level"))),
        )
        .filter(F.col("as_common") <= limit)
        .groupBy("lang")
        .agg(F.min("level").alias("floor"))
    )
    return (
        bucketed.join(F.broadcast(cutoffs), "lang")
        .filter("level >= floor")
        .select(ngrams.columns)
    )


class ContextTree:
    """Static PPM context statistics for one language."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]) -> None:
        # The empty context backs off to a uniform distribution over bytes (order -1).
        backoff_ngrams = np.arange(256)
        backoff_counts = np.ones(256)
        self._levels = []
        for depth, (ngrams, counts) in enumerate(levels):
            if not len(ngrams):
                break
            contexts, starts, n_successors = np.unique(
                ngrams >> 8, return_index=True, return_counts=True
            )
            suffix_counts = backoff_counts[
                np.searchsorted(backoff_ngrams, ngrams & _suffix_mask(max(depth, 1)))
            ]
            totals = np.add.reduceat(counts, starts) + n_successors
            excluded = np.add.reduceat(suffix_counts, starts)
            self._levels.insert(
                0, (depth, ngrams, counts, contexts, n_successors, totals, excluded)
            )
            backoff_ngrams, backoff_counts = ngrams, counts

    def bits(self, queries: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        probs = np.ones(len(queries))
        excluded_mass = np.zeros(len(queries))
        is_pending = np.ones(len(queries), bool)
        for (
            depth,
            ngrams,
            counts,
            contexts,
            n_successors,
            totals,
            excluded,
        ) in self._levels:
            rows = np.flatnonzero(is_pending)
            suffixes = queries[rows] & _suffix_mask(depth + 1)
            context_idx, is_known = _search_sorted(contexts, suffixes >> 8)
            rows = rows[is_known]
            context_idx = context_idx[is_known]
            ngram_idx, is_seen = _search_sorted(ngrams, suffixes[is_known])
            probs[rows] *= np.where(
                is_seen, counts[ngram_idx], n_successors[context_idx]
            ) / (totals[context_idx] - excluded_mass[rows])
            excluded_mass[rows], is_pending[rows] = excluded[context_idx], ~is_seen
        probs[is_pending] /= 256 - excluded_mass[is_pending]
        return -np.log2(probs)


def _code_lengths(texts: pa.Array, trees: list[ContextTree], order: int) -> np.ndarray:
    """Return code lengths in bits by language and text. Each distinct n-gram is scored once per window."""
    bits = np.zeros((len(trees), len(texts)))
    for rows, starts, ngrams in _iter_ngram_windows(texts, order):
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        indices = encoded.indices.to_numpy().astype(np.intp)
        for lang_bits, tree in zip(bits, trees, strict=True):
            lang_bits[rows] += np.add.reduceat(tree.bits(distinct)[indices], starts)
    return bits


def _iter_ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each window of bytes, yield the indices of its texts, their start offsets and one n-gram per byte.

    Contexts are zero-padded at the start of each text.
    """
    data, offsets = flatten_binary(texts)
    padded = np.pad(data, (order, 0))
    for start in range(0, len(data), SLICE_BYTES):
        end = min(start + SLICE_BYTES, len(data))
        ngrams = padded[start:end].astype(np.int64)
        for shift in range(1, order + 1):
            ngrams <<= 8
            ngrams |= padded[start + shift : end + shift]
        for context_len in range(order):
            positions = offsets[:-1] + context_len
            ngrams[
                positions[(start <= positions) & (positions < end)] - start
            ] &= _suffix_mask(context_len + 1)
        window_offsets = offsets.clip(start, end) - start
        rows = np.flatnonzero(np.diff(window_offsets))
        yield rows, window_offsets[rows], ngrams


def _suffix_mask(n_bytes: int) -> int:
    return (1 << 8 * n_bytes) - 1


def _search_sorted(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.searchsorted(sorted_values, queries).clip(max=len(sorted_values) - 1)
    return indices, sorted_values[indices] == queries
