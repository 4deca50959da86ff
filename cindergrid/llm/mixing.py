"""Resample a corpus to target domain weights using probabilistic domain assignments.

A classifier trained on a labelled table gives each document a posterior over domains, and the document's tokens are
allocated to domains in proportion. Each document then gets a sampling rate (its expected number of copies), chosen
so that the expected token totals per domain are as close to their targets as the rate bounds allow.

This is a least-squares problem with one variable per document, solved by accelerated projected gradient descent.
Each step takes one pass to aggregate the totals, and updates every rate by its posterior times a shared vector. A
rate can therefore be recomputed from its posterior and those vectors, so rates are never stored, shuffled or collected.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cindergrid.frames import collect_distinct_values
from cindergrid.llm.batches import (
    Computation,
    count_buckets,
    hash_words,
    with_arrow_columns,
)
from cindergrid.llm.tables import stored

WORD_BUCKETS = 1 << 16
MAX_DOMAINS = 128
# Words in a text are far from independent, so cap the effective word count to avoid overconfident posteriors.
EVIDENCE_WORDS = 16
# Damps updates that would separate domains the classifier can barely distinguish.
DAMPING = 1e-3


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes on hashed words, with a row of ``log_likelihoods`` for each domain."""

    domains: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray


@dataclass(frozen=True)
class SamplingRateModel:
    """Gradient descent steps, replayed to compute any document's rate, with the target and expected token totals."""

    start: float
    max_rate: float
    targets: np.ndarray
    expected: np.ndarray
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def of(self, posteriors: np.ndarray) -> np.ndarray:
        rates = prev_rates = np.full(len(posteriors), self.start)
        for momentum, direction in self.steps:
            updated = rates + momentum * (rates - prev_rates) + posteriors @ direction
            rates, prev_rates = updated.clip(0, self.max_rate), rates
        return rates


def train_domain_classifier(labelled: DataFrame) -> DomainClassifier:
    """Train a classifier to predict ``domain`` from ``text``, skipping rows with a null domain."""
    labelled = labelled.select(F.col("domain").cast("string"), "text").filter(
        F.col("domain").isNotNull()
    )
    domains = collect_distinct_values(labelled, "domain")
    if len(domains) > MAX_DOMAINS:
        raise ValueError(f"there are more than {MAX_DOMAINS} domains")
    width = WORD_BUCKETS + 1

    def get_bucket_indices(batch: pa.RecordBatch) -> np.ndarray:
        """Return flat indices into the count table. Each domain's row holds word counts, then its document count."""
        words, counts = hash_words(batch["text"])
        row_offsets = width * pc.index_in(batch["domain"], pa.array(domains)).to_numpy()
        return np.concatenate(
            [
                np.repeat(row_offsets, counts) + _word_bucket(words),
                row_offsets + WORD_BUCKETS,
            ]
        )

    table = count_buckets(labelled, len(domains) * width, get_bucket_indices).reshape(
        len(domains), width
    )
    word_counts = table[:, :-1]
    doc_counts = table[:, -1]
    pooled = word_counts.sum(axis=0) + 1.0
    smoothed = word_counts + pooled / pooled.mean()
    likelihoods = smoothed / smoothed.sum(axis=1, keepdims=True)
    return DomainClassifier(
        domains, np.log(doc_counts), np.log(likelihoods).astype(np.float32)
    )


def with_posteriors(
    docs: DataFrame,
    classifier: DomainClassifier,
    rate_model: SamplingRateModel | None = None,
) -> DataFrame:
    """Add ``n_tokens`` (word count) and the domain ``posterior`` of each full ``text``, plus ``rate`` if given a model."""
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (classifier.log_priors, classifier.log_likelihoods)
    )

    def make_predictor() -> Computation:
        def predict(texts: pa.Array) -> list:
            counts, posteriors = _compute_posteriors(texts, *broadcast_params.value)
            posterior_lists = pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * posteriors.shape[1], posteriors.ravel()
            )
            return [
                counts,
                posterior_lists,
                *([rate_model.of(posteriors)] if rate_model else []),
            ]

        return predict

    schema = "n_tokens bigint, posterior array<double>"
    return with_arrow_columns(
        docs, "text", f"{schema}, rate double" if rate_model else schema, make_predictor
    )


def fit_sampling_rates(
    classified: DataFrame,
    domains: list[str],
    weights: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
) -> SamplingRateModel:
    """Fit sampling rates between 0 and ``max_rate`` from each document's ``n_tokens`` and ``posterior``.

    The target size is ``budget`` times the corpus token count. Domains without a weight keep their original share,
    and the rest is split according to ``weights``; weights for unknown domains are ignored. The descent converges
    when all residuals, or all changes in the totals, are within ``tolerance`` relative to the target size. Compare
    ``expected`` with ``targets`` to check whether the targets were feasible within the bounds.
    """
    if min([budget, max_rate, *weights.values()]) < 0:
        raise ValueError("weights, the budget and the greatest rate can't be negative")
    n_domains = len(domains)
    posteriors_df = stored(
        classified.select("n_tokens", "posterior").hint("rebalance"), "posteriors"
    )
    gram = _sum_over_batches(
        posteriors_df,
        n_domains * n_domains,
        lambda posteriors, n_tokens: ((posteriors.T * n_tokens) @ posteriors).ravel(),
    )
    gram = gram.reshape(n_domains, n_domains)
    corpus_totals = gram.sum(axis=1)
    initial_rate = float(min(budget, max_rate))
    model = SamplingRateModel(
        initial_rate,
        max_rate,
        budget * _target_totals(corpus_totals, domains, weights),
        initial_rate * corpus_totals,
    )
    if not corpus_totals.any():
        return model
    # Preconditioning with the inverse Gram matrix makes a step size of 1 safe, and optimal when no bound is active.
    preconditioner = np.linalg.pinv(gram + DAMPING * np.diag(corpus_totals))
    prev_totals = model.expected
    abs_tolerance = tolerance * model.targets.sum()
    steps_since_restart = 0
    while (
        len(model.steps) < max_steps
        and np.abs(residual := model.targets - model.expected).max() > abs_tolerance
    ):
        momentum = steps_since_restart / (steps_since_restart + 3)
        direction = preconditioner @ (
            residual - momentum * (model.expected - prev_totals)
        )
        prev_totals = model.expected
        model = _descent_step(posteriors_df, model, momentum, direction)
        if np.abs(model.expected - prev_totals).max() <= abs_tolerance / 10:
            break
        steps_since_restart = (
            steps_since_restart + 1
            if (model.targets - model.expected)
            @ preconditioner
            @ (model.expected - prev_totals)
            > 0
            else 0
        )
    return model


def compute_domain_mixture(
    docs: DataFrame,
    labelled: DataFrame,
    weights: Mapping[str, float],
    budget: float = 1.0,
    max_rate: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Add each document's ``n_tokens``, ``posterior``, fitted ``rate``, most likely ``domain`` and ``n_copies``.

    ``n_copies`` is the rate, stochastically rounded using a hash of ``doc_id``, ``text`` and ``seed``, so duplicate
    rows get identical results. A null or empty text has no tokens, and its posterior equals the prior. Ties between
    domains are broken by name. If there are no labels or no tokens, every rate equals the budget.
    """
    classifier = train_domain_classifier(labelled)
    rate_model = fit_sampling_rates(
        with_posteriors(docs.select("text"), classifier),
        classifier.domains,
        weights,
        budget,
        max_rate,
    )
    domain_names = F.array(*map(F.lit, classifier.domains)).cast("array<string>")
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text", F.lit(seed)), 11) / 2.0**53
    )
    return with_posteriors(docs, classifier, rate_model).withColumns(
        {
            "domain": F.get(
                domain_names,
                F.array_position("posterior", F.array_max("posterior")).cast("int") - 1,
            ),
            "posterior": F.map_from_arrays(domain_names, "posterior"),
            "n_copies": F.floor(F.col("rate") + uniform_draw),
        }
    )


def resample(mixture: DataFrame) -> DataFrame:
    """Repeat each row ``n_copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = F.sequence(F.lit(0), F.col("n_copies") - 1)
    return mixture.withColumn(
        "copy", F.explode(F.when(F.col("n_copies") > 0, copy_indices))
    )


def _word_bucket(words: np.ndarray) -> np.ndarray:
    return words.view(np.int64) & (WORD_BUCKETS - 1)


def _compute_posteriors(
    texts: pa.Array, log_priors: np.ndarray, log_likelihoods: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    words, counts = hash_words(texts)
    doc_indices = np.repeat(np.arange(len(texts)), counts)
    buckets = _word_bucket(words)
    doc_log_likelihoods = np.zeros((len(texts), len(log_priors)))
    for domain, row in enumerate(log_likelihoods):
        doc_log_likelihoods[:, domain] = np.bincount(
            doc_indices, row[buckets], len(texts)
        )
    scores = (
        log_priors
        + doc_log_likelihoods * (EVIDENCE_WORDS / counts.clip(EVIDENCE_WORDS))[:, None]
    )
    return counts, np.exp(scores - np.logaddexp.reduce(scores, axis=1, keepdims=True))


def _target_totals(
    corpus_totals: np.ndarray, domains: list[str], weights: Mapping[str, float]
) -> np.ndarray:
    is_weighted = np.array([domain in weights for domain in domains], bool)
    domain_weights = np.array([weights.get(domain, 0.0) for domain in domains])
    return np.where(
        is_weighted,
        corpus_totals[is_weighted].sum() * domain_weights / (domain_weights.sum() or 1),
        corpus_totals,
    )


def _descent_step(
    posteriors_df: DataFrame,
    model: SamplingRateModel,
    momentum: float,
    direction: np.ndarray,
) -> SamplingRateModel:
    """Append a descent step to the model and recompute the expected token totals in one pass."""
    updated = replace(model, steps=(*model.steps, (momentum, direction)))
    totals = _sum_over_batches(
        posteriors_df,
        len(direction),
        lambda posteriors, n_tokens: (n_tokens * updated.of(posteriors)) @ posteriors,
    )
    return replace(updated, expected=totals)


def _sum_over_batches(
    posteriors_df: DataFrame,
    size: int,
    batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Apply ``batch_fn`` to each batch's posteriors and token counts, and sum the resulting vectors."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in filter(len, batches):
            posteriors = batch["posterior"].flatten().to_numpy().reshape(len(batch), -1)
            total += batch_fn(posteriors, batch["n_tokens"].to_numpy())
        yield pa.record_batch({"place": np.arange(size), "part": total})

    partial_sums = posteriors_df.mapInArrow(sum_partition, "place bigint, part double")
    sums = partial_sums.groupBy("place").agg(F.sum("part").alias("total")).toArrow()
    return np.bincount(sums["place"].to_numpy(), sums["total"].to_numpy(), size)
