"""Test domain mixing: classification of unlabelled documents, and the targets and bounds of fitted sampling rates."""

import random
from collections import Counter

import numpy as np
import pytest

from cindergrid.frames import create_small_dataframe
from cindergrid.llm import queries
from cindergrid.llm.mixing import fit_sampling_rates, compute_domain_mixture, resample
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "domain string, text string"


def soft_labelled_corpus(spark):
    rng = np.random.default_rng(7)
    token_counts = rng.integers(0, 500, 400)
    posteriors = rng.dirichlet([0.9, 0.3, 0.1], 400)
    rows = list(zip(token_counts.tolist(), posteriors.tolist(), strict=True))
    return (
        create_small_dataframe(spark, rows, "n_tokens bigint, posterior array<double>"),
        token_counts,
        posteriors,
    )


def test_rates_meet_targets_when_some_are_clipped_to_zero(spark):
    classified_df, token_counts, posteriors = soft_labelled_corpus(spark)
    rates = fit_sampling_rates(
        classified_df,
        ["a", "b", "c"],
        {"a": 3, "b": 4, "c": 3, "absent": 9},
        budget=0.5,
    ).of(posteriors)
    assert (token_counts * rates) @ posteriors / token_counts.sum() == pytest.approx(
        [0.15, 0.2, 0.15], abs=2e-4
    )
    assert rates.min() == 0 and rates.max() <= 4


def test_infeasible_targets_clip_rates_and_report_shortfall(spark):
    rows = [(90, [1.0, 0.0, 0.0]), (10, [0.0, 1.0, 0.0]), (50, [0.0, 0.0, 1.0])]
    classified_df = create_small_dataframe(
        spark, rows, "n_tokens bigint, posterior array<double>"
    )
    rates = fit_sampling_rates(
        classified_df, ["a", "b", "unweighted"], {"a": 1, "b": 1}, max_rate=2
    )
    assert rates.targets == pytest.approx(
        [50, 50, 50]
    ) and rates.expected == pytest.approx([50, 20, 50], abs=0.05)
    assert rates.of(np.eye(3)) == pytest.approx([5 / 9, 2, 1], abs=1e-3)


def test_resampled_corpus_matches_target_weights_by_true_domain(spark):
    rng = random.Random(8)
    langs = rng.choices(["en", "de", "fr"], [6, 3, 1], k=3000)
    texts = [generate_text(rng, rng.randint(20, 60), lang) for lang in langs]
    labelled_df = create_small_dataframe(
        spark,
        [*zip(langs[:300], texts), (None, "unlabelled"), ("en", None)],
        LABELLED_SCHEMA,
    )
    mixture = collect_sorted(
        resample(
            compute_domain_mixture(
                documents(spark, texts), labelled_df, {"en": 0.3, "de": 0.4, "fr": 0.3}
            )
        )
    )
    token_counts = Counter()
    for row in mixture:
        token_counts[langs[row["doc_id"]]] += row["n_tokens"]
    total_tokens = sum(len(text.split()) for text in texts)
    assert [
        token_counts[lang] / total_tokens for lang in ("en", "de", "fr")
    ] == pytest.approx([0.3, 0.4, 0.3], abs=0.02)
    assert all(
        row["domain"] == langs[row["doc_id"]] and row["copy"] < row["n_copies"]
        for row in mixture
    )


def test_handles_edge_case_texts_ties_and_conflicting_columns(spark):
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, "word " * 600_000]]
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string"),
        "rate",
        "domain",
        "count",
    )
    tied_labels_df = create_small_dataframe(
        spark, [("b", "same"), ("a", "same")], LABELLED_SCHEMA
    )
    mixture = compute_domain_mixture(
        docs, tied_labels_df, {"a": 1, "b": 1}, budget=1.5
    ).collect()
    assert sorted(row.n_tokens for row in mixture) == sorted(
        len((text or "").encode().split()) for _, text in rows
    )
    assert {(row.domain, round(row.rate, 6), row["count"]) for row in mixture} == {
        ("a", 1.5, "own count")
    }
    assert len({row.n_copies for row in mixture if row.text == "same text twice"}) == 1


def test_rates_default_to_budget_without_labels(spark):
    mixture = compute_domain_mixture(
        documents(spark, ["some words", None]),
        create_small_dataframe(spark, [], LABELLED_SCHEMA),
        {"en": 1},
    ).collect()
    assert [(row.domain, row.posterior, row.rate, row.n_copies) for row in mixture] == [
        (None, {}, 1.0, 1)
    ] * 2


def test_expected_token_shares_match_weights_on_sample_corpus(spark, sample_dir):
    posterior_expr = "from_json(posterior, 'map<string, double>')"
    rows = (
        queries.mixing_rates(spark, sample_dir)
        .selectExpr("n_tokens", "rate", posterior_expr)
        .collect()
    )
    total_tokens = sum(n_tokens for n_tokens, _, _ in rows)
    for domain, weight in queries.DOMAIN_WEIGHTS.items():
        expected_tokens = sum(
            n_tokens * rate * posterior[domain] for n_tokens, rate, posterior in rows
        )
        assert expected_tokens / total_tokens == pytest.approx(weight, abs=1e-3)
