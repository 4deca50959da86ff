"""Test language identification against a byte-level reference PPM coder and on held-out documents."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from cindergrid.frames import create_small_dataframe
from cindergrid.llm import language, queries
from cindergrid.llm.language import (
    ContextTree,
    identify_language,
    filter_by_language_score,
    train_language_models,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)

SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    (lang, generate_text(random.Random(seed), 30, lang))
    for lang in SYLLABLES
    for seed in range(8)
]


def reference_ppm_bits(training_texts: list[str], text: str, order: int) -> float:
    def extract_contexts(document: str):
        data = bytes(order) + document.encode()
        return [
            ([data[i - depth : i] for depth in range(order, -1, -1)], data[i])
            for i in range(order, len(data))
        ]

    next_byte_counts = defaultdict(Counter)
    for contexts, byte in (
        entry
        for training_text in training_texts
        for entry in extract_contexts(training_text)
    ):
        for context in contexts:
            next_byte_counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in extract_contexts(text):
        excluded = set()
        for counts in filter(None, map(next_byte_counts.get, contexts)):
            total = len(counts) + sum(
                n for next_byte, n in counts.items() if next_byte not in excluded
            )
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def models(spark):
    return train_language_models(
        create_small_dataframe(
            spark,
            [*TRAINING_ROWS, (None, "unlabelled"), ("xx", None), ("yy", "")],
            SCHEMA,
        )
    )


def test_code_lengths_match_reference_across_slice_boundaries(
    spark, monkeypatch, models
):
    monkeypatch.setattr(language, "SLICE_BYTES", 37)
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            generate_text(random.Random(99), n_words, lang)
            for lang in SYLLABLES
            for n_words in (1, 60)
        ],
    ]
    for row, text in zip(
        collect_sorted(identify_language(documents(spark, texts), models)),
        texts,
        strict=True,
    ):
        bits = {
            lang: reference_ppm_bits(
                [t for label, t in TRAINING_ROWS if label == lang], text or "", 3
            )
            for lang in SYLLABLES
        }
        assert row["code_bits"] == pytest.approx(min(bits.values()))
        if any(map(str.isalpha, text or "")):
            assert (
                row["lang_pred"] == min(sorted(bits), key=bits.get)
                and 0 <= row["score"] <= 1
            )
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0.0)


def test_pruned_trees_respect_size_limit_and_stay_normalised(spark):
    pruned_models = train_language_models(
        create_small_dataframe(spark, TRAINING_ROWS, SCHEMA), order=5, max_grams=600
    )
    for levels in pruned_models.counts.values():
        assert 100 < sum(len(ngrams) for ngrams, _ in levels) <= 200
        for context in (b" than", b"\0\0\0\0\0", b"xxsch", b"zzzzz"):
            bits = ContextTree(levels).bits(
                int.from_bytes(context) << 8 | np.arange(256)
            )
            assert np.exp2(-bits).sum() == pytest.approx(1)


def test_scores_long_text_without_truncation_and_rejects_unknown_scripts(spark, models):
    rng = random.Random(5)
    texts = [
        f"{generate_text(rng, 450_000, 'en')} {generate_text(rng, 900_000, 'fr')}",
        "совсем другой язык",
        None,
        "42",
        "scheinung",
    ]
    rows = collect_sorted(
        filter_by_language_score(
            with_conflicting_columns(documents(spark, texts), "score", "lang"), models
        ).drop("text")
    )
    assert [(row["doc_id"], row["lang_pred"]) for row in rows] == [(0, "fr"), (4, "de")]
    assert {row["lang"] for row in rows} == {"own lang"}


def test_breaks_ties_alphabetically(spark):
    identical_models = train_language_models(
        create_small_dataframe(
            spark, [("b", "same words"), ("a", "same words")], SCHEMA
        )
    )
    (row,) = identify_language(
        documents(spark, ["same words"]), identical_models
    ).collect()
    assert (row.lang_pred, row.score) == ("a", pytest.approx(0.5))


def test_keeps_alphabetic_text_as_undetermined_without_labels(spark):
    rows = collect_sorted(
        filter_by_language_score(
            documents(spark, ["words", "42"]),
            train_language_models(create_small_dataframe(spark, [], SCHEMA)),
        )
    )
    assert [(row["text"], row["lang_pred"], row["score"]) for row in rows] == [
        ("words", "und", 0.0)
    ]


def test_accuracy_on_held_out_split(spark, sample_dir):
    rows = list(
        zip(
            collect_sorted(queries.predicted_languages(spark, sample_dir)),
            sample_rows(sample_dir),
            strict=True,
        )
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1)
        for row, _ in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == document["lang"]
                for row, document in rows
                if row["held_out"]
            ]
        )
        > 0.95
    )
