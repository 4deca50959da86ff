"""Test quality metrics against a reference implementation, and likelihood-ratio scoring on held-out documents."""

import math
import random
import re
from collections import Counter

import pytest

from cindergrid.llm import queries
from cindergrid.llm.quality import QUALITY_METRICS, fit_log_ratios, score_quality
from cindergrid.llm.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)


def reference_quality_metrics(text: str | None) -> list:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return [
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    ]


def assert_quality_metrics(rows: list[dict], texts: list[str | None]) -> None:
    for row, text in zip(rows, texts, strict=True):
        assert [
            row[name] for name in (*QUALITY_METRICS, "base_failed")
        ] == reference_quality_metrics(text)
        assert row["kept"] is False or not row["base_failed"]


def test_metrics_match_reference_on_edge_case_and_long_texts(spark):
    rng = random.Random(2)
    repeated_phrase = " ".join(f"w{number}" for number in range(12))
    boundary_texts = [
        f"{repeated_phrase} {' '.join(map(str, range(gap)))} {repeated_phrase}"
        for gap in (55, 56)
    ]
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "#\r\n"], [9, 3, 1, 1], k=n_words))
        for n_words in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        *repetitive_texts,
        "a\n\n \n \na\na ",
        "ab c " * 5 + "a bc " * 4,
    ]
    texts.append(generate_text(rng, 100_000) * 2)
    docs = with_conflicting_columns(
        documents(spark, texts), "words", "kept", "row", "log_ratios"
    )
    rows = collect_sorted(
        score_quality(
            docs, fit_log_ratios(docs.selectExpr("text", "false AS is_trusted"))
        )
    )
    assert_quality_metrics(rows, texts)
    assert all(
        row["kept"] != row["base_failed"] and row["score"] in (0.0, None)
        for row in rows
    )
    assert (rows[0]["words"], rows[0]["row"], rows[0]["score"]) == (
        "own words",
        "own row",
        None,
    )


def test_score_is_mean_ngram_log_ratio(spark):
    corpus = documents(spark, ["good", "good", "bad", "bad", "bad", "bad", "good bad"])
    labelled_df = corpus.selectExpr(
        "text", "IF(doc_id = 3, NULL, doc_id < 2) AS is_trusted"
    )
    rows = collect_sorted(
        score_quality(corpus, fit_log_ratios(labelled_df, prior_count=1))
    )
    trusted_share = 4 / 16
    good = math.log(3 / (3 * trusted_share + 1))
    good_end = math.log(3 / (2 * trusted_share + 1))
    bad = math.log(1 / (5 * trusted_share + 1))
    good_bad = math.log(1 / (trusted_share + 1))
    expected = [(good + good_end) / 2, bad, (good + good_bad + 2 * bad) / 4]
    assert [rows[i]["score"] for i in (0, 2, 6)] == pytest.approx(expected)


def test_sample_corpus_metrics_match_reference_without_python_udfs_or_shuffle(
    spark, sample_dir, capsys
):
    result = queries.quality_verdicts(spark, sample_dir)
    assert_quality_metrics(
        collect_sorted(result), [row["text"] for row in sample_rows(sample_dir)]
    )
    result.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)


def test_rejects_low_quality_and_keeps_clean_text_on_held_out_split(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    labelled_df = queries.with_labels(spark, docs, sample_dir, "left")
    log_ratios = fit_log_ratios(
        labelled_df.selectExpr("text", "quality = 1 AND doc_id % 2 = 0 AS is_trusted")
    )
    rows = collect_sorted(
        score_quality(labelled_df.filter("doc_id % 2 = 1"), log_ratios).filter(
            "NOT base_failed"
        )
    )
    confusion = Counter((row["quality"], row["kept"]) for row in rows)
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.2 * confusion[0, False]
    )
