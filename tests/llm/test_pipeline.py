"""Test each stage of the corpus pipeline. All texts and addresses are synthetic."""

import random

import pytest

import corpus_pipeline
from cindergrid.frames import create_small_dataframe
from cindergrid.llm.tables import CORPUS_SCHEMAS, stored
from tests.llm.corpora import collect_sorted, generate_text, with_conflicting_columns

CLEAN = 600


def corpus() -> list[tuple]:
    rng = random.Random(11)
    langs = rng.choices(["en", "de", "fr"], [8, 1, 1], k=CLEAN)
    rows = [
        (doc_id, generate_text(rng, 80, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [
        (1000, None, "en"),
        (1001, "", None),
        (1002, "12 34", "de"),
        (1003, "совсем другой язык", None),
    ]
    rows += [
        rows[0],
        (1004, rows[1][1], None),
        (1005, f"{rows[2][1]} and more", rows[2][2]),
    ]
    rows += [
        (1006, f"{generate_text(rng, 50, 'de')} ann@example.com", None),
        (None, generate_text(rng, 20_000), "en"),
    ]
    return [(*row, None, len(row[1] or "")) for row in rows]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory) -> dict[str, list[dict]]:
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [(doc_id, 1, 0) for doc_id in range(0, CLEAN, 2)] + [
        (0, 1, None),
        (None, 0, 1),
        (1, None, None),
    ]
    create_small_dataframe(spark, labels, CORPUS_SCHEMAS["labels"]).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    docs = create_small_dataframe(spark, corpus(), CORPUS_SCHEMAS["documents"])
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(
            stage(
                spark,
                with_conflicting_columns(
                    docs, "score", "key", "spans", "quality", "n_tokens"
                ),
                data_dir,
            ),
            name,
        )
        results[name] = collect_sorted(docs)
    return results


def get_doc_ids(rows: list[dict]) -> list:
    return [row["doc_id"] for row in rows]


def test_intermediate_stages_return_document_columns(outputs):
    assert [list(rows[0]) for rows in outputs.values()][:-1] == [
        corpus_pipeline.COLUMNS
    ] * 4


def test_language_id_drops_unidentified_texts_and_fills_missing_languages(outputs):
    assert get_doc_ids(outputs["language_id"]) == [
        0,
        *range(CLEAN),
        1004,
        1005,
        1006,
        None,
    ]
    assert outputs["language_id"][-2]["lang"] == "de"


def test_removes_exact_and_near_duplicates(outputs):
    assert get_doc_ids(outputs["near_duplicates"]) == [*range(CLEAN), 1006, None]


def test_redaction_only_changes_text_containing_email(outputs):
    rows = zip(outputs["near_duplicates"], outputs["personal_data"], strict=True)
    (changed,) = [after for before, after in rows if before != after]
    assert changed["text"].endswith(" [EMAIL]") and changed["n_chars"] == len(
        changed["text"]
    )


def test_mixture_matches_target_weights(outputs):
    word_counts = [
        sum(
            len(row["text"].split()) for row in outputs["mixing"] if row["lang"] == lang
        )
        for lang in ("de", "fr")
    ]
    total_words = sum(len(row["text"].split()) for row in outputs["personal_data"])
    assert [count / total_words for count in word_counts] == pytest.approx(
        [0.18 / 0.84] * 2, abs=0.02
    )


def test_bpe_encodes_every_document_losslessly(outputs):
    assert get_doc_ids(outputs["bpe_encoding"]) == get_doc_ids(outputs["mixing"])
    assert all(
        row["is_lossless"] and row["n_tokens"] == len(row["token_ids"]) > 0
        for row in outputs["bpe_encoding"]
    )


def test_stages_handle_all_null_row(spark, tmp_path):
    for table in ("documents", "labels"):
        null_row = (None,) * len(CORPUS_SCHEMAS[table].split(","))
        create_small_dataframe(spark, [null_row], CORPUS_SCHEMAS[table]).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    assert [
        len(stage(spark, docs, str(tmp_path)).collect())
        for _, stage in corpus_pipeline.STAGES
    ] == [0, 1, 1, 1, 1]
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
