"""Test token counting and BPE encoding against the reference tokenizer libraries."""

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from cindergrid.frames import create_small_dataframe
from cindergrid.llm import bpe, queries, token_counts
from cindergrid.llm.pieces import PRETOKENIZE_PATTERN, vocabulary_path
from cindergrid.llm.token_counts import Merges, count_tokens, merge_symbols
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    documents,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(1)
    repeated_chars = [
        char * length
        for char in "a =é"
        for length in (2, 3, 5, 17, 33, 255, 1024, 1025)
    ]
    random_texts = [
        "".join(rng.choices("ab e\n'sß字9.", k=rng.randint(1, 300))) for _ in range(200)
    ]
    long_texts = [
        generate_text(rng, 500_000, "de"),
        generate_text(rng, 40_000).replace(" ", ""),
        " " * 200_000,
    ]
    return [*EDGE_CASE_TEXTS, *repeated_chars, *random_texts, *long_texts]


@pytest.fixture(scope="module")
def ranks_file():
    return vocabulary_path(queries.ENCODING_RANKS)


@pytest.fixture(scope="module")
def tokenizer_file():
    return vocabulary_path(queries.COUNTING_TOKENIZER)


@pytest.fixture(scope="module")
def library_ids(ranks_file):
    lines = map(bytes.split, ranks_file.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def reference_token_counts(tokenizer_file, texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    merges = Merges(
        [{1: {2: 0, 1: 1}, 7: {8: 2}}.get(left, {}) for left in range(10)],
        merged=[8, 7, 9],
    )
    assert merge_symbols(symbols := [1, 1, 1, 1, 2], merges) == 2 and symbols == [
        7,
        -1,
        1,
        8,
        -1,
    ]
    assert merge_symbols(symbols := [1, 1, 1, 2], merges) == 3 and symbols == [
        9,
        -1,
        -1,
        -1,
    ]
    assert merge_symbols([], merges) == 0


def test_token_counts_match_reference_on_edge_cases_and_long_texts(
    spark, monkeypatch, tokenizer_file, texts
):
    monkeypatch.setattr(token_counts, "REMEMBERED_PIECES", 1500)
    rows = collect_sorted(
        count_tokens(
            with_conflicting_columns(documents(spark, texts), "n_tokens", "_1"),
            tokenizer_file,
        )
    )
    assert [row["n_tokens"] for row in rows] == reference_token_counts(
        tokenizer_file, texts
    )
    assert rows[0] == {
        "doc_id": 0,
        "text": None,
        "a.b": "own a.b",
        "_1": "own _1",
        "n_tokens": 0,
    }


def test_token_counts_match_reference_on_sample_corpus(
    spark, sample_dir, tokenizer_file
):
    texts = [row["text"] for row in sample_rows(sample_dir)]
    expected = [
        (len(text.encode()), n, n > 512)
        for text, n in zip(texts, reference_token_counts(tokenizer_file, texts))
    ]
    assert [
        tuple(row.values())[1:]
        for row in collect_sorted(queries.token_counts(spark, sample_dir))
    ] == expected


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, ["x"]), vocabulary_path("word_bpe_49k.json"))


def test_token_ids_match_reference_and_round_trip(
    spark, ranks_file, library_ids, texts
):
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(spark, texts), "token_ids", "decoded"),
        ranks_file,
    )
    for row, text in zip(
        collect_sorted(bpe.decode(encoded_df, ranks_file)), texts, strict=True
    ):
        assert row["token_ids"] == library_ids(text or "") and row["n_tokens"] == len(
            row["token_ids"]
        )
        assert row["decoded"] == (text or "").encode() and row["a.b"] == "own a.b"


def test_decodes_packed_null_and_empty_token_ids(spark, ranks_file):
    packed_df = bpe.encode(documents(spark, EDGE_CASE_TEXTS), ranks_file, packed=True)
    decoded = [
        row["decoded"].decode()
        for row in collect_sorted(bpe.decode(packed_df, ranks_file))
    ]
    assert decoded == [text or "" for text in EDGE_CASE_TEXTS]
    missing_ids_df = create_small_dataframe(
        spark, [(1, None), (2, [])], "doc_id bigint, token_ids array<int>"
    )
    assert [
        row["decoded"] for row in collect_sorted(bpe.decode(missing_ids_df, ranks_file))
    ] == [b"", b""]


def test_decode_fails_on_unknown_token_id(spark, ranks_file):
    with pytest.raises(Exception, match="IndexError"):
        bpe.decode(
            create_small_dataframe(spark, [([60_000],)], "token_ids array<int>"),
            ranks_file,
        ).collect()


def test_encoding_digests_match_reference_on_sample_corpus(
    spark, sample_dir, library_ids
):
    for row, document in zip(
        collect_sorted(queries.encoding_digests(spark, sample_dir)),
        sample_rows(sample_dir),
        strict=True,
    ):
        ids = np.array(library_ids(document["text"]), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), document["text"].encode())
        ]
        assert list(row.values()) == [document["doc_id"], len(ids), *digests]
