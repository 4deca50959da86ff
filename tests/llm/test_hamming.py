"""Test multi-index hashing against a brute-force Hamming distance search."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from cindergrid.frames import create_small_dataframe
from cindergrid.llm import hamming, queries
from cindergrid.llm.hamming import MultiIndex, find_nearest_codes, binary_quantise
from tests.compare import assert_same_rows
from tests.llm.corpora import sample_rows, with_conflicting_columns

SCHEMA = "vec_id bigint, code binary"


def brute_force_knn(query_rows: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    query_rows, rows = (
        {row for row in side if row[0] is not None and row[1]}
        for side in (query_rows, rows)
    )
    result = []
    for query_id, query in query_rows:
        candidates = [
            (vec_id, int.from_bytes(code))
            for vec_id, code in rows
            if len(code) == len(query)
        ]
        nearest = sorted(
            ((code ^ int.from_bytes(query)).bit_count(), vec_id)
            for vec_id, code in candidates
        )
        result += [
            (query_id, vec_id, distance, rank)
            for rank, (distance, vec_id) in enumerate(nearest[:k], 1)
        ]
    return result


@settings(deadline=None, max_examples=60)
@given(
    st.integers(1, 300),
    st.integers(1, 17),
    st.integers(1, 12),
    st.sampled_from([2, 16, 256]),
    st.integers(0, 99),
)
def test_multi_index_returns_exact_top_k(n_codes, n_bytes, k, n_values, seed):
    rng = np.random.default_rng(seed)
    k = min(k, n_codes)
    codes, query_codes = (
        rng.integers(0, n_values, (count, n_bytes), np.uint8) for count in (n_codes, 9)
    )
    scores = np.bitwise_count(query_codes[:, None] ^ codes).sum(
        axis=2, dtype=np.int64
    ) * n_codes + np.arange(n_codes)
    assert np.array_equal(
        MultiIndex(codes).search(query_codes, k), np.sort(scores)[:, :k]
    )


def test_sharded_search_matches_brute_force_on_ties_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(hamming, "STEP_SIZE", 50)
    rng = random.Random(10)
    rows = list(
        enumerate(
            rng.choice([b"hot!", rng.randbytes(4), rng.randbytes(4)])
            for _ in range(900)
        )
    )
    rows += [
        *rows[:5],
        (None, b"abcd"),
        (1000, None),
        (1020, b""),
        (1040, b"longer"),
        (-1, b"Longer"),
        (20, b"more"),
    ]
    query_rows = [row for row in rows if row[0] is None or row[0] % 20 == 0] + [
        (2000, b"x")
    ]
    dfs = [
        with_conflicting_columns(
            create_small_dataframe(spark, side, SCHEMA), "shard", "rank"
        )
        for side in (query_rows, rows)
    ]
    assert_same_rows(
        find_nearest_codes(*dfs, k=7, shard_rows=250, block_queries=20),
        brute_force_knn(query_rows, rows, 7),
    )


def test_binary_quantise_sets_bits_for_positive_values(spark):
    vectors = [
        ([1.0, -1.0, 0.0, None, float("nan"), 2.0, -0.0, 0.5, 3.0],),
        ([],),
        (None,),
    ]
    codes = create_small_dataframe(spark, vectors, "vector array<float>").select(
        binary_quantise("vector")
    )
    assert_same_rows(codes, [(bytes([0b10000101, 0b10000000]),), (None,), (None,)])


def test_nearest_embeddings_match_brute_force_on_sample_data(spark, sample_dir):
    embeddings = sample_rows(sample_dir, "embeddings")
    rows = [
        (row["vec_id"], np.packbits(np.array(row["embedding"]) > 0).tobytes())
        for row in embeddings
    ]
    query_rows = [row for row in rows if row[0] % 20 == 0]
    assert_same_rows(
        queries.nearest_embeddings(spark, sample_dir),
        brute_force_knn(query_rows, rows, 10),
    )
