"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from cindergrid.arrays import union_find_roots
from cindergrid.frames import create_small_dataframe
from cindergrid.llm import jaccard, queries
from cindergrid.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    generate_text,
    sample_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string"


def brute_force_duplicate_clusters(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    def hash_shingles(text: str | None) -> set[int]:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - similarity.width + 1, bool(words)))
        return {
            hash(tuple(words[start : start + similarity.width])) for start in starts
        }

    def are_similar(a: set, b: set) -> bool:
        min_size, max_size = sorted([len(a), len(b)])
        overlap = len(a & b) if 100 * min_size >= similarity.percent * max_size else 0
        return overlap > 0 and 100 * overlap >= similarity.percent * (
            min_size + max_size - overlap
        )

    shingles = [hash_shingles(text) for _, text in rows]
    edges = np.array(
        [
            (a, b)
            for a, b in combinations(range(len(rows)), 2)
            if are_similar(shingles[a], shingles[b])
        ]
    )
    roots = union_find_roots(len(rows), *edges.T)
    degrees = Counter(edges.ravel().tolist())
    min_doc_ids = {}
    for (doc_id, _), root in zip(rows, roots, strict=True):
        if doc_id is not None:
            min_doc_ids[root] = min(doc_id, min_doc_ids.get(root, doc_id))
    return [
        (doc_id, len(shingles[i]), min_doc_ids.get(roots[i]), degrees[i])
        for i, (doc_id, _) in enumerate(rows)
    ]


def build_edge_case_corpus() -> list[tuple]:
    """Build a corpus of near-duplicate chains and clusters of varying length, a shared passage, and edge cases."""
    rng = random.Random(6)

    def mutate(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            position = rng.choice([0, len(words), rng.randint(0, len(words))])
            words[position : position + rng.randint(0, 2)] = generate_text(
                rng, rng.randint(0, 2)
            ).split()
        return " ".join(words)

    texts = list(EDGE_CASE_TEXTS)
    shared_passage = generate_text(rng, 60)
    hot_text = generate_text(rng, 120)
    for n_words in [*range(1, 30), 50, 90, 200, 400]:
        text = generate_text(rng, n_words)
        texts += [text := mutate(text, 1 + n_words // 100) for _ in range(8)]
    texts += [
        f"{shared_passage} {generate_text(rng, rng.randint(0, 30))}" for _ in range(80)
    ]
    texts += [hot_text] * 100 + [
        mutate(hot_text, rng.randint(1, 4)) for _ in range(150)
    ]
    texts += [hot_text.upper(), hot_text.replace(" ", "\t\n")]
    texts += [
        long_text := generate_text(rng, 60_000),
        mutate(long_text, 300),
        "É à",
        "é à",
        None,
    ]
    rng.shuffle(texts)
    return [
        *enumerate(texts),
        (None, hot_text),
        (None, "no id"),
        (None, None),
        (3, texts[3]),
        (4, "another text of id 4"),
    ]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(3, 90), SimilarityConfig(5, 80), SimilarityConfig(1, 50)],
    ids=str,
)
def test_clusters_match_brute_force_on_edge_cases(spark, monkeypatch, similarity):
    monkeypatch.setattr(jaccard, "GROUP_SETS", 16)
    if similarity.width == 5:
        monkeypatch.setattr("cindergrid.frames.MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr("cindergrid.operators.skew.ROWS_PER_SALT", 20)
    rows = build_edge_case_corpus()
    docs = with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMA), "key", "n_shingles", "node"
    )
    assert_same_rows(
        cluster_near_duplicates(docs, similarity),
        brute_force_duplicate_clusters(rows, similarity),
    )


def test_clusters_match_brute_force_on_sample_corpus(spark, sample_dir):
    rows = [(row["doc_id"], row["text"]) for row in sample_rows(sample_dir)]
    assert_same_rows(
        queries.near_duplicate_classes(spark, sample_dir),
        brute_force_duplicate_clusters(rows, SimilarityConfig(3, 90)),
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    at_threshold = [
        (7, "a b c d e f g h i"),
        (5, "a b c d e f g h"),
        (None, "A b c d e f g h"),
    ]
    below_threshold = [(1, "j k l m n o p q"), (2, "j k l m n o p")]
    duplicates = [(9, "twice"), (9, "twice"), (None, "no id"), (None, "no id")]
    blank_rows = [(10, None), (11, " "), (11, " ")]
    docs = with_conflicting_columns(
        create_small_dataframe(
            spark, at_threshold + below_threshold + duplicates + blank_rows, SCHEMA
        ),
        "copies",
        "row",
    )
    expected = [
        at_threshold[1],
        *below_threshold,
        duplicates[0],
        duplicates[2],
        *blank_rows,
    ]
    assert_same_rows(
        drop_near_duplicates(docs),
        [(*row, "own a.b", "own copies", "own row") for row in expected],
    )


def test_chaining_groups_preserves_connected_components(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "GROUP_SETS", 8)
    rows = list(enumerate(text for _, text in build_edge_case_corpus()))
    expected_ids = {
        (component_id,)
        for _, _, component_id, _ in brute_force_duplicate_clusters(
            rows, SimilarityConfig()
        )
    }
    assert_same_rows(
        drop_near_duplicates(create_small_dataframe(spark, rows, SCHEMA)).select(
            "doc_id"
        ),
        sorted(expected_ids),
    )


def test_deduplicates_large_cluster_without_comparing_all_group_pairs(
    spark, monkeypatch
):
    n_groups = 200
    group_size = 16
    pair_counts = []
    original_open_groups = jaccard._open_groups

    def spy_open_groups(docs, members, pairs, similarity):
        pair_counts.append(pairs.count())
        return original_open_groups(docs, members, pairs, similarity)

    monkeypatch.setattr(jaccard, "GROUP_SETS", group_size)
    monkeypatch.setattr(jaccard, "_open_groups", spy_open_groups)
    rng = random.Random(3)
    words = generate_text(rng, 120).split()
    edit_positions = [rng.randrange(len(words)) for _ in range(n_groups * group_size)]
    near_duplicates = [
        " ".join([*words[:pos], f"edit{i}", *words[pos + 1 :]])
        for i, pos in enumerate(edit_positions)
    ]
    below_threshold_text = " ".join(words[:100] + generate_text(rng, 20).split())
    docs = create_small_dataframe(
        spark, list(enumerate([*near_duplicates, below_threshold_text])), SCHEMA
    )
    assert_same_rows(
        drop_near_duplicates(docs).select("doc_id"), [(0,), (len(near_duplicates),)]
    )
    assert sum(pair_counts) < 10 * n_groups
