"""Exact Jaccard self-join on word shingles, using a token-group matrix (Li, Yu and Koudas, "LES3", 2021).

1. Identical texts are deduplicated into one *set* of tokens (64-bit shingle hashes). All sets use the same token
   order, rarest first. Two similar sets must then share several prefix tokens, so only those are indexed.
2. Sets are partitioned into groups by their most frequent prefix token. Large groups are split into partitions of
   bounded size, and sets that share too few prefix tokens to have a match are pruned.
3. The matrix records which groups contain each token. Each query set probes enough of its rarest tokens that a
   group containing none of them cannot reach the required overlap. This avoids scanning all groups.
4. Each group stores the union of its members' tokens. A query's overlap with that union is an upper bound on its
   overlap with any member, so exact overlaps are computed only for queries whose bound reaches the threshold.

Tasks never emit the full edge list: verifying a group pair returns one row per set, with its match count and a
connected set. Counting matches in a family of near-duplicates requires comparing all pairs of its groups.
Deduplication needs no counts, so it first connects each large family with a subset of its edges, then compares the
family's groups only with groups outside it.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cindergrid.arrays import union_find_roots
from cindergrid.frames import is_broadcastable, hint_shuffle_join
from cindergrid.llm.batches import (
    count_buckets,
    hash_words,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from cindergrid.llm.expressions import fingerprint, pack_passthrough_columns
from cindergrid.llm.tables import checkpoint_and_coalesce, stored
from cindergrid.operators.components import connected_components, with_component
from cindergrid.operators.skew import join_groups, salted_join

COUNTERS = 1 << 22
GROUP_SETS, GROUP_TOKENS = 512, 100_000
# A token whose sets would fill more than CROWDED_GROUPS groups suggests a large family, found via FAMILY_COLUMNS tokens.
CROWDED_GROUPS, FAMILY_COLUMNS = 4, 4
NO_FAMILY = -1
COLUMNS_PER_PRODUCT = 4096
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

type Group = dict[str, np.ndarray]


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``width``-word shingles is at least ``percent`` percent.

    Words are split on ASCII whitespace, and only A-Z is lowercased. A text shorter than ``width`` words is one shingle.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def token_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct tokens of each text."""
        tokens, counts = self.tokens(texts)
        for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
            doc_tokens = np.sort(tokens[start:stop])
            yield np.concatenate(
                [doc_tokens[:1], doc_tokens[1:][doc_tokens[1:] != doc_tokens[:-1]]]
            )

    def tokens(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated tokens of all texts and the token count of each text."""
        words, counts = hash_words(texts)
        padding = np.where(counts > 0, (self.width - counts).clip(0), 0)
        words = np.pad(
            np.insert(words, np.repeat(counts.cumsum(), padding), 0), (0, self.width)
        )
        counts = counts + padding
        hashes = np.zeros(counts.sum(), np.uint64)
        for shift in range(self.width):
            hashes = (hashes + words[shift : shift + len(hashes)]) * _MULTIPLIER
            hashes ^= hashes >> np.uint64(29)
        is_complete = np.arange(len(hashes)) + self.width <= np.repeat(
            counts.cumsum(), counts
        )
        return hashes[is_complete].view(np.int64), (counts - self.width + 1).clip(0)

    def least_overlap(self, size: int) -> int:
        """Return the minimum number of tokens a set of this size shares with any match."""
        return -(-self.percent * size // 100)

    def least_overlap_with_larger(self, size: int) -> int:
        """Return the minimum number of tokens a set of this size shares with a match of equal or greater size."""
        return -(-2 * self.percent * size // (100 + self.percent))


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster rows on their full ``text``, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    ``component_id`` is the smallest id in the row's connected component, and ``n_links`` counts the other rows that
    match it directly. The threshold is inclusive. Null texts and texts without words have no shingles and no
    matches. Repeated rows count as ordinary duplicates, and a row with a null id still gets its component's id.
    """
    sets = _build_distinct_sets(docs, similarity)
    linked = _summarise_linked_sets(
        sets, _find_all_edges(docs, _find_candidates(sets), similarity)
    )
    set_stats = sets.select("key", "n_shingles").join(
        hint_shuffle_join(linked), "key", "left"
    )
    rows = salted_join(
        docs.select("doc_id", fingerprint("text").alias("key")),
        set_stats,
        _duplicate_counts(sets),
    )
    return rows.select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` (nulls last) in each ``cluster_near_duplicates`` component.

    Ties are broken by a hash of the row's content. Rows without words have no matches and are always kept.
    """
    sets = _build_distinct_sets(docs, similarity)
    linked = checkpoint_and_coalesce(
        _summarise_linked_sets(
            sets, _find_spanning_edges(docs, _find_candidates(sets), similarity)
        ).drop("n_links")
    )
    rows = pack_passthrough_columns(
        docs, [], doc_id=F.col("doc_id"), key=fingerprint("text")
    )
    unmatched = _join_by_text(rows, linked.select("key", "copies"), "left").filter(
        F.col("copies").isNull()
    )
    representatives = (
        _join_by_text(
            rows, linked.filter("is_first").select("key", "copies", "component_id")
        )
        .filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
        .groupBy("key")
        .agg(F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias("row"))
    )
    return unmatched.select("row").union(representatives.select("row")).select("row.*")


def _duplicate_counts(sets: DataFrame) -> DataFrame:
    return sets.select("key", F.col("copies").alias("count"))


def _join_by_text(rows: DataFrame, sets: DataFrame, how: str = "inner") -> DataFrame:
    """Join wide rows to their sets by fingerprint. Broadcast the sets if small enough, to avoid shuffling texts."""
    return (
        rows.join(F.broadcast(sets), "key", how)
        if is_broadcastable(sets)
        else salted_join(rows, sets, _duplicate_counts(sets), how)
    )


def _extra_prefix_length(size: int) -> int:
    """Return how many tokens to index beyond the minimum prefix. Each lets a query skip one of its most frequent."""
    return 3 + size // 50


def _build_distinct_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per distinct text, with a ``node`` id and its prefix tokens in ``leading``.

    Any match has at least ``min_shared`` of these tokens in its own prefix. A larger match has more than
    ``skippable`` of the first ``n_early``. Tokens are ordered by approximate frequency from hashed counters; a poor
    order affects performance but never loses a match.
    """
    counts = count_buckets(
        docs.select("text"),
        COUNTERS,
        lambda batch: _counter_index(similarity.tokens(batch["text"])[0]),
    )
    log_counts = docs.sparkSession.sparkContext.broadcast(
        (5 * np.log2(counts + 1)).astype(np.uint8)
    )

    def compute_prefix(tokens: np.ndarray) -> tuple:
        size = len(tokens)
        overlap = similarity.least_overlap(size)
        overlap_with_larger = similarity.least_overlap_with_larger(size)
        rarest_first = np.argsort(
            log_counts.value[_counter_index(tokens)], kind="stable"
        )
        prefix = tokens[rarest_first[: size - overlap + 1 + _extra_prefix_length(size)]]
        skippable = min(_extra_prefix_length(size), overlap_with_larger - 1)
        return (
            size,
            min(_extra_prefix_length(overlap) + 1, overlap),
            skippable,
            size - overlap_with_larger + 1 + skippable,
            prefix,
        )

    stat_cols = ["n_shingles", "min_shared", "skippable", "n_early"]

    def compute_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            *stats, prefixes = zip(
                *map(compute_prefix, similarity.token_sets(batch["text"])), strict=True
            )
            columns = [
                batch["key"],
                batch["doc_id"],
                *map(pa.array, stats),
                pa.array(prefixes, pa.list_(pa.int64())),
            ]
            yield pa.record_batch(columns, ["key", "doc_id", *stat_cols, "leading"])

    texts = docs.select(
        fingerprint("text").alias("key"), F.col("doc_id").cast("bigint"), "text"
    )
    schema = f"key binary, doc_id bigint, {' bigint, '.join(stat_cols)} bigint, leading array<bigint>"
    sets = map_batches(texts, compute_prefixes, schema).groupBy(
        "key", *stat_cols, "leading"
    )
    sets = sets.agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
    return stored(
        sets.withColumn("node", F.monotonically_increasing_id()), "shingle-sets"
    )


def _counter_index(tokens: np.ndarray) -> np.ndarray:
    return tokens & (COUNTERS - 1)


def _summarise_linked_sets(sets: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for matched sets; ``is_first`` marks each component's representative."""
    link_counts = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked = (
        sets.filter("n_shingles > 0")
        .join(hint_shuffle_join(link_counts), "node", "left")
        .select(
            "node",
            "key",
            "copies",
            "first_id",
            F.expr("coalesce(links, 0) + copies - 1").alias("n_links"),
        )
        .filter("n_links > 0")
    )
    linked = checkpoint_and_coalesce(
        with_component(linked, connected_components(edges.filter("a != b")))
    )
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "key")
    representatives = checkpoint_and_coalesce(
        linked.groupBy("component").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("count")
        )
    )
    return salted_join(
        linked, representatives.drop("count"), representatives.drop("first")
    ).selectExpr(
        "key",
        "copies",
        "n_links",
        "first.first_id AS component_id",
        "first.key = key AS is_first",
    )


def _find_all_edges(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find every edge among the candidates, counting it once at each endpoint."""
    members = _assign_groups(candidates)
    return _open_groups(
        docs,
        members,
        _find_candidate_group_pairs(*_build_probes_and_matrix(members), similarity),
        similarity,
    )


def _find_spanning_edges(
    docs: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find edges giving the same components as ``_find_all_edges``, omitting only edges within a connected family."""
    skewed = candidates.filter(
        F.col("tallest")[0]["height"] > CROWDED_GROUPS * GROUP_SETS
    )
    if skewed.isEmpty():
        return _find_all_edges(docs, candidates, similarity)
    sliced = skewed.withColumns(
        {"shared": _slice_keys(ahead=0), "probes": _slice_keys(ahead=1)}
    )
    seed_edges = _find_all_edges(docs, sliced, similarity)
    components = checkpoint_and_coalesce(
        connected_components(seed_edges.filter("a != b"))
    )
    large_components = (
        components.groupBy("component").count().filter(F.col("count") > GROUP_SETS)
    )
    families = join_groups(components, large_components, ["component"], "count").select(
        "node", "component"
    )
    with_family = candidates.join(hint_shuffle_join(families), "node", "left")
    members = _assign_groups(
        checkpoint_and_coalesce(
            with_family.withColumn("family", F.coalesce("component", "family")).drop(
                "component"
            )
        )
    )

    # Join probes to each token's families before expanding to groups, so intra-family pairs are never generated.
    probes, matrix = _build_probes_and_matrix(members)
    token_families = hint_shuffle_join(matrix.select("token", "family").distinct())
    should_compare = (F.col("family") == NO_FAMILY) | (F.col("family") != F.col("own"))
    cross_family_probes = (
        probes.withColumnRenamed("family", "own")
        .join(token_families, "token")
        .filter(should_compare)
    )
    return seed_edges.union(
        _open_groups(
            docs,
            members,
            _find_candidate_group_pairs(cross_family_probes, matrix, similarity),
            similarity,
        )
    )


def _slice_keys(ahead: int) -> Column:
    """Return a slice key for each of a set's most frequent prefix tokens.

    Each token's posting list is split into slices. The key identifies the slice ``ahead`` positions after the set's
    own, wrapping around at the end.
    """

    def slice_key(entry: Column) -> Column:
        n_slices = F.ceil(entry["height"] / GROUP_SETS)
        return F.xxhash64(
            entry["token"], (_partition_index(n_slices) + ahead) % n_slices
        )

    return F.transform("tallest", slice_key)


def _partition_index(n_partitions: Column) -> Column:
    """Assign a set to one of ``n_partitions`` equal hash ranges. Sets in one range stay adjacent for any other count."""
    return F.floor(F.shiftrightunsigned(F.xxhash64("key"), 32) / 2.0**32 * n_partitions)


def _find_candidates(sets: DataFrame) -> DataFrame:
    """Return sets passing the prefix filter, with their ``shared``, most frequent (``tallest``) and probe tokens."""
    postings = sets.select(
        "node", "n_early", F.posexplode("leading").alias("place", "token")
    )
    postings = postings.select(
        "token", "node", (F.col("place") < F.col("n_early")).alias("is_early")
    )
    token_counts = checkpoint_and_coalesce(
        postings.groupBy("token").count().filter("count > 1")
    )
    shared_tokens = (
        salted_join(
            postings, token_counts.withColumnRenamed("count", "height"), token_counts
        )
        .groupBy("node")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("height", "token", "is_early")), asc=False
            ).alias("columns")
        )
    )
    probe_prefix = F.filter("columns", lambda entry: entry["is_early"])
    return checkpoint_and_coalesce(
        shared_tokens.join(hint_shuffle_join(sets.drop("leading")), "node")
        .filter(F.size("columns") >= F.col("min_shared"))
        .select(
            *["node", "key", "copies", "n_shingles"],
            F.lit(NO_FAMILY).cast("bigint").alias("family"),
            F.slice("columns", 1, FAMILY_COLUMNS).alias("tallest"),
            F.col("columns.token").alias("shared"),
            F.slice(
                probe_prefix["token"],
                F.col("skippable").cast("int") + 1,
                F.size("columns"),
            ).alias("probes"),
        )
    )


def _assign_groups(candidates: DataFrame) -> DataFrame:
    """Assign a ``group`` by family, most frequent prefix token and size class, splitting groups that exceed capacity."""
    capacity = F.least(
        F.lit(GROUP_SETS), GROUP_TOKENS / F.pow(2, F.ceil(F.log2("n_shingles")))
    )
    sets = candidates.withColumns(
        {
            "room": capacity,
            "cohort": F.xxhash64("family", F.col("tallest")[0]["token"], capacity),
        }
    )
    oversized = checkpoint_and_coalesce(
        sets.groupBy("cohort", "room")
        .count()
        .filter("count > greatest(room, 1)")
        .drop("room")
    )
    if is_broadcastable(oversized):
        with_counts = sets.join(F.broadcast(oversized), "cohort", "left")
    else:
        with_counts = salted_join(sets, oversized, oversized, "left")
    return with_counts.withColumn(
        "group",
        F.xxhash64("cohort", _partition_index(F.ceil(F.col("count") / F.col("room")))),
    )


def _build_probes_and_matrix(members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each group's probe tokens and the token-group matrix, both with the range of set sizes per entry."""
    by_group = members.select(
        "group", "family", "n_shingles", "probes", "shared"
    ).repartition("group")

    def aggregate_tokens(tokens_col: str) -> DataFrame:
        exploded = by_group.select(
            "group", "family", "n_shingles", F.explode(tokens_col).alias("token")
        )
        size_bounds = F.min("n_shingles").alias("smallest"), F.max("n_shingles").alias(
            "largest"
        )
        return exploded.groupBy("token", "family", "group").agg(
            *size_bounds, F.count("*").alias("holders")
        )

    return aggregate_tokens("probes"), aggregate_tokens("shared")


def _find_candidate_group_pairs(
    probes: DataFrame, matrix: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find group pairs where one contains a token the other probes and the set sizes pass the length filter."""
    return checkpoint_and_coalesce(
        probes.alias("probe")
        .join(hint_shuffle_join(matrix.alias("matrix")), ["token", "family"])
        .filter("probe.group != matrix.group OR matrix.holders > 1")
        .filter(
            f"matrix.largest >= probe.smallest AND {similarity.percent} * matrix.smallest <= 100 * probe.largest"
        )
        .select(
            F.least("probe.group", "matrix.group").alias("queries_id"),
            F.greatest("probe.group", "matrix.group").alias("target_id"),
        )
        .distinct()
    )


def _open_groups(
    docs: DataFrame, members: DataFrame, pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify the candidate group pairs with ``_search_group_pairs`` and return the resulting edges."""
    groups = checkpoint_and_coalesce(
        _collect_group_tokens(docs, members, pairs, similarity)
    )
    for side in ("queries", "target"):
        pairs = pairs.join(
            hint_shuffle_join(groups.toDF(f"{side}_id", side)), f"{side}_id"
        )
    group_pairs = pairs.select(
        (F.col("queries_id") == F.col("target_id")).alias("is_own"), "queries", "target"
    )
    return checkpoint_and_coalesce(
        map_batches(
            group_pairs,
            partial(_search_group_pairs, similarity.percent),
            "a bigint, b bigint, links bigint",
        )
    )


def _collect_group_tokens(
    docs: DataFrame, members: DataFrame, pairs: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build the token ``union`` of each group in ``pairs``, with member tokens stored as indices (``places``) into it."""
    group_ids = pairs.select(
        F.explode(F.array("queries_id", "target_id")).alias("group")
    ).distinct()
    paired_members = checkpoint_and_coalesce(
        members.join(hint_shuffle_join(group_ids), "group").select(
            "key", "group", "node", "copies"
        )
    )
    texts = _join_by_text(
        docs.select(fingerprint("text").alias("key"), "text"), paired_members
    )
    grouped = texts.groupBy("group").agg(
        F.collect_set(F.struct("node", "copies", "text")).alias("members")
    )
    fields = {
        "nodes": "bigint",
        "copies": "bigint",
        "sizes": "bigint",
        "union": "bigint",
        "places": "int",
    }

    def encode_group(members: pa.StructArray) -> tuple[np.ndarray, ...]:
        sets = list(similarity.token_sets(members.field("text")))
        union, indices = np.unique(np.concatenate(sets), return_inverse=True)
        nodes, copies = (members.field(name).to_numpy() for name in ("node", "copies"))
        return (
            nodes,
            copies,
            np.array([len(tokens) for tokens in sets]),
            union,
            indices.astype(np.int32),
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, members in enumerate(batch["members"]):
                content = pa.StructArray.from_arrays(
                    [pa.array([array]) for array in encode_group(members.values)],
                    list(fields),
                )
                yield pa.record_batch(
                    {"group": batch["group"][row : row + 1], "content": content}
                )

    fields_ddl = ", ".join(f"{name}: array<{dtype}>" for name, dtype in fields.items())
    return map_batches(
        grouped, encode_batches, f"group bigint, content struct<{fields_ddl}>"
    )


def _search_group_pairs(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Per group pair, yield each matched set ``a``, the smallest connected node ``b`` and its count of matching rows."""
    for batch in batches:
        results = [np.zeros((3, 0), np.int64)]
        for is_self_pair, *pair in zip(
            batch["is_own"].to_pylist(), batch["queries"], batch["target"], strict=True
        ):
            queries, target = (
                {name: field.values.to_numpy() for name, field in side.items()}
                for side in pair
            )
            left, right = _find_similar_pairs(queries, target, percent)
            left, right = (
                (left[left < right], right[left < right])
                if is_self_pair
                else (left, right)
            )
            if left.size:
                nodes, endpoints = np.unique(
                    [queries["nodes"][left], target["nodes"][right]],
                    return_inverse=True,
                )
                link_counts = np.zeros(len(nodes), np.int64)
                np.add.at(
                    link_counts,
                    endpoints,
                    np.stack([target["copies"][right], queries["copies"][left]]),
                )
                results.append(
                    np.stack(
                        [
                            nodes,
                            nodes[union_find_roots(len(nodes), *endpoints)],
                            link_counts,
                        ]
                    )
                )
        yield pa.record_batch(list(np.hstack(results)), ["a", "b", "links"])


def _find_similar_pairs(
    queries: Group, target: Group, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of matching members of two groups, pruning queries by their overlap with the target's union."""
    positions = np.searchsorted(target["union"], queries["union"]).clip(
        max=len(target["union"]) - 1
    )
    is_common = target["union"][positions] == queries["union"]
    upper_bounds = np.add.reduceat(
        is_common[queries["places"]],
        lengths_to_offsets(queries["sizes"])[:-1],
        dtype=np.int64,
    )
    candidates = np.flatnonzero(100 * upper_bounds >= percent * queries["sizes"])
    if not candidates.size:
        return candidates, candidates
    overlaps = np.zeros((len(candidates), len(target["sizes"])), np.int64)
    common = np.flatnonzero(is_common)
    for start in range(0, len(common), COLUMNS_PER_PRODUCT):
        token_indices = common[start : start + COLUMNS_PER_PRODUCT]
        overlaps += (
            _incidence_matrix(queries, token_indices)[candidates]
            @ _incidence_matrix(target, positions[token_indices]).T
        ).astype(np.int64)
    union_sizes = queries["sizes"][candidates, None] + target["sizes"] - overlaps
    rows, members = np.nonzero(100 * overlaps >= percent * union_sizes)
    return candidates[rows], members


def _incidence_matrix(group: Group, token_indices: np.ndarray) -> np.ndarray:
    """Build a binary member-by-token matrix for the given indices into the group's token union."""
    token_to_column = np.full(len(group["union"]), len(token_indices))
    token_to_column[token_indices] = np.arange(len(token_indices))
    matrix = np.zeros((len(group["sizes"]), len(token_indices) + 1), np.float32)
    matrix[
        np.repeat(np.arange(len(matrix)), group["sizes"]),
        token_to_column[group["places"]],
    ] = 1
    return matrix[:, :-1]
