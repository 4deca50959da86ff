"""Exact nearest-neighbour search over binary codes using multi-index hashing (Norouzi, Punjani and Fleet, 2014).

Codes are split into m segments, with one hash table per segment. Two codes at Hamming distance d differ by at most
d/m bits in some segment. A query therefore probes its segments at radius 0, 1, 2, ..., verifies the candidates,
and stops once every code at least as close as its k-th nearest is guaranteed to have been found.

Rows are hash-partitioned into shards and queries into blocks, both of bounded size. Each task indexes one shard and
searches it for one query block. Merging the per-shard top k gives the exact global top k.
"""

import math
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cindergrid.arrays import expand_ranges, batch_ranges_by_size
from cindergrid.functions.grid import explode_range
from cindergrid.llm.batches import flatten_binary, lengths_to_offsets
from cindergrid.llm.tables import checkpoint_and_coalesce

SHARD_ROWS, BLOCK_QUERIES = 1_000_000, 50_000
# Number of buckets a task probes, or candidates it verifies, per batch.
STEP_SIZE = 1 << 19
_FOUND_SCHEMA = "query_id bigint, code binary, vec_id bigint, distance bigint"
_UNFOUND = np.iinfo(np.int64).max


def binary_quantise(vector: Column | str) -> Column:
    """Quantise each dimension to 1 if positive, otherwise 0 (including null and NaN). A missing vector yields null."""

    def pack_byte(start: Column) -> Column:
        values = [F.nanvl(F.get(vector, start + bit), F.lit(0.0)) for bit in range(8)]
        bits = [
            F.when(value > 0, 128 >> bit).otherwise(0)
            for bit, value in enumerate(values)
        ]
        return F.lpad(F.hex(sum(bits)), 2, "0")

    starts = F.when(
        F.size(vector) > 0, F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8))
    )
    return F.unhex(F.array_join(F.transform(starts, pack_byte), ""))


def find_nearest_codes(
    queries: DataFrame,
    rows: DataFrame,
    k: int = 10,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
) -> DataFrame:
    """Return the ``vec_id``, Hamming ``distance`` and ``rank`` of the ``k`` nearest rows for each ``query_id``.

    Both inputs need an integer ``vec_id`` and a binary ``code``. Ties are broken by ascending ID. A query that also
    appears in ``rows`` matches itself. Only codes of equal length are compared, so a query may get fewer than ``k``
    results if there are too few candidates. Rows and queries are deduplicated, and those missing an ID or code are
    dropped. An ID with several distinct codes is treated as several rows or queries.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def clean_codes(df: DataFrame) -> DataFrame:
        distinct_codes = df.select(F.col("vec_id").cast("bigint"), "code").distinct()
        return checkpoint_and_coalesce(distinct_codes).filter(
            "vec_id IS NOT NULL AND length(code) > 0"
        )

    queries = clean_codes(queries)
    rows = clean_codes(rows)
    num_shards = math.ceil(rows.count() / shard_rows) or 1
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_blocks = math.ceil(
        max(queries.count() / block_queries, parallelism / num_shards)
    )
    partition_counts = {"shard": num_shards, "block": num_blocks}

    def partition_and_replicate(df: DataFrame, hash_col: str, replica_col: str):
        hashed = df.withColumn(
            hash_col,
            F.pmod(
                F.xxhash64("vec_id", "code"), F.lit(partition_counts[hash_col])
            ).cast("int"),
        )
        replicated = hashed.withColumn(
            replica_col,
            explode_range(F.lit(0), F.lit(partition_counts[replica_col] - 1)),
        )
        partitioned = replicated.withColumn("width", F.length("code")).repartition(
            num_shards * num_blocks, "width", "shard", "block"
        )
        return partitioned.groupBy("width", "shard", "block")

    cogrouped = partition_and_replicate(queries, "block", "shard").cogroup(
        partition_and_replicate(rows, "shard", "block")
    )
    candidates = cogrouped.applyInArrow(partial(_search_shard, k), _FOUND_SCHEMA)
    rank_window = Window.partitionBy("query_id", "code").orderBy("distance", "vec_id")
    return (
        candidates.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .drop("code")
    )


def _search_shard(k: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    query_indices = ids = distances = np.zeros(0, np.int64)
    if len(queries) and len(rows):
        rows = _first_k_per_code(rows, k)
        top_k = MultiIndex(_to_byte_matrix(rows)).search(
            _to_byte_matrix(queries), min(k, len(rows))
        )
        query_indices = np.repeat(np.arange(len(queries)), top_k.shape[1])
        distances, row_indices = np.divmod(top_k.ravel(), len(rows))
        ids = rows["vec_id"].to_numpy()[row_indices]
    query_rows = queries.take(query_indices)
    return pa.table(
        {
            "query_id": query_rows["vec_id"],
            "code": query_rows["code"],
            "vec_id": ids,
            "distance": distances,
        }
    )


def _first_k_per_code(rows: pa.Table, k: int) -> pa.Table:
    """Return the k lowest-ID rows for each code, sorted by ID. No other row can be in a query's top k."""
    rows = rows.sort_by([("code", "ascending"), ("vec_id", "ascending")])
    codes = _to_byte_matrix(rows)
    in_first_k = np.ones(len(rows), bool)
    in_first_k[k:] = (codes[k:] != codes[:-k]).any(axis=1)
    return rows.filter(in_first_k).sort_by("vec_id")


def _to_byte_matrix(table: pa.Table) -> np.ndarray:
    return flatten_binary(table["code"].combine_chunks())[0].reshape(len(table), -1)


class MultiIndex:
    """Per-segment hash tables over a byte matrix with one code per row. Each table has about one bucket per code."""

    def __init__(self, codes: np.ndarray) -> None:
        num_bits = 8 * codes.shape[1]
        self._segments = np.array_split(
            np.arange(num_bits), math.ceil(num_bits / max(len(codes).bit_length(), 4))
        )
        self._words = self._as_words(codes)
        self._tables = []
        for segment, keys in zip(self._segments, self._keys(codes), strict=True):
            self._tables.append(
                (
                    lengths_to_offsets(np.bincount(keys, minlength=1 << len(segment))),
                    np.argsort(keys),
                )
            )

    def search(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top k, nearest first, encoded as ``distance * num_codes + code_index``."""
        words = self._as_words(queries)
        keys = self._keys(queries)
        num_codes = len(self._words)
        top_k = np.full((len(queries), k), _UNFOUND)
        active = np.arange(len(queries))
        # Each iteration grows one segment's radius by one bit, after which all codes within ``covered_radius`` are found.
        for covered_radius in count():
            radius, segment = divmod(covered_radius, len(self._segments))
            offsets, postings = self._tables[segment]
            flip_masks = np.flatnonzero(
                np.bitwise_count(np.arange(len(offsets) - 1)) == radius
            )
            for query_batch in np.array_split(
                active, len(active) * len(flip_masks) // STEP_SIZE + 1
            ):
                buckets = (keys[segment][query_batch, None] ^ flip_masks).ravel()
                starts = offsets[buckets]
                stops = offsets[buckets + 1]
                for first, end in batch_ranges_by_size(stops - starts, STEP_SIZE):
                    probes, entries = expand_ranges(starts[first:end], stops[first:end])
                    query_indices = query_batch[(first + probes) // len(flip_masks)]
                    code_indices = postings[entries]
                    distance = np.bitwise_count(
                        words[query_indices] ^ self._words[code_indices]
                    ).sum(axis=1, dtype=np.int64)
                    self._keep_best(
                        top_k, query_indices, distance * num_codes + code_indices
                    )
            active = active[top_k[active, -1] // num_codes > covered_radius]
            if not active.size:
                return top_k

    @staticmethod
    def _keep_best(
        top_k: np.ndarray, query_indices: np.ndarray, score: np.ndarray
    ) -> None:
        """Merge verified candidates into ``top_k`` in place, deduplicating those found through multiple segments."""
        is_better = score < top_k[query_indices, -1]
        updated_queries = np.unique(query_indices[is_better])
        query_indices = np.concatenate(
            [query_indices[is_better], np.repeat(updated_queries, top_k.shape[1])]
        )
        score = np.concatenate([score[is_better], top_k[updated_queries].ravel()])
        order = np.lexsort([score, query_indices])
        query_indices = query_indices[order]
        score = score[order]
        is_new = (
            (np.diff(query_indices, prepend=-1) != 0)
            | (np.diff(score, prepend=0) != 0)
            | (score == _UNFOUND)
        )
        query_indices = query_indices[is_new]
        score = score[is_new]
        top_k[updated_queries] = score[
            np.searchsorted(query_indices, updated_queries)[:, None]
            + np.arange(top_k.shape[1])
        ]

    def _keys(self, codes: np.ndarray) -> list[np.ndarray]:
        keys = [np.zeros(len(codes), np.int32) for _ in self._segments]
        for key, segment in zip(keys, self._segments, strict=True):
            for bit in segment.tolist():
                key[:] = key << 1 | codes[:, bit // 8] >> bit % 8 & 1
        return keys

    @staticmethod
    def _as_words(codes: np.ndarray) -> np.ndarray:
        return np.pad(codes, ((0, 0), (0, -codes.shape[1] % 8))).view(np.uint64)
