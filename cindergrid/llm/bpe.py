"""Byte-level BPE encoding and decoding on NumPy matrices.

The pre-tokenized pieces in each slice of texts are deduplicated and bucketed by length, and each bucket is padded
to a matrix. At each step, every row merges its leftmost lowest-rank pair and shifts the remaining symbols left.
Rows with no merges left are removed from the matrix.
"""

import base64
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from cindergrid.llm.batches import (
    Computation,
    build_binary_array,
    flatten_binary,
    lengths_to_offsets,
    with_arrow_columns,
)
from cindergrid.llm.pieces import PRETOKENIZE_PATTERN, PreTokenizer
from cindergrid.llm.token_counts import MERGED_AWAY, Merges, merge_symbols

# Merge cost is quadratic in row width, so pieces too long for the last bucket use a heap, which gives the same IDs.
BUCKET_WIDTHS = (4, 8, 12, 16, 24, 32, 64, 128, 256, 1024)
ID_TYPE = np.dtype("<u4")
_NO_RANK = np.iinfo(np.int32).max
_FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def encode(
    docs: DataFrame,
    ranks_file: str | Path,
    pattern: str = PRETOKENIZE_PATTERN,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize ``text`` using a file of base64 tokens and their ranks, adding ``n_tokens`` and ``token_ids``.

    The IDs are an array or, with ``packed``, a binary of little-endian 32-bit integers. ``round_trip`` also decodes
    them in the same pass, into the binary column ``decoded``. There are no special tokens. Null or empty text yields
    no IDs. Every row is encoded independently, including duplicates, and texts and words are never truncated.
    """
    vocabulary = _broadcast_vocabulary(docs.sparkSession, ranks_file)

    def build_encoder() -> Computation:
        codec = _Codec(*vocabulary.value)
        pretokenize = PreTokenizer(pattern)

        def encode_slice(texts: pa.Array) -> list:
            ids, offsets = codec.encode(
                [pretokenize(text or "") for text in texts.to_pylist()]
            )
            if packed:
                token_ids = build_binary_array(
                    ids.astype(ID_TYPE), offsets * ID_TYPE.itemsize
                )
            else:
                token_ids = pa.ListArray.from_arrays(offsets, ids)
            return [
                np.diff(offsets),
                token_ids,
                *([codec.decode(ids, offsets)] if round_trip else []),
            ]

        return encode_slice

    schema = f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return with_arrow_columns(
        docs,
        "text",
        f"{schema}, decoded binary" if round_trip else schema,
        build_encoder,
    )


def decode(encoded: DataFrame, ranks_file: str | Path) -> DataFrame:
    """Decode packed or unpacked ``token_ids`` into the binary column ``decoded``.

    A null or empty list decodes to empty bytes. An out-of-vocabulary ID fails the job.
    """
    vocabulary = _broadcast_vocabulary(encoded.sparkSession, ranks_file)

    def build_decoder() -> Computation:
        codec = _Codec(*vocabulary.value)
        return lambda token_ids: [codec.decode(*_flatten_token_ids(token_ids))]

    return with_arrow_columns(encoded, "token_ids", "decoded binary", build_decoder)


def _flatten_token_ids(token_ids: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    if pa.types.is_list(token_ids.type):
        return token_ids.flatten().to_numpy(), lengths_to_offsets(
            pc.list_value_length(token_ids).fill_null(0).to_numpy()
        )
    data, offsets = flatten_binary(token_ids)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def _broadcast_vocabulary(spark: SparkSession, ranks_file: str | Path) -> Broadcast:
    """Broadcast the tokens indexed by rank, and a (left, right, merged) row for each split of a token into two tokens."""
    lines = (
        line.split() for line in Path(ranks_file).read_bytes().splitlines() if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{ranks_file} lacks a token for some single byte")
    pairs = [
        (ranks[token[:split]], ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    tokens_by_rank = {rank: token for token, rank in ranks.items()}
    tokens = pa.array(
        map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
    )
    return spark.sparkContext.broadcast(
        (tokens, np.array(pairs, np.int32).reshape(-1, 3))
    )


class _MergeRankTable:
    """A linear-probing hash table from token ID pairs to merge ranks, with vectorised lookups."""

    def __init__(self, pairs: np.ndarray) -> None:
        self._bits = (8 * len(pairs) + 1).bit_length()
        keys = self._key(pairs[:, 0], pairs[:, 1])
        order = np.argsort(home_slots := self._home(keys))
        # Insert keys in home-slot order. On a collision, a key takes the slot after the previous key's.
        insert_index = np.arange(len(keys))
        slots = np.maximum.accumulate(home_slots[order] - insert_index) + insert_index
        self._keys = np.full((1 << self._bits) + len(keys), -1)
        self._ranks = np.full(len(self._keys), _NO_RANK, np.int32)
        self._keys[slots], self._ranks[slots] = keys[order], pairs[order, 2]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left, right).ravel()
        slots = self._home(keys)
        pending = np.arange(len(keys))
        while pending.size:
            probed_keys = self._keys[slots[pending]]
            pending = pending[(probed_keys != keys[pending]) & (probed_keys >= 0)]
            slots[pending] += 1
        return self._ranks[slots].reshape(left.shape)

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * _FIBONACCI_HASH_MULTIPLIER
            >> np.uint64(64 - self._bits)
        ).view(np.int64)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


class _Codec:
    def __init__(self, tokens: pa.Array, pairs: np.ndarray) -> None:
        self._tokens = tokens
        self._pairs = pairs
        self._table = _MergeRankTable(pairs)
        single_bytes = pa.array([bytes([byte]) for byte in range(256)], tokens.type)
        self._byte_ids = pc.index_in(single_bytes, tokens).to_numpy()

    def encode(self, pieces_by_text: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts, and the offsets delimiting each text."""
        pieces = pa.array(
            list(chain.from_iterable(pieces_by_text)), pa.large_binary()
        ).dictionary_encode()
        if len(pieces) == 0:
            return np.zeros(0, np.int32), np.zeros(len(pieces_by_text) + 1, np.int64)
        encoded = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return (
            encoded.values.to_numpy(),
            encoded.offsets.to_numpy()[
                lengths_to_offsets(list(map(len, pieces_by_text)))
            ],
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("a token id is not in the vocabulary")
        data, byte_offsets = flatten_binary(tokens)
        return build_binary_array(data, byte_offsets[offsets])

    def _encode_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        """Return each piece's token IDs. They are staged at its byte positions, as tokens never outnumber bytes."""
        data, offsets = flatten_binary(pieces)
        symbols = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        ids = np.full(len(data), _NO_RANK, np.int32)
        # By rank file convention, a piece that is already in the vocabulary is encoded as that single token.
        ids[starts] = pc.index_in(pieces, self._tokens).fill_null(_NO_RANK).to_numpy()
        lengths[ids[starts] != _NO_RANK] = 0
        for prev_width, width in pairwise((0, *BUCKET_WIDTHS)):
            bucket = np.flatnonzero((prev_width < lengths) & (lengths <= width))
            positions = starts[bucket, None] + np.arange(width)
            matrix = np.where(
                np.arange(width) < lengths[bucket, None],
                symbols.take(positions, mode="clip"),
                _NO_RANK,
            )
            for rows, merged in self._merge_rows(matrix):
                is_id = merged != _NO_RANK
                ids[positions[rows, : merged.shape[1]][is_id]] = merged[is_id]
        for piece_index in np.flatnonzero(lengths > BUCKET_WIDTHS[-1]):
            span = slice(offsets[piece_index], offsets[piece_index + 1])
            merge_symbols(merged := symbols[span].tolist(), self._merges)
            ids[span] = merged
        is_id = (ids != _NO_RANK) & (ids != MERGED_AWAY)
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(is_id)[offsets], ids[is_id]
        )

    def _merge_rows(
        self, matrix: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Apply BPE merges iteratively, yielding the indices and padded token IDs of rows as they finish."""
        rows = np.arange(len(matrix))
        matrix = np.pad(matrix, ((0, 0), (1, 1)), constant_values=_NO_RANK)
        ranks = self._table.ranks(matrix[:, :-1], matrix[:, 1:])
        while rows.size:
            merge_pos = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(rows)), merge_pos]
            if not (can_merge := merged != _NO_RANK).all():
                yield rows[~can_merge], matrix[~can_merge, 1:-1]
                rows, matrix, ranks, merge_pos, merged = (
                    arr[can_merge] for arr in (rows, matrix, ranks, merge_pos, merged)
                )
            is_before_merge = np.arange(ranks.shape[1]) < merge_pos[:, None]
            matrix = np.where(is_before_merge, matrix[:, :-1], matrix[:, 1:])
            ranks = np.where(is_before_merge[:, :-1], ranks[:, :-1], ranks[:, 1:])
            row_indices = np.arange(len(rows))
            matrix[row_indices, merge_pos] = merged
            ranks[row_indices, merge_pos - 1] = self._table.ranks(
                matrix[row_indices, merge_pos - 1], merged
            )
            ranks[row_indices, merge_pos] = self._table.ranks(
                merged, matrix[row_indices, merge_pos + 1]
            )

    @cached_property
    def _merges(self) -> Merges:
        ranks = [{} for _ in range(len(self._tokens))]
        for left, right, rank in self._pairs.tolist():
            ranks[left][right] = rank
        return Merges(ranks, range(len(ranks)))
