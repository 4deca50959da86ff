"""Count BPE tokens using a heap and a linked list, without materialising the token id sequence."""

import json
import re
from collections.abc import Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from cindergrid.llm.batches import with_arrow_columns
from cindergrid.llm.pieces import PreTokenizer

# Limits for the per-task token count cache: maximum number of pieces, and maximum characters per piece.
REMEMBERED_PIECES, REMEMBERED_LENGTH = 600_000, 64
MERGED_AWAY = -1


class Merges(NamedTuple):
    """BPE merge table: ``ranks[left][right]`` is a pair's merge rank, and ``merged[rank]`` the resulting symbol."""

    ranks: list[dict[int, int]]
    merged: Sequence[int]


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Add ``n_tokens``: the token count of each full ``text`` under a byte-level BPE ``tokenizer.json``.

    No BOS or EOS tokens are inserted, and each occurrence of an added token counts as one. Null or empty text has
    0 tokens. Rows, including duplicates, are counted independently in O(n log n) for a word of any length.
    Pairs of equal rank merge leftmost first. The tokenizer file is read only on the driver.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        _read_tokenizer(tokenizer_file)
    )
    return with_arrow_columns(
        docs,
        "text",
        "n_tokens bigint",
        lambda: _TokenCountCache(*tokenizer.value).of_texts,
    )


def merge_symbols(symbols: list[int], merges: Merges) -> int:
    """Merge the lowest-ranked adjacent pair in place until none remain, and return the number of merges.

    The merged symbol takes the left position, and the right is set to the ``MERGED_AWAY`` tombstone. Each heap entry
    packs a pair's rank and position into one integer. An entry is stale if the rank at that position has changed.
    """
    (ranks, merged), n_symbols = merges, len(symbols)
    pair_ranks = [*[ranks[left].get(right) for left, right in pairwise(symbols)], None]
    heap = [
        rank * n_symbols + position
        for position, rank in enumerate(pair_ranks)
        if rank is not None
    ]
    heapify(heap)
    prev_links = [*range(-1, n_symbols)]
    next_links = [*range(1, n_symbols + 1)]
    n_merges = 0
    while heap:
        rank, left = divmod(heappop(heap), n_symbols)
        if pair_ranks[left] != rank:
            continue
        n_merges += 1
        prev_pos, right = prev_links[left], next_links[left]
        next_links[left] = next_pos = next_links[right]
        prev_links[next_pos] = left
        symbols[left] = symbol = merged[rank]
        symbols[right] = MERGED_AWAY
        pair_ranks[left] = pair_ranks[right] = None
        if prev_pos >= 0:
            pair_ranks[prev_pos] = rank = ranks[symbols[prev_pos]].get(symbol)
            if rank is not None:
                heappush(heap, rank * n_symbols + prev_pos)
        if next_pos < n_symbols:
            pair_ranks[left] = rank = ranks[symbol].get(symbols[next_pos])
            if rank is not None:
                heappush(heap, rank * n_symbols + left)
    return n_merges


class _TokenCountCache(dict):
    """Cache of token counts per piece, computed on first lookup."""

    def __init__(
        self, byte_symbols: list[int], merges: tuple, added_tokens: list[str]
    ) -> None:
        self._symbol_of = byte_symbols.__getitem__
        self._merges = Merges(*merges)
        self._pieces_of = PreTokenizer()
        self._added = re.compile(
            "|".join(map(re.escape, sorted(added_tokens, key=len, reverse=True)))
            or "(?!)"
        )

    def __missing__(self, piece: str) -> int:
        symbols = list(map(self._symbol_of, piece.encode()))
        count = len(symbols) - merge_symbols(symbols, self._merges)
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        if len(piece) <= REMEMBERED_LENGTH:
            self[piece] = count
        return count

    def of_texts(self, texts: pa.Array) -> list[list[int]]:
        return [[self._of_text(text or "") for text in texts.to_pylist()]]

    def _of_text(self, text: str) -> int:
        segments = self._added.split(text)
        return (
            len(segments)
            - 1
            + sum(
                sum(map(self.__getitem__, self._pieces_of(segment)))
                for segment in segments
            )
        )


def _read_tokenizer(path: str | Path) -> tuple[list[int], tuple, list[str]]:
    """Parse a ``tokenizer.json`` into per-byte symbol ids, the ``Merges`` fields and the added token strings."""
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    is_byte_level = (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
    )
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        *map(
            model.get,
            [
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ],
        ),
        *[
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ],
    ]
    if not is_byte_level or any(unsupported_options):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    vocab = model["vocab"]
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    ranks = [{} for _ in range(max(vocab.values()) + 1)]
    merged = []
    for rank, (left, right) in enumerate(pairs):
        ranks[vocab[left]][vocab[right]] = rank
        merged.append(vocab[left + right])
    return (
        [vocab[char] for char in _byte_characters()],
        (ranks, merged),
        [token["content"] for token in added_tokens],
    )


def _byte_characters() -> list[str]:
    """Return the byte-to-Unicode table: visible Latin-1 bytes map to themselves, the rest in order from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]
