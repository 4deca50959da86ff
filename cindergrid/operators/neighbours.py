"""Self-join the cells of an N-dimensional grid with their neighbours."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cindergrid.frames import hint_shuffle_join
from cindergrid.functions.grid import explode_range


def join_neighbours(
    cells: DataFrame,
    group_keys: Sequence[str],
    axes: Sequence[str],
    block_bits: int,
    reach: int = 1,
) -> DataFrame:
    """Join each row to every row with the same ``group_keys`` within ``reach`` on all ``axes``, including itself.

    The neighbour is returned in the ``near`` struct. Cells are bucketed into blocks of ``2**block_bits`` per side, and
    only those near a block boundary are replicated. The input must have one row per cell, so that the block size bounds
    the work per row regardless of group size. The result is partitioned by ``block`` and ``group_keys``.
    ``cells`` is read twice, so it should be a checkpoint or a table.
    """
    block_key = F.xxhash64(
        *group_keys, *[F.shiftright(axis, block_bits) for axis in axes]
    )
    candidates = cells.select(
        *group_keys,
        F.struct(*[name for name in cells.columns if name not in group_keys]).alias(
            "near"
        ),
    )
    for axis in axes:
        first_block, last_block = (
            F.shiftright(F.col(f"near.{axis}") + offset, block_bits)
            for offset in (-reach, reach)
        )
        candidates = candidates.withColumn(axis, explode_range(first_block, last_block))
    candidates = candidates.select(
        F.xxhash64(*group_keys, *axes).alias("block"), *group_keys, "near"
    )

    pairs = cells.withColumn("block", block_key).join(
        hint_shuffle_join(candidates), ["block", *group_keys]
    )
    for axis in axes:
        pairs = pairs.filter(
            F.col(f"near.{axis}").between(F.col(axis) - reach, F.col(axis) + reach)
        )
    return pairs
