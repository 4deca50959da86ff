"""Utilities for processing a partition's texts in size-bounded Arrow slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cindergrid.arrays import batch_ranges_by_size

SLICE_BYTES = 2 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
STRIPE_SIZE = 4096
_BYTES_PER_ROW = 64

type Batches = Iterator[pa.RecordBatch]
type Computation = Callable[[pa.Array], Sequence]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Run ``mapInArrow`` over wide rows, then release the worker's unused Arrow memory.

    By default Spark sends batches of up to 64 MB, and both the JVM and Python keep several off-heap copies. If the
    session has no batch size configured, set one that leaves room in a slice for a final row. Results are unaffected.
    """
    if df.sparkSession.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES_CONFIG_KEY, SLICE_BYTES * 15 // 16)

    def map_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(map_and_release_memory, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str | int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose ``column`` exceeds ``SLICE_BYTES`` bytes or elements by at most one value."""
    for batch in batches:
        values = batch.column(column)
        lengths = (
            pc.list_value_length(values)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        sizes = lengths.fill_null(0).to_numpy().astype(np.int64) + _BYTES_PER_ROW
        for start, stop in batch_ranges_by_size(sizes, SLICE_BYTES):
            yield batch.slice(start, stop - start)


def with_arrow_columns(
    df: DataFrame, input_col: str, schema: str, setup: Callable[[], Computation]
) -> DataFrame:
    """Add the columns in ``schema`` without a shuffle.

    Each task calls ``setup`` once. The returned function maps a slice of ``input_col`` to the new columns.
    """
    added_schema = StructType.fromDDL(schema)
    arrow_types = [to_arrow_type(field.dataType) for field in added_schema]
    passthrough_df = df.drop(*added_schema.names)
    input_index = passthrough_df.columns.index(input_col)
    positional_df = passthrough_df.toDF(
        *[f"_{index}" for index in range(len(passthrough_df.columns))]
    )
    output_schema = StructType([*positional_df.schema, *added_schema])
    names = output_schema.names

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = setup()
        for batch in slice_batches(batches, input_index):
            yield pa.record_batch(
                [
                    *batch.columns,
                    *map(pa.array, compute(batch.column(input_index)), arrow_types),
                ],
                names,
            )

    return map_batches(positional_df, append_columns, output_schema).toDF(
        *passthrough_df.columns, *added_schema.names
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all words in order, and the word count of each text.

    Texts are ASCII-lowercased and split on ASCII whitespace. Nulls are treated as empty.
    """
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    hashes = np.fromiter(
        map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        ),
        np.uint64,
    )
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    return hashes[encoded.indices.to_numpy()[is_word]], np.bincount(
        text_indices, minlength=len(texts)
    )


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from concatenated bytes and offsets. The inverse of ``flatten_binary``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def count_buckets(
    df: DataFrame, num_buckets: int, get_buckets: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Return a histogram of the indices from ``get_buckets`` over all slices of a DataFrame with a ``text`` column.

    Each task computes partial counts, which are summed by stripe. Only the fixed-size total is collected to the driver.
    """
    shape = (-(-num_buckets // STRIPE_SIZE), STRIPE_SIZE)
    schema = "stripe bigint, counts binary"

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros(shape, np.int64)
        for batch in slice_batches(batches, "text"):
            np.add.at(histogram.ravel(), get_buckets(batch), 1)
        yield _serialise_stripes(
            {
                stripe: histogram[stripe]
                for stripe in np.flatnonzero(histogram.any(axis=1))
            }
        )

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _serialise_stripes(_sum_stripes(batches))

    stripes = (
        map_batches(df, count_partition, schema)
        .repartition("stripe")
        .mapInArrow(merge_counts, schema)
    )
    total = np.zeros(shape, np.int64)
    for stripe, counts in _sum_stripes(stripes.toArrow().to_batches()).items():
        total[stripe] = counts
    return total.ravel()[:num_buckets]


def _serialise_stripes(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = [pa.compress(counts, "zstd", asbytes=True) for counts in stripes.values()]
    return pa.record_batch(
        {
            "stripe": pa.array(list(stripes), pa.int64()),
            "counts": pa.array(counts, pa.binary()),
        }
    )


def _sum_stripes(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    stripes = {}
    for batch in batches:
        for stripe, compressed in zip(
            batch["stripe"].to_pylist(), batch["counts"], strict=True
        ):
            counts = np.frombuffer(
                pa.decompress(compressed.as_buffer(), 8 * STRIPE_SIZE, "zstd"), np.int64
            )
            stripes[stripe] = stripes.get(stripe, 0) + counts
    return stripes
