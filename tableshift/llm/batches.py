"""Helpers for applying NumPy and Arrow functions to a column in size-bounded slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

SLICE_SIZE = 2**21

# For each slice, returns an Arrow array, a list of Python values, or an iterator of arrays.
BatchFunction = Callable[[pa.Array], pa.Array | list | Iterator[pa.Array]]


def map_slices(
    func: BatchFunction, values: Column, return_type: str, slice_size: int = SLICE_SIZE
) -> Column:
    """Apply ``func`` as an Arrow UDF to slices of about ``slice_size`` bytes or array elements."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_fn = (
                pc.list_value_length
                if pa.types.is_nested(batch.type)
                else pc.binary_length
            )
            for span in split_by_size(
                length_fn(batch).fill_null(0).to_numpy(), slice_size
            ):
                results = func(batch[span])
                if isinstance(results, Iterator):
                    yield from results
                else:
                    yield pa.array(results, arrow_type)
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic, or Spark would re-evaluate the UDF for each filter on its result.
    return arrow_udf(apply, spark_type).asNondeterministic()(values)


def map_text_slices(
    func: BatchFunction, text_col: str, return_type: str, slice_size: int = SLICE_SIZE
) -> Column:
    """Like ``map_slices``, but replace nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return map_slices(
        func, make_valid_utf8(coalesce(text_col, lit(""))), return_type, slice_size
    )


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. An oversized item gets its own."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to Arrow-style offsets: each item's start, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of the flattened lists."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace, returning the flattened non-empty words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values
    offsets = word_lists.offsets.to_numpy()
    is_non_empty = pc.not_equal(words, "")
    empty_indices = np.flatnonzero(~is_non_empty.to_numpy(zero_copy_only=False))
    return words.filter(is_non_empty), offsets - np.searchsorted(empty_indices, offsets)
