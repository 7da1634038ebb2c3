"""Apply vectorised Python functions to a column in size-bounded slices."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Added to each row's size so that a slice of empty strings is also bounded.
_ROW_OVERHEAD = 256


def text_of(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase only A to Z. `lower` is much faster, but is equivalent only on ASCII text."""
    translated = F.translate(
        text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def map_slices(
    values: Column,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    slice_size: int = 2**19,
) -> Column:
    """Apply `func` to a string or array column that contains no nulls.

    Each call receives about `slice_size` bytes or elements; a longer value is never split.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            length_func = (
                pc.list_value_length
                if pa.types.is_nested(batch.type)
                else pc.binary_length
            )
            slice_ids = (
                np.cumsum(length_func(batch).to_numpy() + _ROW_OVERHEAD) // slice_size
            )
            bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
            for start, end in itertools.pairwise(bounds):
                yield func(batch.slice(start, end - start))

    # Mark the UDF nondeterministic so the optimiser doesn't duplicate it in every filter that reads its result.
    return F.arrow_udf(process_batches, result_type).asNondeterministic()(values)


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their start offsets followed by the end offset."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def lists_to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)
