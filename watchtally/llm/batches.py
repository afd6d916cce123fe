"""NumPy views of Arrow string and list batches, for use inside Spark tasks."""

import ctypes
import sys
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = ord(" ")
# The JVM and Python hold several copies of each batch, so use an eighth of the default size.
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def release_free_memory() -> None:
    """Release freed memory to the OS, since reused Python workers would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def slice_by_size(
    values: pa.Array, target_size: int, row_weight: int = 1
) -> Iterator[slice]:
    """Split strings or lists into slices of whole rows of about ``target_size`` bytes or items."""
    length_fn = pc.list_value_length if hasattr(values, "flatten") else pc.binary_length
    slice_ids = (
        lengths_to_offsets(length_fn(values).to_numpy() + row_weight)[:-1]
        // target_size
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(values)]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flat_items(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a list array."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_indices(unique_keys: pa.Array, values: pa.Array) -> np.ndarray:
    """Return each key's index in the larger ``values`` array, or -1. Builds the hash set on keys."""
    indices = np.full(len(unique_keys) + 1, -1)
    indices[pc.index_in(values, unique_keys).fill_null(-1).to_numpy()] = np.arange(
        len(values)
    )
    return indices[:-1]


def list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def build_normalization_table(
    is_word_char: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    """Build a code point lookup table that lowercases word characters and maps others to spaces."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    word_chars = code_points[is_word_char(code_points.view("U1"))]
    table = np.full(word_chars[-1] + 2, SPACE, np.uint32)
    table[word_chars] = [
        ord(chr(code_point).lower()[0]) for code_point in word_chars.tolist()
    ]
    return table


def normalize_texts(
    texts: list[str], table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Apply a ``build_normalization_table`` table and return flattened code points and offsets.

    Every word is followed by exactly one space, so a text without words becomes empty.
    """
    encoded = " ".join([*texts, ""]).encode("utf-32-le")
    code_points = table.take(np.frombuffer(encoded, np.uint32), mode="clip")
    is_space = code_points == SPACE
    is_extra_space = is_space.copy()
    is_extra_space[1:] &= is_space[:-1]
    offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
    return code_points[~is_extra_space], offsets - np.searchsorted(
        np.flatnonzero(is_extra_space), offsets
    )
