"""Kernel that computes an item co-occurrence matrix one square tile at a time.

Items are partitioned into blocks of at most ``side`` slots, and a tile is a pair of blocks. An
item's global index, ``place``, is ``block * side + slot``. A tile switches to a dense array only
once it has enough increments to justify one, so a sparse tile's cost scales with its increments.
"""

from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa

# Number of cell increments materialized in memory at once.
INCREMENTS_PER_CHUNK = 1 << 22
# Sorting an increment costs about as much as scanning this many cells.
CELLS_PER_INCREMENT = 8

CELL_SCHEMA = "place BIGINT, other_place BIGINT, together BIGINT"


def count_tile_cooccurrences(
    batches: Iterable[pa.RecordBatch], side: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of ``slots`` and ``other_slots`` over the rows of one tile.

    Yields cells of the tile and its transpose. If the input covers the whole tile, only each item's
    top ``size`` counts are kept. Otherwise, yields all partial counts to sum across ``shares``.
    """
    first_batch = next(batches := iter(batches))
    block, other_block, num_shards = (
        first_batch[n][0].as_py() for n in ("block", "other_block", "shares")
    )
    chunks = (
        chunk
        for batch in chain([first_batch], batches)
        for chunk in _split_batch(batch)
    )
    cells, counts = _count_cells(
        (_flat_cell_indices(c["slots"], c["other_slots"], side) for c in chunks),
        side**2,
    )
    rows, columns = np.divmod(cells.astype(np.int32), side)
    orientations = {
        (other_block, block): (columns, rows),
        (block, other_block): (rows, columns),
    }
    for (row_block, col_block), (slots, other_slots) in orientations.items():
        indices = np.flatnonzero((slots != other_slots) | (row_block != col_block))
        if num_shards == 1:
            indices = indices[_top_k_indices(slots[indices], counts[indices], size)]
        yield pa.record_batch(
            {
                "place": np.int64(row_block * side) + slots[indices],
                "other_place": np.int64(col_block * side) + other_slots[indices],
                "together": counts[indices],
            }
        )


def _count_cells(
    chunks: Iterable[np.ndarray], num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cell indices in ascending order and their counts."""
    indices = np.empty(0, np.int64)
    for chunk in (chunks := iter(chunks)):
        indices = np.r_[indices, chunk]
        if len(indices) * CELLS_PER_INCREMENT > num_cells:
            dense_counts = np.bincount(indices, minlength=num_cells)
            for next_chunk in chunks:
                np.add.at(dense_counts, next_chunk, 1)
            return np.flatnonzero(dense_counts), dense_counts[dense_counts > 0]
    return np.unique(indices, return_counts=True)


def _top_k_indices(items: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """Return the indices of each item's top ``size`` counts, breaking ties by lowest index."""
    sort_keys = items * np.int64(counts.max(initial=0) + 1) - counts
    order = np.sort(sort_keys * len(items) + np.arange(len(items))) % len(items)
    return order[items[order] != np.r_[np.full(size, -1), items[order]][: len(items)]]


def _list_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().to_numpy().astype(np.int64)


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    cumulative_increments = np.cumsum(
        _list_lengths(batch["slots"]) * _list_lengths(batch["other_slots"])
    )
    split_points = (
        np.flatnonzero(np.diff(cumulative_increments // INCREMENTS_PER_CHUNK)) + 1
    )
    return (batch[start:end] for start, end in pairwise([0, *split_points, len(batch)]))


def _flat_cell_indices(slots: pa.Array, other_slots: pa.Array, side: int) -> np.ndarray:
    """Return the flat index of every cell in each row's outer product."""
    lengths = _list_lengths(slots)
    other_lengths = _list_lengths(other_slots)
    pair_counts = np.repeat(other_lengths, lengths)
    other_ends = np.repeat(np.cumsum(other_lengths), lengths)
    other_indices = np.repeat(
        other_ends - np.cumsum(pair_counts), pair_counts
    ) + np.arange(pair_counts.sum())
    rows = np.repeat(slots.flatten().to_numpy().astype(np.int64), pair_counts)
    return rows * side + other_slots.flatten().to_numpy()[other_indices]
