"""Stream VByte codec (Lemire, Kurz and Rupp, 2018) for batches of unsigned 32-bit integer lists.

Each value is stored in one to four little-endian data bytes. Its length minus one is stored in two
bits of a separate control byte, lowest bits first. Every list starts at a new control byte.
"""

import numpy as np
import pyarrow as pa

from watchtally.llm.batches import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

# Lookup tables by control byte: the lengths of its four values and which of the 16 bytes are stored.
BYTE_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
STORED_BYTE_MASKS = (np.arange(4) < BYTE_LENGTHS[:, :, None]).reshape(256, 16)


def encode(values: np.ndarray, counts: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Encode ``values``, split into lists of lengths ``counts``, as control and data bytes."""
    control_offsets, is_used = _slots(counts)
    slots = np.zeros(len(is_used), "<u4")
    slots[is_used] = values
    length_codes = sum((slots >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = (
        length_codes[0::4]
        | length_codes[1::4] << 2
        | length_codes[2::4] << 4
        | length_codes[3::4] << 6
    )
    data = slots.view(np.uint8)[_stored_byte_indices(control, is_used)]
    data_offsets = lengths_to_offsets((BYTE_LENGTHS - 1).sum(axis=1)[control])[
        control_offsets
    ] + lengths_to_offsets(counts)
    return binary_array(control, control_offsets), binary_array(data, data_offsets)


def decode(control: pa.Array, data: pa.Array, counts: np.ndarray) -> np.ndarray:
    """Decode all lists into a flat array, using one table lookup per four values."""
    _, is_used = _slots(counts)
    slots = np.zeros(len(is_used), "<u4")
    slots.view(np.uint8)[_stored_byte_indices(flatten_bytes(control)[0], is_used)] = (
        flatten_bytes(data)[0]
    )
    return slots[is_used]


def _slots(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's control byte offset and a mask of the non-padding slots."""
    control_offsets = lengths_to_offsets((counts + 3) // 4)
    is_used = np.ones(control_offsets[-1] * 4, bool)
    is_used[concat_ranges(control_offsets[:-1] * 4 + counts, -counts % 4)] = False
    return control_offsets, is_used


def _stored_byte_indices(control: np.ndarray, is_used: np.ndarray) -> np.ndarray:
    is_stored = STORED_BYTE_MASKS.take(control, axis=0).reshape(-1, 4)
    is_stored[np.flatnonzero(~is_used)] = False
    return np.flatnonzero(is_stored)
