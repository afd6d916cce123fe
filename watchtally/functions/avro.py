"""Vectorized Avro binary encoding and decoding of flat records in Arrow batches.

Spark's Avro functions are an optional module, and ``from_avro`` accepts records with trailing
bytes or invalid UTF-8. These kernels loop over fields rather than rows.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A varint has up to ten 7-bit groups, least significant first. The high bit marks continuation.
_SHIFTS = np.arange(0, 70, 7, dtype=np.uint64)


class AvroField(NamedTuple):
    """A string, int, long or enum field. If nullable, ``null_branch`` is null's union index."""

    name: str
    kind: str
    symbols: tuple[str, ...] = ()
    null_branch: int | None = None


def encode_records(
    columns: Mapping[str, pa.Array], fields: Sequence[AvroField]
) -> pa.Array:
    """Encode each row as an Avro binary record. Raise if a value doesn't match the schema."""
    return _concat_binary(
        *(_encode_field(columns[field.name], field) for field in fields)
    )


def decode_records(
    records: pa.Array, fields: Sequence[AvroField]
) -> tuple[dict[str, pa.Array], np.ndarray]:
    """Return the decoded columns and a mask of the rows that hold exactly one valid record."""
    reader = _BatchReader(records)
    columns = {field.name: reader.field(field) for field in fields}
    return columns, reader.valid & (reader.at == reader.end)


def _encode_field(values: pa.Array, field: AvroField) -> pa.Array:
    if field.kind == "string":
        encoded = _concat_binary(
            _encode_varints(pc.binary_length(values)), values.cast(pa.binary())
        )
    elif field.kind == "enum":
        encoded = _encode_varints(pc.index_in(values, pa.array(field.symbols)))
    else:
        encoded = _encode_varints(values)
    if field.null_branch is not None:
        null_tag = bytes([2 * field.null_branch])
        value_tag = bytes([2 - 2 * field.null_branch])
        encoded = pc.if_else(
            values.is_null(), null_tag, _concat_binary(value_tag, encoded)
        )
    if encoded.null_count:
        invalid_value = values.filter(encoded.is_null())[0]
        raise ValueError(
            f"{invalid_value.as_py()!r} does not fit the Avro field {field.name}"
        )
    return encoded


def _encode_varints(values: pa.Array) -> pa.Array:
    """Encode integers as minimal-length zigzag varints, preserving nulls."""
    signed = values.fill_null(0).to_numpy().astype(np.int64)
    shifted = ((signed << 1) ^ (signed >> 63)).astype(np.uint64)[:, None] >> _SHIFTS
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    groups = shifted[byte_mask]
    data = np.where(groups > 127, groups | 128, groups).astype(np.uint8)
    offsets = np.concatenate([[0], byte_mask.sum(axis=1).cumsum()]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(pa.binary(), len(signed), buffers)
    return pc.if_else(values.is_valid(), encoded, None)


def _concat_binary(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


class _BatchReader:
    """Batch decoder with one cursor per record. A record is marked invalid on its first error."""

    def __init__(self, records: pa.Array):
        records = records.cast(pa.large_binary())
        _, offsets, self._buffer = records.buffers()
        bounds = np.frombuffer(offsets, np.int64)[records.offset :][: len(records) + 1]
        self._bytes = np.frombuffer(self._buffer, np.uint8)
        self.at = bounds[:-1].copy()
        self.end = bounds[1:]
        self.valid = np.ones(len(records), bool)

    def field(self, field: AvroField) -> pa.Array:
        not_null = np.ones_like(self.valid)
        if field.null_branch is not None:
            not_null = self._number(not_null, 0, 1) != field.null_branch
        if field.kind == "string":
            values = self._text(not_null)
        elif field.kind == "enum":
            values = pa.array(field.symbols).take(
                self._number(not_null, 0, len(field.symbols) - 1)
            )
        else:
            limits = np.iinfo(np.int32 if field.kind == "int" else np.int64)
            values = pa.array(self._number(not_null, limits.min, limits.max))
        return values if not_null.all() else pc.if_else(not_null, values, None)

    def _number(
        self, not_null: np.ndarray, min_value: int, max_value: int
    ) -> np.ndarray:
        """Read the next zigzag varint from each record, returning 0 where null or invalid."""
        zigzag = np.zeros(len(not_null), np.uint64)
        rows = np.flatnonzero(not_null & self.valid)
        for shift in _SHIFTS:
            truncated = self.at[rows] == self.end[rows]
            self.valid[rows[truncated]] = False
            rows = rows[~truncated]
            byte = self._bytes[self.at[rows]].astype(np.uint64)
            self.at[rows] += 1
            zigzag[rows] |= (byte & 127) << shift
            rows = rows[byte > (1 if shift == _SHIFTS[-1] else 127)]
        self.valid[rows] = False
        values = (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)
        self.valid &= (min_value <= values) & (values <= max_value)
        return np.where(self.valid, values, 0)

    def _text(self, not_null: np.ndarray) -> pa.Array:
        lengths = self._number(not_null, 0, len(self._bytes))
        self.valid &= lengths <= self.end - self.at
        start, self.at = self.at, self.at + np.where(self.valid, lengths, 0)
        # Split the buffer at each string's start and end offsets, then keep every other slice.
        offsets = np.append(np.column_stack([start, self.at]), len(self._bytes))
        buffers = [None, pa.py_buffer(offsets), self._buffer]
        slices = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)[
            ::2
        ]
        try:
            return slices.cast(pa.string())
        except pa.ArrowInvalid:
            raw_values = slices.to_pylist()
            self.valid &= [
                raw.decode(errors="ignore").encode() == raw for raw in raw_values
            ]
            return pc.if_else(self.valid, slices, None).cast(pa.string())
