"""NumPy and Arrow helpers for use inside Spark tasks.

A ragged array is a flat array of values plus ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray

# The golden-ratio increment and the two multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * MIX_FIRST
    values ^= values >> np.uint64(27)
    values *= MIX_SECOND
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged-array offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 64-bit sum of each row. Empty rows sum to zero."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], dtype=sums.dtype
    )
    return sums


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    values = np.sort(values)
    run_offsets = find_run_offsets(values)
    return values[run_offsets[:-1]], np.diff(run_offsets)


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return an array whose element ``i`` is ``data[i:i + 8]`` read as a uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, which is much cheaper for Spark to transfer than a numeric array."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offset_buffer, pa.py_buffer(values.tobytes())],
    )


def unpack_binary(column: ArrowColumn, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string column. The column must not contain nulls."""
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def encode_varints(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like ``pack_binary``, but encode mostly small counts as varints: seven bits per byte, low bits first."""
    byte_lengths = np.ones(len(counts), np.int64)
    pending = np.flatnonzero(counts > 127)
    while len(pending):
        byte_lengths[pending] += 1
        pending = pending[counts[pending] >> 7 * byte_lengths[pending] > 0]
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        data[positions] = counts.astype(np.uint8)
        pending = np.flatnonzero(counts > 127)
        data[positions[pending]] |= 128
        positions = positions[pending] + 1
        counts = counts[pending] >> 7
    return pack_binary(data, byte_offsets[offsets])


def decode_varints(column: ArrowColumn) -> np.ndarray:
    """Decode a column produced by ``encode_varints`` into a flat array of integers."""
    data, _ = unpack_binary(column)
    positions = np.flatnonzero(data < 128)
    counts = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    while len(pending):
        positions[pending] -= 1
        counts[pending] = counts[pending] << 7 | data[positions[pending]] & 127
        pending = pending[data[positions[pending] - 1] > 127]
    return counts


def to_numpy(column: ArrowColumn) -> np.ndarray:
    """Convert a numeric or boolean column to a NumPy array. The column must not contain nulls."""
    return column.to_numpy(zero_copy_only=False)


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into tables with ``target_bytes`` of ``column`` data, exceeding that by at most one row."""
    buffered, remaining_bytes = [], target_bytes
    for batch in batches:
        row_bytes = to_numpy(pc.binary_length(batch[column])) + 16
        while batch.num_rows:
            slice_length = min(
                int(np.searchsorted(np.cumsum(row_bytes), remaining_bytes)) + 1,
                batch.num_rows,
            )
            buffered.append(batch.slice(0, slice_length))
            remaining_bytes -= int(row_bytes[:slice_length].sum())
            batch = batch.slice(slice_length)
            row_bytes = row_bytes[slice_length:]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(buffered).combine_chunks()
                buffered, remaining_bytes = [], target_bytes
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows already sorted by ``key`` so that no group is split across tables."""
    buffered = []
    for batch in batches:
        keys = to_numpy(batch[key])
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield pa.Table.from_batches(
                [*buffered, batch.slice(0, last_group_start)]
            ).combine_chunks()
            buffered = []
        buffered.append(batch.slice(last_group_start))
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()
