"""NumPy and Arrow helpers for hashing, segment offsets and binary packing, shared by all tasks."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finaliser."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def scale_to_range(hashes: np.ndarray, size: int | np.ndarray) -> np.ndarray:
    """Map hashes uniformly onto ``range(size)``, preserving order. ``size`` must be below 2**31."""
    return (hashes >> np.uint64(32)).view(np.int64) * size >> 32


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment offsets."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def pack_segments(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of rows into one binary value to avoid per-element shuffle overhead."""
    byte_offsets = (offsets * values.itemsize * math.prod(values.shape[1:])).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Pack each row of a matrix into one binary value."""
    return pack_segments(matrix, np.arange(len(matrix) + 1))


def unpack(column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type) -> np.ndarray:
    """Decode a column of packed binary values into one flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def flatten(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column. Null lists are treated as empty."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.Table]:
    """Yield groups of consecutive rows with the same numeric key, buffering one group at a time.

    Intended for many small groups, where the overhead of one Spark call per group would dominate.
    """
    pending: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        keys = batch[column].to_numpy()
        for start, end in pairwise(run_offsets(keys)):
            if pending and keys[start] != current_key:
                yield pa.Table.from_batches(pending)
                pending = []
            current_key = keys[start]
            pending.append(batch.slice(start, end - start))
    if pending:
        yield pa.Table.from_batches(pending)
