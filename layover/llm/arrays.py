"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes) -> np.ndarray:
    """Return the parent item index for each element of a flattened array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts, sizes) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def iter_run_slices(values: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of equal values."""
    return (slice(*bounds) for bounds in pairwise(run_bounds(values).tolist()))


def iter_batch_slices(sizes, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items, each totalling under ``limit`` excluding its last item."""
    return iter_run_slices(sizes_to_offsets(sizes)[:-1] // limit)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def hash_columns(columns) -> np.ndarray:
    """Compute a 64-bit hash for each row of the integer columns. Column order matters."""
    hashes = np.uint64(0x9E3779B97F4A7C15)
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64, copy=False))
    return hashes


# Lookup table for rolling hashes: a fixed pseudo-random 32-bit value for each byte.
BYTE_HASHES = hash_columns([np.arange(256)]).astype(np.uint32)


def pack(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns, byte-shuffled so unused high bytes compress away."""
    values = np.stack(columns).astype("<i8", copy=False)
    byte_planes = values.view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1)
    return zstandard.compress(np.ascontiguousarray(byte_planes).ravel(), 1)


def unpack(packed: bytes, columns: int) -> np.ndarray:
    """Decompress the output of ``pack``; ``columns`` is the number of columns it contains."""
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        columns, 8, -1
    )
    values = np.empty((columns, byte_planes.shape[2], 8), np.uint8)
    for byte_index in range(8):
        values[:, :, byte_index] = byte_planes[:, byte_index]
    return values.view("<i8")[:, :, 0]


def to_byte_buffer(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings as a contiguous byte buffer and offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
