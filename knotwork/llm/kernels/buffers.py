"""NumPy views of Arrow's variable-length arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def to_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and data of a string or binary array without nulls.

    Value ``i`` is ``data[offsets[i]:offsets[i + 1]]``.
    """
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array without copying ``data``. The inverse of `to_offsets_and_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_array(
    values: pa.Array, offsets: np.ndarray, slice_size: int
) -> list[pa.Array]:
    """Split at value boundaries into one or more slices of about ``slice_size`` elements."""
    starts = np.flatnonzero(
        np.diff(offsets[:-1] // slice_size, prepend=-1)
    ).tolist() or [0]
    return [values[start:end] for start, end in zip(starts, [*starts[1:], len(values)])]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
