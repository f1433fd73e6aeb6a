"""NumPy views of ragged (variable-length) Arrow arrays, such as strings and lists of ids."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a non-null string or binary array."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_values(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and row offsets of a list array, treating null lists as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a binary array from bytes and offsets; the zero-copy inverse of `flatten_bytes`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def iter_chunks(offsets: np.ndarray, max_values: int) -> Iterator[slice]:
    """Yield row slices with at most `max_values` values. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
