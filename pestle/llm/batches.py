"""Helpers for processing Arrow batches on executors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def batch_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def batch_ranges_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Apply :func:`batch_ranges_by_size` to the byte lengths of the texts, which must be non-null."""
    return batch_ranges_by_size(pc.binary_length(texts).to_numpy(), max_bytes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened numeric values and the length of each list. The lists must be non-null."""
    return lists.flatten().to_numpy(), pc.list_value_length(lists).to_numpy()


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets, returning 0 for empty segments."""
    return np.diff(sizes_to_offsets(values)[offsets])
