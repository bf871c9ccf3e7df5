"""Numpy helpers shared by several operators."""

from collections.abc import Iterator

import numpy as np

# Fibonacci hashing: 2^64 / golden ratio, an odd multiplier that mixes input into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash mix to unsigned 64-bit values."""
    values = values * HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def pack_eight_grams(data: bytes) -> np.ndarray:
    """Pack the eight bytes at each offset into a little-endian uint64, zero-padding the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=1).copy()


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of runs of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets (exclusive prefix sum)."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    return np.repeat(starts - lengths_to_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def chunk_by_size(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield `(start, end)` for chunks totalling at most `max_size`, or one oversized item."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(cumulative_sizes):
        cutoff = cumulative_sizes[start] - sizes[start] + max_size
        end = max(
            int(np.searchsorted(cumulative_sizes, cutoff, side="right")), start + 1
        )
        yield start, end
        start = end


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return np.append(starts[:1], starts[1:][gaps]), np.append(
        ends[:-1][gaps], ends[-1:]
    )


def compute_spanning_edges(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges between node indices `left` and `right`, preserving connected components.

    Returns the indices of nodes that have an edge and the minimum id in each node's component.
    """
    order = np.argsort(ids)
    labels = np.argsort(order)
    while (labels[left] != labels[right]).any():
        roots = order[labels[left]], order[labels[right]]
        min_labels = np.minimum(labels[left], labels[right])
        for root in roots:
            np.minimum.at(labels, root, min_labels)
        while ((parent_labels := labels[order[labels]]) != labels).any():
            labels = parent_labels
    has_edge = np.zeros(len(ids), bool)
    has_edge[left] = has_edge[right] = True
    return np.flatnonzero(has_edge), ids[order[labels[has_edge]]]
