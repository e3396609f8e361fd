"""Vectorized BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), stored in flat arrays.

Child nodes are keyed by their Hamming distance to the parent. If a probe is at distance d from a node,
the triangle inequality limits the search to the subtrees with keys d - radius to d + radius.

A forest is stored as its trees' concatenated ``values``, each tree's root first, and their ``sizes``.
``edges`` holds ``parent * EDGE_KEYS + distance`` for each node, where ``parent`` is an index within its tree.
"""

from collections.abc import Iterator

import numpy as np

from pestle.llm.batches import batch_ranges_by_size, sizes_to_offsets

EDGE_KEYS = 65
# Number of (probe, node) pairs compared per step; limits memory usage during a search.
VISITS_PER_STEP = 1 << 18


def build_forest(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build one tree per segment and return the ``edges``. Values must be unsigned and distinct within a tree."""
    root = np.repeat(sizes_to_offsets(sizes)[:-1], sizes)
    parent = root.copy()
    distance = np.zeros(len(values), np.int64)
    pending = np.flatnonzero(parent != np.arange(len(values)))
    while pending.size:
        distance[pending] = np.bitwise_count(values[pending] ^ values[parent[pending]])
        edge_keys = parent[pending] * EDGE_KEYS + distance[pending]
        _, first_idx, inverse_idx = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        # The first value for each edge key becomes the child node; the rest are inserted into its subtree.
        child = pending[first_idx][inverse_idx]
        has_collision = child != pending
        pending = pending[has_collision]
        parent[pending] = child[has_collision]
    return (parent - root) * EDGE_KEYS + distance


def search_forest(
    values: np.ndarray,
    edges: np.ndarray,
    sizes: np.ndarray,
    probes: np.ndarray,
    probe_counts: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search each tree for its probes, yielding matches within ``radius`` as arrays of probe and node indices."""
    roots = sizes_to_offsets(sizes)[:-1]
    edge_keys = edges + np.repeat(roots, sizes) * EDGE_KEYS
    child_by_edge = np.argsort(edge_keys)
    edge_keys = edge_keys[child_by_edge]
    stack = [(np.arange(len(probes)), np.repeat(roots, probe_counts))]
    while stack:
        probe_idx, node_idx = stack.pop()
        distance = np.bitwise_count(probes[probe_idx] ^ values[node_idx]).astype(
            np.int64
        )
        yield probe_idx[distance <= radius], node_idx[distance <= radius]

        # Skip distance 0, which is the root's edge to itself.
        edge_starts = np.searchsorted(
            edge_keys, node_idx * EDGE_KEYS + np.maximum(distance - radius, 1)
        )
        edge_ends = np.searchsorted(
            edge_keys,
            node_idx * EDGE_KEYS + np.minimum(distance + radius, 64),
            side="right",
        )
        fanout = edge_ends - edge_starts
        for batch in (
            batch_ranges_by_size(fanout, VISITS_PER_STEP) if fanout.any() else ()
        ):
            offsets = sizes_to_offsets(fanout[batch])
            edge_idx = np.repeat(
                edge_starts[batch] - offsets[:-1], fanout[batch]
            ) + np.arange(offsets[-1])
            stack.append(
                (np.repeat(probe_idx[batch], fanout[batch]), child_by_edge[edge_idx])
            )
