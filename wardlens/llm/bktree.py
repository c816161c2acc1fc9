"""Vectorized construction and search of multiple BK-trees over 64-bit fingerprints.

A node's children are keyed by their Hamming distance to it. By the triangle inequality, if a query
is at distance ``d`` from a node, only the subtrees on edges ``d - radius`` to ``d + radius`` can
contain matches within ``radius`` (Burkhard and Keller, 1973).
"""

from collections.abc import Iterator

import numpy as np

from wardlens.llm.ragged import Ragged, concat_ranges

# A node's edge key is ``parent * _SLOTS + distance``, with nodes indexed within their tree. The
# root is the first node and has edge key 0, which is never assigned to a child.
_SLOTS = 65
_FRONTIER = 2**18


def hamming_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the element-wise number of differing bits between arrays of 64-bit integers."""
    return np.bitwise_count((a ^ b).view(np.uint64)).astype(np.int64)


def build_trees(trees: Ragged) -> Ragged:
    """Build one tree per non-empty row of distinct fingerprints and return each node's edge key."""
    fingerprints = trees.values
    roots = np.repeat(trees.bounds[:-1], trees.sizes)
    edges = np.zeros(len(fingerprints), np.int64)
    pending = np.flatnonzero(np.arange(len(fingerprints)) != roots)
    parents = roots[pending]
    while pending.size:
        candidate_edges = parents * _SLOTS + hamming_distance(
            fingerprints[pending], fingerprints[parents]
        )
        # Insert the first candidate for each edge; the others descend into its subtree.
        _, first_idx, inverse = np.unique(
            candidate_edges, return_index=True, return_inverse=True
        )
        inserted = pending[first_idx]
        edges[inserted] = candidate_edges[first_idx] - roots[inserted] * _SLOTS
        parents = inserted[inverse]
        pending, parents = pending[pending != parents], parents[pending != parents]
    return Ragged(edges, trees.bounds)


def search(
    trees: Ragged, edges: Ragged, queries: Ragged, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all same-row (query, node) pairs within ``radius``, as indices into their ``values``.

    Batch size is bounded because a dense cluster produces many matches per member.
    """
    roots = np.repeat(trees.bounds[:-1], trees.sizes)
    children = np.flatnonzero(edges.values)
    edge_keys = edges.values[children] + roots[children] * _SLOTS
    children = children[np.argsort(edge_keys)]
    edge_keys = np.sort(edge_keys)

    stack = [(np.arange(len(queries.values)), trees.bounds[queries.owners()])]
    while stack:
        query_idx, node_idx = stack.pop()
        if len(query_idx) > _FRONTIER:
            stack.append((query_idx[_FRONTIER:], node_idx[_FRONTIER:]))
            query_idx = query_idx[:_FRONTIER]
            node_idx = node_idx[:_FRONTIER]
        distance = hamming_distance(queries.values[query_idx], trees.values[node_idx])
        yield query_idx[distance <= radius], node_idx[distance <= radius]

        min_distance = (distance - radius).clip(0)
        max_distance = (distance + radius).clip(max=_SLOTS - 1)
        starts = np.searchsorted(edge_keys, node_idx * _SLOTS + min_distance)
        counts = (
            np.searchsorted(edge_keys, node_idx * _SLOTS + max_distance, side="right")
            - starts
        )
        if counts.any():
            stack.append(
                (np.repeat(query_idx, counts), children[concat_ranges(starts, counts)])
            )
