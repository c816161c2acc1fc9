"""Learned binary codes and multi-index hashing within a single shard.

The codes come from iterative quantisation (Gong and Lazebnik, 2011). The index follows Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012): each code is
split into ``m`` substrings, with one hash table per substring. Two codes that differ in fewer than
``m * (r + 1)`` bits differ in at most ``r`` bits of some substring, so probing every table within
radius ``r`` finds them.
"""

from functools import cache
from statistics import NormalDist

import numpy as np

from wardlens.llm.ragged import sizes_to_offsets, concat_ranges
from wardlens.llm.tasks import slice_by_size

_MAX_CELLS_PER_BATCH = 2**18
# Number of radii to probe between reranking passes.
_RADIUS_STEP = 4


def learn_rotation(sample: np.ndarray, bits: int, steps: int = 20) -> np.ndarray:
    """Learn an orthogonal projection to ``bits`` dimensions that minimises quantisation error."""
    unit_vectors = sample / _norms(sample)[:, None]
    target = np.random.default_rng(0).standard_normal((sample.shape[1], bits))
    for _ in range(steps):
        u, _, vt = np.linalg.svd(target, full_matrices=False)
        rotation = u @ vt
        # Adding the current rotation keeps it stable in directions the sample does not span.
        target = unit_vectors.T @ np.sign(unit_vectors @ rotation) + rotation
    return rotation


def encode(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Encode each vector as a binary code, packed into a row of bytes."""
    return np.packbits(vectors @ rotation > 0, axis=1)


class MultiIndex:
    """Multi-index hash tables over one shard's codes, with exact reranking of candidates."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray) -> None:
        order = np.argsort(ids)
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._codes = codes[order]
        self._norms = _norms(self._vectors)
        self.bits = 8 * codes.shape[1]
        # Probing is cheapest when each table has about as many buckets as there are codes.
        self.substrings = -(-self.bits // max(len(ids).bit_length() - 1, 4))
        self._spans = np.array_split(np.arange(self.bits), self.substrings)
        self._tables = [
            (
                np.argsort(keys),
                sizes_to_offsets(np.bincount(keys, minlength=2 ** len(span))),
            )
            for span, keys in zip(self._spans, self._keys(self._codes))
        ]

    def within(self, codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the query index and row id of every pair within the given Hamming radius."""
        keys = self._keys(codes)
        queries = np.arange(len(codes))
        steps = range(min(radius, self.bits) + 1)
        pairs = np.unique(
            np.concatenate([self._probe(keys, queries, step) for step in steps])
        )
        query_idx, row_idx = np.divmod(
            pairs[self._distances(codes, pairs) <= radius], len(self._ids)
        )
        return query_idx, self._ids[row_idx]

    def nearest(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        codes: np.ndarray,
        k: int,
        confidence: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, row ids and inner products of the top ``k``, excluding self-matches."""
        results = [
            self._search(ids[batch], vectors[batch], codes[batch], k, confidence)
            for batch in slice_by_size(
                np.full(len(ids), len(self._ids)), _MAX_CELLS_PER_BATCH
            )
        ]
        return tuple(np.concatenate(column) for column in zip(*results))

    def _search(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        codes: np.ndarray,
        k: int,
        confidence: float,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand the radius until it very likely covers any row that beats the k-th best score."""
        keys, norms = self._keys(codes), _norms(vectors)
        # These arrays have one entry per (query, row) pair. Self-matches start out as visited.
        visited = (ids[:, None] == self._ids).ravel()
        is_candidate = visited.copy()
        distances = np.full(len(visited), self.bits + 1, np.int16)
        best = (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        kth_scores, target_radii, radius = (
            np.full(len(ids), -np.inf),
            np.full(len(ids), self.bits),
            -1,
        )
        while (active_queries := np.flatnonzero(target_radii > radius)).size:
            prev_radius = radius
            radius = min(radius + _RADIUS_STEP, self.bits)
            for step in range(prev_radius + 1, radius + 1):
                is_candidate[self._probe(keys, active_queries, step)] = True
            new_pairs = np.flatnonzero(is_candidate ^ visited)
            visited[new_pairs], distances[new_pairs] = True, self._distances(
                codes, new_pairs
            )

            to_rerank = np.flatnonzero(distances <= radius)
            distances[to_rerank] = self.bits + 1
            query_idx, row_idx = np.divmod(to_rerank, len(self._ids))
            scores = inner_products(vectors, query_idx, self._vectors, row_idx)
            candidates = (
                arr[~(scores < kth_scores[query_idx])]
                for arr in (query_idx, row_idx, scores)
            )
            best, kth_scores = top_k(*map(np.append, best, candidates), k, len(ids))
            target_radii = self._radius_for(kth_scores / norms, confidence)
        return ids[best[0]], self._ids[best[1]], best[2]

    def _probe(
        self, keys: list[np.ndarray], queries: np.ndarray, step: int
    ) -> np.ndarray:
        """Probe one table and return flat (query, row) indices. Steps 0 to r cover radius r."""
        flipped, table_idx = divmod(step, self.substrings)
        rows, offsets = self._tables[table_idx]
        buckets = keys[table_idx][queries, None] ^ _bit_masks(
            len(self._spans[table_idx]), flipped
        )
        starts = offsets.take(buckets)
        sizes = offsets[1:].take(buckets) - starts
        query_offsets = np.repeat(queries * len(rows), sizes.sum(axis=1))
        return query_offsets + rows.take(concat_ranges(starts.ravel(), sizes.ravel()))

    def _distances(self, codes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        query_idx, row_idx = np.divmod(pairs, len(self._ids))
        words = zip(codes.view(np.uint64).T, self._codes.view(np.uint64).T)
        return sum(
            np.bitwise_count(a.take(query_idx) ^ b.take(row_idx)).astype(np.int16)
            for a, b in words
        )

    def _radius_for(self, scores: np.ndarray, confidence: float) -> np.ndarray:
        """Estimate the Hamming radius that covers any row reaching a normalised query's score.

        The score bounds the angle between such a row and the query, and each bit differs with
        probability ``angle / pi``.
        """
        norm = np.where(scores > 0, self._norms.max(), self._norms.min())
        flip_prob = np.arccos(np.nan_to_num(scores / norm, nan=-1).clip(-1, 1)) / np.pi
        margin = NormalDist().inv_cdf(confidence) * np.sqrt(
            self.bits * flip_prob * (1 - flip_prob)
        )
        return np.ceil(self.bits * flip_prob + margin).clip(0, self.bits)

    def _keys(self, codes: np.ndarray) -> list[np.ndarray]:
        bits = np.unpackbits(codes, axis=1)
        return [bits[:, span] @ 2 ** np.arange(len(span)) for span in self._spans]


def inner_products(
    a: np.ndarray, a_rows: np.ndarray, b: np.ndarray, b_rows: np.ndarray
) -> np.ndarray:
    """Compute row-pair inner products, summing in a fixed order so equal vectors tie exactly."""
    products = np.empty(len(a_rows))
    for batch in slice_by_size(
        np.full(len(a_rows), a.shape[1]), _MAX_CELLS_PER_BATCH // 16
    ):
        products[batch] = np.einsum("ij,ij->i", a[a_rows[batch]], b[b_rows[batch]])
    return products


def top_k(
    query_idx: np.ndarray,
    row_idx: np.ndarray,
    scores: np.ndarray,
    k: int,
    num_queries: int,
) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Return each query's top ``k`` entries and k-th score, breaking ties by lower row index."""
    order = np.lexsort((row_idx, -scores, query_idx))
    rank = (
        np.arange(len(order))
        - sizes_to_offsets(np.bincount(query_idx, minlength=num_queries))[
            query_idx[order]
        ]
    )
    kth_scores = np.full(num_queries, -np.inf)
    kth_idx = order[rank == k - 1]
    top_idx = order[rank < k]
    kth_scores[query_idx[kth_idx]] = scores[kth_idx]
    return (query_idx[top_idx], row_idx[top_idx], scores[top_idx]), kth_scores


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms without overflow or underflow on extreme components."""
    return np.hypot.reduce(np.abs(vectors), axis=1)


@cache
def _bit_masks(width: int, flipped: int) -> np.ndarray:
    """Return all ``width``-bit integers with exactly ``flipped`` bits set."""
    return np.flatnonzero(np.bitwise_count(np.arange(2**width)) == flipped)
