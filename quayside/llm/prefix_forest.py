"""A hash-prefix forest (LSH forest) over one shard of vectors.

Each tree hashes a vector to a bit string that records which side of each random hyperplane it lies
on. A tree is stored as a sorted array of hashes, since all hashes with a given prefix form a
contiguous range. A search descends to the longest prefix that the query shares with any hash, then
ascends all trees together, one prefix length at a time, collecting candidates.

The search stops once a vector as close as the current k-th nearest would have been found with high
probability. Recall is therefore independent of the data; only the number of candidates varies.
"""

import math

import numpy as np

from quayside.llm.batches import ranges

HASH_BITS = 48


class PrefixForest:
    """A Euclidean nearest neighbour index over vectors of equal dimension and their ids."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, trees: int, seed: int
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._centre = vectors.mean(axis=0)
        shape = trees, vectors.shape[1], HASH_BITS
        self._planes = np.random.default_rng(seed).standard_normal(shape)
        radii = np.linalg.norm(vectors - self._centre, axis=1)
        self._least_radius = float(radii.min())
        self._most_radius = float(radii.max())

        keys = self.keys_of(vectors).T
        rows = np.argsort(keys, axis=1)
        # Concatenate the trees into one array, with a sentinel key at each end.
        sentinels = 0, np.iinfo(np.int64).max
        self._keys = np.pad(
            np.take_along_axis(keys, rows, axis=1).ravel(), 1, constant_values=sentinels
        )
        self._rows = np.pad(rows.ravel().astype(np.int32), 1)

    def keys_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return a key per vector and tree: the 1-based tree index followed by the hash bits."""
        centred = vectors - self._centre
        bit_weights = 2.0 ** np.arange(HASH_BITS)
        hashes = np.stack(
            [(centred @ planes > 0) @ bit_weights for planes in self._planes], 1
        )
        return (
            hashes.astype(np.int64) | np.arange(1, len(self._planes) + 1) << HASH_BITS
        )

    def search(
        self,
        query: np.ndarray,
        keys: np.ndarray,
        query_id: int,
        k: int,
        miss_probability: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return approximate top-k ids and distances, excluding ``query_id``; break ties by id."""
        ids = np.empty(0, np.int64)
        distances = np.empty(0)
        is_unvisited = self._ids != query_id
        low = high = np.searchsorted(self._keys, keys)
        while (prefix_len := self._longest_prefix_outside(keys, low, high)) >= 0:
            if (
                len(ids) == k
                and self._miss(query, distances[-1], prefix_len + 1) < miss_probability
            ):
                break
            suffix_mask = (1 << HASH_BITS - prefix_len) - 1
            new_low = np.searchsorted(self._keys, keys & ~suffix_mask)
            new_high = np.searchsorted(self._keys, keys | suffix_mask, side="right")
            new_positions = ranges(
                np.append(new_low, high), np.append(low - new_low, new_high - high)
            )
            low, high = new_low, new_high

            is_candidate = np.zeros(len(is_unvisited), bool)
            is_candidate[self._rows[new_positions]] = True
            rows = np.flatnonzero(is_candidate & is_unvisited)
            is_unvisited[rows] = False
            differences = self._vectors.take(rows, axis=0)
            differences -= query
            candidate_distances = np.sqrt(
                np.einsum("ij,ij->i", differences, differences)
            )
            is_near = candidate_distances <= (
                distances[-1] if len(ids) == k else np.inf
            )
            ids = np.append(ids, self._ids[rows[is_near]])
            distances = np.append(distances, candidate_distances[is_near])
            top_k = np.lexsort((ids, distances))[:k]
            ids, distances = ids[top_k], distances[top_k]
        return ids, distances

    def _longest_prefix_outside(
        self, keys: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> int:
        """Return the longest common prefix length outside the ranges; negative if none remain."""
        differences = np.minimum(self._keys[low - 1] ^ keys, self._keys[high] ^ keys)
        return HASH_BITS - int(differences.min()).bit_length()

    def _miss(self, query: np.ndarray, distance: float, prefix_len: int) -> float:
        """Bound the probability that a vector within ``distance`` matches the prefix in no tree.

        A random hyperplane separates two vectors with probability angle/pi. The law of cosines
        gives the largest angle at the centroid that the distance allows, given the vectors' radii.
        """
        query_radius = float(np.linalg.norm(query - self._centre))
        tangent = math.sqrt(
            max((query_radius - distance) * (query_radius + distance), 0)
        )
        radius = min(max(tangent, self._least_radius), self._most_radius)
        if not 0 < query_radius * radius < math.inf:
            return 1.0
        cosine = (
            query_radius * query_radius + radius * radius - distance * distance
        ) / (2 * query_radius * radius)
        bit_match_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return (1 - bit_match_prob**prefix_len) ** len(self._planes)
