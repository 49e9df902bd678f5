"""Shingling, MinHash signatures, and an inverted-index self-join within one tile of documents."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from quayside.llm.batches import sizes_to_offsets, ranges, splitmix64, to_utf8_buffers
from quayside.llm.words import hash_words, split_lowered_words

_WORD_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 2048
_MAX_SETS_PER_STEP = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: shingle sets with a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than
    ``shingle_words`` words yields one shingle. ``miss_probability`` bounds the false negative rate
    of the signature filter for pairs exactly at the threshold; the rate drops steeply above it.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 96
    miss_probability: float = 1e-6

    @cached_property
    def least_matches(self) -> int:
        """The minimum number of matching signature coordinates for a candidate pair."""
        p = self.percent / 100
        n = self.coordinates
        cdf = 0.0
        for matches in range(n):
            cdf += math.comb(n, matches) * p**matches * (1 - p) ** (n - matches)
            if cdf > self.miss_probability:
                return max(matches, 1)
        return n

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct 64-bit shingle hashes of each non-null text."""
        words = split_lowered_words(texts)
        padding = self.shingle_words - 1
        padded_hashes = np.zeros(len(words.codes) + padding * len(texts), np.uint64)
        positions = np.arange(len(words.codes)) + padding * words.owners
        padded_hashes[positions] = hash_words(words.distinct)[words.codes]
        shingles = np.zeros(len(padded_hashes) - padding, np.uint64)
        for i in range(self.shingle_words):
            shingles = (
                shingles * _WORD_HASH_MULTIPLIER + padded_hashes[i : i + len(shingles)]
            )
        shingles = splitmix64(shingles).view(np.int64)

        starts = words.bounds[:-1] + padding * np.arange(len(texts))
        ends = starts + np.maximum(words.sizes - padding, words.sizes > 0)
        return [_distinct(shingles[start:end]) for start, end in zip(starts, ends)]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature; each token encodes a coordinate and its min-hash shingle.

        An empty set has an empty signature.
        """
        min_shingles = shingles[:0]
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            chunk = np.append(
                min_shingles, shingles[start : start + _SHINGLES_PER_STEP]
            )
            min_shingles = chunk[
                (self._permutations * chunk.astype(np.uint32)).argmin(axis=1)
            ]
        return min_shingles + np.arange(len(min_shingles))

    @cached_property
    def _permutations(self) -> np.ndarray:
        return (splitmix64(np.arange(self.coordinates)).astype(np.uint32) | 1)[:, None]


def abridged(signature: np.ndarray) -> bytes:
    """Truncate each coordinate to one byte, preserving all matches and adding few false ones."""
    return (signature >> 56).astype(np.uint8).tobytes()


class Tile:
    """An inverted-index join over a bounded batch with ``prefix``, ``abridged``, ``n_shingles``.

    The first ``posted`` rows are indexed. A row probes the posting lists of its prefix tokens for
    indexed rows that precede it. The long posting lists of its other tokens are skipped, because
    those matches can be counted directly from each candidate's signature.
    """

    def __init__(
        self, config: SimilarityConfig, rows: pa.RecordBatch, posted: int
    ) -> None:
        self._similarity = config
        self._sizes = rows["n_shingles"].to_numpy()
        self._signatures = to_utf8_buffers(rows["abridged"])[0].reshape(len(rows), -1)
        self._bounds = sizes_to_offsets(rows["prefix"].value_lengths().to_numpy())

        row_ids = np.repeat(np.arange(len(rows)), np.diff(self._bounds))
        token_keys = np.unique(
            rows["prefix"].flatten().to_numpy(), return_inverse=True
        )[1] * len(rows)
        postings = np.sort((token_keys + row_ids)[: self._bounds[posted]])
        self._list_starts = np.searchsorted(postings, token_keys)
        self._list_sizes = (
            np.searchsorted(postings, token_keys + row_ids) - self._list_starts
        )
        self._postings = postings % len(rows)

    def has_partner(self) -> np.ndarray:
        """Return a mask of the rows that belong to at least one candidate pair."""
        row_ids = np.arange(len(self._sizes))
        has_candidate = np.zeros(len(row_ids), bool)
        for row in row_ids[1:]:
            candidates = self._partners(row, labels=row_ids)
            has_candidate[candidates] = True
            has_candidate[row] = len(candidates) > 0
        return has_candidate

    def merge(
        self, texts: pa.Array, labels: np.ndarray, probe_rows: range
    ) -> np.ndarray:
        """Merge the components of near duplicates and return each row's minimum component label.

        Rows with equal labels are already connected. Candidates are verified on their full shingle
        sets, most likely first, and are skipped once another edge has connected them to the row.
        """
        shingle_sets = self._similarity.shingle_sets(texts)
        labels = labels.copy()
        sizes = np.array(list(map(len, shingle_sets)))
        percent = self._similarity.percent
        for row in (row for row in probe_rows if sizes[row]):
            pending = self._partners(row, labels)
            batch_size = 1
            while len(
                pending := pending[
                    (labels[pending] != labels[row]) & (sizes[pending] > 0)
                ]
            ):
                batch, pending = pending[:batch_size], pending[batch_size:]
                overlaps = _intersection_sizes(
                    shingle_sets[row], [shingle_sets[i] for i in batch]
                )
                duplicates = batch[
                    _meets_jaccard_threshold(
                        overlaps, sizes[batch], sizes[row], percent
                    )
                ]
                labels_to_merge = np.append(labels[duplicates], labels[row])
                labels[(labels[:, None] == labels_to_merge).any(axis=1)] = (
                    labels_to_merge.min()
                )
                batch_size = min(8 * batch_size, _MAX_SETS_PER_STEP)
        return labels

    def _partners(self, row: int, labels: np.ndarray) -> np.ndarray:
        """Return candidate rows with a different label, by descending signature match count."""
        prefix = slice(self._bounds[row], self._bounds[row + 1])
        sizes = self._sizes
        hits = self._postings[
            ranges(self._list_starts[prefix], self._list_sizes[prefix])
        ]
        hits = np.flatnonzero(np.bincount(hits[labels[hits] != labels[row]]))
        max_overlaps = np.minimum(sizes[hits], sizes[row])
        hits = hits[
            _meets_jaccard_threshold(
                max_overlaps, sizes[hits], sizes[row], self._similarity.percent
            )
        ]
        match_counts = (self._signatures[hits] == self._signatures[row]).sum(axis=1)
        return hits[np.argsort(-match_counts)][
            : (match_counts >= self._similarity.least_matches).sum()
        ]


def _meets_jaccard_threshold(
    overlaps: np.ndarray, sizes: np.ndarray, probe_size: int, percent: int
) -> np.ndarray:
    return 100 * overlaps >= percent * (sizes + probe_size - overlaps)


def _intersection_sizes(
    probe_set: np.ndarray, candidates: list[np.ndarray]
) -> np.ndarray:
    """Return the intersection size of the sorted probe set with each non-empty candidate set."""
    values = np.concatenate(candidates)
    is_shared = (
        probe_set.take(np.searchsorted(probe_set, values), mode="clip") == values
    )
    return np.add.reduceat(
        is_shared, sizes_to_offsets(list(map(len, candidates)))[:-1], dtype=np.int64
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return np.append(
        sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]
    )
