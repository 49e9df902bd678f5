"""Sample SentencePiece segmentations using forward filtering and backward sampling.

A text's lattice has a node after each character and an edge for each matching piece. The forward
pass sums the weights of all paths into each node. The backward pass starts at the end and samples
each edge in proportion to its contribution to that sum, giving an exact sample over whole paths.

The lattice splits into independent segments wherever no piece can span two adjacent bytes. The
forward pass runs once per distinct segment, and sampling is vectorised over all its occurrences.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import sentencepiece

from quayside.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    splitmix64,
    from_utf8_buffers,
    to_utf8_buffers,
)
from quayside.llm.tokenizer import with_dummy_prefix
from quayside.llm.words import Words

_SPACE_SYMBOL = "▁"
_PIECE_BITS = 24


@dataclass(frozen=True)
class _ForwardLattice:
    """A lattice after the forward pass. Node 0 is the start node of every segment."""

    final_node: np.ndarray
    first_edge: np.ndarray
    source: np.ndarray
    piece: np.ndarray
    share: np.ndarray


class PieceModel:
    """The vocabulary and log-probabilities of a SentencePiece model with byte fallback.

    Unigram models provide their own probabilities. BPE models only rank their pieces, so their
    probabilities are derived from Zipf's law. Text is not normalised, and a literal U+2581 is
    encoded as bytes, so decoding is lossless for any text.
    """

    def __init__(self, path: str) -> None:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = list(range(model.vocab_size()))
        self._byte_pieces = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(model.is_byte(self._byte_pieces.tolist())):
            raise ValueError("lossless encoding needs a model with byte fallback")
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        is_normal = ~np.any([check(ids) for check in special_checks], axis=0)
        texts = [
            piece.replace(_SPACE_SYMBOL, " ") if normal else ""
            for piece, normal in zip(model.id_to_piece(ids), is_normal)
        ]
        surfaces = [text.encode() for text in texts]
        self._build_trie(surfaces)
        for byte, piece in enumerate(self._byte_pieces):
            surfaces[piece] = bytes([byte])

        self.surfaces = pa.array(surfaces, pa.large_binary())
        self._lengths = np.array(list(map(len, surfaces)), np.int32)
        self._is_character = np.array([len(text) == 1 for text in texts])
        scores = np.array(model.get_score(ids))
        if (scores == scores.round()).all():
            weights = 1 / np.where(is_normal, np.cumsum(is_normal), len(ids))
            scores = np.log(weights / weights.sum())
        self.log_probabilities = scores

    def sample(self, texts: pa.Array, seeds: np.ndarray, alpha: float) -> pa.ListArray:
        """Sample piece ids for each non-null text, weighting segmentations by ``p ** alpha``.

        Each sample depends only on the text and its seed.
        """
        data, offsets = to_utf8_buffers(with_dummy_prefix(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._is_joined[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = Words.of(
            from_utf8_buffers(data, boundaries), np.searchsorted(boundaries, offsets)
        )
        lattice = self._filter(segments.distinct, alpha * self.log_probabilities)

        piece_by_end = np.full(len(data) + 1, -1, np.int32)
        rng_streams = (splitmix64(seeds).view(np.int64) - offsets[:-1])[segments.owners]
        nodes = lattice.final_node[segments.codes]
        positions = boundaries[1:]
        while len(nodes):
            edges = _sample_incoming_edges(
                lattice, nodes, splitmix64(rng_streams + positions) / 2.0**64
            )
            piece_by_end[positions] = pieces = lattice.piece[edges]
            nodes = lattice.source[edges]
            positions = positions - self._lengths[pieces]
            active = np.flatnonzero(nodes)
            nodes = nodes[active]
            positions = positions[active]
            rng_streams = rng_streams[active]
        ends = np.flatnonzero(piece_by_end >= 0)
        return to_list_array(
            piece_by_end[ends], np.searchsorted(ends, offsets, side="right")
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to text, skipping null, control and out-of-range ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        masked_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.surfaces)))
        data, piece_offsets = to_utf8_buffers(
            self.surfaces.take(masked_ids).fill_null(b"")
        )
        offsets = piece_offsets[
            sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        byte_strings = (
            data[start:end].tobytes() for start, end in zip(offsets, offsets[1:])
        )
        texts = [
            raw.removeprefix(b" ").decode(errors="replace") for raw in byte_strings
        ]
        return pa.array(texts, pa.string())

    def _build_trie(self, surfaces: list[bytes]) -> None:
        """Assign a trie state to each piece prefix and record which byte pairs a piece can span."""
        states = {b"": 0}
        for surface in surfaces:
            for end in range(1, len(surface) + 1):
                states.setdefault(surface[:end], len(states))
        self._arcs = np.array(
            [states[p[:-1]] << 8 | p[-1] for p in states if p], np.int32
        )
        self._piece_at = np.full(len(states), -1, np.int32)
        self._piece_at[[states[surface] for surface in surfaces]] = np.arange(
            len(surfaces)
        )
        is_utf8_continuation = np.arange(2**16) & 0xC0 == 0x80
        byte_pairs = [
            prefix[-2] << 8 | prefix[-1] for prefix in states if len(prefix) > 1
        ]
        self._is_joined = is_utf8_continuation | np.isin(np.arange(2**16), byte_pairs)

    @cached_property
    def _transitions(self) -> np.ndarray:
        """The next trie state per (state, byte), or 0; built on the executor as it is large."""
        table = np.zeros(
            len(self._piece_at) << 8, np.min_scalar_type(len(self._piece_at))
        )
        table[self._arcs] = np.arange(1, len(self._piece_at))
        return table

    def _edges(
        self, data: np.ndarray, remaining_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of every piece that fits in ``remaining_bytes[start]``."""
        all_starts, all_pieces = [], []
        starts = np.arange(len(data))
        states = np.zeros(len(data), np.int32)
        length = 0
        while len(starts) or not length:
            states = self._transitions[states << 8 | data[starts + length]].astype(
                np.int32
            )
            length += 1
            pieces = self._piece_at[states]
            matches = np.flatnonzero((states > 0) & (pieces >= 0))
            all_starts.append(starts[matches])
            all_pieces.append(pieces[matches])
            active = np.flatnonzero((states > 0) & (remaining_bytes[starts] > length))
            starts, states = starts[active], states[active]
        starts = np.concatenate(all_starts)
        pieces = np.concatenate(all_pieces)

        byte_to_char = np.cumsum(data & 0xC0 != 0x80)
        has_piece = np.zeros(len(data) + 1, bool)
        has_piece[byte_to_char[starts[self._is_character[pieces]]]] = True
        fallback_starts = np.flatnonzero(~has_piece[byte_to_char])
        return np.append(starts, fallback_starts), np.append(
            pieces, self._byte_pieces[data[fallback_starts]]
        )

    def _filter(self, segments: pa.Array, log_weights: np.ndarray) -> _ForwardLattice:
        """Run the forward pass one depth at a time, vectorised across all segments."""
        data, offsets = to_utf8_buffers(segments)
        sizes = np.diff(offsets)
        byte_depths = np.arange(1, len(data) + 1) - np.repeat(offsets[:-1], sizes)
        starts, pieces = self._edges(data, np.repeat(sizes, sizes) - byte_depths + 1)
        last_positions = starts + self._lengths[pieces] - 1

        # Number the nodes by depth and sort the edges by target node.
        node_positions = np.flatnonzero(
            np.bincount(last_positions, minlength=len(data))
        )
        node_depths = byte_depths[node_positions].astype(
            np.min_scalar_type(byte_depths.max(initial=0))
        )
        node_positions = node_positions[np.argsort(node_depths, kind="stable")]
        node_after = np.zeros(len(data) + 1, np.int64)
        node_after[node_positions] = np.arange(1, len(node_positions) + 1)
        packed_edges = np.sort(node_after[last_positions] << _PIECE_BITS | pieces)
        target = packed_edges >> _PIECE_BITS
        piece = packed_edges & (1 << _PIECE_BITS) - 1
        target_pos = node_positions[target - 1]
        length = self._lengths[piece]
        source = np.where(
            byte_depths[target_pos] > length, node_after[target_pos - length], 0
        )
        first_edge = sizes_to_offsets(np.bincount(target, minlength=1))

        log_forward = np.zeros(len(node_positions) + 1)
        edge_probs = np.empty(len(piece))
        level_offsets = np.unique(
            1 + sizes_to_offsets(np.bincount(node_depths))
        ).tolist()
        for low, high in zip(level_offsets, level_offsets[1:]):
            edges = slice(first_edge[low], first_edge[high])
            node = target[edges] - low
            path_scores = log_forward[source[edges]] + log_weights[piece[edges]]
            max_scores = np.maximum.reduceat(
                path_scores, first_edge[low:high] - edges.start
            )
            exp_scores = np.exp(path_scores - max_scores[node])
            sum_exp = np.bincount(node, exp_scores)
            log_forward[low:high] = max_scores + np.log(sum_exp)
            edge_probs[edges] = exp_scores / sum_exp[node]
        # Each node's last edge absorbs any probability mass lost to rounding.
        edge_probs[first_edge[2:] - 1] = np.inf
        return _ForwardLattice(
            node_after[offsets[1:] - 1], first_edge, source, piece, edge_probs
        )


def _sample_incoming_edges(
    lattice: _ForwardLattice, nodes: np.ndarray, uniform_draws: np.ndarray
) -> np.ndarray:
    """Choose one incoming edge per node by inverse transform sampling."""
    edges = lattice.first_edge[nodes]
    remaining = uniform_draws - lattice.share[edges]
    active = np.flatnonzero(remaining >= 0)
    while len(active):
        edges[active] += 1
        remaining[active] -= lattice.share[edges[active]]
        active = active[remaining[active] >= 0]
    return edges
