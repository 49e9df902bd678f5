"""A bit-level language model based on online logistic mixing of hashed contexts.

There is one predictor per context length, starting at 0 bytes. Each hashes its context and the bit
prefix of the current byte to a slot, and computes log-odds from that slot's zero and one counts.
Three layers follow, each of which predicts first and then updates from its error:

1. A mixer computes a weighted sum of the log-odds. A gate selects the weight set from the longest
   observed context, its frequency, and whether it was always followed by the same bit.
2. An adaptive probability map (APM) refines the mixer output based on its value and the bit prefix.
3. During scoring, a small final mixer adaptively weights the APM output against the predictions
   of the shortest contexts. Its weights are reset for each document.

An n-gram is packed into an integer, with the current byte lowest and the preceding bytes above it.
The first two layers depend only on the n-gram, so they are evaluated once per distinct n-gram.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.batches import sizes_to_offsets, splitmix64, to_utf8_buffers

MAX_CONTEXT_BYTES = 6

# This byte never occurs in UTF-8. It terminates each text and left-pads its initial contexts.
_BOUNDARY = b"\xff"
_PSEUDO_COUNT = np.float32(0.4)
_MAX_LOG_ODDS = 12
_CONFIDENCE_COUNTS = (2, 4, 16, 256)
_MAP_POINTS = 2 * _MAX_LOG_ODDS + 2

_TRAINING_LEARNING_RATE = 0.04
_TRAINING_EPOCHS = 2
_GRAMS_PER_UPDATE = 128
_GRAMS_PER_STEP = 4096

_DOCUMENT_LEARNING_RATE = 2e-4
_DOCUMENT_STEP_LIMIT = 0.1
_BYTES_PER_UPDATE = 512


def extract_ngrams(
    texts: pa.Array, context_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return an n-gram for each byte and terminator of the non-null texts, and per-text offsets."""
    parts = _BOUNDARY * 7, texts.cast(pa.binary()), _BOUNDARY
    data, offsets = to_utf8_buffers(pc.binary_join_element_wise(*parts, b""))
    windows = np.ndarray(len(data) - 7, ">i8", data, strides=1)
    ngrams = np.concatenate(
        [windows[a : b - 7] for a, b in zip(offsets, offsets[1:])], dtype=np.int64
    )
    ngrams &= (256 << 8 * context_bytes) - 1
    return ngrams, sizes_to_offsets(np.diff(offsets) - 7)


@dataclass(frozen=True)
class HashedContexts:
    """Hashes contexts of up to ``longest`` bytes into a table of 2^``slot_bits`` slots."""

    longest: int = 4
    slot_bits: int = 22

    def __post_init__(self) -> None:
        if not 1 <= self.longest <= MAX_CONTEXT_BYTES:
            raise ValueError(f"contexts have 1 to {MAX_CONTEXT_BYTES} bytes")

    def locate(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the value, prefix and predictor slots for the 8 target bits of each n-gram."""
        prefixes = (ngrams[:, None] & 255 | 256).astype(np.int32) >> np.arange(
            7, -1, -1, np.int32
        )
        lengths = np.arange(self.longest + 1)
        contexts = (ngrams[:, None] >> 8) & (1 << 8 * lengths) - 1
        bases = (
            splitmix64(contexts << 3 | lengths) >> np.uint64(64 - self.slot_bits)
        ).astype("i4")
        slots = (bases[:, None, :] + (prefixes >> 1)[:, :, None]) & (
            1 << self.slot_bits
        ) - 1
        return (
            (prefixes & 1).ravel(),
            (prefixes >> 1).ravel(),
            slots.reshape(-1, len(lengths)),
        )


@dataclass(frozen=True)
class _Prediction:
    inputs: np.ndarray
    gates: np.ndarray
    mixed: np.ndarray
    points: np.ndarray
    fraction: np.ndarray
    refined: np.ndarray


@dataclass(frozen=True)
class MixingModel:
    """A context-mixing model: per-slot bit counts, per-gate mixer weights and APM corrections."""

    contexts: HashedContexts
    counts: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray

    @staticmethod
    def initial_parameters(contexts: HashedContexts) -> np.ndarray:
        """Return a flat parameter vector of uniform mixer weights and zero APM corrections."""
        num_predictors = contexts.longest + 1
        num_gates = (num_predictors + 1) * (len(_CONFIDENCE_COUNTS) + 1) * 2
        weights = np.full(num_gates * num_predictors, 1 / num_predictors)
        return np.append(weights, np.zeros(256 * _MAP_POINTS)).astype(np.float32)

    @classmethod
    def of(
        cls, contexts: HashedContexts, counts: np.ndarray, parameters: np.ndarray
    ) -> "MixingModel":
        """Build a model whose weights and corrections are views into the parameter vector."""
        weights, corrections = np.split(parameters, [-256 * _MAP_POINTS])
        return cls(
            contexts, counts, weights.reshape(-1, contexts.longest + 1), corrections
        )

    def learn(self, ngrams: np.ndarray, frequencies: np.ndarray) -> None:
        """Train the mixer and APM online, in place, on n-grams already included in the counts.

        Each bit is predicted from leave-one-out counts. A frequent n-gram is repeated, with its
        sample weight split across the repeats, so that no single update dominates.
        """
        repeats = np.ceil(frequencies / frequencies.mean()).astype(np.int64)
        sample_weights = frequencies / frequencies.mean() / repeats
        indices = np.repeat(
            np.argsort(ngrams), _TRAINING_EPOCHS * repeats[np.argsort(ngrams)]
        )
        np.random.default_rng(0).shuffle(indices)
        mixer_sq_grads = np.ones_like(self.weights)
        apm_sq_grads = np.ones_like(self.corrections)

        for batch in np.array_split(
            indices, math.ceil(len(indices) / _GRAMS_PER_UPDATE)
        ):
            bits, prefixes, slots = self.contexts.locate(ngrams[batch])
            held_out = np.stack([1 - bits, bits], axis=1)[:, None, :].astype(np.float32)
            pred = self._predict(prefixes, np.maximum(self.counts[slots] - held_out, 0))
            bit_weights = np.repeat(sample_weights[batch], 8)

            gradient = np.zeros_like(self.weights)
            error = bit_weights * (bits - _sigmoid(pred.mixed))
            np.add.at(
                gradient, pred.gates, (error[:, None] * pred.inputs).astype(np.float32)
            )
            _adagrad_step(self.weights, mixer_sq_grads, gradient)

            error = bit_weights * (bits - _sigmoid(pred.refined))
            apm_size = len(self.corrections)
            gradient = np.bincount(pred.points, error * (1 - pred.fraction), apm_size)
            gradient += np.bincount(pred.points + 1, error * pred.fraction, apm_size)
            _adagrad_step(self.corrections, apm_sq_grads, gradient)

    def code_lengths(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each text's code length in bits (-log2 p), given ``extract_ngrams`` output."""
        encoded = pc.dictionary_encode(pa.array(ngrams))
        distinct = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        batches = np.array_split(distinct, math.ceil(len(distinct) / _GRAMS_PER_STEP))
        logits = np.concatenate([self._doubts(batch) for batch in batches], axis=1)
        return np.array(
            [
                _adaptive_code_length(logits, codes[a:b])
                for a, b in zip(offsets, offsets[1:])
            ]
        )

    def _doubts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the APM, order-0 and order-1 log-odds against each n-gram's target bits."""
        bits, prefixes, slots = self.contexts.locate(ngrams)
        pred = self._predict(prefixes, self.counts.take(slots, axis=0))
        logits = np.stack([pred.refined, pred.inputs[:, 0], pred.inputs[:, 1]])
        return (logits * (1 - 2 * bits).astype(np.float32)).reshape(3, -1, 8)

    def _predict(self, prefixes: np.ndarray, counts: np.ndarray) -> _Prediction:
        zeros, ones = counts[..., 0], counts[..., 1]
        inputs = _clip(np.log((ones + _PSEUDO_COUNT) / (zeros + _PSEUDO_COUNT)))
        num_matches = np.logical_and.accumulate(zeros + ones > 0, axis=1).sum(axis=1)
        longest_match = counts[
            np.arange(len(num_matches)), np.maximum(num_matches - 1, 0)
        ]
        confidence = np.digitize(
            longest_match[:, 0] + longest_match[:, 1], _CONFIDENCE_COUNTS
        )
        is_deterministic = np.minimum(longest_match[:, 0], longest_match[:, 1]) == 0
        gates = (
            num_matches * (len(_CONFIDENCE_COUNTS) + 1) + confidence
        ) * 2 + is_deterministic
        mixed = _clip(np.einsum("ij,ij->i", inputs, self.weights.take(gates, axis=0)))

        fraction, bucket = np.modf(mixed + _MAX_LOG_ODDS)
        points = prefixes * _MAP_POINTS + bucket.astype(np.int32)
        lower = self.corrections[points]
        upper = self.corrections[points + 1]
        refined = _clip(mixed + lower + fraction * (upper - lower))
        return _Prediction(inputs, gates, mixed, points, fraction, refined)


def _adaptive_code_length(error_logits: np.ndarray, codes: np.ndarray) -> float:
    """Compute a document's code length block by block, learning weights only from prior blocks."""
    weights = np.array([1, 0, 0], np.float32)
    total_bits = 0.0
    for start in range(0, len(codes), _BYTES_PER_UPDATE):
        inputs = error_logits.take(
            codes[start : start + _BYTES_PER_UPDATE], axis=1
        ).reshape(3, -1)
        odds_against = np.exp(weights @ inputs)
        inverse_prob = 1 + odds_against
        total_bits += np.log2(
            inverse_prob.astype(np.float64).reshape(8, -1).prod(axis=0)
        ).sum()
        if start + _BYTES_PER_UPDATE < len(codes):
            step = _DOCUMENT_LEARNING_RATE * (inputs @ (odds_against / inverse_prob))
            weights = _clip(weights - _clip(step, _DOCUMENT_STEP_LIMIT), 2)
    return total_bits


def _adagrad_step(
    parameters: np.ndarray, sum_sq_grads: np.ndarray, gradient: np.ndarray
) -> None:
    sum_sq_grads += gradient * gradient
    parameters += _TRAINING_LEARNING_RATE * gradient / np.sqrt(sum_sq_grads)


def _clip(values: np.ndarray, limit: float = _MAX_LOG_ODDS) -> np.ndarray:
    return np.minimum(np.maximum(values, -limit), limit)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
