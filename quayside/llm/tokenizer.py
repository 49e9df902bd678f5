"""Pretrained tokenizers, applied to pre-tokens instead of whole texts.

A pre-token is a span of text whose boundaries no token crosses. Its encoding is independent of
context, so it only needs to be computed once, however often the pre-token occurs.
"""

import os
from abc import ABC, abstractmethod
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from quayside.llm.batches import (
    to_list_array,
    sizes_to_offsets,
    from_utf8_buffers,
    to_utf8_buffers,
)
from quayside.llm.words import Words

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_PROBE_TEXT = "  It's 12 345,  isn't it?!\n\nYes.\r\nÉté ▁ a▁ b\u00a0 c\t\td... (e): 漢字 \u3000 f \n g. "


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


def load_tokenizer(path: str) -> "Tokenizer":
    """Load a SentencePiece ``.model`` or a ``.json`` file; the result is picklable for tasks."""
    return (
        _SentencePieceTokenizer(path)
        if path.endswith(".model")
        else _JsonTokenizer(path)
    )


def with_dummy_prefix(texts: pa.Array) -> pa.Array:
    """Prepend SentencePiece's dummy prefix, a single space, to each non-empty text."""
    prefixes = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ")
    return pc.binary_join_element_wise(prefixes, texts.cast(pa.string()), "")


class Tokenizer(ABC):
    """Produces the underlying library's token ids, without added tokens, truncation or padding.

    If tokens cross pre-token boundaries on a probe text, pre-tokenization is disabled and each
    whole text is treated as one pre-token.
    """

    def __init__(
        self, size: int, blanks: bytes, marks: bytes, special_tokens_probe: str = ""
    ) -> None:
        self.size = size
        self._blanks, self._marks = blanks, marks
        probe = _PROBE_TEXT + special_tokens_probe
        words = self.split(pa.array([probe]))
        pretokenized_ids = (
            self.encode(words.distinct.to_pylist()).take(words.codes).flatten()
        )
        if pretokenized_ids.to_pylist() != self.encode_text(probe):
            self._blanks = self._marks = b""

    def split(self, texts: pa.Array) -> Words:
        """Split non-null texts where whitespace begins, and between a letter and punctuation."""
        data, offsets = to_utf8_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)

        def look_behind(positions: np.ndarray, distance: int) -> np.ndarray:
            return data.take(positions - distance, mode="clip")

        space_positions = np.flatnonzero(_byte_mask(self._blanks)[data])
        # All non-ASCII whitespace, and SentencePiece's ▁, starts with byte C2, E1, E2 or E3.
        is_boundary[space_positions] = (
            (look_behind(space_positions, 1) > 0x20)
            & (look_behind(space_positions, 2) != 0xC2)
            & ~_byte_mask(b"\xe1\xe2\xe3")[look_behind(space_positions, 3)]
        )
        if self._marks:
            punct_positions = np.flatnonzero(_byte_mask(self._marks)[data])
            previous_lower = look_behind(punct_positions, 1) | 0x20
            is_boundary[punct_positions] = (previous_lower >= ord("a")) & (
                previous_lower <= ord("z")
            )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return Words.of(
            from_utf8_buffers(data, word_offsets),
            np.searchsorted(word_offsets, offsets),
        )

    @abstractmethod
    def encode(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each pre-token produced by ``split``."""

    @abstractmethod
    def encode_text(self, text: str) -> list[int]:
        """Encode one whole text directly with the underlying library."""


class _SentencePieceTokenizer(Tokenizer):
    def __init__(self, path: str) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        self._final_space = self.encode_text("a ")[len(self.encode_text("a")) :]
        super().__init__(self._model.vocab_size(), blanks=b" ", marks=b"")

    def split(self, texts: pa.Array) -> Words:
        return super().split(with_dummy_prefix(texts))

    def encode(self, words: list[str]) -> pa.ListArray:
        # Strip each pre-token's leading space; SentencePiece adds it back unless the rest is empty.
        encoded = self._model.encode([word[1:] for word in words], num_threads=1)
        return _to_id_list_array(
            [self._final_space if w == " " else ids for w, ids in zip(words, encoded)]
        )

    def encode_text(self, text: str) -> list[int]:
        return self._model.encode(text)


class _JsonTokenizer(Tokenizer):
    _WORDS_PER_CALL = 256

    def __init__(self, path: str) -> None:
        self._model = tokenizers.Tokenizer.from_file(path)
        self._model.no_truncation()
        self._model.no_padding()
        suffix = getattr(self._model.model, "end_of_word_suffix", None)
        vocabulary = self._model.get_vocab()
        size = max(vocabulary.values()) + 1
        word_end_ids = [
            vocabulary[token]
            for token in vocabulary
            if suffix and token.endswith(suffix)
        ]
        self._ends_word = np.isin(np.arange(size), word_end_ids)
        added_tokens = self._model.get_added_tokens_decoder().values()
        super().__init__(
            size,
            b" \n",
            b".,;:!?",
            "".join(f"a {token.content} b" for token in added_tokens),
        )

    def encode(self, words: list[str]) -> pa.ListArray:
        is_batchable = np.array([word.lstrip(" \n").isalpha() for word in words], bool)
        is_batchable &= self._ends_word.any()
        batchable = list(compress(words, is_batchable))
        step = self._WORDS_PER_CALL
        chunks = [
            self._encode_together(batchable[i : i + step])
            for i in range(0, len(batchable), step)
        ]
        chunks.append(
            _to_id_list_array(
                list(map(self.encode_text, compress(words, ~is_batchable)))
            )
        )
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(~is_batchable, kind="stable"))
        )

    def encode_text(self, text: str) -> list[int]:
        return self._model.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode many words in one call and split the ids at end-of-word tokens."""
        ids = np.array(
            self.encode_text(" ".join(word.lstrip() for word in words)), np.int32
        )
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) == len(words):
            return to_list_array(ids, np.append(0, end_offsets))
        return _to_id_list_array(list(map(self.encode_text, words)))


def _to_id_list_array(encoded: list[list[int]]) -> pa.ListArray:
    ids = np.fromiter(chain.from_iterable(encoded), np.int32)
    return to_list_array(
        ids, sizes_to_offsets(np.fromiter(map(len, encoded), np.int64, len(encoded)))
    )


def _byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
