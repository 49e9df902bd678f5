"""Split texts into dictionary-encoded words, so that each distinct word is processed once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quayside.llm.batches import sizes_to_offsets


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text i contains ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words, with ``offsets`` delimiting the texts."""
        encoded = pc.dictionary_encode(words)
        return cls(
            encoded.dictionary.cast(pa.string()), encoded.indices.to_numpy(), offsets
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def frequencies(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text term frequencies as arrays of text indices, word codes and counts."""
        keys, counts = np.unique((self.owners << 32) | self.codes, return_counts=True)
        return keys >> 32, keys & 0xFFFFFFFF, counts


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return Words.of(
        words.filter(is_nonempty),
        sizes_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )


def split_lowered_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters, then apply ``split_words``."""
    return split_words(pc.ascii_lower(texts))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    encoded = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))
