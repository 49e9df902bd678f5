"""Word-shape measures for the labelling functions and hashed features for the quality scorer.

A word's shape maps uppercase letters to A, lowercase to a, caseless letters to o and digits to 0,
keeps ASCII punctuation, and truncates runs to two symbols: "Hello!!!" has the shape "Aaa!!".
"""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.batches import (
    sizes_to_offsets,
    splitmix64,
    from_utf8_buffers,
    to_utf8_buffers,
)
from quayside.llm.words import Words, hash_words, split_words

NUM_FEATURES = 2**16

# Regexes over word shapes. Each defines a measure: the fraction of a text's words that match.
_SHAPES = {
    "plain": r"""^[("',]?(A|A?[ao]+)([-',]A?[ao]+)*[)"']?[.,;:!?]?[)"',]?$""",
    "symbolic": r"[#$%&*+<=>@\\^_`{|}~]|[!?]{2}",
    "shouted": r"^[^a]*AA[^a]*$",
    "letterless": r"^[^Aao]*$",
}
_SENTENCE_END = r"""[ao0][)"']?[.!?][)"',]?$"""
_SENTENCE_START = r"""^[("',]?(A[^A!]|A$|o)"""
MEASURES = (
    "n_words",
    *_SHAPES,
    "stutter",
    "fluent",
    "function_words",
    "sentences",
    "fresh_pairs",
)

_SYMBOL_OF_CATEGORY = {
    "Lu": "A",
    "Lt": "A",
    "Ll": "a",
    "L": "o",
    "M": "o",
    "N": "0",
    "P": ",",
}
_FUNCTION_WORD_LETTERS = 3
# Added to the word count when normalising features, so very short texts give weak evidence.
_SMOOTHING_WORDS = 4


def compute_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``MEASURES`` for non-null texts: the word count, and other counts as fractions of it.

    ``stutter`` counts consecutive repeated words, ``fluent`` plain words that follow another plain
    word, ``function_words`` short fluent words, ``sentences`` sentence-ending words followed by a
    sentence start or the end of the text, and ``fresh_pairs`` distinct bigrams.
    """
    words = split_words(texts)
    shapes = _encode_shapes(words.distinct)
    text_indices = words.owners
    prev_codes = _previous_word_codes(words)
    shape_codes = shapes.indices.to_numpy()[words.codes]

    def match_shapes(pattern: str) -> np.ndarray:
        matches = pc.match_substring_regex(shapes.dictionary, pattern)
        return matches.to_numpy(zero_copy_only=False)[shape_codes]

    flags = {name: match_shapes(pattern) for name, pattern in _SHAPES.items()}
    is_first = prev_codes < 0
    is_short = pc.utf8_length(words.distinct).to_numpy() <= _FUNCTION_WORD_LETTERS
    flags["stutter"] = prev_codes == words.codes
    flags["fluent"] = (
        flags["plain"] & (np.roll(flags["plain"], 1) | is_first) & ~flags["stutter"]
    )
    flags["function_words"] = flags["fluent"] & is_short[words.codes]
    is_sentence_start = (match_shapes(_SENTENCE_START) & ~flags["stutter"]) | is_first
    flags["sentences"] = match_shapes(_SENTENCE_END) & np.roll(is_sentence_start, -1)
    counts = {
        name: np.diff(sizes_to_offsets(flag)[words.bounds])
        for name, flag in flags.items()
    }

    hashes = np.append(hash_words(words.distinct), np.uint64(0))
    bigram_hashes = splitmix64(
        3 * hashes[prev_codes] + hashes[words.codes]
    ) >> np.uint64(32)
    bigram_keys = np.sort(text_indices << 32 | bigram_hashes.view(np.int64))
    counts["fresh_pairs"] = np.diff(
        sizes_to_offsets(np.diff(bigram_keys, prepend=-1) != 0)[words.bounds]
    )
    fractions = {
        name: count / np.maximum(words.sizes, 1) for name, count in counts.items()
    }
    return {"n_words": words.sizes.astype(np.float64)} | fractions


def extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's text index and hashed features, and each text's feature scale factor.

    Each word has three features: the word itself, its shape, and its shape bigram with the
    previous word. If the word repeats the previous one, a repetition marker replaces the bigram.
    """
    words = split_words(texts)
    shapes = _encode_shapes(words.distinct)
    prev_codes = _previous_word_codes(words)
    shape_hash_by_code = np.append(
        splitmix64(hash_words(shapes.dictionary))[shapes.indices], np.uint64(0)
    )
    shape_hashes = shape_hash_by_code[words.codes]
    bigram_hashes = np.where(
        prev_codes == words.codes,
        0,
        3 * shape_hash_by_code[prev_codes] + 2 * shape_hashes + 1,
    )
    hashes = np.stack(
        [hash_words(words.distinct)[words.codes], shape_hashes, bigram_hashes]
    )
    features = (hashes & np.uint64(NUM_FEATURES - 1)).view(np.int64)
    return words.owners, features, 1 / (words.sizes + _SMOOTHING_WORDS)


def _previous_word_codes(words: Words) -> np.ndarray:
    """Return the dictionary code of each word's predecessor, or -1 at the start of a text."""
    prev_codes = np.roll(words.codes, 1)
    prev_codes[words.bounds[:-1][words.sizes > 0]] = -1
    return prev_codes


def _encode_shapes(words: pa.Array) -> pa.DictionaryArray:
    code_points = np.frombuffer(
        to_utf8_buffers(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    offsets = sizes_to_offsets(pc.utf8_length(words).to_numpy())
    lookup = np.bincount(code_points)
    distinct_code_points = np.flatnonzero(lookup)
    lookup[distinct_code_points] = [
        ord(_shape_symbol(chr(cp))) for cp in distinct_code_points
    ]
    symbols = lookup.astype(np.uint8)[code_points]

    is_repeat = np.append(False, np.append(symbols[1:] == symbols[:-1], False))
    is_repeat[offsets] = False
    keep_mask = ~(is_repeat & np.roll(is_repeat, 1))[: len(symbols)]
    return pc.dictionary_encode(
        from_utf8_buffers(symbols[keep_mask], sizes_to_offsets(keep_mask)[offsets])
    )


def _shape_symbol(character: str) -> str:
    if character.isascii() and character.isprintable() and not character.isalnum():
        return character
    category = unicodedata.category(character)
    return _SYMBOL_OF_CATEGORY.get(category) or _SYMBOL_OF_CATEGORY.get(
        category[0], "#"
    )
