"""Split a batch of texts into hashed words, or into chunks that a tokenizer can encode independently."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parcelworks.llm.arrays import flatten_bytes, flatten_code_points, span_hasher

_SPACE, _SYMBOL, _LETTER, _SYLLABLE = range(4)
# Character classes; later patterns take precedence. In scripts written without spaces, each character is a word.
_CLASS_PATTERNS = {
    _SPACE: r"[\p{Z}\p{Cc}]",
    _LETTER: r"[\p{L}\p{M}\p{N}]",
    _SYLLABLE: r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]",
}


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in order. Positions are code point offsets from the start of the batch."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    """Index of each text's first word, followed by the total word count."""
    codes: np.ndarray
    """Lowercased code points of all texts."""
    text_offsets: np.ndarray
    hash_span: Callable[[np.ndarray, np.ndarray], np.ndarray]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """Index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def _classify_code_points(codes: np.ndarray) -> np.ndarray:
    unique_codes = np.flatnonzero(np.bincount(codes))
    characters = pa.array(map(chr, unique_codes.tolist()), pa.string())
    classes = np.full(unique_codes.max(initial=0) + 1, _SYMBOL, np.uint8)
    for char_class, pattern in _CLASS_PATTERNS.items():
        classes[
            unique_codes[
                np.asarray(pc.match_substring_regex(characters, pattern), bool)
            ]
        ] = char_class
    return classes.take(codes)


def split_words(texts: pa.Array, *, with_symbols: bool = False) -> Words:
    """Split texts into lowercased alphanumeric words. ``with_symbols`` also keeps runs of other visible characters."""
    codes, text_offsets = flatten_code_points(pc.utf8_lower(texts))
    classes = _classify_code_points(codes)
    is_boundary = np.ones(len(codes) + 1, bool)
    is_boundary[1:-1] = (classes[1:] != classes[:-1]) | (classes[1:] == _SYLLABLE)
    is_boundary[text_offsets] = True
    is_word_char = classes >= (_SYMBOL if with_symbols else _LETTER)
    starts = np.flatnonzero(is_word_char & is_boundary[:-1])
    ends = np.flatnonzero(is_word_char & is_boundary[1:]) + 1
    hash_span = span_hasher(codes)
    offsets = np.searchsorted(starts, text_offsets)
    return Words(
        hash_span(starts, ends), starts, ends, offsets, codes, text_offsets, hash_span
    )


def distinct_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts before each space that follows a visible character, a boundary that subword tokens never cross.

    Returns the distinct chunks, and the texts as a ragged array of chunk indices (values and offsets).
    """
    data, offsets = flatten_bytes(texts)
    is_boundary = np.append(data == ord(" "), True)
    is_boundary[1:] &= data > ord(" ")
    # Every non-ASCII whitespace character starts with the byte C2, E1, E2 or E3. Skipping a split is harmless.
    is_boundary[2:] &= data[:-1] != 0xC2
    is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)
    ).dictionary_encode()
    return (
        chunks.dictionary,
        chunks.indices.to_numpy(),
        np.searchsorted(bounds, offsets),
    )
