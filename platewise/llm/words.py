"""Tokenize a batch of texts into words and n-grams, represented as 64-bit hashes."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import xxhash

from platewise.llm.arrays import (
    GOLDEN,
    ArrowColumn,
    sliding_uint64,
    mix64,
    unpack_binary,
)

# Byte-to-class lookup tables. A word is a run of bytes of the same class, and class 0 marks delimiters.
_BLANKS = string.whitespace.encode()
_MARKS = string.punctuation.encode()
WHITESPACE_SPLIT_CLASSES = bytes(0 if byte in _BLANKS else 1 for byte in range(256))
DROP_PUNCTUATION_CLASSES = bytes(
    0 if byte in _BLANKS + _MARKS else 1 for byte in range(256)
)
ISOLATE_PUNCTUATION_CLASSES = bytes(
    0 if byte in _BLANKS else 2 if byte in _MARKS else 1 for byte in range(256)
)

# Sentinel hash used to pad n-grams at the start of a text.
START_OF_TEXT_HASH = np.uint64(1)

_LONG_WORD_BYTES = 32
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


class WordHashes(NamedTuple):
    """Word hashes for a batch of texts. The words of text ``i`` are ``hashes[bounds[i]:bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one word, using ``fill_value`` for the first word of each text."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1][self.counts > 0]] = fill_value
        return shifted

    def ngrams(self, n: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each word, truncated at the start of its text."""
        ngram_hashes = self.hashes
        for _ in range(n - 1):
            ngram_hashes = mix64(
                self.previous(ngram_hashes, START_OF_TEXT_HASH) * GOLDEN + self.hashes
            )
        return ngram_hashes


class WordSlices(NamedTuple):
    """Word byte offsets. Word ``i`` is ``data[starts[i]:ends[i]]``, and ``bounds`` groups the words by text."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def split_words(
    texts: ArrowColumn,
    byte_classes: bytes = WHITESPACE_SPLIT_CLASSES,
    lower: bool = True,
) -> WordHashes:
    """Tokenize non-null texts into word hashes. ``lower`` lowercases ASCII letters only."""
    data, starts, ends, bounds = locate_words(texts, byte_classes)
    return WordHashes(
        hash_slices(data.lower() if lower else data, starts, ends), bounds
    )


def locate_words(
    texts: ArrowColumn, byte_classes: bytes = WHITESPACE_SPLIT_CLASSES
) -> WordSlices:
    data, offsets = unpack_binary(texts)
    padded = np.insert(data, offsets, ord(" ")).tobytes()
    class_ids = np.frombuffer(padded.translate(byte_classes), np.uint8)
    transitions = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
    start_indices = np.flatnonzero(class_ids[transitions] != 0)
    starts = transitions[start_indices]
    ends = transitions[start_indices + 1]
    return WordSlices(
        padded, starts, ends, np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash slices in vectorized 8-byte blocks. Only the few long slices are hashed individually."""
    blocks = sliding_uint64(np.frombuffer(data, np.uint8))
    lengths = ends - starts
    hashes = mix64(
        (blocks[starts] & _PREFIX_MASKS.take(lengths, mode="clip"))
        + lengths.view(np.uint64) * GOLDEN
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                blocks[starts[pending] + offset]
                & _PREFIX_MASKS.take(remaining, mode="clip")
            )
        )
        pending = pending[remaining > 8]
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts[pending], ends[pending])
    ]
    return hashes
