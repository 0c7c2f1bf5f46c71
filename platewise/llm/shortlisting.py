"""Generate candidate pairs for alignment by filtering passages on word overlap, with no false negatives."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from platewise.llm.arrays import lengths_to_offsets, concat_ranges
from platewise.llm.latent import STRIDE, Passages

# A pattern's most common words are assumed to match, up to this fraction of the required weight, to skip their lookups.
ASSUMED_MATCH_FRACTION = 0.5

_CELLS_AT_ONCE = 1 << 18
_SLOTS_PER_KEY = 8
_ROUNDING_TOLERANCE = 1e-4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


class CandidateIndex:
    """Inverted index of ``patterns``: rows of word hashes, padded with 0, whose ``weights`` sum to 1 per row.

    A passage, extended by one stride on each side, is paired with a pattern if their shared words weigh at least
    ``min_weight`` or they share ``ngram_size`` consecutive words. Repeated words and hash collisions only add pairs.
    """

    def __init__(
        self,
        patterns: np.ndarray,
        weights: np.ndarray,
        min_weight: float,
        ngram_size: int,
    ):
        weight_order = np.argsort(weights, axis=1)
        words, weights = (
            np.take_along_axis(array, weight_order, axis=1)
            for array in (patterns, weights)
        )
        is_assumed_match = weights.cumsum(axis=1) <= ASSUMED_MATCH_FRACTION * min_weight
        self._needed = (
            np.minimum(min_weight - (weights * is_assumed_match).sum(axis=1), 1)
            - _ROUNDING_TOLERANCE
        )
        self._words = _Postings(words, np.where(is_assumed_match, 0, weights))
        self._runs = _Postings(
            _hash_ngrams(patterns, ngram_size), patterns[:, ngram_size - 1 :] > 0
        )
        self._run_words = ngram_size

    def pairs(self, passages: Passages) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate pairs as (passage indices, pattern indices), one batch of passages at a time."""
        num_patterns = len(self._needed)
        if not num_patterns:
            return
        batch_size = max(_CELLS_AT_ONCE // num_patterns, STRIDE)
        for batch_start in range(0, len(passages.words), batch_size):
            start, end = passages.rows.searchsorted(
                [batch_start + 1, batch_start + batch_size + 1]
            )
            rows = passages.words[batch_start : batch_start + batch_size + 3]
            matches = self._words.find(rows.ravel()), self._runs.find(
                _hash_ngrams(rows.ravel(), self._run_words)
            )
            positions, patterns, weights = map(np.concatenate, zip(*matches))
            row_scores = np.zeros((len(rows), num_patterns), np.float32)
            np.add.at(
                row_scores.ravel(),
                positions // STRIDE * num_patterns + patterns,
                weights,
            )
            two_row_scores = row_scores[:-1] + row_scores[1:]
            meets_threshold = two_row_scores[:-2] + two_row_scores[2:] >= self._needed
            passage_indices, pattern_indices = np.divmod(
                np.flatnonzero(
                    meets_threshold[passages.rows[start:end] - 1 - batch_start]
                ),
                num_patterns,
            )
            yield start + passage_indices, pattern_indices


class _Postings:
    """Hash table of the entries in ``keys`` that have a positive weight."""

    def __init__(self, keys: np.ndarray, weights: np.ndarray):
        indices = np.nonzero(weights > 0)
        num_slots = 1 << (_SLOTS_PER_KEY * len(indices[0])).bit_length()
        self._mask = np.uint32(num_slots - 1)
        slots = keys[indices] & self._mask
        order = np.argsort(slots)
        self._keys = keys[indices][order]
        self._rows = indices[0][order]
        self._weights = weights[indices][order]
        self._counts = np.bincount(slots, minlength=num_slots)
        self._starts, self._is_filled = (
            lengths_to_offsets(self._counts),
            self._counts > 0,
        )

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Look up ``keys`` and return the query position, entry row and entry weight for every match."""
        slots = keys & self._mask
        positions = np.flatnonzero(self._is_filled.take(slots))
        counts = self._counts.take(slots[positions])
        positions, entries = np.repeat(positions, counts), concat_ranges(
            self._starts.take(slots[positions]), counts
        )
        matches = np.flatnonzero(self._keys[entries] == keys[positions])
        entries = entries[matches]
        return positions[matches], self._rows[entries], self._weights[entries]


def _hash_ngrams(words: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of ``ngram_size`` consecutive words along the last axis."""
    num_ngrams = max(words.shape[-1] - ngram_size + 1, 0)
    hashes = np.zeros((*words.shape[:-1], num_ngrams), np.uint32)
    for offset in range(ngram_size):
        hashes *= _HASH_MULTIPLIER
        hashes += words[..., offset : offset + num_ngrams]
    return hashes
