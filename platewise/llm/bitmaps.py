"""Set similarity join within a single tile, using a bitmap filter to prune candidates.

The overlap bound is from Sandes, Teodoro and Melo, "Bitmap filter: speeding up exact set similarity joins
with bitwise operations" (2020).
"""

from __future__ import annotations

import numpy as np

from platewise.llm.arrays import (
    lengths_to_offsets,
    unique_with_counts,
    concat_ranges,
    row_sums,
)

BITS_PER_ELEMENT = 2

# Minimum number of sets at which storing each as a diff from the consensus set is worth the cost.
_MIN_SETS_FOR_CONSENSUS = 16


def build_bitmap_signatures(sets: list[np.ndarray]) -> np.ndarray:
    """Build a bitmap for each set of hashes, as a row of 64-bit words in which each element sets one bit."""
    num_bits = max(256, 1 << (BITS_PER_ELEMENT * max(map(len, sets))).bit_length() - 1)
    signatures = np.empty((len(sets), num_bits // 8), np.uint8)
    for signature, elements in zip(signatures, sets):
        bits = np.zeros(num_bits, bool)
        bits[elements.view(np.int64) & num_bits - 1] = True
        signature[:] = np.packbits(bits)
    return signatures.view(np.uint64)


def compute_overlap_upper_bounds(
    signature: np.ndarray, other_signatures: np.ndarray, size_sums: np.ndarray
) -> np.ndarray:
    """Return upper bounds on intersection size. Each differing bit implies an element found in only one set."""
    return (
        size_sums
        - np.bitwise_count(other_signatures ^ signature).sum(axis=1, dtype=np.int64)
    ) // 2


def find_similar_pairs(
    sets: list[np.ndarray], is_host: np.ndarray, is_probe: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (probe, host) pairs whose Jaccard similarity is at least ``percent``.

    Sets must be sorted arrays. Only pairs that pass the bitmap filter are intersected.
    """
    sizes = np.array([len(hashes) for hashes in sets])
    bitmaps = build_bitmap_signatures(sets)
    hosts = np.flatnonzero(is_host)
    host_bitmaps = bitmaps[hosts]
    diffs = _diff_from_consensus(sets) if len(sets) >= _MIN_SETS_FOR_CONSENSUS else sets
    diff_sizes = np.array([len(diff) for diff in diffs])
    elements = np.concatenate(diffs)
    offsets = lengths_to_offsets(diff_sizes)

    def meets_threshold(overlaps: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return 100 * overlaps >= percent * (size_sums - overlaps)

    probes = np.flatnonzero(is_probe)
    matches_by_probe = []
    for probe in probes:
        candidates = hosts[hosts < probe] if is_host[probe] else hosts
        size_sums = sizes[candidates] + sizes[probe]
        candidates = candidates[
            meets_threshold(
                compute_overlap_upper_bounds(
                    bitmaps[probe], host_bitmaps[: len(candidates)], size_sums
                ),
                size_sums,
            )
        ]
        if len(candidates):
            candidate_elements = elements[
                concat_ranges(offsets[candidates], diff_sizes[candidates])
            ]
            overlaps = row_sums(
                _isin_sorted(candidate_elements, diffs[probe]),
                lengths_to_offsets(diff_sizes[candidates]),
            )
            size_sums, distances = (
                sizes[candidates] + sizes[probe],
                diff_sizes[candidates] + diff_sizes[probe] - 2 * overlaps,
            )
            candidates = candidates[
                meets_threshold((size_sums - distances) // 2, size_sums)
            ]
        matches_by_probe.append(candidates)
    return np.repeat(
        probes, [len(matches) for matches in matches_by_probe]
    ), np.concatenate([hosts[:0], *matches_by_probe])


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _diff_from_consensus(sets: list[np.ndarray]) -> list[np.ndarray]:
    """Return each set's symmetric difference from the consensus (the elements in a majority of the sets).

    This preserves pairwise symmetric differences while making near-duplicate sets very small.
    """
    elements, counts = unique_with_counts(np.concatenate(sets))
    consensus = elements[2 * counts > len(sets)]
    return [np.setxor1d(hashes, consensus, assume_unique=True) for hashes in sets]
