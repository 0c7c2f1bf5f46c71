"""Build suffix arrays over many short strings using two-stage suffix sorting.

Implements Itoh and Tanaka, "An efficient method for in memory construction of suffix arrays"
(1999), with the S-type and L-type suffix classification of Ko and Aluru (2003).
"""

from __future__ import annotations

import numpy as np

from platewise.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
)

_LEADING_BYTE_MASKS = np.array(
    [(1 << 64) - (1 << 8 * (8 - count)) for count in range(9)], np.uint64
)
_BYTE_PLACE_VALUES = np.array(
    [1 << 8 * byte_index for byte_index in range(8)], np.uint64
)


class SuffixArray:
    """Suffix array of ``text``, a concatenation of null-terminated strings.

    Each suffix ends with its own string: ``lengths[i]`` is the length of the suffix at ``i``. ``order``
    lists suffix positions in ascending lexicographic order, with ties in arbitrary order.
    """

    def __init__(self, text: np.ndarray):
        ends = np.flatnonzero(text == 0)
        self.lengths = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(text))
        self._heads = sliding_uint64(text, ">")[:-1] & _LEADING_BYTE_MASKS.take(
            self.lengths, mode="clip"
        )

        run_offsets = find_run_offsets(text)
        is_s_type_run = np.append(
            text[run_offsets[:-2]] < text[run_offsets[1:-1]], True
        )
        is_s_type = np.repeat(is_s_type_run, np.diff(run_offsets))
        self.order = _induced_sort(
            text, is_s_type, self._sort_directly(np.flatnonzero(is_s_type))
        )

    def common_prefixes(self) -> np.ndarray:
        """Return the LCP array: the longest common prefix, in bytes, of each sorted suffix and the previous one."""
        lcp = np.zeros(len(self.order), np.int64)
        ranks = np.arange(1, len(self.order))
        left = self.order[:-1]
        right = self.order[1:]
        while len(ranks):
            prefixes = self._heads[left]
            diff_bits = prefixes ^ self._heads[right]
            lcp[ranks] += 8 - np.searchsorted(_BYTE_PLACE_VALUES, diff_bits, "right")
            active = np.flatnonzero((diff_bits == 0) & (prefixes.astype(np.uint8) != 0))
            ranks = ranks[active]
            left = left[active] + 8
            right = right[active] + 8
        return np.minimum(lcp, self.lengths[self.order])

    def _sort_directly(self, positions: np.ndarray) -> np.ndarray:
        """Stage one: sort suffixes by their first eight bytes, then repeatedly break ties on the following bytes."""
        slots = np.arange(len(positions))
        keys = self._heads[positions]
        depth = 8
        while len(slots):
            order = np.argsort(keys)
            positions[slots], keys = positions[slots[order]], keys[order]
            run_offsets = find_run_offsets(keys)
            tied_runs = np.flatnonzero(
                (np.diff(run_offsets) > 1)
                & (keys[run_offsets[:-1]].astype(np.uint8) != 0)
            )
            run_lengths = np.diff(run_offsets)[tied_runs]
            slots = slots[concat_ranges(run_offsets[tied_runs], run_lengths)]

            step = (63 - len(tied_runs).bit_length()) // 8
            group_bits = offsets_to_row_indices(lengths_to_offsets(run_lengths)).view(
                np.uint64
            ) << np.uint64(8 * step)
            keys = group_bits | self._heads[positions[slots] + depth] >> np.uint64(
                64 - 8 * step
            )
            depth += step
        return positions


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Stage two: induce the order of L-type suffixes (those larger than their successors) without comparisons.

    L-type suffixes fill the front of their first byte's bucket in the order that a single scan of the buckets
    visits their successors. The scan processes all pending entries in a bucket as one batch.
    """
    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=256))
    s_type_counts = np.bincount(text[sorted_s_type], minlength=256)
    order = np.empty(len(text), np.int64)
    order[concat_ranges(bucket_offsets[1:] - s_type_counts, s_type_counts)] = (
        sorted_s_type
    )
    next_free = bucket_offsets[:-1].copy()

    def induce_predecessors(positions: np.ndarray) -> None:
        l_type_positions = positions[~is_s_type[positions - 1]] - 1
        first_bytes = text[l_type_positions]
        counts = np.bincount(first_bytes, minlength=256)
        order[concat_ranges(next_free, counts)] = l_type_positions[
            np.argsort(first_bytes, kind="stable")
        ]
        next_free[:] += counts

    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        while cursor < next_free[byte]:
            pending = order[cursor : next_free[byte]]
            cursor = next_free[byte]
            induce_predecessors(pending)
        induce_predecessors(order[cursor : bucket_offsets[byte + 1]])
    return order
