"""Canonical, length-limited Huffman codes with vectorized encoding and decoding of sequence batches.

Code lengths come from package-merge: Larmore and Hirschberg, "A fast algorithm for optimal
length-limited Huffman codes" (1990).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from platewise.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    offsets_to_row_indices,
    concat_ranges,
    row_sums,
    find_run_offsets,
)

# Bounds the decoding table, which has 2**n entries when the longest code is n bits.
MAX_CODE_LENGTH = 24

_LENGTH_BITS = 5


def compute_code_lengths(counts: np.ndarray, max_length: int) -> np.ndarray:
    """Return optimal prefix code lengths of at most ``max_length`` bits, with 0 for unused symbols."""
    used_symbols = np.flatnonzero(counts)
    if max_length > MAX_CODE_LENGTH or len(used_symbols) > 1 << max_length:
        raise ValueError(
            f"{len(used_symbols)} symbols cannot be given codes of up to {max_length} bits"
        )
    sorted_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    leaf_weights = counts[sorted_symbols]

    leaf_masks, weights = [], leaf_weights[:0]
    for _ in range(max_length):
        weights = np.concatenate([leaf_weights, weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        leaf_masks.append(order < len(leaf_weights))

    lengths = np.zeros(len(counts), np.int64)
    n_selected = max(2 * len(leaf_weights) - 2, len(leaf_weights))
    for is_leaf in reversed(leaf_masks):
        n_selected_leaves = int(is_leaf[:n_selected].sum())
        lengths[sorted_symbols[:n_selected_leaves]] += 1
        n_selected = 2 * (n_selected - n_selected_leaves)
    return lengths


class EncodedSequences(NamedTuple):
    """Ragged arrays holding each sequence's encoded bytes and the starting bit offsets of its blocks."""

    data: np.ndarray
    data_bounds: np.ndarray
    checkpoints: np.ndarray
    checkpoint_bounds: np.ndarray


class HuffmanCode:
    """A canonical Huffman code, with codewords assigned consecutively by length, then by symbol.

    The code lengths fully determine the code. Bits are written MSB first, and each sequence is
    byte-aligned. Sequences are split into independently decodable blocks of ``block_size`` symbols.
    """

    def __init__(self, lengths: np.ndarray, block_size: int):
        self.lengths = lengths
        self.block_size = block_size
        self._width = int(lengths.max(initial=1))
        symbols = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        padding_bits = self._width - lengths[symbols]
        table_offsets = lengths_to_offsets(1 << padding_bits)
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[symbols] = table_offsets[:-1] >> padding_bits
        self._table = np.zeros(1 << self._width, np.uint32)
        self._table[: table_offsets[-1]] = np.repeat(
            symbols << _LENGTH_BITS | lengths[symbols], 1 << padding_bits
        )

    def encode(self, symbols: np.ndarray, offsets: np.ndarray) -> EncodedSequences:
        lengths = self.lengths[symbols]
        counts = np.diff(offsets)
        if not lengths.all():
            raise ValueError("a symbol has no code")
        byte_offsets = lengths_to_offsets((row_sums(lengths, offsets) + 7) // 8)
        unpadded_offsets = lengths_to_offsets(lengths)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unpadded_offsets[offsets[:-1]], counts
        )

        # Sum codes that start in the same 32-bit word into a 64-bit value, whose low half goes into the next word.
        word_indices = bit_offsets >> 5
        run_starts = find_run_offsets(word_indices)[:-1]
        sums = np.add.reduceat(
            self.codes[symbols] << (64 - lengths - (bit_offsets & 31)).view(np.uint64),
            run_starts,
        )
        packed = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        packed[word_indices[run_starts]] = sums >> np.uint64(32)
        packed[word_indices[run_starts] + 1] |= sums.astype(np.uint32)

        block_counts = -(-counts // self.block_size)
        block_offsets = lengths_to_offsets(block_counts)
        seq_indices = offsets_to_row_indices(block_offsets)
        block_starts = (
            offsets[seq_indices]
            + concat_ranges(np.zeros_like(block_counts), block_counts) * self.block_size
        )
        checkpoints = bit_offsets[block_starts] - 8 * byte_offsets[seq_indices]
        return EncodedSequences(
            packed.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
            block_offsets,
        )

    def decode(self, encoded: EncodedSequences, counts: np.ndarray) -> np.ndarray:
        """Decode ``counts[i]`` symbols from each sequence ``i``, starting at its first checkpoint.

        All blocks are decoded in lockstep, with one table lookup per symbol. Partial blocks read past
        their end, and the extra symbols are discarded.
        """
        seq_indices = offsets_to_row_indices(encoded.checkpoint_bounds)
        padding = np.zeros(self.block_size * self._width // 8 + 1, np.uint8)
        windows = sliding_uint64(np.concatenate([encoded.data, padding]), ">").astype(
            np.uint64
        )
        bit_offsets = encoded.checkpoints + 8 * encoded.data_bounds[seq_indices]
        entries = np.empty((self.block_size, len(seq_indices)), np.uint32)
        for step_entries in entries:
            patterns = (
                windows[bit_offsets >> 3]
                << (bit_offsets & 7).view(np.uint64)
                >> np.uint64(64 - self._width)
            )
            step_entries[:] = self._table[patterns.view(np.int64)]
            bit_offsets += step_entries & (1 << _LENGTH_BITS) - 1
        remaining = (
            counts[seq_indices]
            - (np.arange(len(seq_indices)) - encoded.checkpoint_bounds[seq_indices])
            * self.block_size
        )
        return (
            entries.T[np.arange(self.block_size) < remaining[:, None]] >> _LENGTH_BITS
        )
