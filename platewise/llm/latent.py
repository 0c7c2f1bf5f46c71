"""Latent semantic analysis of overlapping passages using a single-pass randomized SVD.

``A`` is the TF-IDF matrix, with one row per passage and one column per hashed term. Tasks accumulate
``A.T @ A @ G`` for a fixed random ``G`` with slightly more columns than the target rank. This sketch is
sufficient for the range finder of Halko, Martinsson and Tropp ("Finding structure with randomness", 2011),
and its size is independent of the corpus size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from platewise.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    to_numpy,
    offsets_to_row_indices,
    pack_binary,
    concat_ranges,
    unpack_binary,
)
from platewise.llm.corpus import estimate_task_count
from platewise.llm.summing import sum_arrays
from platewise.llm.words import DROP_PUNCTUATION_CLASSES, split_words

# Passages are two strides long, so each overlaps the next by half.
STRIDE = 16
OVERSAMPLING = 8

# Small enough that a batch's vectors stay in the CPU cache between steps.
BATCH_BYTES = 1 << 18

_WORDS_PER_TASK = 1 << 25
_VECTORS_IN_CACHE = 1024


class Passages:
    """Overlapping passages for a batch of texts, ignoring case and punctuation.

    Words are stored in rows of length ``STRIDE``: ``words`` holds their hashes and ``terms`` their column
    indices in ``A``. Both arrays pad each text with rows of zeros. Passage ``i`` belongs to text
    ``owners[i]``, starts at word offset ``starts[i]``, and spans rows ``rows[i]`` and ``rows[i] + 1``.
    """

    def __init__(self, texts: ArrowColumn, term_count: int):
        self.text_words = tokens = split_words(
            _normalize_text(texts), DROP_PUNCTUATION_CLASSES, lower=False
        )
        stride_counts = -(-tokens.counts // STRIDE)
        row_offsets = lengths_to_offsets(stride_counts + 2) + 1
        self.words = np.zeros((row_offsets[-1], STRIDE), np.uint32)
        self.words.ravel()[concat_ranges(STRIDE * row_offsets[:-1], tokens.counts)] = (
            tokens.hashes.astype(np.uint32) | 1 << 31
        )
        # In NumPy, floor division by a constant is several times faster than modulo.
        remainders = self.words - self.words // (term_count - 1) * (term_count - 1)
        self.terms = (remainders + (self.words > 0)).astype(
            np.min_scalar_type(term_count - 1)
        )

        counts = np.maximum(stride_counts - 1, stride_counts > 0)
        self.owners = offsets_to_row_indices(lengths_to_offsets(counts))
        self.rows = concat_ranges(row_offsets[:-1], counts)
        self.starts = STRIDE * (self.rows - row_offsets[self.owners])

    def project(self, term_vectors: np.ndarray) -> np.ndarray:
        """Sum the term vectors of each passage. Term 0 (padding) must map to the zero vector."""
        stride_sums = _sum_rows(term_vectors, self.terms)
        return _sum_rows(stride_sums, self.rows[:, None] + np.arange(2))

    def add_to_terms(
        self, passage_vectors: np.ndarray, term_vectors: np.ndarray
    ) -> None:
        """Apply the transpose of ``project``, adding each passage's vector to its terms' vectors in place."""
        partial_sums = np.zeros(
            (len(self.terms) + 1, passage_vectors.shape[1]), np.float32
        )
        partial_sums[self.rows + 1] = passage_vectors
        partial_sums = partial_sums[:-1] + partial_sums[1:]
        counts = np.bincount(self.terms.ravel(), minlength=len(term_vectors))
        source_rows = (
            np.argsort(self.terms.ravel(), kind="stable")[counts[0] :] // STRIDE
        )
        terms = np.flatnonzero(counts[1:]) + 1
        counts = counts[terms]

        # Tree-reduce each term's occurrences with a fan-in of four. Row 0 stays zero and serves as padding.
        while len(terms):
            group_counts = -(-counts // 4)
            group_offsets = lengths_to_offsets(group_counts) + 1
            gather_indices = np.zeros((group_offsets[-1], 4), np.int64)
            gather_indices.ravel()[
                concat_ranges(4 * group_offsets[:-1], counts)
            ] = source_rows
            partial_sums = _sum_rows(partial_sums, gather_indices)
            is_done = group_counts == 1
            term_vectors[terms[is_done]] += partial_sums[group_offsets[:-1][is_done]]
            terms = terms[~is_done]
            counts = group_counts[~is_done]
            source_rows = concat_ranges(group_offsets[:-1][~is_done], counts)


def fit_term_vectors(
    texts: DataFrame, rank: int, term_count: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's IDF and vector (its row of the top right singular vectors, scaled by its IDF).

    Passages are normalized to approximately unit length. Passages from texts flagged ``is_focus`` get the
    same total weight as all other passages, so a large corpus does not dominate a few texts of interest.
    """

    def accumulate_counts(batch: pa.Table, counts: np.ndarray) -> None:
        passages = Passages(batch["text"], term_count)
        terms = np.sort(passages.terms.astype(np.uint32), axis=1)
        terms[:, 1:][terms[:, 1:] == terms[:, :-1]] = 0
        counts[:term_count] += np.bincount(terms.ravel(), minlength=term_count)
        counts[term_count:] += np.bincount(
            to_numpy(batch["is_focus"])[passages.owners], minlength=2
        )

    counts = sum_arrays(
        texts, "text", accumulate_counts, (term_count + 2,), np.int64, BATCH_BYTES
    )
    n_background, n_focus = counts[term_count:].tolist()
    idf = np.log1p((n_background + n_focus + 1) / (counts[:term_count] + 1)).astype(
        np.float32
    )
    idf[0] = 0
    class_weights = np.float32([1 / max(n_background, 1), 1 / max(n_focus, 1)])
    shape = (term_count, rank + OVERSAMPLING)
    cache = {}

    def accumulate_sketch(batch: pa.Table, sketch: np.ndarray) -> None:
        if not cache:
            cache["directions"] = _draw_random_projection(shape, seed) * idf[:, None]
        passages = Passages(batch["text"], term_count)
        projected = passages.project(cache["directions"])
        weights = class_weights[
            to_numpy(batch["is_focus"])[passages.owners].astype(np.int64)
        ]
        projected *= (weights / np.vecdot(projected, projected))[:, None]
        passages.add_to_terms(projected, sketch)

    # Each task emits a full-size sketch, so make tasks large enough to amortize that cost.
    n_tasks = estimate_task_count(
        texts.sparkSession, (n_background + n_focus) * STRIDE, _WORDS_PER_TASK
    )
    sketch = (
        sum_arrays(
            texts.coalesce(n_tasks),
            "text",
            accumulate_sketch,
            shape,
            np.float32,
            BATCH_BYTES,
        )
        * idf[:, None]
    )
    return (
        idf,
        right_singular_vectors(_draw_random_projection(shape, seed), sketch, rank)
        * idf[:, None],
    )


def right_singular_vectors(
    projection: np.ndarray, sketch: np.ndarray, rank: int
) -> np.ndarray:
    """Return the top right singular vectors of ``Q.T @ A``, where ``Q`` is an orthonormal basis of ``A @ G``.

    ``projection`` is ``G`` and ``sketch`` is ``A.T @ A @ G``.
    """
    sketch = sketch.astype(np.float64)
    reduced = sketch @ _inverse_sqrt(projection.T @ sketch)
    return (reduced @ _inverse_sqrt(reduced.T @ reduced)[:, :rank]).astype(np.float32)


def _inverse_sqrt(gram: np.ndarray) -> np.ndarray:
    """Return eigenvectors divided by sqrt(eigenvalue), largest eigenvalue first, dropping numerical noise."""
    eigenvalues, eigenvectors = np.linalg.eigh((gram + gram.T) / 2)
    top_indices = np.flatnonzero(eigenvalues > 1e-6 * eigenvalues.max(initial=0))[::-1]
    return eigenvectors[:, top_indices] / np.sqrt(eigenvalues[top_indices])


def _draw_random_projection(shape: tuple[int, int], seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal(shape, np.float32)


def _sum_rows(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Compute ``vectors[indices].sum(axis=1)`` in chunks small enough to stay in the CPU cache."""
    sums = np.empty((len(indices), vectors.shape[1]), np.float32)
    ones = np.ones(indices.shape[1], np.float32)
    chunk_size = _VECTORS_IN_CACHE // indices.shape[1]
    for start in range(0, len(indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        np.matmul(
            ones,
            vectors.take(indices[chunk].T, axis=0).reshape(len(ones), -1),
            out=sums[chunk].ravel(),
        )
    return sums


def _normalize_text(texts: ArrowColumn) -> pa.Array:
    """Lowercase texts and replace typographic spaces, dashes and quotes (U+2000 to U+203F) with ASCII spaces."""
    data, offsets = unpack_binary(pc.utf8_lower(texts))
    char_starts = np.flatnonzero(data == 0xE2)
    char_starts = char_starts[data[char_starts + 1] == 0x80]
    data = data.copy()
    data[char_starts] = data[char_starts + 1] = data[char_starts + 2] = ord(" ")
    return pack_binary(data, offsets)
