"""Detect verbatim and paraphrased benchmark items in a corpus.

Document and benchmark passages are projected into a shared latent space. Nearby pairs become candidates
and are verified at the word level by their longest common subsequence and, for partial matches, by whether
the document contains the item's answer. A passage with only a short quotation can be far from the quoted
item in the latent space, so distant pairs are also verified if they share enough words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.arrays import rebatch_by_bytes, to_numpy
from platewise.llm.corpus import (
    join_on_document_key,
    stage,
    text_hash,
    select_texts,
    sanitized_text,
)
from platewise.llm.latent import BATCH_BYTES, STRIDE, Passages, fit_term_vectors
from platewise.llm.shortlisting import CandidateIndex
from platewise.llm.words import WordHashes

# Number of trailing words used as the answer when an item has no explicit answer.
TRAILING_WORDS = 4

MATCH_SCHEMA = "doc_id long, text_hash long, item_id long, start long, cosine double, overlap double, has_answer boolean"

_COSINE_BATCH_SIZE = 1 << 18
_PAIR_BATCH_SIZE = 2048
_ROUNDING_TOLERANCE = 1e-3


class MatchCriteria(NamedTuple):
    """Thresholds for matching a document passage to a benchmark passage.

    Overlap is the smaller of two fractions of the benchmark passage: its words in the longest common
    subsequence, and its IDF weight present in any order. A pair matches if its overlap is at least ``copied``,
    if it is at least ``reworded`` and the document contains the answer, or if the passages share
    ``quoted_words`` consecutive words. Pairs with fewer than ``min_words`` words in common never match.

    The latent search retrieves pairs with a cosine similarity of at least ``min_cosine``. ``check_distant``
    adds the pairs below that threshold that could still match, so that no match is missed.
    """

    copied: float = 0.6
    reworded: float = 0.4
    quoted_words: int = 13
    min_words: int = 8
    min_cosine: float = 0.5
    check_distant: bool = True


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: MatchCriteria = MatchCriteria(),
    rank: int = 120,
    term_count: int = 1 << 15,
    block_bytes: int = 1 << 20,
    seed: int = 0,
) -> DataFrame:
    """Return the best match for each pair of a document and a benchmark item found in it.

    ``benchmark`` has ``item_id``, ``text`` and optionally ``answer``. The result has ``doc_id``, ``text_hash``,
    ``item_id``, ``start`` (the word offset of the document passage), ``cosine``, ``overlap`` and ``has_answer``.

    All passages are searched for all items, about ``block_bytes`` of benchmark text at a time, and the
    corpus is never shuffled. Null and blank texts on either side never match, nor do items with fewer than
    ``min_words`` words. Duplicate rows produce one result row, and null IDs are preserved.
    """
    spark = docs.sparkSession
    texts_df = select_texts(docs, text_hash())
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    )
    answer = F.make_valid_utf8(F.coalesce(answer, F.lit("")))
    items_df = benchmark.select(
        F.col("item_id").cast("long"),
        sanitized_text().alias("text"),
        answer.alias("answer"),
    )

    training_df = texts_df.select("text", F.lit(False).alias("is_focus")).union(
        items_df.select("text", F.lit(True))
    )
    model = spark.sparkContext.broadcast(
        fit_term_vectors(training_df, rank, term_count, seed)
    )
    benchmark_bytes = (
        items_df.agg(F.sum(F.octet_length("text") + F.octet_length("answer"))).first()[
            0
        ]
        or 0
    )
    num_blocks = benchmark_bytes // block_bytes + 1

    def search_block(block_id: int) -> DataFrame:
        block_df = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        ).distinct()
        broadcast_items = spark.sparkContext.broadcast(block_df.toArrow())
        return stage(
            texts_df.mapInArrow(
                partial(
                    _search_batches,
                    items=broadcast_items,
                    model=model,
                    criteria=criteria,
                ),
                MATCH_SCHEMA,
            )
        )

    matches_df = reduce(DataFrame.union, map(search_block, range(num_blocks)))
    best_match = F.max(F.struct("overlap", "cosine", "start", "has_answer")).alias(
        "best"
    )
    best_matches_df = matches_df.groupBy("doc_id", "text_hash", "item_id").agg(
        best_match
    )
    return best_matches_df.select("doc_id", "text_hash", "item_id", "best.*")


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, criteria: MatchCriteria = MatchCriteria()
) -> DataFrame:
    """Remove the documents flagged by ``find_leaks``, preserving all columns."""
    return join_on_document_key(
        docs, find_leaks(docs, benchmark, criteria), "left_anti"
    )


class Alignment:
    """Aligns each 32-word row of ``patterns`` with the corresponding row of ``contexts``. Zeros are padding.

    Each context word is encoded as a bitmask of its positions in the pattern, and each row of the dynamic
    programming table as one integer. See Crochemore et al., "A fast and practical bit-vector algorithm for
    the longest common subsequence problem" (2001).
    """

    def __init__(self, patterns: np.ndarray, contexts: np.ndarray):
        contexts = np.maximum(contexts, 1).T.copy()
        patterns = patterns.T.copy()
        mask_bytes = np.zeros((4, *contexts.shape), np.uint8)
        for position in reversed(range(32)):
            mask_byte = mask_bytes[position // 8]
            mask_byte += mask_byte
            mask_byte += (contexts == patterns[position]).view(np.uint8)
        self._masks = np.stack(mask_bytes, axis=-1).view("<u4")[..., 0]

    def subsequence_lengths(self) -> np.ndarray:
        state = np.full(self._masks.shape[1], 0xFFFFFFFF, np.uint32)
        for mask in self._masks:
            state = (state + (state & mask)) | (state & ~mask)
        return np.bitwise_count(~state).astype(np.int64)

    def occurring(self) -> np.ndarray:
        """Return a mask of the words in each pattern that appear anywhere in its context."""
        return (
            np.bitwise_or.reduce(self._masks, axis=0)[:, None]
            >> np.arange(32, dtype=np.uint32)
            & 1
        ).astype(bool)

    def have_run(self, words: int) -> np.ndarray:
        """Return whether each pattern shares at least ``words`` consecutive words with its context."""
        runs, length = self._masks, 1
        while length < words:
            shift = min(length, words - length)
            runs = runs[:-shift] & runs[shift:] >> shift
            length = length + shift
        return runs.any(axis=0)


class _BenchmarkQueries:
    """Precomputed passage vectors, words, IDF weights and answers for one block of benchmark items."""

    def __init__(self, items: pa.Table, idf: np.ndarray, term_vectors: np.ndarray):
        passages = Passages(items["text"], len(idf))
        self.owners = passages.owners
        self.vectors = _normalize_rows(passages.project(term_vectors))
        self.words = _gather_spans(passages.words, passages.rows, 2)
        self.weights = idf[_gather_spans(passages.terms, passages.rows, 2)]
        self.weights /= self.weights.sum(axis=1, keepdims=True)
        answer_words = Passages(items["answer"], len(idf)).text_words
        self.answers = [
            _encode_word_hashes(answer_words, item)
            or _encode_word_hashes(passages.text_words, item)[-8 * TRAILING_WORDS :]
            for item in range(items.num_rows)
        ]


def _search_batches(
    batches: Iterable[pa.RecordBatch],
    items: Broadcast,
    model: Broadcast,
    criteria: MatchCriteria,
) -> Iterator[pa.RecordBatch]:
    idf, term_vectors = model.value
    queries = _BenchmarkQueries(items.value, idf, term_vectors)
    candidate_index = CandidateIndex(
        queries.words,
        queries.weights,
        min(criteria.reworded, criteria.copied),
        criteria.quoted_words,
    )
    for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
        passages = Passages(batch["text"], len(idf))
        vectors = _normalize_rows(passages.project(term_vectors))
        candidates = _find_latent_candidates(
            vectors, queries.vectors, criteria.min_cosine
        )
        if criteria.check_distant:
            distant_pairs = _exclude_latent_candidates(
                _rebatch_pairs(candidate_index.pairs(passages)),
                vectors,
                queries.vectors,
                criteria.min_cosine,
            )
            candidates = chain(candidates, distant_pairs)
        for passage_ids, query_ids in _rebatch_pairs(candidates):
            matches = _verify_candidates(
                passages, passage_ids, queries, query_ids, criteria
            )
            match_indices = to_numpy(matches["candidate"])
            doc_keys = batch.select(["doc_id", "text_hash"]).take(
                passages.owners[passage_ids[match_indices]]
            )
            columns = {
                "doc_id": doc_keys["doc_id"],
                "text_hash": doc_keys["text_hash"],
                "item_id": items.value["item_id"].take(
                    queries.owners[query_ids[match_indices]]
                ),
                "start": passages.starts[passage_ids[match_indices]],
                "cosine": np.vecdot(
                    vectors[passage_ids[match_indices]],
                    queries.vectors[query_ids[match_indices]],
                ).astype(np.float64),
                "overlap": matches["overlap"],
                "has_answer": matches["has_answer"],
            }
            yield from pa.table(columns).to_batches()


def _find_latent_candidates(
    vectors: np.ndarray, queries: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (passage, query) pairs whose unit vectors have a cosine similarity of at least ``min_cosine``."""
    if not len(queries):
        return
    batch_size = max(_COSINE_BATCH_SIZE // len(queries), STRIDE)
    for start in range(0, len(vectors), batch_size):
        is_similar = vectors[start : start + batch_size] @ queries.T >= min_cosine
        passage_ids, query_ids = np.divmod(np.flatnonzero(is_similar), len(queries))
        yield start + passage_ids, query_ids


def _exclude_latent_candidates(
    pair_batches: Iterable[np.ndarray],
    vectors: np.ndarray,
    queries: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs that the latent search excludes, or might exclude because of rounding error."""
    for passage_ids, query_ids in pair_batches:
        is_distant = (
            np.vecdot(vectors[passage_ids], queries[query_ids])
            < min_cosine + _ROUNDING_TOLERANCE
        )
        yield passage_ids[is_distant], query_ids[is_distant]


def _verify_candidates(
    passages: Passages,
    passage_ids: np.ndarray,
    queries: _BenchmarkQueries,
    query_ids: np.ndarray,
    criteria: MatchCriteria,
) -> pa.Table:
    """Return the (passage, query) pairs that meet ``criteria``, with each pair's input index as ``candidate``.

    Document passages are extended by one stride on each side, as copied text may not align with their boundaries.
    """
    patterns = queries.words[query_ids]
    alignment = Alignment(
        patterns, _gather_spans(passages.words, passages.rows[passage_ids] - 1, 4)
    )
    lcs_lengths = alignment.subsequence_lengths()
    is_quoted = alignment.have_run(criteria.quoted_words)
    idf_coverage = (
        (queries.weights[query_ids] * alignment.occurring())
        .sum(axis=1, dtype=np.float64)
        .round(5)
    )
    overlaps = np.minimum(lcs_lengths / (patterns > 0).sum(axis=1), idf_coverage)
    eligible = np.flatnonzero(
        (is_quoted | (overlaps >= criteria.reworded))
        & (lcs_lengths >= criteria.min_words)
    )

    pairs = list(
        zip(
            passages.owners[passage_ids[eligible]].tolist(),
            queries.owners[query_ids[eligible]].tolist(),
        )
    )
    pairs_with_answer = {
        (doc, item)
        for doc, item in set(pairs)
        if queries.answers[item] in _encode_word_hashes(passages.text_words, doc)
    }
    has_answer = np.array([pair in pairs_with_answer for pair in pairs], bool)
    scored_pairs = pa.table(
        {"candidate": eligible, "overlap": overlaps[eligible], "has_answer": has_answer}
    )
    return scored_pairs.filter(
        has_answer | is_quoted[eligible] | (overlaps[eligible] >= criteria.copied)
    )


def _rebatch_pairs(
    pair_batches: Iterable[tuple[np.ndarray, np.ndarray]],
) -> Iterator[np.ndarray]:
    """Regroup (passage, query) pairs into batches of at most ``_PAIR_BATCH_SIZE``."""
    buffered = np.empty((2, 0), np.int64)
    for batch in pair_batches:
        buffered = np.concatenate([buffered, batch], axis=1)
        while buffered.shape[1] >= _PAIR_BATCH_SIZE:
            yield buffered[:, :_PAIR_BATCH_SIZE]
            buffered = buffered[:, _PAIR_BATCH_SIZE:]
    if buffered.size:
        yield buffered


def _gather_spans(rows: np.ndarray, starts: np.ndarray, num_strides: int) -> np.ndarray:
    return rows.take(starts[:, None] + np.arange(num_strides), axis=0).reshape(
        len(starts), num_strides * STRIDE
    )


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale the rows to unit length, in place."""
    vectors /= np.maximum(np.sqrt(np.vecdot(vectors, vectors)), 1e-20)[:, None]
    return vectors


def _encode_word_hashes(words: WordHashes, text_index: int) -> bytes:
    """Encode a text as concatenated eight-byte word hashes, so that phrases can be found by substring search."""
    return words.hashes[
        words.bounds[text_index] : words.bounds[text_index + 1]
    ].tobytes()
