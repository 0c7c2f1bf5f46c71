"""Importance resampling to select documents that resemble a target set.

Follows Xie et al., "Data selection for language models via importance resampling" (2023). Two
bag-of-n-gram models over hashed buckets describe the target texts and the raw corpus. A document's
weight is the ratio of its probabilities under the two, and adding Gumbel noise to the log weights
makes the top k a sample without replacement.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.arrays import (
    ArrowColumn,
    lengths_to_offsets,
    unique_with_counts,
    sliding_uint64,
    rebatch_by_bytes,
    to_numpy,
    offsets_to_row_indices,
    row_sums,
)
from platewise.llm.corpus import stage, text_hash, select_texts
from platewise.llm.summing import BATCH_BYTES, sum_arrays
from platewise.llm.words import (
    ISOLATE_PUNCTUATION_CLASSES,
    WordHashes,
    locate_words,
    split_words,
)
from platewise.operators.running import number_rows

# Weights are normalized to this many n-grams so that long texts do not dominate.
STANDARD_NGRAMS = 256

# Shorter texts are scored as if padded to this length with neutral n-grams.
MIN_NGRAMS = 64

# A word or stem is blocklisted if its association with the toxic label has a p-value below this threshold.
BLOCKLIST_P_VALUE = 1e-8

# A stem is a prefix of a longer word, with a length in STEM_BYTES. It recurs in a text if it starts at least
# two words, and at least one in every WORDS_PER_RECURRENCE words.
STEM_BYTES = range(4, 9)
WORDS_PER_RECURRENCE = 400

# Sentinel for a word that repeats the previous one, so all consecutive repetitions map to the same feature.
REPEAT_MARKER = np.uint64(3)


def resample_by_importance(
    docs: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    min_log_ratio: float = -0.3,
    buckets: int = 1 << 14,
    max_labels: int = 500_000,
    seed: int = 0,
) -> DataFrame:
    """Sample ``k`` documents, favouring those similar to the ones that ``labels`` marks as high quality.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``. The target set contains documents always labelled with
    quality 1 and never as toxic. Training uses at most ``max_labels`` labelled ids, sampled by hash.
    The raw model is fitted on all of ``docs``. The target model assigns zero probability to words that occur
    almost exclusively in toxic documents, so a document with such a word has weight zero. The same applies to
    stems that recur almost exclusively there, which catches inflected forms too rare to learn individually.

    By default ``k`` is the number of documents whose mean log ratio per n-gram is at least
    ``min_log_ratio``: those about as likely under the target model as under the raw model.

    Returns one row per input row: ``doc_id``, ``n_ngrams``, ``log_weight`` (null for weight zero), the zero-based
    ``rank`` after adding noise, ``kept`` and ``text_hash``. Null and blank texts have weight zero, and zero-weight
    documents are never sampled. The noise is a hash of id, text and ``seed``, so duplicate rows get adjacent ranks.
    If the target set is empty, all nonzero weights are equal.
    """
    texts = select_texts(docs, text_hash())
    sampled_labels = _sample_labels(labels, max_labels)
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id", "left")
    log_ratios = _fit_log_ratios(
        labelled.select("text", "is_target").fillna(False), buckets
    )
    blocklist = _build_toxic_blocklist(
        labelled.where("is_toxic IS NOT NULL").select("text", "is_toxic")
    )

    score = partial(_score_batches, log_ratios=log_ratios, barred=blocklist)
    scored = texts.mapInArrow(
        score, "doc_id long, text_hash long, n_ngrams long, log_weight double"
    )
    scored = stage(scored.withColumn("row", F.monotonically_increasing_id()))
    if k is None:
        k = scored.where(F.col("log_weight") >= min_log_ratio * STANDARD_NGRAMS).count()

    uniform = (
        F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash", F.lit(seed)), 12) + 0.5
    ) / 2**52
    sort_key = F.coalesce(F.log(-F.log(uniform)) - F.col("log_weight"), F.lit(math.inf))
    order_cols = ["lateness", "doc_id", "text_hash", "row"]
    ranked = number_rows(
        scored.withColumn("lateness", sort_key), [], order_cols, "rank"
    )
    is_sampled = (F.col("rank") < k) & F.col("log_weight").isNotNull()
    return ranked.select(
        "doc_id",
        "n_ngrams",
        "log_weight",
        "rank",
        is_sampled.alias("kept"),
        "text_hash",
    )


def _sample_labels(labels: DataFrame, max_labels: int) -> DataFrame:
    is_toxic = F.bool_or(F.col("toxic").eqNullSafe(1))
    is_target = F.bool_and(F.col("quality").eqNullSafe(1)) & ~is_toxic
    doc_labels = labels.where("doc_id IS NOT NULL").groupBy("doc_id")
    doc_labels = doc_labels.agg(
        is_target.alias("is_target"), is_toxic.alias("is_toxic")
    )
    return stage(doc_labels.orderBy(F.xxhash64("doc_id")).limit(max_labels))


def _extract_features(
    texts: ArrowColumn, buckets: int
) -> tuple[WordHashes, np.ndarray]:
    """Return case-sensitive tokens (words and punctuation runs) and the buckets of the unigram and bigram ending at each."""
    words = split_words(texts, ISOLATE_PUNCTUATION_CLASSES, lower=False)
    marked = WordHashes(
        np.where(
            words.hashes == words.previous(words.hashes, 0), REPEAT_MARKER, words.hashes
        ),
        words.bounds,
    )
    return words, (
        np.stack([marked.ngrams(1), marked.ngrams(2)]) % np.uint64(buckets)
    ).view(np.int64)


def _fit_log_ratios(texts: DataFrame, buckets: int) -> np.ndarray:
    """Compute the target-to-raw log probability ratio per bucket, smoothing the target towards the raw model."""

    def update_counts(batch: pa.Table, counts: np.ndarray) -> None:
        words, features = _extract_features(batch["text"], buckets)
        is_target = np.repeat(to_numpy(batch["is_target"]), words.counts)
        counts[0] += np.bincount(features.ravel(), minlength=buckets)
        counts[1] += np.bincount(features[:, is_target].ravel(), minlength=buckets)

    raw_counts, target_counts = sum_arrays(
        texts, "text", update_counts, (2, buckets), np.int64
    )
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    target_probs = (target_counts + buckets * raw_probs) / (
        target_counts.sum() + buckets
    )
    return np.log(target_probs / raw_probs)


def _count_feature_occurrences(
    features: np.ndarray, rows: np.ndarray, row_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (feature, row) pairs and their counts, sorted by feature."""
    distinct, feature_ids = np.unique(features, return_inverse=True)
    pairs, counts = unique_with_counts(feature_ids * row_count + rows)
    return distinct[pairs // row_count], pairs % row_count, counts


def _find_recurring_stems(
    texts: ArrowColumn, among: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem length, yield the stems that recur within a text and their row indices. Ignores ASCII case."""
    data, starts, ends, offsets = locate_words(texts, ISOLATE_PUNCTUATION_CLASSES)
    prefixes = sliding_uint64(np.frombuffer(data.lower(), np.uint8))[starts]
    word_rows = offsets_to_row_indices(offsets)
    lengths = ends - starts
    min_counts = np.maximum(np.diff(offsets) / WORDS_PER_RECURRENCE, 2)
    for size in STEM_BYTES:
        word_indices = np.flatnonzero(lengths > size)
        stems = prefixes[word_indices] << np.uint64(64 - 8 * size)
        rows = word_rows[word_indices]
        selection = slice(None) if among is None else np.isin(stems, among)
        stems, rows, counts = _count_feature_occurrences(
            stems[selection], rows[selection], len(texts)
        )
        is_recurring = counts >= min_counts[rows]
        yield stems[is_recurring], rows[is_recurring]


def _build_toxic_blocklist(labelled: DataFrame) -> np.ndarray:
    """Return the words and recurring stems that are significantly associated with the toxic label.

    Each must also occur in at least 20 times as many toxic documents as non-toxic ones. Only labelled
    documents are read, so the limit on labels also bounds the number of features.
    """
    n_toxic, n_total = labelled.agg(F.count_if("is_toxic"), F.count("*")).first()
    if not 0 < n_toxic < n_total:
        return np.empty(0, np.uint64)

    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", 2 * BATCH_BYTES):
            words = split_words(batch["text"], ISOLATE_PUNCTUATION_CLASSES, lower=False)
            whole_words = _count_feature_occurrences(
                words.hashes, offsets_to_row_indices(words.bounds), batch.num_rows
            )[:2]
            for features, rows in (whole_words, *_find_recurring_stems(batch["text"])):
                distinct, doc_counts = unique_with_counts(features)
                toxic_counts = row_sums(
                    to_numpy(batch["is_toxic"])[rows], lengths_to_offsets(doc_counts)
                )
                yield pa.record_batch(
                    {
                        "cue": distinct.view(np.int64),
                        "toxic": toxic_counts,
                        "every": doc_counts,
                    }
                )

    counts = labelled.mapInArrow(count_documents, "cue long, toxic long, every long")
    counts = counts.groupBy("cue").agg(
        F.sum("toxic").alias("toxic"), F.sum("every").alias("every")
    )
    min_toxic_docs = math.log(BLOCKLIST_P_VALUE) / math.log(n_toxic / n_total)
    blocklist = counts.where(
        (F.col("toxic") >= min_toxic_docs)
        & (F.col("toxic") >= 20 * (F.col("every") - F.col("toxic")))
    )
    return to_numpy(blocklist.select("cue").toArrow()["cue"]).view(np.uint64)


def _score_batches(
    batches: Iterable[pa.RecordBatch], log_ratios: np.ndarray, barred: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
        words, features = _extract_features(batch["text"], len(log_ratios))
        n_ngrams = len(features) * words.counts
        mean_log_ratios = row_sums(
            log_ratios[features].sum(axis=0), words.bounds
        ) / np.maximum(n_ngrams, MIN_NGRAMS)
        is_zero_weight = (n_ngrams == 0) | (
            row_sums(np.isin(words.hashes, barred), words.bounds) > 0
        )
        for _, rows in _find_recurring_stems(batch["text"], among=barred):
            is_zero_weight[rows] = True
        columns = {name: batch[name] for name in ("doc_id", "text_hash")}
        columns |= {
            "n_ngrams": n_ngrams,
            "log_weight": pa.array(
                mean_log_ratios * STANDARD_NGRAMS, mask=is_zero_weight
            ),
        }
        yield from pa.table(columns).to_batches()
