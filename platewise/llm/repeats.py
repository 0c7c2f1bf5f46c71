"""Exact substring deduplication across documents using suffix arrays.

A corpus-wide suffix array would be too large, and is not needed. Every window of ``min_length`` bytes
has an anchor (a minimizer): the minimum hash among its substrings of about half that length (Roberts
et al., "Reducing storage requirements for biological sequence comparison", 2004). Equal windows
have equal anchors, which allows these steps:

1. Compute each anchor's document frequency. Windows whose anchor is in only one document cannot be duplicates.
2. Partition the remaining segments (runs of windows with the same anchor) into buckets by anchor.
3. Sort the suffixes of each bucket. Adjacent suffixes that share a ``min_length``-byte prefix are equal windows.
4. Shuffle the duplicate spans back to their documents and remove them.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.arrays import (
    GOLDEN,
    lengths_to_offsets,
    unique_with_counts,
    sliding_uint64,
    mix64,
    to_numpy,
    offsets_to_row_indices,
    pack_binary,
    concat_ranges,
    find_run_offsets,
    unpack_binary,
)
from platewise.llm.bundles import (
    Bundle,
    Bundles,
    assign_range_buckets,
    get_count_statistics,
)
from platewise.llm.corpus import estimate_task_count, select_texts
from platewise.llm.suffix_array import SuffixArray
from platewise.llm.words import hash_slices

WINDOWS_PER_SEGMENT = 32

_MAX_DOC_ID = np.iinfo(np.int64).max
_STRIDE = 1 << 15
_SEGMENT_SCHEMA = "bundle long, bucket long, starts binary, lengths binary, doc_ids binary, content binary"
_SPAN_SCHEMA = "bundle long, starts binary, lengths binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_spans(
    docs: DataFrame, min_length: int = 50, crowded: int = 1 << 16
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that also occurs in a document with a smaller id.

    Returns ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as UTF-8 offsets (``end`` exclusive), the
    remaining bytes as ``kept``, and their decoded ``text``, in which partially removed characters become U+FFFD.
    Matches are computed on the original input and never cross document boundaries. Duplicates within a single
    document are retained.

    Null text is treated as empty. Rows that share a ``doc_id`` are not deduplicated against each other, and
    null ids sort last. To mitigate skew, windows whose anchor occurs in more than ``crowded`` documents are
    distributed individually across all buckets. This does not affect the result.
    """
    if min_length < 8:
        raise ValueError("repeats must be at least 8 bytes long")
    bundles = Bundles(select_texts(docs))
    # Overcounting is safe: it only causes a segment to be sorted unnecessarily.
    anchor_counts = bundles.tally(
        partial(_count_anchors, min_length=min_length), key_bytes=4
    )
    stats = get_count_statistics(anchor_counts)
    buckets = estimate_task_count(
        docs.sparkSession, (stats.total - stats.once) * min_length, bundles.size / 4
    )

    partition = partial(
        _partition_segments, min_length=min_length, crowded=crowded, buckets=buckets
    )

    def find_spans(segments: pa.Table) -> pa.Table:
        return _find_duplicate_spans(segments, min_length)

    spans = (
        bundles.map(partition, _SEGMENT_SCHEMA, anchor_counts)
        .groupBy("bucket")
        .applyInArrow(find_spans, _SPAN_SCHEMA)
    )
    return bundles.map(_remove_spans, _RESULT_SCHEMA, spans).withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    )


class _Segments(NamedTuple):
    """Runs of consecutive windows, with offsets into a bundle's concatenated texts."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    doc_ids: np.ndarray

    def take(self, selection: np.ndarray) -> _Segments:
        return _Segments(*(values[selection] for values in self))

    def split(self, max_windows: int | np.ndarray) -> _Segments:
        n_splits = -(-self.windows // max_windows)
        parent_indices = offsets_to_row_indices(lengths_to_offsets(n_splits))
        limits = np.broadcast_to(max_windows, len(n_splits))[parent_indices]
        parents = self.take(parent_indices)
        offsets = concat_ranges(np.zeros_like(n_splits), n_splits) * limits
        return parents._replace(
            starts=parents.starts + offsets,
            windows=np.minimum(parents.windows - offsets, limits),
        )

    def content(
        self, data: np.ndarray, min_length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self.windows + min_length - 1
        width = int(lengths.max(initial=1))
        rows = np.lib.stride_tricks.sliding_window_view(
            np.pad(data, (0, width)), width
        )[self.starts]
        return rows[
            np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
        ], lengths_to_offsets(lengths)


def _compute_anchors(data: np.ndarray, min_length: int) -> np.ndarray:
    """Compute each window's anchor using a sliding minimum whose width doubles on each pass."""
    gram_bytes = 8 * max(min_length // 16, 1)
    blocks = sliding_uint64(data).copy()
    n_grams = len(data) - gram_bytes + 1
    hashes = blocks[:n_grams] * GOLDEN
    for offset in range(8, gram_bytes, 8):
        hashes = (
            hashes ^ hashes >> np.uint64(29) ^ blocks[offset : offset + n_grams]
        ) * GOLDEN
    width = 1
    while width <= min_length - gram_bytes:
        step = min(width, min_length - gram_bytes + 1 - width)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes


def _build_segments(bundle: Bundle, min_length: int) -> tuple[np.ndarray, _Segments]:
    """Return a bundle's bytes and its windows grouped into segments, processing the bytes in cache-sized chunks."""
    data, offsets = unpack_binary(bundle.docs["text"])
    anchors = np.zeros(len(data), np.uint64)
    for start in range(0, len(data) - min_length + 1, _STRIDE):
        chunk_anchors = _compute_anchors(
            data[start : start + _STRIDE + min_length - 1], min_length
        )
        anchors[start : start + len(chunk_anchors)] = chunk_anchors

    boundaries, _ = unique_with_counts(
        np.concatenate([find_run_offsets(anchors), offsets])
    )
    starts = boundaries[:-1]
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    windows = np.minimum(boundaries[1:], offsets[rows + 1] - min_length + 1) - starts
    doc_ids = to_numpy(bundle.docs["doc_id"].fill_null(_MAX_DOC_ID))[rows]
    return data, _Segments(starts, windows, mix64(anchors[starts]), doc_ids).take(
        windows > 0
    ).split(WINDOWS_PER_SEGMENT)


def _count_anchors(bundle: Bundle, min_length: int) -> tuple[np.ndarray, np.ndarray]:
    _, segments = _build_segments(bundle, min_length)
    order = np.argsort(segments.anchors, kind="stable")
    anchors = segments.anchors[order]
    doc_ids = segments.doc_ids[order]
    is_new = np.ones(len(order), bool)
    is_new[1:] = (anchors[1:] != anchors[:-1]) | (doc_ids[1:] != doc_ids[:-1])
    return unique_with_counts(anchors[is_new])


def _partition_segments(
    bundle: Bundle, min_length: int, crowded: int, buckets: int
) -> pa.Table:
    """Assign buckets to segments whose anchor occurs in more than one document.

    A segment that duplicates one from an earlier document in this bundle is resolved locally. Only its span is
    emitted, with a negative bucket id, so a passage found in every document is sorted at most once per bundle.
    """
    data, segments = _build_segments(bundle, min_length)
    doc_counts = bundle.totals()[np.unique(segments.anchors, return_inverse=True)[1], 0]
    segments = segments.take(doc_counts > 1)
    is_skewed = doc_counts[doc_counts > 1] > crowded
    _, string_ids, min_doc_ids = _deduplicate_strings(
        *segments.content(data, min_length), segments.doc_ids
    )
    is_duplicate = segments.doc_ids > min_doc_ids[string_ids]

    skewed = segments.take(is_skewed & ~is_duplicate).split(1)
    skewed = skewed._replace(
        anchors=hash_slices(data.tobytes(), skewed.starts, skewed.starts + min_length)
    )
    candidates = _Segments(
        *map(np.concatenate, zip(segments.take(~is_skewed & ~is_duplicate), skewed))
    )
    candidates = candidates.take(np.argsort(candidates.anchors))

    def pack_by_bucket(
        subset: _Segments,
        bucket_ids: np.ndarray,
        content: np.ndarray,
        content_offsets: np.ndarray,
    ) -> pa.Table:
        offsets = find_run_offsets(bucket_ids)
        columns = {
            "bundle": np.full(len(offsets) - 1, bundle.number),
            "bucket": bucket_ids[offsets[:-1]],
            "starts": pack_binary(subset.starts.astype(np.int32), offsets),
            "lengths": pack_binary(
                (subset.windows + min_length - 1).astype(np.int32), offsets
            ),
            "doc_ids": pack_binary(subset.doc_ids, offsets),
            "content": pack_binary(content, content_offsets[offsets]),
        }
        return pa.table(columns)

    duplicates = segments.take(is_duplicate)
    count = int(is_duplicate.sum())
    duplicate_table = pack_by_bucket(
        duplicates,
        np.full(count, -1 - bundle.number),
        data[:0],
        np.zeros(count + 1, np.int64),
    )
    candidate_table = pack_by_bucket(
        candidates,
        assign_range_buckets(candidates.anchors, buckets),
        *candidates.content(data, min_length),
    )
    return pa.concat_tables([candidate_table, duplicate_table])


def _deduplicate_strings(
    content: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct strings, each input's index into them, and the minimum document id per distinct string."""
    encoded = pack_binary(content, offsets).dictionary_encode()
    string_ids = to_numpy(encoded.indices)
    min_doc_ids = np.full(len(encoded.dictionary), _MAX_DOC_ID)
    np.minimum.at(min_doc_ids, string_ids, doc_ids)
    return encoded.dictionary, string_ids, min_doc_ids


def _find_duplicate_spans(segments: pa.Table, min_length: int) -> pa.Table:
    """Find the spans in one bucket's segments whose windows also occur in a document with a smaller id."""
    if segments["bucket"][0].as_py() < 0:
        return segments.select(["bundle", "starts", "lengths"])
    starts, row_offsets = unpack_binary(segments["starts"], np.int32)
    lengths = unpack_binary(segments["lengths"], np.int32)[0]
    doc_ids = unpack_binary(segments["doc_ids"], np.int64)[0]
    strings, string_ids, min_doc_ids = _deduplicate_strings(
        unpack_binary(segments["content"])[0], lengths_to_offsets(lengths), doc_ids
    )

    # UTF-8 never contains byte 255, so adding one frees zero for use as the string terminator.
    content, offsets = unpack_binary(strings)
    suffixes = SuffixArray(np.insert(content + 1, offsets[1:], 0))
    offsets = offsets + np.arange(len(offsets))
    group_starts = np.flatnonzero(suffixes.common_prefixes() < min_length)
    first_ids = np.repeat(min_doc_ids, np.diff(offsets))
    group_min_ids = np.minimum.reduceat(first_ids[suffixes.order], group_starts)
    first_ids[suffixes.order] = np.repeat(
        group_min_ids, np.diff(group_starts, append=len(first_ids))
    )

    # Add an unmarked sentinel position after each segment's windows so that runs never cross segments.
    mask_offsets = lengths_to_offsets(lengths - min_length + 2)
    is_duplicate = first_ids[
        concat_ranges(offsets[string_ids], np.diff(mask_offsets))
    ] < np.repeat(doc_ids, np.diff(mask_offsets))
    is_duplicate[mask_offsets[1:] - 1] = False
    run_starts, run_ends = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    segment_ids = np.searchsorted(mask_offsets, run_starts, "right") - 1
    span_offsets = np.searchsorted(segment_ids, row_offsets)
    columns = {
        "bundle": segments["bundle"],
        "starts": pack_binary(
            (starts[segment_ids] + run_starts - mask_offsets[segment_ids]).astype(
                np.int32
            ),
            span_offsets,
        ),
        "lengths": pack_binary(
            (run_ends - run_starts + min_length - 1).astype(np.int32), span_offsets
        ),
    }
    return pa.table(columns).filter(np.diff(span_offsets) > 0)


def _remove_spans(bundle: Bundle) -> pa.Table:
    """Merge overlapping or adjacent spans within each document, and remove the bytes they cover."""
    data, offsets = unpack_binary(bundle.docs["text"])
    starts = unpack_binary(bundle.mail["starts"], np.int32)[0].astype(np.int64)
    starts, ends = np.sort(starts), np.sort(
        starts + unpack_binary(bundle.mail["lengths"], np.int32)[0]
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = (starts[1:] > ends[:-1]) | (rows[1:] != rows[:-1])
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    rows = rows[is_gap[:-1]]

    boundaries = np.column_stack([starts, ends]).ravel()
    keep_mask = np.repeat(
        np.arange(len(boundaries) + 1) % 2 == 0,
        np.diff(boundaries, prepend=0, append=len(data)),
    )
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays(
        [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
    )
    columns = {
        "doc_id": bundle.docs["doc_id"],
        "n_bytes": np.diff(offsets),
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": pack_binary(
            data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
        ),
    }
    return pa.table(columns)
