"""Compute corpus-wide counts of each document's n-grams without creating a row per n-gram.

Documents are packed into bundles of a few megabytes. Each bundle sends its distinct keys and pre-aggregated
counts to range-partitioned buckets. Each bucket sums the counts and returns the totals in request order,
so keys are never shuffled back. Even a hot key covering a third of the corpus costs only one entry per bundle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from platewise.llm.arrays import (
    sliding_uint64,
    rebatch_by_bytes,
    to_numpy,
    offsets_to_row_indices,
    pack_binary,
    encode_varints,
    row_sums,
    find_run_offsets,
    unpack_binary,
    decode_varints,
)
from platewise.llm.corpus import stage, estimate_task_count

BUNDLE_BYTES_CONF = "spark.platewise.bundleBytes"
DEFAULT_BUNDLE_BYTES = 4 << 20

_STATISTICS = ("total", "distinct", "once", "twice")
_BUCKET_TOTALS_SCHEMA = (
    "bundle long, bucket long, totals binary, firsts binary, "
    + " long, ".join(_STATISTICS)
    + " long"
)


class Bundle(NamedTuple):
    """A bundle as passed to a task: its ID (``number``), documents (``docs``) and side input rows (``mail``)."""

    number: int
    docs: pa.Table
    mail: pa.Table | None

    def totals(self, num_columns: int = 1) -> np.ndarray:
        """Return corpus-wide totals, one row per key this bundle counted. ``mail`` must come from ``tally``."""
        return decode_varints(self.mail.sort_by("bucket")["totals"]).reshape(
            -1, num_columns
        )

    def firsts(self) -> np.ndarray:
        """Return a mask that is true in exactly one bundle for each key whose first total is nonzero.

        ``mail`` must come from ``tally``.
        """
        return unpack_binary(self.mail.sort_by("bucket")["firsts"], bool)[0]


class Bundles:
    """The rows of ``texts``, staged as compressed bundles in the shared folder. Documents are never split."""

    def __init__(self, texts: DataFrame):
        self.spark = texts.sparkSession
        self.size = bundle_bytes = int(
            self.spark.conf.get(BUNDLE_BYTES_CONF, str(DEFAULT_BUNDLE_BYTES))
        )

        def build_bundles(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for docs in rebatch_by_bytes(batches, "text", bundle_bytes):
                yield pa.record_batch(
                    {"size": [docs.nbytes], "docs": [_compress_documents(docs)]}
                )

        bundles_df = texts.mapInArrow(build_bundles, "size long, docs binary")
        self._rows = stage(
            bundles_df.withColumn("bundle", F.monotonically_increasing_id())
        )
        self.total_bytes = self._rows.agg(F.sum("size")).first()[0] or 0

    def map(
        self,
        func: Callable[[Bundle], pa.Table],
        schema: str,
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each bundle, cogrouped with any ``side_input`` rows on the ``bundle`` column."""

        def process_bundle(bundle_row: pa.Table, side_rows: pa.Table) -> pa.Table:
            docs = pa.ipc.open_stream(bundle_row["docs"][0].as_buffer()).read_all()
            return func(Bundle(bundle_row["bundle"][0].as_py(), docs, side_rows))

        def process_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_index in range(batch.num_rows):
                    yield from process_bundle(
                        batch.slice(row_index, 1), None
                    ).to_batches()

        if side_input is None:
            return self._rows.mapInArrow(process_batches, schema)
        grouped_bundles = self._rows.toDF(*self._rows.columns).groupBy("bundle")
        return grouped_bundles.cogroup(side_input.groupBy("bundle")).applyInArrow(
            process_bundle, schema
        )

    def tally(
        self,
        count_keys: Callable[[Bundle], tuple[np.ndarray, ...]],
        side_input: DataFrame | None = None,
        key_bytes: int = 8,
    ) -> DataFrame:
        """Sum counts by key across all bundles and return the totals as a side input for a later pass.

        ``count_keys`` returns a bundle's sorted distinct keys, which must be well-mixed 64-bit hashes,
        followed by one or more arrays of counts.

        Each key is encoded as its position within its bucket's range, truncated to ``key_bytes`` bytes. Buckets
        hold about half a million keys at any scale, so about one key in half a billion collides with another
        at six bytes, and one in ten thousand at four bytes. Colliding keys are counted together.
        """
        buckets = estimate_task_count(self.spark, self.total_bytes, self.size)

        def compute_partial_counts(bundle: Bundle) -> pa.Table:
            keys, *counts = count_keys(bundle)
            bucket_ids = assign_range_buckets(keys, buckets)
            offsets = find_run_offsets(bucket_ids)
            positions = (keys * np.uint64(buckets)).astype("<u8")
            columns = {
                "bundle": np.full(len(offsets) - 1, bundle.number),
                "bucket": bucket_ids[offsets[:-1]],
                "keys": pack_binary(
                    positions.view(np.uint8).reshape(-1, 8)[:, -key_bytes:],
                    offsets * key_bytes,
                ),
                "counts": encode_varints(
                    np.column_stack(counts).ravel(), offsets * len(counts)
                ),
            }
            return pa.table(columns)

        def aggregate_bucket(partial_counts: pa.Table) -> pa.Table:
            return _aggregate_bucket_counts(partial_counts, key_bytes)

        partial_counts_df = self.map(
            compute_partial_counts,
            "bundle long, bucket long, keys binary, counts binary",
            side_input,
        )
        return stage(
            partial_counts_df.groupBy("bucket").applyInArrow(
                aggregate_bucket, _BUCKET_TOTALS_SCHEMA
            )
        )


def get_count_statistics(totals_df: DataFrame) -> Row:
    """Summarize the first count column of a ``tally`` result.

    Returns the ``total`` count, the number of ``distinct`` keys, and the number seen ``once`` and ``twice``.
    """
    return totals_df.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _STATISTICS)
    ).first()


def assign_range_buckets(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Assign each key to one of ``buckets`` equal-width ranges of the 64-bit key space."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).view(
        np.int64
    )


def _compress_documents(docs: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(
        sink, docs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as writer:
        writer.write_table(docs)
    return sink.getvalue().to_pybytes()


def _aggregate_bucket_counts(partial_counts: pa.Table, key_bytes: int) -> pa.Table:
    # Sort for determinism, so that a retried task flags the same bundle as each key's first occurrence.
    partial_counts = partial_counts.sort_by("bundle")
    data, offsets = unpack_binary(partial_counts["keys"])
    keys, offsets = (
        sliding_uint64(data)[:-1:key_bytes] << np.uint64(64 - 8 * key_bytes),
        offsets // key_bytes,
    )
    counts = decode_varints(partial_counts["counts"]).reshape(len(keys), -1)
    order = np.argsort(keys, kind="stable")
    run_offsets = find_run_offsets(keys[order])
    group_ids = offsets_to_row_indices(run_offsets)

    totals = np.empty_like(counts)
    for column in range(counts.shape[1]):
        totals[order, column] = row_sums(counts[order, column], run_offsets)[group_ids]
    nonzero_indices = np.flatnonzero(counts[order, 0])
    is_first = np.zeros(len(keys), bool)
    is_first[
        order[nonzero_indices[find_run_offsets(group_ids[nonzero_indices])[:-1]]]
    ] = True

    deduped_totals = totals[:, 0] * is_first
    statistics = {
        "total": deduped_totals,
        "distinct": is_first,
        "once": deduped_totals == 1,
        "twice": deduped_totals == 2,
    }
    columns = {name: to_numpy(partial_counts[name]) for name in ("bundle", "bucket")}
    columns |= {
        "totals": encode_varints(totals.ravel(), offsets * totals.shape[1]),
        "firsts": pack_binary(is_first, offsets),
    }
    return pa.table(
        columns | {name: row_sums(statistics[name], offsets) for name in _STATISTICS}
    )
