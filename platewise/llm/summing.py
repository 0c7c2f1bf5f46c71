"""Aggregate fixed-size statistics, such as hashed counts or a matrix sketch, over a DataFrame."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.arrays import rebatch_by_bytes, pack_binary

BATCH_BYTES = 2 << 20
SLICE_LENGTH = 1 << 15

# On large clusters, partial sums are pre-aggregated within task groups, with one group per this many cores.
CORES_PER_GROUP = 16

_SLICE_SCHEMA = "start long, values binary"


def sum_arrays(
    rows: DataFrame,
    column: str,
    update_fn: Callable[[pa.Table, np.ndarray], None],
    shape: tuple[int, ...],
    dtype,
    batch_bytes: int = BATCH_BYTES,
) -> np.ndarray:
    """Call ``update_fn(batch, acc)`` on all rows, batched by the byte size of ``column``, and sum the accumulators.

    Each task fills one accumulator array. These are merged slice by slice on the executors, so the driver
    collects only one array of ``shape``, regardless of the number of tasks.
    """

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        acc = np.zeros(shape, dtype)
        for batch in rebatch_by_bytes(batches, column, batch_bytes):
            update_fn(batch, acc)
        if acc.any():
            starts = np.arange(0, acc.size, SLICE_LENGTH)
            yield pa.record_batch(
                {
                    "start": starts,
                    "values": pack_binary(acc.ravel(), np.append(starts, acc.size)),
                }
            )

    def merge_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for start, values in zip(batch["start"].to_pylist(), batch["values"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    values.as_buffer(), dtype
                )
        if sums:
            yield pa.record_batch(
                {
                    "start": list(sums),
                    "values": [array.tobytes() for array in sums.values()],
                }
            )

    slices_df = rows.mapInArrow(aggregate_partition, _SLICE_SCHEMA)
    if (
        num_groups := rows.sparkSession.sparkContext.defaultParallelism
        // CORES_PER_GROUP
    ) > 1:
        grouped_df = slices_df.withColumn("group", F.spark_partition_id() % num_groups)
        slices_df = grouped_df.repartition("start", "group").mapInArrow(
            merge_slices, _SLICE_SCHEMA
        )
    total = np.zeros(shape, dtype)
    for start, values in (
        slices_df.repartition("start").mapInArrow(merge_slices, _SLICE_SCHEMA).collect()
    ):
        total.ravel()[start : start + SLICE_LENGTH] = np.frombuffer(values, dtype)
    return total
