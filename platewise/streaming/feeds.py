"""Helpers for reading tables as streams and publishing each micro-batch exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from platewise.session import apply_defaults, clearing_spools, materialize
from platewise.sources.chain import table_path
from platewise.sources.schema import TABLES
from platewise.sources.warehouse import Change, SetCounter, Upsert, Warehouse

# State never expires, so keep it in RocksDB on the executors' disks rather than on their heaps.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Process a backlog in micro-batches of about this size to limit reprocessing after a restart.
MAX_BATCH_BYTES = 128 * 2**30


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table in ``folder`` as a stream with its declared schema, picking up new files as they arrive."""
    rate_limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    reader = (
        apply_defaults(spark)
        .readStream.schema(TABLES[table].schema)
        .options(**rate_limit)
    )
    # A literal path must be a directory, whereas a glob pattern can also match a single file.
    return reader.parquet(table_path(folder, f"{{{table}}}"))


def publish_batches(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    build_changes: Callable[[DataFrame], Sequence[Change]],
) -> DataStreamWriter:
    """Return an unstarted stream writer that publishes each micro-batch's changes as one release.

    The batch id is committed in the same release. If Spark replays an already published batch after a
    restart, it only updates the streaming state and changes no table. The base tables are refreshed
    for every batch, so it sees the customers and orders stored since the previous one.
    """
    spark = apply_defaults(warehouse.spark, STATE_STORE_CONFIG)
    counter_name = f"stream {name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = _rebind_to_session(spark, materialize(batch_df))
        if batch_id > warehouse.marks.get(counter_name, -1):
            warehouse.refresh_base()
            with clearing_spools(spark):
                warehouse.publish(
                    *build_changes(df), SetCounter(counter_name, batch_id)
                )

    checkpoint_dir = f"{warehouse.folder}/_streams/{name}"
    return (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish_batch)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a stream until all currently available data has been processed."""
    writer.trigger(availableNow=True).start().awaitTermination()


def lookup_stored_rows(
    warehouse: Warehouse, table: str, template_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Return the rows matching ``keys_df``. A missing table reads as empty, with the schema of ``template_df``."""
    return (
        warehouse.look_up(table, keys_df)
        if warehouse.has(table)
        else warehouse.read_or_empty(table, template_df)
    )


def union_with_history(
    warehouse: Warehouse, history_table: str, new_df: DataFrame, *key: str
) -> DataFrame:
    """Union ``new_df`` with the stored rows for the same keys, so that those keys can be recomputed."""
    return (
        lookup_stored_rows(warehouse, history_table, new_df, new_df.select(*key))
        .select(*new_df.columns)
        .unionByName(new_df)
    )


def upsert_totals(
    warehouse: Warehouse,
    table: str,
    key: Sequence[str],
    deltas: DataFrame,
    ratios: dict[str, Column],
) -> Upsert:
    """Build an upsert that adds the non-key columns of ``deltas`` to the stored totals and recomputes ``ratios``."""
    sums = (F.sum(name).alias(name) for name in deltas.columns if name not in key)
    totals = union_with_history(warehouse, table, deltas, *key).groupBy(*key).agg(*sums)
    return Upsert(table, totals.withColumns(ratios), key)


def _rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to the job's session, since a stream's session may have adaptive query execution disabled."""
    view = f"batch_{uuid.uuid4().hex}"
    df.createGlobalTempView(view)
    try:
        return spark.table(f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view}")
    finally:
        spark.catalog.dropGlobalTempView(view)
