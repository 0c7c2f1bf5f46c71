"""Helpers for reading documents, staging intermediate results, and joining results back to their source rows."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.session import DEFAULT_SETTINGS, apply_defaults, fresh_folder

# Text lengths vary widely, so limit the Arrow batches sent to Python by bytes as well as by rows.
CORPUS_SETTINGS = {
    **DEFAULT_SETTINGS,
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Tuned for staged values, which are often large and never repeat.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(16 << 20),
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def text_hash() -> Column:
    """Hash the sanitized text. With ``doc_id``, this identifies a document even if IDs are duplicated or null."""
    return F.xxhash64(sanitized_text()).alias("text_hash")


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, the sanitized non-null ``text``, and ``extra_columns``."""
    apply_defaults(docs.sparkSession, CORPUS_SETTINGS)
    return docs.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_columns
    )


def join_on_document_key(
    docs: DataFrame, keys_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Return the rows matching ``keys_df`` on ``doc_id`` and ``text_hash``, or unmatched rows with ``left_anti``."""
    keyed_docs_df = docs.select(
        F.struct("*").alias("row"),
        F.col("doc_id").alias("id"),
        text_hash().alias("hash"),
    )
    join_condition = F.col("id").eqNullSafe(F.col("doc_id")) & (
        F.col("hash") == F.col("text_hash")
    )
    return keyed_docs_df.join(
        keys_df.select("doc_id", "text_hash"), join_condition, how
    ).select("row.*")


def estimate_task_count(
    spark: SparkSession, total_size: float, size_per_task: float
) -> int:
    """Return a task count proportional to ``total_size``, with at least one task per core."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(total_size / size_per_task)
    )


def write_table(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write a new Parquet table and delete its shuffle files as soon as the write completes."""
    with _enable_shuffle_cleanup(df.sparkSession):
        df.write.options(**PARQUET_OPTIONS).parquet(
            path, partitionBy=list(partition_by) or None
        )


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared folder so that it is computed once and survives executor loss."""
    path = fresh_folder(df.sparkSession, "stage")
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, unless the user has configured it explicitly.

    Use only around a write, whose plan is never re-executed.
    """
    if spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_CONF)
