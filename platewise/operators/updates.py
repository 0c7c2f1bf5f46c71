"""Bulk updates by key. Every matched row gets a new ``updated_at``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def apply_updates(
    target: DataFrame,
    updates: DataFrame,
    assignments: Mapping[str, Column],
    key: Sequence[str] = ("id",),
) -> DataFrame:
    """Return the full target table with the updates applied.

    ``updates`` has one row per ``key``, a ``changed_at`` timestamp, and any other columns referenced
    by ``assignments``. Matched rows get a new ``updated_at`` even if no value changes, and a null
    assignment overwrites the existing value.
    """
    joined = target.join(updates.withColumn("_matched", F.lit(True)), list(key), "left")
    new_values = {**assignments, "updated_at": F.col("changed_at")}
    merged_cols = {
        name: F.when(F.col("_matched"), value).otherwise(F.col(name))
        for name, value in new_values.items()
    }
    return joined.withColumns(merged_cols).select(*target.columns)


def get_updated_rows(
    target: DataFrame,
    updates: DataFrame,
    assignments: Mapping[str, Column],
    key: Sequence[str] = ("id",),
) -> DataFrame:
    """Like ``apply_updates``, but return only the matched rows, for tables that are too large to rewrite."""
    new_values = {**assignments, "updated_at": F.col("changed_at")}
    return (
        target.join(updates, list(key)).withColumns(new_values).select(*target.columns)
    )
